"""From raw documents to token ids: the steps that prepare a training corpus.

Each stage takes (spark, documents, data folder) and works on all that the one before
kept. All but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachflow.llm.decontamination import contamination
from reachflow.llm.jobs import quality_model
from reachflow.llm.line_dedup import drop_lines, line_bitmaps
from reachflow.llm.near_duplicates import near_duplicate_groups
from reachflow.llm.pieces import encode_texts, read_vocabulary
from reachflow.llm.quality_classifier import keep_good_texts
from reachflow.llm.tables import materialize
from reachflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return keep_good_texts(docs, quality_model(docs, read_table(spark, data, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Remove lines that ten or more documents share. A document stays even if no line does."""
    out = drop_lines(docs, line_bitmaps(docs, min_docs=10))
    return out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    return docs.join(near_duplicate_groups(docs).filter("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Leave out documents of which a twentieth or more repeats benchmark items."""
    found = contamination(docs, read_table(spark, data, "benchmark")).filter("contaminated")
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Token ids of each document, checked to decode to its text."""
    return encode_texts(docs, read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data: str) -> DataFrame:
    """All stages over the table ``documents``; each result is stored before the next begins."""
    docs = read_table(spark, data, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data), "corpus")
    return docs
