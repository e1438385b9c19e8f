"""The text operators as jobs over stored tables.

Each job is a function of (spark, data folder) over the tables ``documents`` (doc_id,
text, lang), ``labels`` (doc_id, quality) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachflow.llm.alignment import align_documents
from reachflow.llm.decontamination import contamination
from reachflow.llm.language_id import identify_languages, train_language_model
from reachflow.llm.language_model import score_texts
from reachflow.llm.license_scan import scan_licenses
from reachflow.llm.line_dedup import drop_lines, line_bitmaps
from reachflow.llm.merkle import build_manifest, prove, row_hash
from reachflow.llm.near_duplicates import near_duplicate_groups
from reachflow.llm.packing import pack_documents
from reachflow.llm.pieces import encode_texts, read_vocabulary
from reachflow.llm.quality_classifier import AttentionClassifier, score_quality, train_quality_model
from reachflow.llm.quality_rules import quality_verdicts
from reachflow.llm.token_counts import count_tokens
from reachflow.sources.tables import read_table


def _part(parts: int) -> Column:
    """A fixed part of the documents, by their id; one part is held out of training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(-1))


def _tokenizer_file(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def languages(spark: SparkSession, data: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; held_out marks the others."""
    docs = read_table(spark, data, "documents")
    model = train_language_model(docs.filter(_part(3) != 1))
    found = identify_languages(docs, model)
    return found.select("doc_id", (_part(3) == 1).alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, data: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which (as a hash)."""
    found = contamination(read_table(spark, data, "documents"), read_table(spark, data, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated"
    )


def near_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """The group of near duplicates of every document, and whether it is the one to keep."""
    return near_duplicate_groups(read_table(spark, data, "documents"))


def token_counts(spark: SparkSession, data: str, tokenizers: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than ``limit`` tokens.
    ``tokenizers`` is the folder of the tokenizer file (default: TOKENIZER_DIR)."""
    with open(_tokenizer_file(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as file:
        counts = count_tokens(read_table(spark, data, "documents"), file.read())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def repeated_lines(spark: SparkSession, data: str) -> DataFrame:
    """What is left of every document (as a hash) without the lines that ten or more share."""
    docs = read_table(spark, data, "documents").select("doc_id", "text")
    kept = drop_lines(docs, line_bitmaps(docs, min_docs=10), counts=True)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, data: str) -> DataFrame:
    """Log probability of every document by models of nine tenths of them; held_out marks the others."""
    docs = read_table(spark, data, "documents")
    scores = score_texts(docs, docs.filter(_part(10) != 0))
    return scores.select(
        "doc_id", (_part(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )


def license_notices(spark: SparkSession, data: str) -> DataFrame:
    """Licence phrases and notices in every document: places of fixed phrases, and all labels."""
    places = F.filter("notices", lambda n: n["base"])
    starts = F.transform("places", lambda n: n["first_word"])
    labels = lambda column: F.array_join(F.array_sort(F.array_distinct(F.transform(column, lambda n: n["label"]))), ",")
    return scan_licenses(read_table(spark, data, "documents")).withColumn("places", places).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels("places").alias("base_labels"),
        labels("notices").alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0)).alias("score"),
    )


def quality_rules(spark: SparkSession, data: str) -> DataFrame:
    """Counts of words, symbols and repetitions of every document, and whether the rules keep it."""
    return quality_verdicts(read_table(spark, data, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance",
    )


def piece_ids(spark: SparkSession, data: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to the same text.
    ``tokenizers`` is the folder of the model file (default: TOKENIZER_DIR)."""
    return encode_texts(read_table(spark, data, "documents"), read_vocabulary(_tokenizer_file(tokenizers, "piece_bpe_32k.model")))


def quality_model(docs: DataFrame, labels: DataFrame) -> AttentionClassifier:
    """A quality model of the labelled documents that are not held out."""
    return train_quality_model(docs.filter(_part(3) != 1), labels)


def quality_scores(spark: SparkSession, data: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labels; held_out marks the others."""
    docs = read_table(spark, data, "documents")
    scores = score_quality(docs, quality_model(docs, read_table(spark, data, "labels")))
    return scores.select("doc_id", (_part(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data: str, tokenizers: str | None = None) -> DataFrame:
    """Pieces of all documents in training sequences of 2048 tokens, like texts together, with a
    checksum of each piece's ids. ``tokenizers`` is the folder of the tokenizer file (default: TOKENIZER_DIR)."""
    with open(_tokenizer_file(tokenizers, "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = pack_documents(read_table(spark, data, "documents"), file.read(), window=2048, end=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def aligned_tokens(spark: SparkSession, data: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece tokenizer correspond in every document
    (groups as a hash). ``tokenizers`` is the folder of both files (default: TOKENIZER_DIR)."""
    with open(_tokenizer_file(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as file, open(_tokenizer_file(tokenizers, "piece_bpe_32k.model"), "rb") as model:
        digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
        found = align_documents(read_table(spark, data, "documents"), file.read(), model.read(), shorten=digest)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def dataset_manifest(spark: SparkSession, data: str) -> DataFrame:
    """Every document's proof in a hash tree of the table (siblings as a hash), and whether it still
    holds after a trial change: half of the documents lose their line ends."""
    docs = read_table(spark, data, "documents")
    hashed = lambda text: row_hash([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])
    changed = F.when(_part(2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    rows = docs.select(F.col("doc_id").alias("key"), F.col("source").alias("grp"), hashed(F.col("text")).alias("hash"), hashed(changed).alias("claim"))
    found = prove(build_manifest(rows))
    return found.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"), "folded_root", "verified")
