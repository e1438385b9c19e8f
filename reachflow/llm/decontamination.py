"""Finding passages of benchmark items in documents.

An item's windows are its runs of ``window`` consecutive words (a shorter item is
one window). To find where a window occurs, it is enough to look up one of its
shingles: the rarest in the documents. That shingle's place in the item gives the
place where the item must lie in the document, and only there are words compared.

1. Count in how many documents each shingle of an item occurs.
2. Keep, for each window, its rarest shingle with its position: the index.
3. List where documents hold an index shingle, with the words around it; a bitmap
   of fixed size keeps all other places out.
4. Join both by shingle and compare the words within one window's reach.

Nothing grows with the benchmark but tables that Spark partitions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachflow.llm.hashing import ALPHANUMERIC, hash_shingles, hash_words
from reachflow.llm.tables import KeyFilter, broadcast, list_column, map_texts, materialize

WINDOW = 13
SHINGLE = 5


def _around(words: list[bytes], at: int, window: int) -> tuple[list[bytes], list[bytes]]:
    """The words before ``at`` and from it on that a window holding it can reach."""
    return words[max(0, at - window + 1) : at], words[at : at + window]


def _item_shingles(items: DataFrame, window: int) -> DataFrame:
    """Each shingle of each item: hash, position, and the words around it. Items of
    fewer than SHINGLE words have their whole sequence as one shingle."""

    def work(batch: pa.RecordBatch, texts: list[bytes]) -> dict:
        hashes, bounds = hash_shingles(*hash_words(texts, ALPHANUMERIC), SHINGLE)
        at = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
        row = np.repeat(np.arange(len(texts)), np.diff(bounds))
        words = [t.translate(ALPHANUMERIC).split() for t in texts]
        near = [_around(words[r], p, window) for r, p in zip(row, at, strict=True)]
        return {
            "item_id": batch.column("item_id").take(pa.array(row)),
            "item_row": batch.column("item_row").take(pa.array(row)),
            "n_item": pa.array([len(words[r]) for r in row], pa.int64()),
            "at": pa.array(at, pa.int64()),
            "shingle": pa.array(hashes.view(np.int64)),
            "item_before": pa.array([b" ".join(a) for a, _ in near], pa.binary()),
            "item_after": pa.array([b" ".join(b) for _, b in near], pa.binary()),
        }

    kind = items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {kind}, item_row long, n_item long, at long, shingle long, item_before binary, item_after binary"
    # one id may stand on several texts, so rows are told apart by both
    return map_texts(items.select("item_id", "text", F.xxhash64("item_id", "text").alias("item_row")), work, schema)


def _text_shingles(texts: list[bytes], sizes: list[int]):
    """For each shingle size: hashes and bounds of all shingles of the texts."""
    words, bounds = hash_words(texts, ALPHANUMERIC)
    return np.diff(bounds), [hash_shingles(words, bounds, size) for size in sizes]


def _document_counts(docs: DataFrame, held, sizes: list[int]) -> DataFrame:
    """In how many documents each shingle that the filter lets through occurs."""

    def work(batch: pa.RecordBatch, texts: list[bytes]) -> dict:
        found = [np.empty(0, np.uint64)]
        for hashes, bounds in _text_shingles(texts, sizes)[1]:
            at = np.flatnonzero(held.value.may_hold(hashes))
            row = np.searchsorted(bounds, at, "right")
            found.append(np.unique(np.stack([hashes[at], row.astype(np.uint64)]), axis=1)[0])
        keys, counts = np.unique(np.concatenate(found), return_counts=True)
        return {"shingle": pa.array(keys.view(np.int64)), "n": pa.array(counts, pa.int64())}

    return map_texts(docs.select("text"), work, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n_docs"))


def _rarest_per_window(shingles: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """Of the shingles, those that are the rarest of at least one window."""
    reach = Window.partitionBy("item_row").orderBy("at").rowsBetween(0, window - SHINGLE)
    known = shingles.join(counts, "shingle", "left").withColumn("n_docs", F.coalesce("n_docs", F.lit(0)))
    rarest = (
        known.withColumn("rarest", F.min(F.struct("n_docs", "at")).over(reach))
        .filter(F.col("at") <= F.greatest(F.col("n_item") - window, F.lit(0)))
        .select("item_row", F.col("rarest.at").alias("at"))
        .distinct()
    )
    return shingles.join(rarest, ["item_row", "at"]).drop("item_row", "at").distinct()


def _places(docs: DataFrame, held, sizes: list[int], window: int) -> DataFrame:
    """Per document its number of words, and where it may hold an index shingle."""

    def work(batch: pa.RecordBatch, texts: list[bytes]) -> dict:
        n_words, shingles = _text_shingles(texts, sizes)
        rows: list[list] = [[] for _ in texts]
        for hashes, bounds in shingles:
            at = np.flatnonzero(held.value.may_hold(hashes))
            row = np.searchsorted(bounds, at, "right") - 1
            for r, p, h in zip(row.tolist(), (at - bounds[row]).tolist(), hashes[at].view(np.int64).tolist(), strict=True):
                rows[r].append((p, h))
        flat, counts = [], [0]
        for text, places in zip(texts, rows, strict=True):
            words = text.translate(ALPHANUMERIC).split() if places else []
            for p, h in places:
                before, after = _around(words, p, window)
                flat.append({"at": p, "shingle": h, "before": b" ".join(before), "after": b" ".join(after)})
            counts.append(len(flat))
        kind = pa.struct({"at": pa.int64(), "shingle": pa.int64(), "before": pa.binary(), "after": pa.binary()})
        return {
            "doc_id": batch.column("doc_id"),
            "n_words": pa.array(n_words, pa.int64()),
            "places": list_column(pa.array(flat, kind), np.array(counts)),
        }

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, places array<struct<at: long, shingle: long, before: binary, after: binary>>"
    return map_texts(docs.select("doc_id", "text"), work, schema)


def _common(left: list[bytes], right: list[bytes]) -> int:
    """How many words two sequences share from their start."""
    n = 0
    for a, b in zip(left, right, strict=False):
        if a != b:
            break
        n += 1
    return n


def _verified(candidates: DataFrame, window: int) -> DataFrame:
    """The runs of equal words around each candidate that hold a whole window."""

    def run(batches):
        for batch in batches:
            got = {k: batch.column(k).to_pylist() for k in ("at", "before", "after", "item_before", "item_after", "n_item")}
            keep, first, last = [], [], []
            for i, (at, before, after, item_before, item_after, n_item) in enumerate(zip(*got.values(), strict=True)):
                back = _common(before.split()[::-1], item_before.split()[::-1])
                on = _common(after.split(), item_after.split())
                if back + on >= min(window, n_item):
                    keep.append(i)
                    first.append(at - back)
                    last.append(at + on)
            rows = pa.array(keep, pa.int64())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(rows),
                "item_id": batch.column("item_id").take(rows),
                "first_word": pa.array(first, pa.int64()),
                "end_word": pa.array(last, pa.int64()),
            })

    kinds = {c: candidates.schema[c].dataType.simpleString() for c in ("doc_id", "item_id")}
    schema = f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, first_word long, end_word long"
    return candidates.mapInArrow(run, schema)


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """Where documents (doc_id, text) repeat windows of items (item_id, text).

    Returns two tables: per document doc_id and n_words; and one row per passage
    found: doc_id, item_id, first_word, end_word (exclusive; words from 0). Words are
    runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.

    A null or empty text has no words and no passages; an item without words is never
    found. Repeated rows of either table give repeated rows of the same result.
    Other columns are ignored.
    """
    if window < SHINGLE:
        raise ValueError(f"window must be at least {SHINGLE}")
    spark = docs.sparkSession
    shingles = materialize(_item_shingles(items, window), "benchmark-shingles")
    sizes = sorted(r[0] for r in shingles.select(F.least("n_item", F.lit(SHINGLE)).cast("int")).distinct().collect())
    counts = _document_counts(docs, broadcast(spark, KeyFilter.of(shingles, "shingle")), sizes)
    index = materialize(_rarest_per_window(shingles, counts, window), "benchmark-index")
    places = materialize(_places(docs, broadcast(spark, KeyFilter.of(index, "shingle")), sizes, window), "benchmark-places")
    candidates = places.select("doc_id", F.explode("places").alias("place")).select("doc_id", "place.*").join(index, "shingle")
    return places.select("doc_id", "n_words"), _verified(candidates, window)


def count_hit_words(passages: DataFrame) -> DataFrame:
    """Per document the number of words inside any passage (n_hit), counting overlaps once."""
    order = Window.partitionBy("doc_id").orderBy("first_word", "end_word")
    reached = F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new: Column = F.col("end_word") - F.greatest("first_word", F.coalesce("reached", F.lit(0)))
    return (
        passages.select("doc_id", "first_word", "end_word")
        .distinct()
        .withColumn("reached", reached)
        .groupBy("doc_id")
        .agg(F.sum(F.greatest(new, F.lit(0))).alias("n_hit"))
    )


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: n_words, n_hit (words inside passages of items), the sorted ids of
    those items as text, and contaminated: at least a twentieth of its words are hit."""
    sized, passages = find_benchmark_passages(docs, items, window)
    passages = materialize(passages, "benchmark-passages")
    found = (
        passages.select("doc_id", F.col("item_id").cast("string").alias("item"))
        .distinct()
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list("item")).alias("items"))
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (
        sized.join(count_hit_words(passages).join(found, "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            ((n_hit > 0) & (n_hit * 20 >= F.col("n_words"))).alias("contaminated"),
        )
    )
