"""Dropping lines that many documents repeat, with built-in functions only.

Lines become 128-bit hashes of their keys. The hashes are partitioned by range and
sorted by document and position, so each partition streams the first occurrence of
every line in every document. A key's documents are spread over several slices that
sort next to each other; a line found in a third of all documents is therefore counted
by several tasks. What comes back is not text but a bitmap per document, which holds
only the stretches of 64 lines where something is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachflow.llm.tables import materialize

#: Slices that one line's documents are counted in.
SLICES = 32
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _sorted_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line that may be dropped: its hash, document and position, and whether
    it is the first with this key in its document. Hashes are stored before they are
    partitioned, since choosing the ranges reads them once more."""
    lines = docs.select("doc_id", F.posexplode(_lines(F.col("text"))).alias("at", "line"))
    lines = lines.withColumn("key", F.btrim("line", F.lit(BLANKS))).filter(F.char_length("key") >= min_chars)
    key = lower_ascii(F.col("key"))
    lines = lines.select("doc_id", "at", key.alias("key")).select(
        F.xxhash64("key").alias("key_a"),
        F.xxhash64(F.lit("second"), "key").alias("key_b"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).alias("slice"),
        "doc_id",
        "at",
    )
    lines = materialize(lines, "line-hashes")
    order = Window.partitionBy("key_a", "key_b", "slice").orderBy("doc_id", "at")
    first = ~F.col("doc_id").eqNullSafe(F.lag("doc_id").over(order)) | (F.row_number().over(order) == 1)
    return lines.repartitionByRange("key_a", "key_b", "slice").withColumn("first", first)


def line_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Which lines of documents (doc_id, text) to keep: one row per document that loses any,
    with doc_id and ``keep``, an array of bigint whose element i // 64 has bit i % 64 set
    if line i stays. Lines past the array's end stay.

    Lines are equal when they match after removing blanks at both ends and lower-casing
    A-Z. A line of at least ``min_chars`` characters found in at least ``min_docs``
    documents loses all its copies, or all but the first (by document and position) with
    ``keep_first``. Null and empty texts are one empty line. Repeated rows of a document
    count as one document.
    """
    lines = materialize(_sorted_lines(docs, min_chars), "sorted-lines")
    slices = lines.groupBy("key_a", "key_b", "slice").agg(
        F.sum(F.col("first").cast("long")).alias("n"), F.min(F.struct("doc_id", "at")).alias("origin")
    )
    # a line has at most SLICES rows here; each slice of its places is joined on its own
    whole = Window.partitionBy("key_a", "key_b")
    common = slices.withColumns({"n": F.sum("n").over(whole), "origin": F.min("origin").over(whole)})
    dropped = lines.join(common.filter(F.col("n") >= min_docs), ["key_a", "key_b", "slice"])
    if keep_first:
        dropped = dropped.filter(~F.struct("doc_id", "at").eqNullSafe(F.col("origin")))
    words = (
        dropped.groupBy("doc_id", F.shiftright("at", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, at & 63)")).alias("bits"))
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("word", F.bitwise_not("bits").alias("keep")))).alias("words"))
    )
    # written out so that the array is a stored column, not worked out again for every element
    words = materialize(words, "line-bitmaps")
    before = lambda i: F.coalesce(F.get(F.col("words"), i - 1)["word"], F.lit(-1))
    gap = lambda w, i: F.array_repeat(F.lit(-1).cast("long"), w["word"] - before(i) - 1)
    keep = F.flatten(F.transform("words", lambda w, i: F.concat(gap(w, i), F.array(w["keep"]))))
    return words.select("doc_id", keep.alias("keep"))


def drop_lines(docs: DataFrame, bitmaps: DataFrame, counts: bool = False) -> DataFrame:
    """``docs`` with the lines that ``bitmaps`` drops removed from ``text``; a text that loses
    nothing is unchanged. With ``counts`` the result is doc_id, text, n_lines (before
    dropping) and n_dropped instead of the columns of ``docs``."""
    # the bitmaps grow with the documents, so they are merged, never sent to every executor
    bitmaps = bitmaps.select("doc_id", "keep").hint("merge")
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("doc")).join(bitmaps, "doc_id", "left")
    word = lambda i: F.coalesce(F.get(F.col("keep"), F.shiftright(i, 6)), F.lit(-1).cast("long"))
    stays = lambda line, i: F.getbit(word(i), F.pmod(i, F.lit(64))) == 1
    lines = _lines(F.col("doc.text"))
    rows = rows.withColumn("kept", F.when(F.col("keep").isNotNull(), F.filter(lines, stays)))
    text = F.coalesce(F.array_join("kept", "\n"), "doc.text").alias("text")
    if not counts:
        return rows.select(*[text if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
    n_lines = F.size(lines).cast("long")
    dropped = F.coalesce(n_lines - F.size("kept"), F.lit(0)).alias("n_dropped")
    return rows.select("doc_id", text, n_lines.alias("n_lines"), dropped)
