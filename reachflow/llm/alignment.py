"""How the tokens of two tokenizers correspond, document by document and over a corpus.

Tokens are lists in Arrow columns. Flattened, with the index of the text that each came from,
running sums of their byte lengths give where they end; a hash join of both tokenizers' ends
finds the places where both end, and these cut a text into groups. Tokens of one group are
linked. Each task counts its linked pairs with a table grouping, and Spark adds the counts up.

Both tokenizers end a token wherever a text is cut into stretches, so a group never reaches
over such a place, and each different stretch of a batch is aligned once.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachflow.llm.stretches import byte_characters, cut_texts, json_memory, pieces_memory, text_batches
from reachflow.llm.tables import broadcast, materialize

#: Pairs whose counts are sent to every executor, 12 bytes each. The others are joined.
FREQUENT = 1 << 19
#: Text that is aligned at a time, in bytes; its tables take some fifty times as much memory.
BATCH_BYTES = 2 << 20


def json_token_bytes(tokenizer: str) -> pa.Array:
    """The bytes of each id of a byte-level tokenizer, from the content of its JSON file."""
    content = json.loads(tokenizer)
    value = {c: b for b, c in enumerate(byte_characters())}
    tokens = {i: bytes(map(value.__getitem__, t)) for t, i in content["model"]["vocab"].items() if all(c in value for c in t)}
    return pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.binary())


def piece_bytes(model: bytes) -> pa.Array:
    """The bytes of each id of a SentencePiece model, from the content of its file."""
    from sentencepiece import SentencePieceProcessor

    m = SentencePieceProcessor(model_proto=model)
    one = lambda i: bytes([int(m.id_to_piece(i)[3:5], 16)]) if m.is_byte(i) else m.id_to_piece(i).replace("▁", " ").encode()
    return pa.array([one(i) for i in range(m.get_piece_size())], pa.binary())


def _ends(tokens: pa.ListArray, token_bytes: pa.Array) -> tuple[pa.Table, pa.Array]:
    """For each token its text (parent), id, place among all tokens and end within the text in
    bytes; and the text that the tokens of each list make up."""
    flat, parent = tokens.flatten(), pc.list_parent_indices(tokens)
    taken = token_bytes.take(flat)
    total = pc.cumulative_sum(pc.binary_length(taken).cast(pa.int64())).to_numpy()
    first = tokens.offsets.to_numpy()[:-1] - tokens.offsets[0].as_py()
    before = np.append(0, total)[first]
    end = total - before[parent.to_numpy()]
    table = pa.table({"parent": parent, "id": flat, "place": np.arange(len(flat)), "end": end})
    return table, pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, taken), b"")


def _lists(keys: np.ndarray, n: int, values: pa.Array) -> pa.ListArray:
    """``values``, sorted by their keys from 0 to n - 1, as one list for each key."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(keys, np.arange(n + 1)), pa.int32()), values)


def align(words: pa.Array, a: pa.ListArray, b: pa.ListArray, bytes_a: pa.Array, bytes_b: pa.Array) -> pa.Table:
    """Alignment of some texts, given as bytes and as ids of both tokenizers: per text ``same``
    (whether both give its bytes), n_a, n_b, n_groups, n_links, groups (as text: ids of a group
    joined by commas, both sides by a bar, groups by semicolons), pairs (linked ids, the first
    in the upper 32 bits) and links (how often each pair is linked)."""
    n = len(words)
    left, text_a = _ends(a, bytes_a)
    right, text_b = _ends(b, bytes_b)
    same = pc.and_(pc.equal(text_a, words), pc.equal(text_b, words))
    keep = lambda t: t.filter(same.take(t["parent"].combine_chunks()))
    left, right = keep(left), keep(right)
    both = left.select(["parent", "end", "place"]).join(right.select(["parent", "end", "place"]), ["parent", "end"], right_suffix="_b", join_type="inner")
    both = both.sort_by("place")
    parent = both["parent"].to_numpy()
    in_text = lambda keys, values, sep: pc.binary_join(_lists(keys, len(both), values.cast(pa.string())), sep)
    sides, counted = [], []
    for table, last in ((left, "place"), (right, "place_b")):
        group = np.searchsorted(both[last].to_numpy(), table["place"].to_numpy())
        ids = table["id"].combine_chunks()
        sides.append((np.bincount(group, minlength=len(both)), in_text(group, ids, ",")))
        # equal tokens of a group are one row with their number, so long runs stay small
        counted.append(pa.table({"group": group, "id": ids}).group_by(["group", "id"]).aggregate([([], "count_all")]))
    (size_a, names_a), (size_b, names_b) = sides
    groups = pc.binary_join(_lists(parent, n, pc.binary_join_element_wise(names_a, names_b, "|")), ";")
    pairs = counted[0].join(counted[1], "group", right_suffix="_b", join_type="inner")
    pairs = pa.table({
        "parent": parent[pairs["group"].to_numpy()],
        "pair": pairs["id"].to_numpy().astype(np.int64) << 32 | pairs["id_b"].to_numpy(),
        "n": pc.multiply(pairs["count_all"], pairs["count_all_b"]),
    }).group_by(["parent", "pair"]).aggregate([("n", "sum")]).sort_by("parent")
    owner = pairs["parent"].to_numpy()
    sums = lambda values: pa.array(np.bincount(parent, values, n).astype(np.int64))
    return pa.table({
        "same": same, "n_a": sums(size_a), "n_b": sums(size_b), "n_groups": sums(np.ones(len(both))), "n_links": sums(size_a * size_b),
        "groups": groups, "pairs": _lists(owner, n, pairs["pair"].combine_chunks()), "links": _lists(owner, n, pairs["n_sum"].combine_chunks()),
    })


class TextAligner:
    """Aligns batches of texts. An empty text, or one that the tokens of either tokenizer don't
    give back, has no tokens."""

    def __init__(self, tokenizer: str, model: bytes, bytes_a: pa.Array, bytes_b: pa.Array):
        self.memory = json_memory(tokenizer, True), pieces_memory(model)
        self.bytes = bytes_a, bytes_b

    def __call__(self, texts: list[bytes], describe: bool = True) -> tuple[dict[str, pa.Array], pa.Table]:
        """Columns n_a, n_b, n_groups, n_links and (with ``describe``) groups with one value for
        each text, and a table of linked pairs: text, pair, links."""
        words, starts = cut_texts(texts)
        distinct = words.dictionary.to_pylist()
        found = align(words.dictionary, *(m.ids(distinct) for m in self.memory), *self.bytes)
        place = words.indices.to_numpy()
        text = np.repeat(np.arange(len(texts)), np.diff(starts))
        good = np.bincount(text, ~found["same"].to_numpy()[place], len(texts)) == 0
        column = lambda name: np.where(good, np.bincount(text, found[name].to_numpy()[place], len(texts)), 0).astype(np.int64)
        out = {name: pa.array(column(name)) for name in ("n_a", "n_b", "n_groups", "n_links")}
        if describe:
            groups = found["groups"].combine_chunks().take(words.indices)
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), groups), ";")
            out["groups"] = pc.if_else(pa.array(good), joined, "")
        # each stretch of a text once, with how often it occurs there
        once, times = np.unique((text * len(distinct) + place)[good[text]], return_counts=True)
        stretch = pa.array(once % max(len(distinct), 1))
        pairs, links = (found[name].combine_chunks().take(stretch) for name in ("pairs", "links"))
        row = pc.list_parent_indices(pairs).to_numpy()
        linked = pa.table({"text": (once // max(len(distinct), 1))[row], "pair": pairs.flatten(), "links": links.flatten().to_numpy() * times[row]})
        return out, linked.group_by(["text", "pair"]).aggregate([("links", "sum")]).rename_columns(["text", "pair", "links"])


def pair_counts(docs: DataFrame, aligner) -> DataFrame:
    """For each linked pair (a, b of ids): in how many documents it is linked (n), and whether no
    other pair of the same a is linked in more (best)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        add_up = lambda tables: pa.concat_tables(tables).group_by("pair").aggregate([("n", "sum")]).rename_columns(["pair", "n"])
        for batch in text_batches(batches, "text", BATCH_BYTES):
            _, linked = aligner.value([t or b"" for t in batch.column("text").to_pylist()], describe=False)
            counts = linked.group_by("pair").aggregate([([], "count_all")]).rename_columns(["pair", "n"])
            held.append(counts)
            rows += len(counts)
            if rows > 4 * FREQUENT:
                yield from add_up(held).to_batches()
                held, rows = [], 0
        if held:
            yield from add_up(held).to_batches()

    counts = docs.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    # an a has at most as many pairs as the other vocabulary has ids
    most = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.select("pair", "n", (F.col("n") == most).alias("best"))


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows with the greatest ``n``, at most ``most`` of them; about equal ones stay or go together."""
    size = F.floor(F.log2("n") * 8)
    left, least = most, None
    for r in sorted(counts.groupBy(size.alias("size")).agg(F.count("*").alias("rows")).collect(), reverse=True):
        left -= r["rows"]
        if left < 0:
            break
        least = r["size"]
    return counts.filter(F.lit(False) if least is None else size >= least)


def align_documents(docs: DataFrame, tokenizer: str, model: bytes, shorten: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """Align two tokenizers over documents (doc_id, text).

    ``tokenizer`` is the content of a byte-level BPE tokenizer's JSON file (a), ``model`` that of
    a SentencePiece BPE model's file (b). A text is encoded with a blank before it; strings of
    special tokens are ordinary text. Per row: doc_id, n_a and n_b (tokens), n_groups, n_links
    (pairs of a token of each tokenizer in one group), groups (their ids as text), n_best (links
    to an id of b that a's id is linked with in most documents, ties included) and count_sum (for
    each link, the number of documents that have its pair of ids linked). Null and empty texts,
    and texts that the tokens don't give back, have no tokens: zeros and an empty text. Repeated
    rows count as documents of their own.

    The text of the groups is several times as long as the document. ``shorten`` is applied to
    it before results are stored, for callers who need less of it.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    aligner = _Shared(broadcast(spark, (tokenizer, model, json_token_bytes(tokenizer), piece_bytes(model))))
    counts = materialize(pair_counts(texts, aligner), "linked-pairs")
    top = most_frequent(counts, FREQUENT).toArrow().sort_by("pair")
    # a count and its mark in one number
    frequent = broadcast(spark, (top["pair"].to_numpy(), top["n"].to_numpy() * 2 + top["best"].to_numpy()))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        known, values = frequent.value
        for batch in text_batches(batches, "text", BATCH_BYTES):
            out, linked = aligner.value([t or b"" for t in batch.column("text").to_pylist()])
            text, pair, links = (linked[c].to_numpy() for c in ("text", "pair", "links"))
            at = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
            hit = known[at] == pair if len(known) else np.zeros(len(pair), bool)
            value = values[at[hit]]
            total = lambda x: pa.array(np.bincount(text[hit], x, batch.num_rows).astype(np.int64))
            rare = np.flatnonzero(~hit)
            rare = rare[np.argsort(text[rare], kind="stable")]
            yield pa.RecordBatch.from_pydict({
                "row": pa.array(number + np.arange(batch.num_rows)), "doc_id": batch.column("doc_id"), **out,
                "n_best": total(links[hit] * (value & 1)), "count_sum": total(links[hit] * (value >> 1)),
                "rare_pairs": _lists(text[rare], batch.num_rows, pa.array(pair[rare])),
                "rare_links": _lists(text[rare], batch.num_rows, pa.array(links[rare])),
            })
            number += batch.num_rows

    columns = "n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"
    rows = texts.mapInArrow(run, f"row long, doc_id {kind}, {columns}, rare_pairs array<long>, rare_links array<long>")
    rows = materialize(rows.withColumn("groups", shorten(F.col("groups"))), "aligned")
    rare = rows.select("row", F.explode(F.arrays_zip("rare_pairs", "rare_links")).alias("x")).select("row", F.col("x.rare_pairs").alias("pair"), F.col("x.rare_links").alias("links"))
    more = rare.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links"))).alias("more_best"), F.sum(F.col("links") * F.col("n")).alias("more_sum")
    )
    added = lambda column, extra: (F.col(column) + F.coalesce(extra, F.lit(0))).alias(column)
    return rows.join(more, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", added("n_best", "more_best"), added("count_sum", "more_sum")
    )


class _Shared:
    """A text aligner that each worker makes once from what was sent to it."""

    _made: dict[int, TextAligner] = {}

    def __init__(self, content):
        self.content = content

    @property
    def value(self) -> TextAligner:
        key = hash(self.content.value[:2])
        if key not in self._made:
            self._made.clear()
            self._made[key] = TextAligner(*self.content.value)
        return self._made[key]
