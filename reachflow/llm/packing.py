"""Packing documents into training sequences so that texts on one subject stand together.

Documents are ordered by their rarest tokens and cut into shards of bounded size. Every shard
has an inverted index with BM25 weights, whose document frequencies come from the whole
corpus. A sequence begins with a document (or with the rest of the one that the last sequence
had no room for) and is filled with the unused documents that score best against it. The last
one is cut where the sequence is full, so sequences have no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachflow.llm.stretches import cut_texts, json_memory, text_batches, vocabulary_size
from reachflow.llm.tables import broadcast, materialize

#: Tokens of a shard. Its index and its documents are held by one task.
SHARD_TOKENS = 1 << 20
K1, B = 1.2, 0.75


def distinct_terms(ids: np.ndarray, bounds: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, term, count) for each different token of each document, in this order."""
    documents = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keys, counts = np.unique(documents * vocabulary + ids, return_counts=True)
    return keys // vocabulary, keys % vocabulary, counts


def _tokenized(docs: DataFrame, tokenizer: str, end: int, vocabulary: int) -> DataFrame:
    """Documents with their ids (little-endian, 32 or 16 bits each) and two rarest tokens: a
    high id was merged late, so it is rare. Each task adds one row without ids that holds how
    many of its documents have each token."""
    shared = broadcast(docs.sparkSession, tokenizer)
    width = np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")
    kind = docs.schema["doc_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found_in = np.zeros(vocabulary, np.int64)
        memory = json_memory(shared.value)
        doc_type = None
        for batch in text_batches(batches, "text"):
            words, starts = cut_texts([t or b"" for t in batch.column("text").to_pylist()])
            tokens = memory.ids(words.dictionary.to_pylist()).take(words.indices)
            bounds = tokens.offsets.to_numpy()[starts] - tokens.offsets[0].as_py()
            ids = np.insert(tokens.flatten().to_numpy(), bounds[1:], end)
            bounds = bounds + np.arange(len(bounds))
            found_in += np.bincount(distinct_terms(ids, bounds, vocabulary)[1], minlength=vocabulary)
            rarest = np.maximum.reduceat(ids, bounds[:-1])
            others = np.where(ids == np.repeat(rarest, np.diff(bounds)), -1, ids)
            data = pa.py_buffer(ids.astype(width))
            offsets = pa.py_buffer((bounds * width.itemsize).astype(np.int32))
            doc_type = batch.column("doc_id").type
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "ids": pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, offsets, data]),
                "rarest": pa.array(rarest, pa.int32()),
                "second": pa.array(np.maximum.reduceat(others, bounds[:-1]), pa.int32()),
                "found_in": pa.nulls(batch.num_rows, pa.list_(pa.int64())),
            })
        if doc_type is not None:
            one = [pa.nulls(1, doc_type), pa.nulls(1, pa.binary()), pa.nulls(1, pa.int32()), pa.nulls(1, pa.int32()), pa.array([found_in], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(one, ["doc_id", "ids", "rarest", "second", "found_in"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {kind.simpleString()}, ids binary, rarest int, second int, found_in array<long>")


class ShardIndex:
    """An inverted index: for each token, the shard's documents that hold it and their weights."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, rarity: np.ndarray, mean_length: float):
        documents, self.terms, counts = distinct_terms(ids, bounds, len(rarity))
        self.size = len(bounds) - 1
        self.of_document = np.searchsorted(documents, np.arange(self.size + 1))
        length = np.diff(bounds)[documents]
        weights = rarity[self.terms] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * length / mean_length))
        order = np.argsort(self.terms, kind="stable")
        self.documents, self.weights = documents[order], weights[order]
        self.postings = np.append(0, np.cumsum(np.bincount(self.terms, minlength=len(rarity))))

    def scores(self, document: int) -> np.ndarray:
        """BM25 of every document of the shard for the tokens of one of them."""
        terms = self.terms[self.of_document[document] : self.of_document[document + 1]]
        first, counts = self.postings[terms], self.postings[terms + 1] - self.postings[terms]
        at = np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)
        return np.bincount(self.documents[at], self.weights[at], self.size)


def retrieval_order(index: ShardIndex, lengths: np.ndarray, window: int, filled: int = 0) -> np.ndarray:
    """The shard's documents in the order in which they fill windows of ``window`` tokens, the
    first of which already holds ``filled`` tokens."""
    unused = np.ones(index.size, bool)
    order: list[np.ndarray] = []
    seed = -1  # the document that the open window began with
    next_seed = 0
    while unused.any():
        if seed < 0:
            next_seed += int(np.argmax(unused[next_seed:]))
            chosen = np.array([next_seed])
        else:
            left = np.flatnonzero(unused)
            left = left[np.argsort(-index.scores(seed)[left], kind="stable")]
            chosen = left[: np.searchsorted(np.cumsum(lengths[left]), window - filled) + 1]
        unused[chosen] = False
        order.append(chosen)
        last_start = filled + int(lengths[chosen[:-1]].sum())
        filled = (last_start + int(lengths[chosen[-1]])) % window
        if filled == 0:
            seed = -1
        elif seed < 0 or last_start + lengths[chosen[-1]] > window:
            seed = int(chosen[-1])
    return np.concatenate(order) if order else np.empty(0, np.int64)


def _shards(batches: Iterator[pa.RecordBatch], width: int, window: int) -> Iterator[tuple[list[pa.RecordBatch], bool]]:
    """Lists of batches of about SHARD_TOKENS tokens, and whether a list is the last, which
    holds a window or more unless it is the only one."""
    held: list[pa.RecordBatch] = []
    for batch in text_batches(batches, "ids", max(SHARD_TOKENS, window) * width):
        held.append(batch)
        if sum(pc.sum(pc.binary_length(x.column("ids"))).as_py() for x in held[1:]) >= window * width:
            yield [held.pop(0)], False
    if held:
        yield held, True


def _pieces(lengths: np.ndarray, window: int, filled: int, last: bool) -> tuple[np.ndarray, ...]:
    """Where documents laid end to end are cut: document, start, length, sequence and offset
    of each piece. Tokens that don't fill a window at the very end become sequences whose
    lengths are powers of two."""
    ends = filled + np.cumsum(lengths)
    total = int(ends[-1])
    borders = np.arange(0, total + 1, window)
    if last:
        rest = total - int(borders[-1])
        sizes = [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
        borders = np.append(borders, borders[-1] + np.cumsum(sizes, dtype=np.int64))
    starts = np.union1d(ends - lengths, borders[(borders > filled) & (borders < total)])
    document = np.searchsorted(ends, starts, "right")
    sequence = np.searchsorted(borders, starts, "right") - 1
    return document, starts - (ends - lengths)[document], np.diff(np.append(starts, total)), sequence, starts - borders[sequence]


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end: int = 1) -> DataFrame:
    """Cut documents (doc_id, text) into pieces that fill sequences of ``window`` tokens.

    ``tokenizer`` is the content of a tokenizer's JSON file. Every document ends with the id
    ``end``, so a null or empty text has one token. One row per piece: doc_id, start (tokens
    of the document before it), length, ids (little-endian unsigned 32-bit), doc_tokens,
    sequence_id and offset (tokens of the sequence before it). Each token is in one piece.
    Sequences hold ``window`` tokens, or a power of two at the end of a task's documents.
    Repeated rows, null ids and equal texts are packed like any others.
    """
    vocabulary = vocabulary_size(tokenizer)
    stored = materialize(_tokenized(docs, tokenizer, end, vocabulary), "token-ids")
    tokenized = stored.filter("ids is not null")
    width = np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")
    size = tokenized.agg(F.count("*").alias("n"), F.sum(F.octet_length("ids")).alias("bytes")).first()
    # one number for each token of the vocabulary, however large the corpus
    known = stored.select(F.posexplode("found_in").alias("term", "n")).filter("n > 0").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    found_in = np.zeros(vocabulary)
    found_in[known["term"].to_numpy()] = known["n"].to_numpy()
    rarity = np.log1p((size["n"] - found_in + 0.5) / (found_in + 0.5))
    shared = broadcast(docs.sparkSession, rarity)
    mean_length = (size["bytes"] or 1) / width.itemsize / max(size["n"], 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, filled = TaskContext.get().partitionId() << 40, 0
        for shard, last in _shards(batches, width.itemsize, window):
            rows = pa.Table.from_batches(shard)
            texts = rows["ids"].to_pylist()
            bounds = np.cumsum([0, *map(len, texts)]) // width.itemsize
            lengths = np.diff(bounds)
            order = retrieval_order(ShardIndex(np.frombuffer(b"".join(texts), width), bounds, shared.value, mean_length), lengths, window, filled)
            document, start, length, number, offset = _pieces(lengths[order], window, filled, last)
            data = np.frombuffer(b"".join([texts[i] for i in order]), width).astype("<u4")
            places = pa.py_buffer((np.append(0, np.cumsum(length)) * 4).astype(np.int32))
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows["doc_id"].combine_chunks().take(pa.array(order[document])),
                "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()),
                "ids": pa.Array.from_buffers(pa.binary(), len(length), [None, places, pa.py_buffer(data)]),
                "doc_tokens": pa.array(lengths[order[document]], pa.int64()),
                "sequence_id": pa.array(sequence + number, pa.int64()),
                "offset": pa.array(offset, pa.int64()),
            })
            total = filled + int(lengths.sum())
            sequence, filled = sequence + total // window, total % window

    order = ["rarest", "second", "doc_id"]
    sorted_docs = tokenized.drop("found_in").repartitionByRange(*order).sortWithinPartitions(*order)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return sorted_docs.select("doc_id", "ids").mapInArrow(
        run, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
