"""Packed pieces put back together, their sequences, and retrieval against plain BM25."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from reachflow.llm import packing
from reachflow.llm.jobs import packed_sequences


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def check(docs, rows, tokenizer, window):
    """Every document comes back whole, and sequences are full or as long as a power of two."""
    model = Tokenizer.from_str(tokenizer)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0
        pieces[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    want = defaultdict(list)
    for i, text in docs:
        want[i].append(model.encode(text or "", add_special_tokens=False).ids + [1])
    assert pieces.keys() == want.keys()
    for i, texts in want.items():
        assert sum(len(ids) for _, ids, _ in pieces[i]) == sum(map(len, texts))
        if len(texts) == 1:
            whole = []
            for start, ids, tokens in sorted(pieces[i]):
                assert start == len(whole) and tokens == len(texts[0])
                whole += ids
            assert whole == texts[0]
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at == window or at < window and at & (at - 1) == 0
    return sequences


@pytest.mark.parametrize("shard", [50, 1 << 20])
def test_all_tokens_in_full_sequences(spark, words, tokenizer, monkeypatch, shard):
    monkeypatch.setattr(packing, "SHARD_TOKENS", shard)
    docs = [(i, words.text(words.random.choice([1, 20, 90]))) for i in range(80)]
    docs += [(200, None), (201, ""), (202, "x " * 700), (203, "a<|endoftext|>b"), (None, "no id"), (7, "again"), (7, "again")]
    # the column named ids clashes with one that the operator makes
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, ids string").repartition(3)
    rows = packing.pack_documents(frame, tokenizer, window=64).collect()
    sequences = check(docs, rows, tokenizer, 64)
    assert sum(sum(n for _, n in p) < 64 for p in sequences.values()) <= 6 * spark.sparkContext.defaultParallelism


def test_scores_are_bm25(words):
    texts = [[words.random.randrange(30) for _ in range(words.random.randrange(1, 40))] for _ in range(25)]
    bounds = np.cumsum([0, *map(len, texts)])
    found_in = Counter(t for text in texts for t in set(text))
    rarity = np.array([math.log(1 + (25 - found_in[t] + 0.5) / (found_in[t] + 0.5)) for t in range(30)])
    mean = bounds[-1] / 25
    index = packing.ShardIndex(np.concatenate(texts), bounds, rarity, mean)
    for i in (0, 9, 24):
        want = [
            sum(rarity[t] * d.count(t) * 2.2 / (d.count(t) + 1.2 * (0.25 + 0.75 * len(d) / mean)) for t in set(texts[i]) if t in d) for d in texts
        ]
        assert np.allclose(index.scores(i), want)


def test_like_texts_share_sequences(spark, tokenizer):
    """Made-up texts on eight subjects, dealt in turn: a sequence holds mostly one subject."""
    subjects = ["zebra savanna herd", "violin sonata tempo", "glacier moraine ice", "sourdough yeast oven",
                "comet orbit telescope", "harbour trawler net", "verdict juror bail", "enzyme protein cell"]
    docs = [(i, f"{subjects[i % 8]} number {i} " * 4) for i in range(320)]
    rows = packing.pack_documents(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), tokenizer, window=256).collect()
    by = defaultdict(Counter)
    for r in rows:
        by[r["sequence_id"]][r["doc_id"] % 8] += r["length"]
    assert sum(max(c.values()) for c in by.values()) > 0.8 * sum(sum(c.values()) for c in by.values())


def test_job_and_no_documents(spark, tmp_path):
    for n, rows in enumerate([[], [(1, "Two words"), (2, None)]]):
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/{n}/documents.parquet")
        found = packed_sequences(spark, f"{tmp_path}/{n}").collect()
        assert sum(r["length"] for r in found) == [0, 4][n]
    # ids 1 of the empty document, as four bytes
    assert {r["ids_crc32"] for r in found if r["doc_id"] == 2} == {__import__("zlib").crc32(b"\1\0\0\0")}
