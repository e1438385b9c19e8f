"""Aligned tokens against the two libraries and plain Python."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reachflow.llm import alignment
from reachflow.llm.jobs import aligned_tokens
from reachflow.llm.stretches import byte_characters


def expected(texts):
    """By definition: (n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of each text."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte_of = {c: i for i, c in enumerate(byte_characters())}
    bytes_a = lambda i: bytes(byte_of[c] for c in a.id_to_token(i))
    bytes_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    documents = []
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        whole = (" " + text).encode() if text else b""
        if b"".join(map(bytes_a, ids_a)) != whole or b"".join(map(bytes_b, ids_b)) != whole:
            ids_a, ids_b = [], []
        groups, i, j = [], 0, 0
        while i < len(ids_a):
            x, y = [ids_a[i]], [ids_b[j]]
            i, j = i + 1, j + 1
            size = lambda: sum(len(bytes_a(t)) for t in x) - sum(len(bytes_b(t)) for t in y)
            while (gap := size()) != 0:
                if gap < 0:
                    x.append(ids_a[i])
                    i += 1
                else:
                    y.append(ids_b[j])
                    j += 1
            groups.append((x, y))
        documents.append((ids_a, ids_b, groups, Counter((p, q) for x, y in groups for p in x for q in y)))
    counts = Counter(pair for *_, links in documents for pair in links)
    most = {}
    for (p, _), n in counts.items():
        most[p] = max(most.get(p, 0), n)
    return [
        (
            len(ids_a), len(ids_b), len(groups), sum(links.values()), sum(n for (p, q), n in links.items() if counts[p, q] == most[p]),
            sum(n * counts[pair] for pair, n in links.items()), ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups),
        )
        for ids_a, ids_b, groups, links in documents
    ]


@pytest.mark.parametrize("frequent", [3, 1 << 19])
def test_same_as_the_libraries(spark, words, monkeypatch, tmp_path, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    parts = [" ", "  ", "\n", "\t", "the ", "Über", "日本語", "▁", "é", "é", ".", "...", "=" * 50, "<|endoftext|>", "<s>", "123", "'s", "😀", "　", "x"]
    texts = [words.text(words.random.choice([1, 5, 200])) for _ in range(20)]
    texts += ["".join(words.random.choices(parts, k=words.random.randrange(12))) for _ in range(150)]
    texts += [None, "", "the same", "the same", "a▁b", " ", "ab" * 5000]
    frame = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_a int")
    frame.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    want = expected(texts)
    rows = {r["doc_id"]: r for r in aligned_tokens(spark, str(tmp_path)).collect()}
    for i, (*numbers, groups) in enumerate(want):
        r = rows[i]
        assert [r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"]] == numbers, texts[i]
        assert r["groups_sha256"] == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert aligned_tokens(spark, str(tmp_path)).collect() == []
