"""Dropped lines against counting every line in plain Python."""

from __future__ import annotations

import re

import pytest

from reachflow.llm.line_dedup import drop_lines, line_bitmaps


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line))


def expected(docs, min_docs, keep_first=False):
    where = {}
    for i, text in docs:
        for at, line in enumerate((text or "").split("\n")):
            where.setdefault(key(line), []).append((i, at))
    drop = set()
    for k, places in where.items():
        if k and len({i for i, _ in places}) >= min_docs:
            drop |= set(sorted(places)[keep_first:])
    out = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for at, x in enumerate(lines) if (i, at) not in drop]
        out[i] = (text if len(kept) == len(lines) else "\n".join(kept), len(lines), len(lines) - len(kept))
    return out


@pytest.mark.parametrize("keep_first", [False, True])
def test_same_as_counting(spark, words, keep_first):
    common, rare = words.text(6), words.text(6)
    docs = []
    for i in range(60):
        lines = [words.text(3) for _ in range(words.random.choice([1, 5, 200]))]
        for line in [common.upper(), f"\t{common} ", "É", "é", "", "x" if i < 3 else "y"] + [rare] * (i < 4) * 3:
            lines.insert(words.random.randrange(len(lines) + 1), line)
        docs.append((i, "\n".join(lines)))
    docs += [(100, None), (101, ""), (102, common), (103, "\n"), (104, f"{common}\n{common}")]
    frame = spark.createDataFrame([(i, t, 7) for i, t in docs], "doc_id long, text string, keep int")
    bitmaps = line_bitmaps(frame, min_docs=5, keep_first=keep_first)
    rows = drop_lines(frame, bitmaps, counts=True).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in rows} == expected(docs, 5, keep_first)
    assert drop_lines(frame, bitmaps).columns == frame.columns


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert drop_lines(empty, line_bitmaps(empty)).collect() == []
