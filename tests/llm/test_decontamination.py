"""Benchmark passages against a search that tries every window at every place."""

from __future__ import annotations

import re

from reachflow.llm.decontamination import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lower)


def expected(docs, items):
    out = {}
    for doc_id, text in docs:
        w, hit, found = split(text), set(), set()
        for item_id, item in items:
            v = split(item)
            size = min(13, len(v))
            windows = {tuple(v[i : i + size]) for i in range(len(v) - size + 1)} if v else set()
            for i in range(len(w) - size + 1):
                if size and tuple(w[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(str(item_id))
        out[doc_id] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    return out


def found(spark, docs, items):
    rows = contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    return {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows}


def test_same_as_trying_every_window(spark, words):
    long, other = words.text(40), words.text(30)
    items = [(1, long), (2, other), (3, "Ünique short phrase"), (4, "ba"), (5, None), (6, "..."), (7, long), (10, other[:60]), (11, "x " * 20)]
    w = long.split()
    docs = [
        (1, words.text(50) + " " + long + " " + words.text(20)),
        (2, " ".join(w[3:16])),
        (3, " ".join(w[3:15])),
        (4, words.text(400) + ". " + "; ".join(w[:13]).upper()),
        (5, "a ünique SHORT, phrase ba! ba"),
        (6, None),
        (7, ""),
        (8, " ".join(w[10:30] + w[10:30])),
        (9, other + other + " " + long),
        (10, "x " * 50),
        (11, " ".join(w[:12]) + " other " + " ".join(w[12:])),
        (12, "ünique short"),
    ]
    assert found(spark, docs, items) == expected(docs, items)


def test_no_items_or_documents(spark):
    assert found(spark, [(1, "some words")], []) == {1: (2, 0, [], False)}
    assert found(spark, [], [(1, "some words")]) == {}
