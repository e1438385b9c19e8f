"""Statistics of the quality rules against plain Python, and the verdicts."""

from __future__ import annotations

import re

from reachflow.llm.quality_rules import quality_verdicts


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    base = len(words) < 10 or 100 * len(hit) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit), base


def test_statistics(spark, words):
    a = words.text(30)
    texts = [None, "", " \n\t", "one", "a b c d e", "a b c d e a b c d e", "x " * 40, a, a + " " + a, a + "\n" + a + "\n\n" + a[:40],
             "É#*$ %&|<> é ü 12\x0b3\n\n É#*$", words.text(200) + " " + a[:60] + " x " + a[:60] + " " + words.text(5)]
    docs = [(i, t, [None, "en", "xx"][i % 3], "clash") for i, t in enumerate(texts)]
    rows = quality_verdicts(spark.createDataFrame(docs, "doc_id long, text string, lang string, n_words string")).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows}
    assert got == {i: expected(t) for i, t in enumerate(texts)}
    assert not any(r.kept for r in rows if r.base_failed)


def test_odd_histograms_are_rejected_and_short_texts_are_not(spark, words):
    plain = [(i, words.text(100), "en") for i in range(40)]
    marked = " ".join(f"{w}***%%" for w in words.text(100).split())
    docs = [*plain, (100, marked, "en"), (101, marked[:120], "en")]
    kept = {r.doc_id: r.kept for r in quality_verdicts(spark.createDataFrame(docs, "doc_id long, text string, lang string")).collect()}
    assert kept == {**{i: True for i in range(40)}, 100: False, 101: True}


def test_no_documents(spark):
    assert quality_verdicts(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []
