"""The text jobs over stored tables, whole results against plain Python.

The tables are made up: null, empty and long texts, a repeated row, near copies, lines that
many documents share, a benchmark passage, and columns named like those the jobs use.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reachflow.llm import jobs
from reachflow.llm.pieces import decode_ids, read_vocabulary
from tests.llm.conftest import Words

CLASHING = ["n", "key", "row", "word", "bucket", "kept", "ids", "line", "items"]
MENU = "  Home | ABOUT | Contact us\t"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def alphanumeric(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def blank_separated(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def store(spark, folder, docs, benchmark, labels):
    rows = [(i, t, "en", "web", len(t or ""), *["x"] * len(CLASHING)) for i, t in docs]
    columns = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHING)
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    words = Words(5)
    article, item = words.text(60), words.text(20)
    texts = [
        None, "", " \n\n", "two words", article, article + " and more", article.upper(), words.text(30) + " " + item, words.text(20_000),
        item + words.text(900), "All rights reserved. Licensed CC-BY, under the General Public License", "é 日本 <|endoftext|> 🙂",
        *(f"{words.text(8)}\n{MENU if i % 2 else MENU.strip().lower()}\n{words.text(4)}" for i in range(12)),
    ]
    docs = [*enumerate(texts), (4, article)]
    benchmark = [(7, item), (10, "two words"), (11, None), (12, "")]
    return store(spark, tmp_path_factory.mktemp("tables"), docs, benchmark, []), docs, benchmark


def result(df):
    return sorted(map(tuple, df.collect()))


def test_token_counts(spark, tables):
    folder, docs, _ = tables
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sizes = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in docs]
    found = jobs.token_counts(spark, folder).select("doc_id", "n_bytes", "n_tokens", "over_limit")
    assert result(found) == sorted((*s, s[2] > 512) for s in sizes)


def test_repeated_lines(spark, tables):
    folder, docs, _ = tables
    key = lambda line: lower(line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for i, t in docs:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    expected = []
    for i, t in docs:
        lines = (t or "").split("\n")
        kept = [x for x in lines if not key(x) or len(holders[key(x)]) < 10]
        expected.append((i, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    assert sum(e[2] for e in expected) == 12
    assert result(jobs.repeated_lines(spark, folder)) == sorted(expected)


def test_benchmark_contamination(spark, tables):
    folder, docs, benchmark = tables
    windows = defaultdict(set)
    for item, t in benchmark:
        words = alphanumeric(t)
        for at in range(max(len(words) - 12, 1) if words else 0):
            windows[tuple(words[at : at + 13])].add(str(item))
    sizes = {len(w) for w in windows}
    expected = []
    for i, t in docs:
        words, hit, items = alphanumeric(t), set(), set()
        for size in sizes:
            for at in range(len(words) - size + 1):
                if found := windows.get(tuple(words[at : at + size])):
                    hit |= set(range(at, at + size))
                    items |= found
        expected.append((i, len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(words)))
    assert sum(e[5] for e in expected) == 2
    assert set(result(jobs.benchmark_contamination(spark, folder))) == set(expected)


def test_near_duplicates(spark, tables):
    folder, docs, _ = tables
    sets = {}
    for i, t in docs:
        words = blank_separated(t)
        sets[i] = {tuple(words[at : at + 5]) for at in range(max(len(words) - 4, 1) if words else 0)}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = jobs.near_duplicates(spark, folder).select("doc_id", "n_shingles", "component_id", "kept")
    assert set(result(found)) == {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_license_notices(spark, tables):
    folder, docs, _ = tables
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    expected = []
    for i, t in docs:
        words = alphanumeric(t)
        places = [(at, label) for p, label in phrases.items() for at in range(len(words)) if words[at : at + len(p.split())] == p.split()]
        starts = [at for at, _ in places]
        expected.append((i, len(words), len(places), min(starts, default=-1), max(starts, default=-1), ",".join(sorted({x for _, x in places}))))
    found = jobs.license_notices(spark, folder).fillna(-1, ["first_word", "last_word"])
    assert result(found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")) == sorted(expected)


def test_held_out_scores(spark, tables):
    folder, docs, _ = tables
    found = jobs.language_model_scores(spark, folder).select("doc_id", "held_out", "n_tokens")
    assert result(found) == sorted((i, zlib.crc32(str(i).encode()) % 10 == 0, len(blank_separated(t)) + 1) for i, t in docs)


def test_corpus_pipeline(spark, tmp_path):
    """Poor texts, shared lines, near copies and benchmark passages go; the rest comes back from its ids."""
    words = Words(9)
    sentence = lambda: words.text(9).capitalize() + "."
    good = {i: " ".join(sentence() for _ in range(6)) for i in range(40)}
    poor = {i: "$$$ ### 11 22 !!! " * 20 + str(i) for i in range(40, 80)}
    item = words.text(20)
    special = {80: good[3] + " more", 81: sentence() + " " + item + "."}
    shared = {i: f"{t}\n{MENU}" if i < 20 else t for i, t in (good | special).items()}
    labels = [(i, int(i < 40)) for i in range(80)]
    folder = store(spark, tmp_path, [*(shared | poor).items()], [(1, item)], labels)
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = corpus_pipeline.run(spark, folder)
    assert {r.doc_id: r.text for r in decode_ids(encoded, vocabulary).collect()} == good
