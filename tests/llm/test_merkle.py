"""Proofs against hash trees built in plain Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from reachflow.llm import merkle
from reachflow.llm.jobs import dataset_manifest

DDL = "doc_id long, text string, lang string, source string, n_chars long, hash int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars, _ = row
    parts = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in parts))


def tree(hashes):
    """The root, and the siblings of each leaf with its place among them, level by level."""
    paths, at, level = [[] for _ in hashes], list(range(len(hashes))), hashes
    while len(level) > 1:
        for path, i in zip(paths, at, strict=True):
            run = level[i // 3 * 3 : i // 3 * 3 + 3]
            path.append((run[: i % 3], run[i % 3 + 1 :]))
        at = [i // 3 for i in at]
        level = [digest("".join(level[i : i + 3])) for i in range(0, len(level), 3)]
    return level[0], paths


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[3], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(r) for r in sorted(groups[s], key=lambda r: (r[0], leaf(r)))]) for s in names}
    root, upper = tree([trees[s][0] for s in names])
    out = []
    for s, above in zip(names, upper, strict=True):
        for row, path in zip(sorted(groups[s], key=lambda r: (r[0], leaf(r))), trees[s][1], strict=True):
            altered = row[1] if row[1] is None or zlib.crc32(str(row[0]).encode()) % 2 else row[1].replace("\n", "")
            folded = leaf((row[0], altered, *row[2:]))
            for before, after in path + above:
                folded = digest("".join([*before, folded, *after]))
            proof = digest("".join(h for before, after in path + above for h in before + after))
            out.append((row[0], leaf(row), trees[s][0], root, proof, folded, folded == root))
    return sorted(out)


@pytest.mark.parametrize("levels", [1, 2, 5])
def test_same_as_plain_trees(spark, words, monkeypatch, tmp_path, levels):
    monkeypatch.setattr(merkle, "PAGE_LEVELS", levels)
    monkeypatch.setattr(merkle, "PAGE_NODES", 3**levels)
    sizes = {"big": 100, None: 4, "one": 1, "": 2, "ü": 3, "nine": 9, "ten": 10}
    rows = []
    for source, n in sizes.items():
        for _ in range(n):
            text = words.random.choice([None, "", "a\nb", "plain", words.text(300) + "\n"])
            rows.append((len(rows) * 7 % 1000, text, words.random.choice(["en", None]), source, words.random.choice([None, 5]), 1))
    rows += [rows[3], rows[3]]  # repeated rows
    spark.createDataFrame(rows, DDL).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(tuple(r) for r in dataset_manifest(spark, str(tmp_path)).collect())
    assert got == expected(rows)
    assert {r[-1] for r in got} == {True, False}


def test_one_and_no_documents(spark, tmp_path):
    for n, rows in enumerate([[], [(None, "x\ny", "en", None, 3, 1)]]):
        spark.createDataFrame(rows, DDL).write.parquet(f"{tmp_path}/{n}/documents.parquet")
        found = dataset_manifest(spark, f"{tmp_path}/{n}").collect()
        assert len(found) == n
    only = found[0]
    assert only["leaf"] == only["subroot"] == only["root"] == only["folded_root"] and only["verified"]
    assert only["proof_sha256"] == digest("")
