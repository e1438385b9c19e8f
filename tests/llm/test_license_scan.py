"""Phrases against a search at every word, and notices with changed words."""

from __future__ import annotations

import re

from reachflow.llm.license_scan import PHRASES, scan_licenses


def expected(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(p.label, i) for p in PHRASES for i in range(len(words)) if words[i : i + len(p.text.split())] == p.text.split()]
    return len(words), sorted(places)


def test_phrases_and_notices(spark, words):
    filler = words.text(300)
    texts = [
        None, "", "CC-BY cc by, cc", "cc", f"{filler} All Rights  Reserved. {filler} all rights reserved", "general public", "license cc by",
        f"{filler}\nLicensed under the Apache License, Version 2.0.", "the GNU General Public License version 3", filler,
        "Permission is hereby granted, free of charge, to all persons obtaining one copy of this software and associated documentation files",
        "Permission is hereby given, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: (r.n_words, sorted((n.label, n.first_word) for n in r.notices if n.base)) for r in rows}
    assert found == {i: expected(t) for i, t in enumerate(texts)}
    labels = {r.doc_id: {n.label for n in r.notices} for r in rows}
    assert labels[7] == {"apache-2.0"} and labels[8] == {"gpl", "gpl-3.0"} and labels[9] == set() and labels[10] == {"mit"} and labels[11] == set()


def test_added_and_missing_words(spark, words):
    """Notices that differ from their templates between the phrases, and short identifiers."""
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
    cases = [
        (f"{grant} its associated documentation files", {"mit"}),
        (f"{grant.replace('any person obtaining ', 'all who obtain ')} associated documentation files", {"mit"}),
        (f"{grant} {words.text(9)} associated documentation files", set()),
        (f"associated documentation files. {grant}", set()),
        ("Licensed under the Apache-2.0 license", {"apache-2.0"}),
        ("GNU GPL v3", {"gpl-3.0"}),
        ("# SPDX-License-Identifier: BSD-3-Clause", {"bsd"}),
        (grant, set()),
        ("associated documentation files", set()),  # the notice must not reach over two texts
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string").coalesce(1)
    assert {r.doc_id: {n.label for n in r.notices} for r in scan_licenses(docs).collect()} == {i: x for i, (_, x) in enumerate(cases)}


def test_no_documents(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
