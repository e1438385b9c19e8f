"""Near-duplicate groups against comparing every pair of documents."""

from __future__ import annotations

import re

from reachflow.llm import near_duplicates
from reachflow.llm.components import connected_components
from reachflow.llm.near_duplicates import near_duplicate_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if 0 < len(words) < 5:
        return {tuple(words)}
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def expected(docs):
    sets = {i: shingles(t) for i, t in docs}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                lo, hi = sorted((group[a], group[b]))
                group = {i: lo if g == hi else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def found(spark, docs):
    rows = near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows}


def edited(words, text, changes):
    parts = text.split()
    for _ in range(changes):
        parts[words.random.randrange(len(parts))] = words.text(1)
    return " ".join(parts)


def test_same_as_comparing_all_pairs(spark, words):
    docs, texts = [], [words.text(n) for n in (4, 5, 30, 80, 200, 400)]
    for text in texts:
        docs += [text, text.upper(), " " + text.replace(" ", "\n")]
        docs += [edited(words, text, k) for k in (1, 1, 2, 3, 5, 8) for _ in range(3)]
    docs += [None, None, "", " \n", "one", "one", "ONE two"] + [words.text(60) for _ in range(40)]
    docs = list(enumerate(docs, 100))
    assert found(spark, docs) == expected(docs)


def test_large_groups_and_a_passage_many_share(spark, words):
    """More documents than one node compares, so that nodes are split and branch."""
    base, passage = words.text(150), words.text(60)
    docs = [edited(words, base, 1 + k % 4) for k in range(600)]
    docs += [passage + " " + words.text(15) for _ in range(300)]
    docs += [passage + " " + words.text(60) for _ in range(200)]
    docs = list(enumerate(docs))
    assert found(spark, docs) == expected(docs)


def sharing_a_passage(words, singles, pairs):
    """Texts that share a long passage and are 74% alike, and pairs of them that are 76% alike."""
    passage = words.text(300, 4)
    docs = [passage + " " + words.text(51, 4) for _ in range(singles)]
    for _ in range(pairs):
        both = passage + " " + words.text(4, 4) + " "
        docs += [both + words.text(47, 4) for _ in range(2)]
    words.random.shuffle(docs)
    return list(enumerate(docs))


def test_links_among_many_near_misses(spark, words):
    docs = sharing_a_passage(words, 200, 25)
    assert found(spark, docs) == expected(docs)


def test_links_between_the_pieces_of_a_node_that_does_not_shrink(spark, words, monkeypatch):
    """All texts share most of their shingles, so branching does not part them."""
    monkeypatch.setattr(near_duplicates, "NODE_SIZE", 8)
    monkeypatch.setattr(near_duplicates, "SHARED", 1)
    docs = sharing_a_passage(words, 500, 40)
    assert found(spark, docs) == expected(docs)


def test_no_documents(spark):
    assert found(spark, []) == {}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    rows = connected_components(spark.createDataFrame([*chain, *star, (3, 3), (5, None)], "a long, b long")).collect()
    assert {r.id: r.component for r in rows} == {
        **{i: 100 for i in range(100, 161)}, 7: 7, **{i: 7 for i in range(200, 260)}, 3: 3
    }
