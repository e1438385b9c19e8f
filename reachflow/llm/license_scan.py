"""Finding licence notices by the places of their rare words.

Each template is a run of words with phrases that it must contain. An index holds the
rarest words of every such phrase, with their positions. Where a text holds such words,
each names the place where its template would begin; places named by enough of them are
read for the whole phrase. A notice counts if it has all its phrases in order and most of
its other words. Between the phrases a few words may be added or missing, as in "and its
associated documentation files", so each other word is looked for beside the phrases
before and after it.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachflow.llm.hashing import ALPHANUMERIC, hash_words
from reachflow.llm.tables import broadcast, map_texts


class Template(NamedTuple):
    label: str
    text: str
    phrases: tuple[str, ...]  # must match exactly; in order, each once in the text


#: Short phrases whose every occurrence counts.
PHRASES = (
    Template("cc-by", "cc by", ("cc by",)),
    Template("gpl", "general public license", ("general public license",)),
    Template("reserved", "all rights reserved", ("all rights reserved",)),
)

#: Opening or defining sentences of common licences.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0", ("apache license version 2 0",)),
    Template("mit", "released under the mit license", ("mit license",)),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
             " documentation files", ("permission is hereby granted free of charge", "associated documentation files")),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided"
             " that the following conditions are met", ("source and binary forms", "following conditions are met")),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is"
             " hereby granted", ("with or without fee is hereby granted",)),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", ("general public license version 3",)),
    Template("gpl-2.0", "licensed under the gnu general public license version 2", ("general public license version 2",)),
    Template("lgpl", "licensed under the gnu lesser general public license", ("lesser general public license",)),
    Template("agpl", "licensed under the gnu affero general public license", ("affero general public license",)),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
             ("mozilla public license v 2 0",)),
    Template("apache-2.0", "under the apache 2 0 license", ("apache 2 0 license",)),
    Template("gpl-3.0", "gnu gpl v3", ("gnu gpl v3",)),
    Template("gpl-2.0", "gnu gpl v2", ("gnu gpl v2",)),
    Template("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Template("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    Template("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
)

#: Labels of the names that follow "SPDX-License-Identifier:" in source files.
IDENTIFIERS = {
    "apache 2 0": "apache-2.0", "mit": "mit", "bsd 2 clause": "bsd", "bsd 3 clause": "bsd", "isc": "isc", "mpl 2 0": "mpl-2.0",
    "gpl 2 0": "gpl-2.0", "gpl 3 0": "gpl-3.0", "lgpl 2 1": "lgpl", "lgpl 3 0": "lgpl", "agpl 3 0": "agpl", "unlicense": "unlicense",
}
TEMPLATES = (
    *PHRASES,
    *NOTICES,
    *(Template(label, line, (line,)) for name, label in IDENTIFIERS.items() for line in [f"spdx license identifier {name}"]),
)

#: Rare words looked up for each phrase, and the share of them that must name one place.
RARE_WORDS = 4
LEAST_SHARE = 0.5
#: The share of a notice's words that must match, and how many words may be added or missing
#: between one phrase and the next.
LEAST_MATCH = 0.6
SLACK = 8


def _hashes(text: str) -> np.ndarray:
    return hash_words([text.encode()], ALPHANUMERIC)[0]


class _Phrase(NamedTuple):
    at: int  # its first word's position in the template
    words: np.ndarray
    rare: np.ndarray  # positions in the template of its rarest words


class _Pattern(NamedTuple):
    label: str
    base: bool
    words: np.ndarray
    phrases: list[_Phrase]


def _patterns(rarity: dict[int, float]) -> list[_Pattern]:
    out = []
    for template in TEMPLATES:
        words = _hashes(template.text)
        phrases = []
        for phrase in map(_hashes, template.phrases):
            at = next(i for i in range(len(words)) if np.array_equal(words[i : i + len(phrase)], phrase))
            by_rarity = sorted(range(at, at + len(phrase)), key=lambda i: (-rarity[int(words[i])], i))
            phrases.append(_Phrase(at, phrase, np.array(by_rarity[:RARE_WORDS])))
        out.append(_Pattern(template.label, template in PHRASES, words, phrases))
    return out


class RareWordIndex:
    """Postings (phrase, position in its template) of the rarest words of each phrase."""

    def __init__(self, rarity: dict[int, float]):
        self.patterns = _patterns(rarity)
        phrases = [phrase for pattern in self.patterns for phrase in pattern.phrases]
        postings = sorted((int(p.words[i - p.at]), n, int(i)) for n, p in enumerate(phrases) for i in p.rare)
        self.words = np.array([w for w, _, _ in postings], np.uint64)
        self.phrase = np.array([n for _, n, _ in postings])
        self.position = np.array([i for _, _, i in postings])

    def matches(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, template, first word and share of matching words of every notice found."""
        at = np.flatnonzero(np.isin(words, self.words))
        first, last = np.searchsorted(self.words, words[at]), np.searchsorted(self.words, words[at], "right")
        each = last - first
        posting = np.repeat(first - np.cumsum(each) + each, each) + np.arange(each.sum())
        start = np.repeat(at, each) - self.position[posting]
        places, votes = np.unique(np.stack([self.phrase[posting], start]), axis=1, return_counts=True)
        found, n_phrase = [], 0
        for n, pattern in enumerate(self.patterns):
            starts = []  # per phrase: where the template would begin
            for phrase in pattern.phrases:
                likely = places[1, (places[0] == n_phrase) & (votes >= LEAST_SHARE * len(phrase.rare))]
                starts.append(likely[_same_words(words, bounds, likely + phrase.at, phrase.words)])
                n_phrase += 1
            text, first, share = _join_phrases(words, bounds, pattern, starts)
            good = share >= LEAST_MATCH
            found.append(np.stack([text[good], np.full(good.sum(), n), first[good], share[good]]))
        out = np.concatenate(found, axis=1)
        return out[0].astype(int), out[1].astype(int), out[2].astype(int), out[3]


def _same_words(words: np.ndarray, bounds: np.ndarray, at: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Whether the phrase stands at each place, within one text."""
    inside = (at >= 0) & (at + len(phrase) <= len(words))
    where = np.where(inside, at, 0)[:, None] + np.arange(len(phrase))
    text = np.searchsorted(bounds, where[:, 0], "right")
    inside &= np.searchsorted(bounds, where[:, -1], "right") == text
    return inside & (words[np.minimum(where, max(len(words) - 1, 0))] == phrase).all(1) if len(words) else inside


def _join_phrases(
    words: np.ndarray, bounds: np.ndarray, pattern: _Pattern, starts: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first matching word and share of matching words wherever all phrases follow each other."""
    chain = starts[0][None, :]
    for before, phrase, here in zip(pattern.phrases, pattern.phrases[1:], starts[1:], strict=False):
        if not len(here):
            return np.empty(0, int), np.empty(0, int), np.empty(0)
        # the place nearest to where the phrase before it says
        right = np.searchsorted(here, chain[-1]).clip(max=len(here) - 1)
        left = (right - 1).clip(min=0)
        near = np.where(abs(here[left] - chain[-1]) <= abs(here[right] - chain[-1]), here[left], here[right])
        text = np.searchsorted(bounds, chain[-1] + before.at, "right")
        good = (abs(near - chain[-1]) <= SLACK) & (np.searchsorted(bounds, near + phrase.at, "right") == text)
        good &= near + phrase.at >= chain[-1] + before.at + len(before.words)
        chain = np.vstack([chain, near])[:, good]
    text = np.searchsorted(bounds, chain[0] + pattern.phrases[0].at, "right") - 1
    first = np.full(chain.shape[1], len(words))
    matching = np.zeros(chain.shape[1])
    after = np.searchsorted([p.at for p in pattern.phrases], np.arange(len(pattern.words)), "right")
    for i, word in enumerate(pattern.words):
        same = np.zeros(chain.shape[1], bool)
        for k in {max(after[i] - 1, 0), min(after[i], len(chain) - 1)}:
            where = chain[k] + i
            hit = (where >= bounds[text]) & (where < bounds[text + 1])
            hit[hit] = words[where[hit]] == word
            first[hit] = np.minimum(first[hit], where[hit])
            same |= hit
        matching += same
    return text, first - bounds[text], matching / len(pattern.words)


def _word_rarity(docs: DataFrame) -> dict[int, float]:
    """Inverse document frequency of every word of the templates, over all documents."""
    vocabulary = np.unique(np.concatenate([_hashes(t.text) for t in TEMPLATES]))

    def work(batch: pa.RecordBatch, texts: list[bytes]) -> dict:
        words, bounds = hash_words(texts, ALPHANUMERIC)
        at = np.flatnonzero(np.isin(words, vocabulary))
        pairs = np.unique(np.stack([words[at], np.searchsorted(bounds, at, "right").astype(np.uint64)]), axis=1)
        keys, counts = np.unique(pairs[0], return_counts=True)
        return {
            "word": pa.array(np.append(keys.view(np.int64), 0)), "n": pa.array(np.append(counts, len(texts)), pa.int64())
        }

    counts = map_texts(docs.select("text"), work, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    seen = {r.word % (1 << 64): r.n for r in counts.collect()}  # at most one row per template word
    return {int(w): math.log((1 + seen.get(0, 0)) / (1 + seen.get(int(w), 0))) for w in vocabulary}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): doc_id, n_words, and ``notices``, an array of (label, base,
    first_word, share): every place of a PHRASES entry (base) and of a NOTICES template,
    with its first matching word (from 0) and the share of its words that match.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
    A null or empty text has no words and no notices. Each row has its own answer.
    """
    index = broadcast(docs.sparkSession, RareWordIndex(_word_rarity(docs)))

    def work(batch: pa.RecordBatch, texts: list[bytes]) -> dict:
        words, bounds = hash_words(texts, ALPHANUMERIC)
        rows: list[list[dict]] = [[] for _ in texts]
        for text, n, first, share in zip(*(x.tolist() for x in index.value.matches(words, bounds)), strict=True):
            pattern = index.value.patterns[n]
            rows[text].append({"label": pattern.label, "base": pattern.base, "first_word": first, "share": share})
        kind = pa.struct({"label": pa.string(), "base": pa.bool_(), "first_word": pa.int64(), "share": pa.float64()})
        return {
            "doc_id": batch.column("doc_id"), "n_words": pa.array(np.diff(bounds), pa.int64()), "notices": pa.array(rows, pa.list_(kind))
        }

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, notices array<struct<label: string, base: boolean, first_word: long, share: double>>"
    return map_texts(docs.select("doc_id", "text"), work, schema)
