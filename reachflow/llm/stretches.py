"""Encoding texts by their stretches: what stands between two blanks is encoded once.

A text is cut where a blank or line end follows another character, between a line end and a
letter, and between a letter and a punctuation mark. Byte-pair tokenizers that never join
characters over such places give a text the same ids as its stretches one by one. Most
stretches occur again and again, so a worker remembers their ids.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text that is worked on at a time, in bytes.
BATCH_BYTES = 4 << 20
#: Stretches that a worker remembers before it starts afresh.
CACHE_SIZE = 400_000

_BLANK = np.isin(np.arange(256), [10, 32])
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_STOP = np.isin(np.arange(256), list(b".,:;!?#$%&*"))
# last bytes of characters that are surely no white space
_SOLID = np.array([32 < b < 127 or 128 <= b < 192 and b not in (*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF) for b in range(256)])


def text_batches(batches: Iterator[pa.RecordBatch], column: str, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds about ``size`` bytes; a longer text is
    a batch of its own."""
    held: list[pa.RecordBatch] = []
    filled = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        starts = filled + np.cumsum(sizes) - sizes
        part = starts // size
        for a, b in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]):
            if held and part[a] > 0:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held = []
            held.append(batch.slice(a, b - a))
        filled = starts[-1] + sizes[-1] - part[-1] * size
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def cut_texts(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All stretches of the texts, each text with a blank before it, and where each text's
    stretches begin (one entry more than texts). An empty text has none."""
    data = b"".join([b" " + t for t in texts if t])
    sizes = np.array([len(t) + 1 if t else 0 for t in texts], np.int64)
    ends = np.cumsum(sizes)
    chars = np.frombuffer(data, np.uint8)
    blank = _BLANK[chars]
    letter = _LETTER[chars]
    letter[1:] |= (chars[:-1] == 0xC3) & (chars[1:] >= 0x9F) & (chars[1:] != 0xB7)
    begins = np.zeros(len(chars), bool)
    begins[1:] = blank[1:] & (_SOLID[chars[:-1]] | letter[:-1]) | _STOP[chars[1:]] & letter[:-1]
    begins[2:] |= begins[1:-1] & (chars[1:-1] == 10) & letter[2:]
    begins[(ends - sizes)[sizes > 0]] = True
    offsets = np.append(np.flatnonzero(begins), len(chars))
    words = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
    return words.dictionary_encode(), np.append(0, np.searchsorted(offsets[:-1], ends))


class TokenMemory:
    """Token ids of stretches, encoded when first seen."""

    def __init__(self, encode: Callable[[list[bytes]], Iterator[bytes]]):
        """``encode`` gives the ids of each of some stretches, as 32-bit numbers."""
        self.encode = encode
        self.known: dict[bytes, bytes] = {}

    def ids(self, words: list[bytes]) -> pa.ListArray:
        """The ids of each of some different stretches."""
        if len(self.known) > CACHE_SIZE:
            self.known.clear()
        known = self.known
        new = [w for w in words if w not in known]
        for at in range(0, len(new), 16384):
            part = new[at : at + 16384]
            known.update(zip(part, self.encode(part), strict=True))
        rows = [known[w] for w in words]
        bounds = np.cumsum([0, *map(len, rows)]) // 4
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)))


def byte_characters() -> list[str]:
    """How byte-level vocabularies write each byte: as the character of that number if it can
    be seen, else as one of those from U+0100 on, in order."""
    seen = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return [chr(b if b in seen else 256 + sum(x not in seen for x in range(b))) for b in range(256)]


class WordMerges:
    """Byte-pair merging of many words side by side, for words of Latin letters.

    In every turn each word joins its best pair (the first of equals), until no word has one.
    """

    NONE = np.iinfo(np.int32).max
    #: A-Z, a-z and the lower-case letters from U+00DF to U+00FF.
    WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x9f-\xb6\xb8-\xbf]){1,24}")

    def __init__(self, tokenizer: str, keeps_blank: bool, keeps_case: bool):
        model = json.loads(tokenizer)["model"]
        vocabulary, end = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        self.rank = np.argsort(keys)
        self.keys = keys[self.rank]
        self.joined = np.array([vocabulary[a + b] for a, b in pairs], np.int32)
        self.keeps_blank = keeps_blank
        self.first, self.last = np.zeros((2, 256), np.int32)
        for b, c in enumerate(byte_characters()):
            c = c if keeps_case or b > 127 else c.lower()
            self.first[b], self.last[b] = vocabulary[c], vocabulary[c + end]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where((self.keys[at] == pair) & (right >= 0), self.rank[at], self.NONE)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of words that match WORD."""
        chars = words if self.keeps_blank else [w.lstrip(b" ") for w in words]
        sizes = np.fromiter(map(len, chars), np.int64, len(chars))
        place = np.arange(sizes.max() + 1)
        ids = np.full((len(chars), len(place)), -1, np.int32)  # the last column stays empty
        data = np.frombuffer(b"".join(chars), np.uint8)
        ids[place < sizes[:, None]] = self.first[data]
        ids[np.arange(len(chars)), sizes - 1] = self.last[data[np.cumsum(sizes) - 1]]
        done, rows = ids.copy(), np.arange(len(chars))
        ranks = self._ranks(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            open_ = best < self.NONE
            done[rows[~open_]] = ids[~open_]
            rows, ids, ranks, at, best = rows[open_], ids[open_], ranks[open_], at[open_], best[open_]
            each = np.arange(len(rows))
            ids[each, at] = self.joined[best]
            # the right one of the pair goes; what follows moves up
            after = np.minimum(place + (place > at[:, None]), place[-1])
            ids = np.take_along_axis(ids, after, 1)
            ranks = np.take_along_axis(ranks, np.minimum(after[:, :-1], place[-1] - 1), 1)
            ranks[:, -1] = self.NONE
            ranks[each, at] = self._ranks(ids[each, at], ids[each, at + 1])
            before = np.maximum(at - 1, 0)
            ranks[each, before] = self._ranks(ids[each, before], ids[each, before + 1])
        kept = done >= 0
        data, ends = done[kept].tobytes(), (4 * np.cumsum(kept.sum(1))).tolist()
        return [data[a:b] for a, b in pairwise([0, *ends])]


@lru_cache(maxsize=2)
def json_memory(tokenizer: str, plain_specials: bool = False) -> TokenMemory:
    """For a byte-level BPE tokenizer given as the content of its JSON file. With
    ``plain_specials`` the strings of special tokens are ordinary text."""
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer)
    model.encode_special_tokens = plain_specials
    library = lambda texts: [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]
    plain, blank, upper = library(["a", " a", "A"])
    merges = WordMerges(tokenizer, keeps_blank=plain != blank, keeps_case=plain != upper)

    def encode(words: list[bytes]) -> Iterator[bytes]:
        simple = [merges.WORD.fullmatch(w) is not None for w in words]
        # words of like length take the fewest empty places
        order = sorted((w for w, s in zip(words, simple, strict=True) if s), key=len)
        found: dict[bytes, bytes] = {}
        for i in range(0, len(order), 4096):
            found.update(zip(order[i : i + 4096], merges.encode(order[i : i + 4096]), strict=True))
        others = [w for w, s in zip(words, simple, strict=True) if not s]
        found.update(zip(others, _packed(library([w.decode("utf-8", "replace") for w in others])), strict=True))
        return map(found.__getitem__, words)

    return TokenMemory(encode)


def _packed(ids: list[list[int]]) -> Iterator[bytes]:
    return (array("i", x).tobytes() for x in ids)


@lru_cache(maxsize=2)
def pieces_memory(model: bytes) -> TokenMemory:
    """For a SentencePiece BPE model given as the content of its file."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    # the library puts a blank before a text; after a line end nothing joins, so it is cut off with that
    texts = lambda words: ["\n" + w.decode("utf-8", "replace") for w in words]
    return TokenMemory(lambda words: _packed([ids[2:] for ids in processor.encode(texts(words), num_threads=1)]))


def vocabulary_size(tokenizer: str) -> int:
    """One more than the largest id of a tokenizer's JSON file."""
    content = json.loads(tokenizer)
    return 1 + max([*content["model"]["vocab"].values(), *(t["id"] for t in content["added_tokens"])])
