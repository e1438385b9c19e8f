"""Encoding texts to SentencePiece ids and back, for byte-pair models with byte fallback.

The encoder walks over a text once and keeps, for each position, the last piece of the
encoding of everything up to it. For byte-pair models that piece is the only one which
continues the encoding at its start: merging both pieces' text anew gives the same two
pieces. The positions within the longest piece's reach are the surviving paths; as soon
as all of them lead back through one boundary, the ids before it are final, so the
window stays short however long the text is.

No piece of the vocabulary reaches from a Latin letter to any other character, or over a
blank or line end that follows other characters. Paths always meet there, and each
worker remembers the ids of what lies between.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reachflow.llm.tables import broadcast, list_column, map_texts

BLANK = "▁"
_LETTER = r"[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]"  # Latin
_MARK = rf"(?:(?!{_LETTER})[^{BLANK}\n])"
#: Stretches of text, and pairs of pieces, that a worker remembers before it starts afresh.
CACHE_SIZE = 600_000


def read_vocabulary(path: str) -> list[tuple[str, float, str]]:
    """Piece, score and kind (``piece``, ``byte`` or ``other``) by id, from a model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    kind = lambda i: "byte" if model.is_byte(i) else "other" if model.is_control(i) or model.is_unknown(i) else "piece"
    return [(model.id_to_piece(i), model.get_score(i), kind(i)) for i in range(model.get_piece_size())]


class PieceCodec:
    """Encoder and decoder for one vocabulary."""

    _last: tuple[int, PieceCodec] | None = None

    def __init__(self, vocabulary: list[tuple[str, float, str]]):
        self.pieces = [p for p, _, _ in vocabulary]
        self.scores = {p: s for p, s, kind in vocabulary if kind == "piece"}
        self.ids = {p: i for i, (p, _, kind) in enumerate(vocabulary) if kind == "piece"}
        self.longest = max(map(len, self.ids))
        byte_ids = {int(p[3:5], 16): i for i, (p, _, kind) in enumerate(vocabulary) if kind == "byte"}
        self.byte_ids = [byte_ids[b] for b in range(256)]
        self.bytes = [
            bytes([int(p[3:5], 16)]) if kind == "byte" else b"" if kind == "other" else p.replace(BLANK, " ").encode()
            for p, _, kind in vocabulary
        ]
        if any(re.search(rf"[^{BLANK}]{BLANK}|\n|{_LETTER}(?!{_LETTER}|$)", p) for p in self.ids):
            raise ValueError("pieces that reach over the end of a word or a line are not supported")
        self.stretches = re.compile(rf"{BLANK}*{_MARK}*{_LETTER}+|{BLANK}*{_MARK}+|{BLANK}+|\n")
        # how long the pieces are that may end a text with these last three characters, longest first
        sizes: dict[str, set[int]] = {}
        for p in self.ids:
            sizes.setdefault(p[-3:], {1, 2} if p[-2:] in self.ids else {1}).add(len(p))
        self.sizes = {end: sorted(n, reverse=True) for end, n in sizes.items()}
        self.known: dict[str, bytes] = {}
        self.changed: set[str] = set()  # known stretches that do not decode to themselves
        self.pairs: dict[int, bool] = {}

    @classmethod
    def of(cls, vocabulary: list[tuple[str, float, str]]) -> PieceCodec:
        """One per worker process, so that later tasks find its memory filled."""
        key = hash(tuple(vocabulary))
        if cls._last is None or cls._last[0] != key:
            cls._last = (key, cls(vocabulary))
        return cls._last[1]

    def merged(self, text: str) -> list[str]:
        """Byte-pair encoding of a short text by its definition: join the neighbours whose
        piece has the best score, the first of equals, until none are left."""
        parts = list(text)
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.scores), default=None)
            if best is None:
                return parts
            parts[-best[1] : 2 - best[1]] = ["".join(parts[-best[1] : 2 - best[1]])]

    def _follows(self, last: int, piece: int) -> bool:
        """Whether ``piece`` continues an encoding that ends in ``last`` (-1: nothing, or a
        character without a piece, with which nothing merges)."""
        if len(self.pairs) > CACHE_SIZE:
            self.pairs.clear()
        parts = [self.pieces[piece]] if last < 0 else [self.pieces[last], self.pieces[piece]]
        known = self.pairs[(last + 1) << 32 | piece] = self.merged("".join(parts)) == parts
        return known

    def encode_stretch(self, text: str) -> list[int]:
        """The ids of a text whose blanks are already written as BLANK."""
        ids, sizes, longest, pairs, short = self.ids, self.sizes, self.longest, self.pairs, (2, 1)
        out: list[int] = []
        done = 0  # everything before is final
        starts, last = [0], [-1]  # by position from ``done`` on
        for end in range(1, len(text) + 1):
            for size in sizes.get(text[end - 3 : end], short) if end > 2 else short:
                start = end - size
                if start < done or (piece := ids.get(text[start:end])) is None:
                    continue
                before = last[start - done]
                known = pairs.get((before + 1) << 32 | piece)
                if self._follows(before, piece) if known is None else known:
                    break
            else:
                start, piece = end - 1, -1
            starts.append(start)
            last.append(piece)
            if end - done >= 4 * longest:
                meet = self._meeting_point(starts, done, end)
                if meet > done:
                    out += self._path(text, starts, last, done, meet)
                    starts, last, done = starts[meet - done :], last[meet - done :], meet
        return out + self._path(text, starts, last, done, len(text))

    def _meeting_point(self, starts: list[int], done: int, end: int) -> int:
        """The last boundary that the paths of all positions a next piece may start from share."""
        paths = set(range(end - self.longest + 1, end + 1))
        while len(paths) > 1:
            furthest = max(paths)
            paths.remove(furthest)
            paths.add(max(starts[furthest - done], done))
        return paths.pop()

    def _path(self, text: str, starts: list[int], last: list[int], done: int, end: int) -> list[int]:
        out: list[int] = []
        while end > done:
            piece, start = last[end - done], starts[end - done]
            out += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(text[start:end].encode())]
            end = start
        return out[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, as the model's own library gives them."""
        return self.encode_checked(text)[0]

    def encode_checked(self, text: str) -> tuple[np.ndarray, bool]:
        """Ids of a text, and whether they decode to it. Each stretch is decoded when it is
        first met; a text comes back if all its stretches do and it holds no BLANK of its own."""
        if not text:
            return np.empty(0, np.int32), True
        stretches = self.stretches.findall(BLANK + text.replace(" ", BLANK))
        known = self.known
        if len(known) > CACHE_SIZE:
            known.clear()
            self.changed.clear()
        for s in set(stretches).difference(known):
            ids = self.encode_stretch(s)
            known[s] = np.array(ids, np.int32).tobytes()
            if b"".join(map(self.bytes.__getitem__, ids)) != s.replace(BLANK, " ").encode():
                self.changed.add(s)
        exact = BLANK not in text and self.changed.isdisjoint(stretches)
        return np.frombuffer(b"".join(map(known.__getitem__, stretches)), np.int32), exact

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of ids, as UTF-8."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))[1:]


def encode_texts(docs: DataFrame, vocabulary: list[tuple[str, float, str]]) -> DataFrame:
    """Per document (doc_id, text): doc_id, ids (array of int), n_tokens, and exact: whether
    decoding the ids gives the text back.

    A null or empty text has no ids. The character U+2581 stands for a blank in these models,
    so a text that holds it comes back with blanks. Each row has its own answer.
    """
    shared = broadcast(docs.sparkSession, vocabulary)

    def work(batch: pa.RecordBatch, texts: list[bytes]) -> dict:
        codec = PieceCodec.of(shared.value)
        ids, exact = zip(*(codec.encode_checked(t.decode("utf-8", "replace")) for t in texts), strict=True)
        sizes = [len(x) for x in ids]
        return {
            "doc_id": batch.column("doc_id"),
            "ids": list_column(np.concatenate(ids), np.cumsum([0, *sizes])),
            "n_tokens": pa.array(sizes, pa.int64()),
            "exact": pa.array(exact),
        }

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), work, f"doc_id {kind}, ids array<int>, n_tokens long, exact boolean")


def decode_ids(encoded: DataFrame, vocabulary: list[tuple[str, float, str]]) -> DataFrame:
    """Per row (doc_id, ids): doc_id and text. Null or no ids give an empty text."""
    shared = broadcast(encoded.sparkSession, vocabulary)

    def run(batches):
        for batch in batches:
            codec = PieceCodec.of(shared.value)
            rows = [codec.decode(np.array(x or [], np.int32)).decode("utf-8", "replace") for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": pa.array(rows, pa.string())})

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, text string")
