"""64-bit hashes of words and word shingles, vectorised over batches of texts.

A batch is hashed as one byte buffer: every word gets a polynomial hash of its
bytes from a running sum, so the cost per byte does not depend on how many texts
or words the buffer holds. Words match exactly when their bytes match (up to
64-bit collisions).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SPACES = bytes([32, *range(9, 14)])
UPPER = bytes(range(65, 91))


def _byte_table(separators: bytes) -> bytes:
    """Maps A-Z to lower case and every separator to a blank."""
    table = bytearray(range(256))
    for b in UPPER:
        table[b] = b + 32
    for b in separators:
        table[b] = 32
    return bytes(table)


#: Words are runs of anything but white space.
BLANK_SEPARATED = _byte_table(SPACES)
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = _byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))

_BLOCK = 1 << 18  # bytes hashed at a time, so the working arrays stay in cache
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE_VALUES = np.random.default_rng(11).integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the base and of its inverse modulo 2**64, kept for the usual block."""
    if n <= 2 * _BLOCK:
        if not _powers:
            _powers["up"], _powers["down"] = _new_powers(2 * _BLOCK)
        return _powers["up"][:n], _powers["down"][:n]
    return _new_powers(n)


def _new_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _blocks(text: bytes) -> Iterator[tuple[int, bytes]]:
    """Pieces of a blank-separated buffer, cut only at blanks."""
    at = 0
    while at < len(text):
        end = at + _BLOCK
        if end < len(text):
            end = text.rfind(b" ", at, end) + 1 or text.find(b" ", end) + 1 or len(text)
        yield at, text[at:end]
        at = end


def hash_words(texts: Sequence[bytes], table: bytes = BLANK_SEPARATED) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of ``texts`` in order, and where each text's words
    begin (one entry more than texts, so text i has words bounds[i]:bounds[i+1])."""
    buffer = b" ".join(texts).translate(table) + b" "
    hashes, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for at, block in _blocks(buffer):
        data = np.frombuffer(block, np.uint8)
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = data != 32
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[::2], edges[1::2]
        up, down = _power_tables(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[:-1], out=total[1:])
        hashes.append(mix((total[last] - total[first]) * down[first]))
        starts.append(first + at)
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), text_starts)


def hash_shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, with bounds as above.

    A text with fewer words, but not none, has its whole sequence as one shingle.
    """
    counts = np.diff(bounds)
    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    # each text is followed by size - 1 zeros, so no shingle reaches into the next text
    padded = np.zeros(len(words) + len(counts) * (size - 1), np.uint64)
    shift = np.arange(len(counts)) * (size - 1)
    padded[np.arange(len(words)) + np.repeat(shift, counts)] = words
    out_bounds = np.concatenate([[0], np.cumsum(shingles)])
    at = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] + shift - out_bounds[:-1], shingles)
    total = padded[at] * _PLACE_VALUES[0]
    for k in range(1, size):
        total += padded[at + k] * _PLACE_VALUES[k]
    return mix(total), out_bounds
