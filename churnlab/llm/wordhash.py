"""Words of a text as byte ranges and 64-bit hashes, computed with numpy.

Words are runs of anything but ASCII white space.  Word and shingle hashes
are the same on every machine and in every run, and need no Python object per
word, so long texts cost a few machine words per byte at most.
"""

from __future__ import annotations

import numpy as np

#: Bytes hashed at once; longer texts are cut between words.
PIECE = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_U64 = np.uint64
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_LETTERS = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _LETTERS.copy()
_FOLDED[65:91] = _LETTERS[97:123]
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit over all others."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def text_bytes(text: str | None) -> np.ndarray:
    """The text's UTF-8 bytes; none for a null text."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) <= n:
        size = max(n + 1, 1 << 16)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors)
    return _powers[0], _powers[1]


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A hash of the bytes of each range; equal bytes have equal hashes wherever they stand.

    The ranges ascend and do not overlap.  ``fold_case`` reads A-Z as a-z.
    """
    values = _FOLDED if fold_case else _LETTERS
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        at = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, at + PIECE, side="right")))
        up, down = _powers_to(int(ends[last - 1] - at))
        piece = values[data[at : ends[last - 1]]]
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(piece * up[: len(piece)], out=sums[1:])
        a, b = starts[first:last] - at, ends[first:last] - at
        out[first:last] = mix((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64))
        first = last
    return out


def word_ranges(data: np.ndarray, word_bytes: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every run of bytes that the table ``word_bytes`` marks."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = word_bytes[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every window of ``size`` consecutive word hashes, in order."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total = total * _U64(_BASE) + words[i : i + n]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """The values in ascending order, each once."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """The sorted distinct hashes of the text's word shingles, letters A-Z lower-cased.

    A text with fewer words than ``size`` has its whole word sequence as its
    one shingle; a text without words has none.
    """
    data = text_bytes(text)
    starts, ends = word_ranges(data)
    words = range_hashes(data, starts, ends, fold_case=True)
    return distinct(windows(words, min(size, max(1, len(words)))))


def code_points(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The code-point offsets of ascending byte positions in UTF-8 text."""
    before = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=before[1:])
    return before[positions]
