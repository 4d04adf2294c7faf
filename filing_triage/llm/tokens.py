"""Words, n-grams and rolling hashes over whole Arrow batches of texts.

Everything works on the UTF-8 bytes of many texts at once with numpy, so a
task spends nanoseconds per byte and no Python object is made per word. A
text is never cut: a block holds at least one whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes of words between white space: every byte but space and \t \n \v \f \r.
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of alphanumeric words: digits, ASCII letters and all non-ASCII bytes.
ALNUM = np.zeros(256, bool)
for _lo, _hi in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
    ALNUM[_lo:_hi] = True

#: A random 64-bit value for each byte; in FOLDED, A-Z have the values of a-z.
EXACT = np.random.default_rng(20240607).integers(0, 1 << 64, 256, dtype=U64)
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]


class Block(NamedTuple):
    """Some consecutive texts of a batch: rows ``lo`` to ``hi``, their bytes, and
    where each text starts in them (one more entry than texts)."""

    lo: int
    hi: int
    data: np.ndarray
    offsets: np.ndarray


def blocks(texts: pa.Array, size: int = 1 << 18) -> Iterator[Block]:
    """The texts in blocks of about ``size`` bytes; a null text counts as empty."""
    if len(texts) == 0:
        return
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = int(np.searchsorted(offsets, offsets[lo] + size, side="right")) - 1
        hi = min(max(hi, lo + 1), len(texts))
        yield Block(lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        lo = hi


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits (a finalizer of multiplies and shifts)."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


#: Powers that are kept; larger blocks compute their own.
_KEPT_POWERS = (1 << 20) + 1
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse, at least ``n`` of each."""
    have = _POWERS.get(0)
    if have is None or len(have[0]) < n:
        size = max(_KEPT_POWERS, n)
        have = tuple(np.full(size, b, U64) for b in (_BASE, _INVERSE))
        for p in have:
            p[0] = 1
            np.multiply.accumulate(p, out=p)
        if size == _KEPT_POWERS:
            _POWERS[0] = have
    return have


class Spans:
    """Hashes of any spans of a block's bytes, each in constant time."""

    def __init__(self, data: np.ndarray, values: np.ndarray = EXACT):
        powers, self._inverse = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, U64)
        np.cumsum(values[data] * powers[:len(data)], out=self._sums[1:])

    def every(self, k: int) -> np.ndarray:
        """The hash of every ``k`` consecutive bytes."""
        n = max(0, len(self._sums) - k)
        return mix((self._sums[k:] - self._sums[:n]) * self._inverse[:n] + U64(k))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        return mix(h + (ends - starts).astype(U64))


def words(block: Block, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and where each text's words start among them.

    A word is a longest run of bytes in ``letters`` within one text.
    """
    n = len(block.data)
    inside = letters[block.data]
    before = np.zeros(n + 1, bool)
    before[1:] = inside
    after = np.zeros(n + 1, bool)
    after[:n] = inside
    edges = block.offsets
    before[edges] = False
    after[edges] = False
    starts = np.flatnonzero(inside & ~before[:n])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, edges)


def owners(firsts: np.ndarray) -> np.ndarray:
    """For items dealt to texts by ``firsts``, the text of each item."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def grams(hashes: np.ndarray, k: int) -> np.ndarray:
    """The hash of every ``k`` consecutive items, across text borders too."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, U64)
    out = np.zeros(n, U64)
    for j in range(k):
        out *= U64(_BASE)
        out += hashes[j:j + n]
    return mix(out)


def whole_grams(firsts: np.ndarray, k: int) -> np.ndarray:
    """Which of the grams of ``k`` items lie within one text."""
    n = int(firsts[-1]) - k + 1
    if n <= 0:
        return np.zeros(0, bool)
    owner = owners(firsts)
    return owner[:n] == owner[k - 1:]


def window_min(values: np.ndarray, w: int) -> np.ndarray:
    """The place of the smallest of each ``w`` consecutive values, leftmost on ties.

    Values are compared in their upper bits; the lower ones give way to the place.
    """
    n = len(values)
    if n < w:
        return np.zeros(0, np.int64)
    places = U64((1 << n.bit_length()) - 1)
    best, have = (values & ~places) | np.arange(n, dtype=U64), 1
    while have < w:
        step = min(have, w - have)
        best = np.minimum(best[:-step], best[step:])
        have += step
    return (best & places).view(np.int64)


def signed(h: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return h.view(np.int64)


def texts_of(data: np.ndarray, sizes: np.ndarray, like: pa.ChunkedArray) -> pa.Array:
    """Consecutive pieces of ``data`` as binary values, NULL where ``like`` is."""
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(sizes),
                                   [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])
    missing = like.is_null().combine_chunks()
    return pc.if_else(missing, pa.scalar(None, pa.large_binary()), pieces).cast(pa.binary())
