"""64-bit hashes of many byte ranges at once.

The bytes of a whole batch are hashed as one polynomial, whose prefix sums give the hash
of any range by a subtraction: overlapping ranges, such as word shingles, cost no more
than single words.  Arithmetic is modulo 2**64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_DIGITS = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, variant: int = 0) -> np.ndarray:
    """Hash of ``data[start:end]`` for each pair; equal bytes give equal hashes.

    The hashes of variants 0 and 1 together are a digest of 128 bits.
    """
    base = _BASES[variant]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(np.roll(_DIGITS, variant)[data] * _powers(base, len(data))[:-1], out=sums[1:])
    inner = (sums[ends] - sums[starts]) * _powers(pow(base, -1, 1 << 64), len(data))[starts]
    return mixed(inner + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def string_bytes(array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and the n + 1 offsets of an Arrow string or binary array without nulls."""
    wide = str(array.type).startswith("large")
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[array.offset:array.offset + len(array) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(array) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of every range, one after another."""
    total = int(lengths.sum())
    shift = starts - (np.cumsum(lengths) - lengths)
    return np.repeat(shift, lengths) + np.arange(total)


def text_slices(texts: pa.Array, size: int = 1_000_000):
    """The texts in lists of about ``size`` characters, null as empty, to bound memory."""
    own, chars = [], 0
    for value in texts:
        own.append(value.as_py() or "")
        chars += len(own[-1])
        if chars >= size:
            yield own
            own, chars = [], 0
    if own:
        yield own


# White space bytes, and bytes with A-Z in lower case.
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words:
    """The words of many texts in one buffer, each followed by a single space.

    ``starts`` and ``ends`` are the byte ranges of the words in ``data``, ``first`` the number
    of each text's first word (one entry more than there are texts).
    """

    def __init__(self, texts: list[str], lower: bool = False):
        parts = [t.encode() for t in texts]
        raw = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
        space = _IS_SPACE[raw]
        after = np.concatenate([[True], space[:-1]]) if len(raw) else space
        begins, stops = np.flatnonzero(~space & after), np.flatnonzero(space & ~after)
        kept = ~space | ~after
        place = np.cumsum(kept) - 1
        self.data = (_LOWER[raw] if lower else raw)[kept]
        self.starts, self.ends = place[begins], place[stops]
        self.data[self.ends] = 32
        bounds = np.cumsum([0, *[len(p) + 1 for p in parts]])
        self.first = np.searchsorted(begins, bounds)
