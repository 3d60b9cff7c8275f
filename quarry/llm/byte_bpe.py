"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pre-tokens by the split pattern and each pre-token is encoded on its
own, in two tiers.  A minimal perfect hash over the vocabulary finds the pre-tokens that
are a token already, for all distinct pre-tokens of a batch at once.  The others are
merged: bytes form a linked list, a heap holds the ranks of neighbouring pairs, and the
pair of lowest rank is joined until none is left.

Token ids are packed as little-endian unsigned 32-bit integers, the layout of token files.
A null or empty text has no tokens and decodes to no bytes.  Special tokens are never
produced; their strings are ordinary text.
"""

from __future__ import annotations

import base64
import itertools
from collections.abc import Callable
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quarry.llm.byte_ranges import mixed, ragged, range_hashes, string_bytes, text_slices
from quarry.llm.memo import Memo

# Split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SLICE = 4_000_000  # characters encoded at a time


def _hashes(tokens: list[bytes]) -> np.ndarray:
    ends = np.cumsum([len(t) for t in tokens])
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    return range_hashes(np.frombuffer(b"".join(tokens), np.uint8), starts, ends)


class PerfectHash:
    """Minimal perfect hash: n keys get the n places 0 to n - 1 without collision.

    Keys are dealt into small buckets.  Bucket by bucket, largest first, a shift is sought
    that sends all keys of the bucket to free places; buckets of one key name their place.
    """

    def __init__(self, hashes: np.ndarray):
        self.n = len(hashes)
        self.buckets = self.n // 2 + 1
        bucket = (hashes % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        sizes = np.bincount(bucket, minlength=self.buckets)
        first = np.cumsum(sizes) - sizes
        self.shift = np.zeros(self.buckets, np.int64)
        taken = np.zeros(self.n, bool)
        for b in np.argsort(-sizes, kind="stable")[:np.count_nonzero(sizes > 1)].tolist():
            shift, places = self._free(hashes[order[first[b]:first[b] + sizes[b]]], taken)
            taken[places] = True
            self.shift[b] = shift
        self.shift[sizes == 1] = -np.flatnonzero(~taken) - 1

    def _free(self, keys: np.ndarray, taken: np.ndarray, tries: int = 32) -> tuple[int, np.ndarray]:
        """The first shift that sends all keys to different free places, and the places."""
        for start in itertools.count(1, tries):
            shifts = np.arange(start, start + tries)
            places = np.sort(self._places(keys[None, :], shifts[:, None]), axis=1)
            good = ~taken[places].any(axis=1) & (np.diff(places, axis=1) > 0).all(axis=1)
            if good.any():
                return int(shifts[good.argmax()]), places[good.argmax()]

    def _places(self, hashes: np.ndarray, shift: np.ndarray) -> np.ndarray:
        moved = mixed(hashes + shift.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        return (moved % np.uint64(self.n)).astype(np.int64)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each key; a hash that is no key gets the place of some key."""
        shift = self.shift[(hashes % np.uint64(self.buckets)).astype(np.int64)]
        return np.where(shift < 0, -shift - 1, self._places(hashes, shift))


class ByteBpe:
    """A vocabulary of byte strings with ranks, as read from a rank file."""

    def __init__(self, rank_file: bytes):
        pairs = [line.split() for line in rank_file.splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        tokens = list(self.ranks)
        self.hash = PerfectHash(_hashes(tokens))
        self.id_at = np.zeros(len(tokens), np.int64)
        self.id_at[self.hash(_hashes(tokens))] = list(self.ranks.values())
        by_id = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            by_id[rank] = token
        self.bytes_of = np.frombuffer(b"".join(by_id), np.uint8)
        self.length_of = np.array([len(t) for t in by_id], np.int64)
        self.start_of = np.cumsum(self.length_of) - self.length_of
        self.byte_ids = [self.ranks[bytes([x])] for x in range(256)]
        self.split = regex.compile(PATTERN)
        self.memo = Memo(self.merge, room=128_000_000)

    def merge(self, token: bytes) -> bytes:
        """Packed token ids of one pre-token.

        A part is known by the place of its first byte.  ``pair`` holds the rank of each part
        joined with the next one, so heap entries for pairs that have changed are told apart.
        """
        rank, n = self.ranks.get, len(token)
        ids, pair = [self.byte_ids[x] for x in token], [rank(token[i:i + 2], -1) for i in range(n)]
        pair[-1] = -1
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [r * n + i for i, r in enumerate(pair) if r >= 0]
        heapify(heap)
        while heap:
            joined, left = divmod(heappop(heap), n)
            if pair[left] != joined:
                continue
            right = after[left]
            end = after[left] = after[right]
            ids[left], ids[right], pair[left], pair[right] = joined, -1, -1, -1
            if end < n:
                before[end] = left
                pair[left] = r = rank(token[left:after[end]], -1)
                if r >= 0:
                    heappush(heap, r * n + left)
            if left:
                previous = before[left]
                pair[previous] = r = rank(token[previous:end], -1)
                if r >= 0:
                    heappush(heap, r * n + previous)
        ids = [i for i in ids if i >= 0]
        return pack(f"<{len(ids)}I", *ids)

    def known(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Id of each pre-token that is a token already, -1 for the others."""
        starts, sizes = offsets[:-1], np.diff(offsets)
        ids = self.id_at[self.hash(range_hashes(data, starts, offsets[1:]))]
        alike = np.flatnonzero(self.length_of[ids] == sizes)
        ids_alike, sizes = ids[alike], sizes[alike]
        differs = data[ragged(starts[alike], sizes)] != self.bytes_of[ragged(self.start_of[ids_alike], sizes)]
        wrong = np.repeat(np.arange(len(alike)), sizes)[differs]
        ids_alike[wrong] = -1
        found = np.full(len(ids), -1, np.int64)
        found[alike] = ids_alike
        return found

    def _distinct(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct pre-tokens, one after another, and the number of each."""
        data, offsets = string_bytes(tokens)
        known = self.known(data, offsets)
        missing = np.flatnonzero(known < 0)
        raw, memo = data.tobytes(), self.memo
        merged = [memo[raw[a:b]] for a, b in zip(offsets[missing].tolist(), offsets[missing + 1].tolist())]
        lengths = np.ones(len(known), np.int64)
        lengths[missing] = np.fromiter(map(len, merged), np.int64, len(merged)) // 4
        ids = np.empty(int(lengths.sum()), "<u4")
        starts = np.cumsum(lengths) - lengths
        ids[starts[known >= 0]] = known[known >= 0]
        ids[ragged(starts[missing], lengths[missing])] = np.frombuffer(b"".join(merged), "<u4")
        return ids, lengths

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of each text."""
        parts = [self.split.findall(text) for text in texts]
        words = pa.array([word for part in parts for word in part], pa.large_string()).dictionary_encode()
        if not len(words):
            return [b""] * len(texts)
        ids, lengths = self._distinct(words.dictionary)
        at = words.indices.to_numpy()
        sizes = lengths[at]
        out = ids[ragged((np.cumsum(lengths) - lengths)[at], sizes)]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([len(p) for p in parts])].tolist()
        return [out[a:b].tobytes() for a, b in zip([0, *ends], ends)]

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        ids = np.frombuffer(packed, "<u4")
        return self.bytes_of[ragged(self.start_of[ids], self.length_of[ids])].tobytes()


def tokenizer(spark: SparkSession, path: str) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Column functions ``encode(text)`` and ``decode(ids)`` for the rank file at ``path``.

    The driver reads the file and builds the vocabulary (a few MB), and tasks get a copy.
    """
    with open(path, "rb") as f:
        shared = spark.sparkContext.broadcast(ByteBpe(f.read()))

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([ids for part in text_slices(texts, SLICE) for ids in shared.value.encode(part)], pa.binary())

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([shared.value.decode(x.as_py() or b"") for x in ids], pa.binary())

    return encode, decode
