"""Token counts of every prefix of a text, for a sentencepiece BPE model.

Questions like "how many tokens has this text", "where do I cut it to fit 4,096 tokens"
or "what does the first half cost" need no new encoding: dynamic programming gives the
exact count of every prefix in one pass.  The last token of a prefix is the piece that
ends there and is compatible with the last token before it, meaning that encoding the
two together gives just these two.  Exactly one piece qualifies, so each prefix follows
from a shorter one.

No piece reaches over the start of a run of spaces, so a text falls into short segments
that are counted on their own; frequent segments are remembered, up to a fixed size in bytes.

A null or empty text has no tokens.  Begin and end tokens are not counted and special
strings inside a text are ordinary text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quarry.llm.memo import Memo

SPACE = "▁"  # stands for a space in pieces
PAIRS = 500_000  # neighbouring pieces remembered at a time


class PrefixCounter:
    """Counts tokens as the sentencepiece model whose file content is ``model`` does."""

    def __init__(self, model: bytes):
        self.model = model
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = lambda i: sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i)
        self.scores = {sp.id_to_piece(i): sp.get_score(i) for i in range(sp.vocab_size()) if not special(i)}
        # Tokens of each piece; 0 for what only begins longer pieces.  Other characters are written in bytes.
        self.tokens = {p[:n]: 0 if n > 1 else len(p[0].encode()) for p in self.scores for n in range(1, len(p))}
        self.tokens |= dict.fromkeys(self.scores, 1)
        self.follows: dict[str, dict[str, bool]] = {}
        self.pairs = 0
        self.counts = Memo(self.segment_counts)
        self.totals = Memo(lambda segment: self.segment_counts(segment)[-1])
        if any(re.search(f"[^{SPACE}]{SPACE}", p) or ("\n" in p and p != "\n") for p in self.scores):
            raise ValueError("pieces of this model reach over spaces or line breaks")
        self.segments = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

    def __reduce__(self):
        return PrefixCounter, (self.model,)

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text: the best-scored neighbours join first, from the left."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def compatible(self, left: str, piece: str) -> bool:
        """Whether encoding the two together gives just these two; remembered in ``follows``."""
        if self.pairs >= PAIRS:
            self.follows.clear()
            self.pairs = 0
        self.pairs += 1
        fits = self.merged(left + piece) == [p for p in (left, piece) if p]
        self.follows.setdefault(left, {})[piece] = fits
        return fits

    def segment_counts(self, segment: str) -> array:
        """Token counts of the segment's prefixes: entry i is for i + 1 characters."""
        n, tokens_of, nothing = len(segment), self.tokens.get, {}
        last, counts = [""] * (n + 1), [0] * (n + 1)
        for start in range(n):
            # By now the last piece of the prefix up to ``start`` is known.
            left, before, end = last[start], counts[start], start + 1
            follows = self.follows.get(left, nothing)
            piece = segment[start]
            own = tokens_of(piece)
            if own is None:
                own = len(piece.encode())
            while own is not None:
                if own and not last[end]:
                    fits = follows.get(piece)
                    if fits is None:
                        fits = self.compatible(left, piece)
                    if fits:
                        last[end] = piece
                        counts[end] = before + own
                end += 1
                if end > n:
                    break
                piece = segment[start:end]
                own = tokens_of(piece)
        return array("q", counts[1:])

    def split(self, text: str) -> list[str]:
        return self.segments.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def total(self, text: str) -> int:
        """Token count of the whole text."""
        return sum(map(self.totals.__getitem__, self.split(text)))

    def table(self, text: str) -> np.ndarray:
        """Token count of ``text[:n]`` for every n from 0 to the length of the text."""
        parts = [np.array(self.counts[s]) for s in self.split(text)]
        before = np.cumsum([0, *[p[-1] for p in parts[:-1]]]) if parts else []
        counts = np.concatenate([[0], *[p + b for p, b in zip(parts, before)]]).astype(np.int64)
        counts = counts[1:] if parts else counts  # the first character is the space that models add
        counts[0] = 0
        return counts


def prefix_counter(spark: SparkSession, path: str) -> tuple[Callable[[Column], Column], ...]:
    """Column functions for the model file at ``path``, which the driver reads.

    ``count(text)`` is the number of tokens, ``prefixes(text)`` an array with the count of
    every prefix, ``fits(text, budget)`` the number of characters of the longest prefix
    whose count, and that of every shorter one, is within the budget.
    """
    with open(path, "rb") as f:
        shared = spark.sparkContext.broadcast(PrefixCounter(f.read()))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.total(t or "") for t in texts], dtype="int64")

    @F.pandas_udf("array<long>")
    def prefixes(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.table(t or "") for t in texts])

    @F.pandas_udf("long")
    def fits(texts: pd.Series, budgets: pd.Series) -> pd.Series:
        tables = (np.maximum.accumulate(shared.value.table(t or "")) for t in texts)
        return pd.Series([int(np.searchsorted(t, b, "right")) - 1 for t, b in zip(tables, budgets)], dtype="int64")

    return count, prefixes, fits
