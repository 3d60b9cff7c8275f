"""Spelling variants against a comparison of all words.  All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from quarry.llm import spelling
from tests.llm.rows import collected, documents, odd_texts


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(texts, min_chars, min_count):
    runs = [w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    counts = Counter("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in runs)
    words = {w: n for w, n in counts.items() if len(w) >= min_chars and n >= min_count}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v is not None and words[v] >= 2 * words[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] is not None else w

    return sorted((w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items())


def similar_words(seed, n):
    """Words of few letters, so that many are one edit apart, the first ones much commoner."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abÀé") for _ in range(rng.choice([4, 5, 5, 6, 7, 8]))) for _ in range(n)]
    return [" ".join(w.capitalize() if rng.random() < 0.2 else w for w in words for _ in range(rng.choice([1, 2, 3, 5, 40])))
            for _ in range(3)]


@pytest.mark.parametrize("block", [1024, 7])
def test_equals_comparison_of_all_words(spark, monkeypatch, block):
    """Small blocks cut most tiles."""
    monkeypatch.setattr(spelling, "BLOCK", block)
    monkeypatch.setattr(spelling, "BUNDLE", 300)
    texts = odd_texts() + similar_words(5, 400) + ["x" * 30_000 + " " + "x" * 30_001] * 3
    got = spelling.spelling_variants(documents(spark, texts).repartition(3))
    want = plain_variants(texts, 5, 3)
    assert sorted(tuple(r.values()) for r in collected(got)) == want
    assert sum(w[2] not in (w[0], w[1]) for w in want) > 3  # chains of several forms


def test_empty_table(spark):
    assert collected(spelling.spelling_variants(documents(spark, []))) == []
    assert collected(spelling.spelling_variants(documents(spark, [None, "", "one two"]))) == []
