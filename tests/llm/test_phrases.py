"""Phrases against a plain count of every sequence of words.  All texts are made up for the tests."""

import random
import re
import tracemalloc
from collections import Counter

import pytest

from quarry.llm import phrases
from tests.llm.rows import collected, documents, odd_texts


def plain_phrases(rows, max_words, min_count, absorbed, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        own = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals["und" if lang is None else lang] += len(words)
            for size in range(1, max_words + 1):
                own.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        inside = lambda p, q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        scored = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= absorbed * a and inside(p, q) for q, b in frequent.items()):
                continue
            score, k = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def mined(df, **options):
    return sorted(tuple(r.values()) for r in collected(phrases.mine_phrases(df, **options)))


@pytest.mark.parametrize("max_words", [2, 3, 4])
def test_equals_plain_count(spark, max_words, monkeypatch):
    rng = random.Random(3)
    vocabulary = "a b c New york City é 東京 x\x00y".split(" ")
    texts = odd_texts() + ["".join(rng.choice(vocabulary) + rng.choice("      \t.,\n!") for _ in range(300)) for _ in range(20)]
    rows = [(rng.choice(["en", "fr", None, ""]), t) for t in texts]
    df = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    options = dict(max_words=max_words, min_count=3, absorbed=50, top=40)
    assert mined(df, **options) == plain_phrases(rows, **options)


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    times = 4_000_000_000
    rows = [("en", "new", 1, times), ("en", "york", 1, times + 1), ("en", "new york", 2, times - 1)]
    counted = spark.createDataFrame(rows, "lang string, phrase string, words int, times long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: counted)
    [row] = collected(phrases.mine_phrases(None))
    assert row["score"] == 1_000_000 * (times - 1) ** 2 // (times * (times + 1)) and row["n"] == 2 * times + 1


def test_empty_table(spark):
    assert mined(documents(spark, [])) == []
    assert mined(documents(spark, [None, "", " . "])) == []


def test_memory_of_stripes_stays_within_forty_times_the_text():
    rng = random.Random(5)
    text = " ".join(str(rng.randrange(50_000)) for _ in range(300_000))
    tracemalloc.start()
    try:
        largest = max(batch.nbytes for batch in phrases.build_stripes(["en"], [text], 3, 8))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 40 * len(text) and largest < 2 * len(text)
