import random
import re
from math import comb

import pytest
from pyspark.sql import functions as F

from quarry.llm import near_duplicates
from tests.llm.rows import collected, documents, odd_texts

LOWER = {c: c + 32 for c in range(65, 91)}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute(texts):
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if a and 100 * common >= 75 * (len(a) + len(sets[j]) - common):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    return {i: (len(s), root(i)) for i, s in enumerate(sets)}


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    fresh = lambda n: [f"w{rng.randrange(10 ** 5)}" for _ in range(n)]
    passage = fresh(40)
    copies, sharing = fresh(120), [" ".join(fresh(rng.randint(5, 60)) + passage) for _ in range(60)]
    out = odd_texts() + [edited(rng, copies, rng.randint(1, 9)) for _ in range(90)] + sharing
    for _ in range(15):
        words = fresh(rng.randint(6, 200))
        out += [edited(rng, words, rng.randint(0, 1 + len(words) // 30)) for _ in range(4)]
    chain = fresh(150)  # each links with the next only
    out += [" ".join(chain[i * 12:i * 12 + 90]) for i in range(5)]
    rng.shuffle(out)
    return out


def test_groups_match_brute_force(spark, texts):
    rows = collected(near_duplicates.near_duplicate_groups(documents(spark, texts)))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == brute(texts)
    assert all(r["kept"] == r["first"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_large_groups_are_compared_in_blocks(spark, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    monkeypatch.setattr(near_duplicates, "SHORT", 3)
    rows = collected(near_duplicates.near_duplicate_groups(documents(spark, texts)))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == brute(texts)


def test_one_row_of_each_group_is_left(spark):
    text = "one two three four five six seven"
    docs = documents(spark, [text, text.upper(), text, None, "", "eight"], [None, 4, 4, 1, 1, None])
    docs = docs.withColumn("key", F.lit(0)).withColumn("component", F.lit("own"))
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r["doc_id"] or 0, (r["text"] or "").lower()) for r in collected(left)) == [
        (0, "eight"), (1, ""), (1, ""), (4, text)]
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_sketches_of_similar_texts_agree_enough_to_be_compared():
    n, p = near_duplicates.SKETCH, near_duplicates.SIMILARITY
    lost = sum(comb(n, k) * p ** k * (1 - p) ** (n - k) for k in range(n + 1) if k / n < near_duplicates.least_agreement(p))
    assert lost < 1e-6
