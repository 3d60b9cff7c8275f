import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import repeated_passages
from quarry.llm.byte_ranges import Words
from quarry.llm.common import numbered
from tests.llm.rows import collected, documents, odd_texts


def fresh(rng, n):
    return [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]


def corpus():
    rng = random.Random(21)
    passages = [fresh(rng, rng.randint(56, 160)) for _ in range(12)]
    short = [fresh(rng, 40) for _ in range(5)]
    texts = []
    for i in range(80):
        inner = passages[i % 12] if i < 48 else short[i % 5] if i < 65 else []
        texts.append(" ".join(fresh(rng, rng.randint(20, 200)) + inner + fresh(rng, rng.randint(0, 90))))
    return texts + [texts[3], texts[70]]


def holders(texts, n=50):
    windows = defaultdict(set)
    for i, t in enumerate(texts):
        words = t.split()
        for k in range(len(words) - n + 1):
            windows[tuple(words[k:k + n])].add(i)
    return set().union(*[s for s in windows.values() if len(s) > 1])


def test_the_gear_hash_rolls_byte_by_byte():
    data, rolled = np.frombuffer(fresh(random.Random(1), 1)[0].encode() * 9, np.uint8), 0
    numbers = [int(repeated_passages.gear_hashes(np.array([x], np.uint8))[0]) for x in range(256)]
    for byte, found in zip(data.tolist(), repeated_passages.gear_hashes(data).tolist()):
        rolled = (2 * rolled + numbers[byte]) % 65536
        assert found == rolled


def test_a_window_has_the_same_chunk_in_any_surroundings():
    rng = random.Random(2)
    for words in ("a b".split(), "a bb ccc Élan".split(), fresh(rng, 300)):
        for _ in range(200):
            inner = [rng.choice(words) for _ in range(50)]
            texts = [" ".join(fresh(rng, n) + inner + fresh(rng, 3)) for n in (0, 1, 40)]
            chunks = [repeated_passages.window_chunks(Words([t]), 50)[n] for t, n in zip(texts, (0, 1, 40))]
            assert len(set(chunks)) == 1


def test_finds_passages_wherever_they_stand(spark):
    texts = corpus()
    found = collected(repeated_passages.repeated_passages(documents(spark, texts)))
    assert {r["doc_id"] for r in found} == holders(texts)
    assert all(r["first_id"] <= r["doc_id"] and r["end"] - r["start"] >= 50 for r in found)


def test_finds_every_shared_window_of_repeated_words(spark):
    rng = random.Random(4)
    phrases = [fresh(rng, n) for n in (1, 1, 1, 1, 2, 2, 3, 3, 7, 18, 30) for _ in range(3)]
    inner = [(p * 130)[:rng.choice([50, 51, 60, 130])] for p in phrases]
    texts = [" ".join(fresh(rng, 30) + p + fresh(rng, 30)) for p in inner for _ in range(2)]
    found = collected(repeated_passages.repeated_passages(documents(spark, texts)))
    assert sorted((r["doc_id"], r["start"], r["end"]) for r in found) == [
        (i, 30, 30 + len(inner[i // 2])) for i in range(len(texts))]


def test_finds_every_passage_of_the_minimum_length(spark):
    rng = random.Random(8)
    texts = [" ".join(fresh(rng, 9) + p + fresh(rng, 9)) for p in (fresh(rng, 50) for _ in range(3000)) for _ in range(2)]
    found = collected(repeated_passages.repeated_passages(documents(spark, texts)))
    assert sorted((r["doc_id"], r["start"], r["end"]) for r in found) == [(i, 9, 59) for i in range(len(texts))]


def test_only_wanted_rows_are_left_for_the_shuffle(spark, tmp_path):
    spark.range(140_000).repartition(2).write.parquet(str(tmp_path / "ids"))
    rows = numbered(spark.read.parquet(str(tmp_path / "ids")))
    left = repeated_passages.rows_among(rows, rows.where("id % 13 = 5 or id < 40").drop("id"))
    assert left.columns == rows.columns
    assert sorted(r["id"] for r in left.collect()) == [i for i in range(140_000) if i % 13 == 5 or i < 40]
    assert repeated_passages.rows_among(rows, rows.limit(0)).count() == 0


def test_removal_leaves_one_copy_and_loses_no_words(spark):
    texts = corpus()
    docs = documents(spark, texts).withColumn("owner", F.lit("own"))
    kept = {r["doc_id"]: r["kept_text"] for r in collected(repeated_passages.drop_repeated_passages(docs))}
    assert len(kept) == len(texts)
    assert set(" ".join(kept.values()).split()) == set(" ".join(texts).split())
    assert holders([kept[i] for i in range(len(texts))], 80) == set()
    assert all(kept[i] == texts[i] for i in set(range(len(texts))) - holders(texts))


def test_odd_rows(spark):
    texts = odd_texts()
    docs = documents(spark, texts, [None, 5, 5, *range(10, 10 + len(texts) - 3)])
    assert repeated_passages.drop_repeated_passages(docs).count() == len(texts)
    assert repeated_passages.repeated_passages(docs.limit(0)).count() == 0
