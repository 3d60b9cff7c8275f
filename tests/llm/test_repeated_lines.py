import random
from collections import defaultdict

from pyspark.sql import functions as F

from quarry.llm import repeated_lines
from tests.llm.rows import collected, documents, odd_texts

LOWER = {c: c + 32 for c in range(65, 91)}


def brute(texts, ids, least=2):
    holders = defaultdict(set)
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    for d, t in zip(ids, texts):
        for line in (t or "").split("\n"):
            holders[key(line)].add(d)
    gone = lambda d, line: len(key(line)) >= 10 and len(holders[key(line)]) >= least and min(holders[key(line)]) != d
    return {d: "\n".join(x for x in (t or "").split("\n") if not gone(d, x)) for d, t in zip(ids, texts)}


def test_matches_brute_force(spark):
    rng = random.Random(2)
    lines = ["Short", "All rights reserved", " all RIGHTS reserved\t", "", "ÉCLAIR éclair", "éclair éclair", "0123456789", "012345678"]
    texts = odd_texts() + ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(40)]
    ids = [(i * 31) % 997 for i in range(len(texts))]
    docs = documents(spark, texts, ids).withColumn("dropped", F.lit("own"))
    for least in (2, 5):
        rows = collected(repeated_lines.drop_repeated_lines(docs, min_documents=least))
        want = brute(texts, ids, least)
        assert {r["doc_id"]: r["kept_text"] for r in rows} == want and len(rows) == len(texts)
        for r in rows:
            before = (texts[ids.index(r["doc_id"])] or "").count("\n") + 1
            left = 0 if r["n_dropped"] == before else r["kept_text"].count("\n") + 1
            assert (r["n_lines"], r["n_dropped"], r["dropped"]) == (before, before - left, "own")


def test_missing_ids_come_last_and_empty_table(spark):
    docs = documents(spark, ["the same long line"] * 4, [None, None, 7, 7])
    kept = collected(repeated_lines.drop_repeated_lines(docs))
    assert sorted((r["doc_id"] or 0, r["kept_text"]) for r in kept) == [
        (0, ""), (0, ""), (7, "the same long line"), (7, "the same long line")]
    assert repeated_lines.drop_repeated_lines(docs.limit(0)).count() == 0
