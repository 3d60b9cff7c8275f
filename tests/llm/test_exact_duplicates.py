import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm import exact_duplicates
from tests.llm.rows import collected, documents, odd_texts


def brute(ids, texts):
    groups = defaultdict(list)
    for d, t in zip(ids, texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), d))
    out = {}
    for d, t in zip(ids, texts):
        key = re.sub(r"[\x20\x09-\x0D]", "", t or "")
        best = min(groups[key])[1]
        out[d] = (best, len(groups[key]), best == d, hashlib.sha256(key.encode()).hexdigest())
    return out


def test_groups_match_brute_force(spark):
    texts = odd_texts()
    ids = [i * 7 % 101 for i in range(len(texts))]
    rows = collected(exact_duplicates.duplicate_groups(documents(spark, texts, ids)))
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in rows}
    assert got == brute(ids, texts)


def test_colliding_hashes_are_told_apart(spark):
    texts = ["alpha", "beta", "al pha", "gamma", "gamma"]
    same_hash = lambda text: F.when(text == "gamma", F.lit("g")).otherwise(F.lit("c"))
    rows = collected(exact_duplicates.duplicate_groups(documents(spark, texts), same_hash))
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in rows} == {
        0: (2, 2), 2: (2, 2), 1: (1, 1), 3: (3, 2), 4: (3, 2)}


def test_one_row_of_each_group_is_left(spark):
    # Repeated rows, rows without an id, and columns named like the operator's own.
    docs = documents(spark, ["a b", "a b", "a b", "ab", None, ""], [1, 1, None, 0, None, 5])
    docs = docs.withColumn("hash", F.lit(1)).withColumn("kept", F.lit(False)).withColumn("_text", F.lit("z"))
    left = exact_duplicates.drop_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r["doc_id"], r["text"]) for r in collected(left)) == [(1, "a b"), (5, "")]


def test_rows_multiplied_after_reading_are_rows_of_their_own(spark, scratch):
    documents(spark, ["a b", "c"]).write.parquet(f"{scratch}/docs")
    doubled = spark.read.parquet(f"{scratch}/docs").withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2))))
    assert sorted(r["text"] for r in collected(exact_duplicates.drop_duplicates(doubled))) == ["a b", "c"]
    with pytest.raises(ValueError, match="__row"):
        exact_duplicates.drop_duplicates(doubled.withColumn("__row", F.lit(1)))


def test_empty_table(spark):
    docs = documents(spark, ["x"]).limit(0)
    assert exact_duplicates.duplicate_groups(docs).count() == 0
    assert exact_duplicates.drop_duplicates(docs).count() == 0
