"""The scale-oriented rewrites give the same rows as their plain forms.

Inputs are generated here with a fixed seed: pane windows against Spark's own window(),
the two-level running maximum against one window per partition (with tiny blocks so the
carry between blocks matters), and the bucketed interval join against a plain key join
on a hot key."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.operators.joins import interval_join
from quarry.operators.orders import late_messages
from quarry.operators.windows import pane_of, spread_panes, window_col

T0 = datetime(2025, 6, 2, 0, 0, 0)


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(7)
    rows = [(T0 + timedelta(microseconds=rng.randrange(0, 120_000_000)), rng.choice("abc")) for _ in range(400)]
    return spark.createDataFrame(rows, "ts timestamp, k string")


@pytest.mark.parametrize("size,slide,offset", [(10, 2, 0), (30, 2, 0), (15, 2, 1), (7, 3, 2), (5, 5, 0)])
def test_panes_equal_window_function(events, size, slide, offset):
    panes = events.groupBy(pane_of("ts", size, slide, offset).alias("_pane"), "k").agg(F.count("*").alias("n"))
    mine = (spread_panes(panes, size, slide, offset).groupBy("window_start", "window_end", "k")
            .agg(F.sum("n").alias("n")))
    spark_windows = (events.groupBy(window_col("ts", size, slide, offset).alias("w"), "k").agg(F.count("*").alias("n"))
                     .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "k", "n"))
    assert sorted(mine.collect()) == sorted(spark_windows.collect())


def test_two_level_running_max_equals_plain_window(spark):
    rng = random.Random(11)
    rows = []
    for part in range(3):
        t = T0
        for off in range(100, 160):
            t = t + timedelta(milliseconds=rng.choice([5, 10, -3000, 20]))   # some records go back in time
            rows.append((part, off, t))
    df = spark.createDataFrame(rows, "log_partition int, log_offset long, record_time timestamp")
    got = late_messages(df, block_offsets=7).select("log_partition", "log_offset", "earlier_max", "late")
    w = Window.partitionBy("log_partition").orderBy("log_offset").rowsBetween(Window.unboundedPreceding, -1)
    plain = (df.withColumn("earlier_max", F.max("record_time").over(w))
             .withColumn("late", F.coalesce(F.col("record_time") < F.col("earlier_max"), F.lit(False)))
             .select("log_partition", "log_offset", "earlier_max", "late"))
    assert sorted(got.collect()) == sorted(plain.collect())
    assert got.where("late").count() > 0


def test_bucketed_interval_join_equals_plain_join(spark):
    rng = random.Random(3)

    def side(n):
        return [(i, T0 + timedelta(milliseconds=rng.randrange(0, 60_000)), "hot" if rng.random() < 0.6 else rng.choice("xyz"))
                for i in range(n)]

    a = spark.createDataFrame(side(300), "id1 long, t1 timestamp, k1 string")
    b = spark.createDataFrame(side(300), "id2 long, t2 timestamp, k2 string")
    got = interval_join(a, b, "k1", "k2", "t1", "t2", 0, 3).select("id1", "id2")
    plain = a.join(b, (F.col("k1") == F.col("k2")) & (F.col("t1") >= F.col("t2"))
                   & (F.col("t1") <= F.col("t2") + F.expr("INTERVAL 3 SECONDS"))).select("id1", "id2")
    assert sorted(got.collect()) == sorted(plain.collect())
    assert got.count() > 100


def test_seeded_totals_with_tiny_blocks_equal_one_window(spark):
    from quarry.functions.text import tokenize
    from quarry.operators.words import seeded_running_totals

    rng = random.Random(13)
    words = ["hello"] * 6 + ["world", "the", "Hello"]
    rows = [(i, T0 + timedelta(minutes=i // 40), " ".join(rng.choice(words) for _ in range(rng.randint(0, 6))))
            for i in range(200)]
    lines = spark.createDataFrame(rows, "line_id long, file_time timestamp, line string")
    seeds = spark.createDataFrame([("hello", 3), ("Hello", 1)], "word string, total int")
    got = seeded_running_totals(lines, seeds, weight=2, block_lines=7)
    occ = tokenize(lines, id_cols=["file_time", "line_id"])
    k = F.row_number().over(Window.partitionBy("word").orderBy("file_time", "line_id", "position"))
    plain = (occ.join(seeds, "word", "left")
             .select("line_id", "position", "word", (F.coalesce(F.col("total"), F.lit(0)) + 2 * k).alias("total")))
    assert sorted(got.collect()) == sorted(plain.collect())
