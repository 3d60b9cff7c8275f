"""Row functions, wide-row cells, the seeded snapshot stream and output-mode rules."""

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quarry.functions.udf import flat_map_rows, map_rows
from quarry.operators import words
from quarry.sources.streams import replay_table
from quarry.streaming.runner import latest_batch, read_batches
from quarry.streaming.state import snapshot_each_batch


def test_map_and_flat_map_rows(spark):
    df = spark.createDataFrame([(1, "a b"), (2, ""), (3, "c")], "id long, line string")
    doubled = map_rows(df, lambda b: pd.DataFrame({"id": b["id"] * 2}), "id long")
    assert sorted(r.id for r in doubled.collect()) == [2, 4, 6]
    split = flat_map_rows(df, lambda b: b.assign(w=b["line"].str.split()).explode("w").dropna()[["id", "w"]],
                          "id long, w string")
    assert sorted((r.id, r.w) for r in split.collect()) == [(1, "a"), (1, "b"), (3, "c")]


def test_seeded_snapshot_stream_includes_untouched_seeds(spark, scratch):
    lines = spark.createDataFrame([(1, "hello Hello hello")], "line_id long, line string")
    lines.write.parquet(f"{scratch}/data/text_lines.parquet")
    seeds = spark.createDataFrame([("hello", 2), ("never", 4)], "word string, total int")
    counts = words.word_counts(replay_table(spark, f"{scratch}/data", "text_lines", columns=["line"]))
    snapshot_each_batch(counts, seeds, f"{scratch}/snap", f"{scratch}/ck", weight=3)
    schema = spark.createDataFrame([], "word string, total long").schema
    got = {r.word: r.total for r in latest_batch(read_batches(spark, f"{scratch}/snap", schema)).collect()}
    assert got == {"hello": 8, "Hello": 3, "never": 4}


def test_running_count_rejects_append_mode(spark, scratch):
    spark.createDataFrame([(1, "a")], "line_id long, line string").write.parquet(f"{scratch}/data/text_lines.parquet")
    counts = words.word_counts(replay_table(spark, f"{scratch}/data", "text_lines", columns=["line"]))
    with pytest.raises(AnalysisException):
        counts.writeStream.outputMode("append").format("console").start()


def test_kafka_records_map_to_order_columns(spark):
    """Rows shaped like the Kafka source's output (made up) map onto the topic columns."""
    from datetime import datetime

    from quarry.sources.streams import kafka_columns

    raw = spark.createDataFrame(
        [(None, bytearray(b'{"user_id":"1"}'), "user_order", 3, 42, datetime(2025, 6, 2), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    row = kafka_columns(raw).collect()[0]
    assert tuple(row) == ("user_order", 3, 42, datetime(2025, 6, 2), '{"user_id":"1"}')


def test_wide_load_writes_one_cell_per_filled_column(spark, scratch):
    from quarry.plans.staff import staff_wide_load

    rows = [(1, " Ann ", None, 5, None, "", [3, -1, None]), (2, None, None, None, None, None, None),
            (3, None, "it", None, 40, None, [])]
    spark.createDataFrame(rows, "username long, employee_name string, dept string, salary long, age int, "
                                "favorite_color string, favorite_numbers array<int>").write.parquet(f"{scratch}/staff.parquet")
    cells = staff_wide_load(spark, scratch)
    assert sorted(tuple(r)[:4] for r in cells.collect()) == [
        ("1", "job", "salary", "5"), ("1", "person", "employee_name", " Ann "), ("1", "person", "favorite_color", ""),
        ("1", "person", "favorite_numbers", "[3,-1,null]"), ("3", "job", "dept", "it"), ("3", "person", "age", "40"),
        ("3", "person", "favorite_numbers", "[]")]
    assert cells.groupBy("row_key").agg(F.countDistinct("version").alias("n")).where("n > 1").isEmpty()


def test_caller_supplies_the_row_functions(spark, sf0001):
    from quarry.plans import clickstream

    paths = clickstream.search_term_report(spark, sf0001, terms=lambda url: [url.split("?")[0]])
    assert paths.agg(F.sum("searches")).first()[0] == clickstream.views(spark, sf0001).count()
    hidden = clickstream.view_log_pseudonyms(
        spark, sf0001, replace=lambda v: v.assign(visitor="x").drop(columns="user_id"))
    assert [r.visitor for r in hidden.select("visitor").distinct().collect()] == ["x"]


def test_caller_defined_aggregate(spark):
    """The range of a column, over many small tasks, with null keys and a group without values."""
    from quarry.functions.aggregates import GEOMETRIC_MEAN, Aggregate, aggregate_by

    spread = Aggregate(
        zero=(None, None), merge=lambda a, b: tuple(f([x for x in p if x is not None], default=None) for f, p in zip((min, max), zip(a, b))),
        reduce=lambda b, rows: spread.merge(b, (None, None) if rows.v.isna().all() else (int(rows.v.min()), int(rows.v.max()))),
        finish=lambda b: None if b[0] is None else b[1] - b[0], buffer="low long, high long", result="long")
    rows = [(i % 3 or None, "x" if i % 2 else None, i) for i in range(100)] + [(7, "x", None)]
    df = spark.createDataFrame(rows, "a int, b string, v long").repartition(9)
    got = {(r.a, r.b): r.spread for r in aggregate_by(df, ["a", "b"], ["v"], spread, "spread").collect()}
    assert got == {(None, "x"): 96, (None, None): 96, (1, "x"): 96, (1, None): 90, (2, "x"): 90, (2, None): 96, (7, "x"): None}
    means = [aggregate_by(df.repartition(n), ["b"], ["v"], GEOMETRIC_MEAN, "m").orderBy("b").collect() for n in (1, 5)]
    assert means[0] == means[1]
    assert aggregate_by(df.limit(0), ["b"], ["v"], GEOMETRIC_MEAN, "m").collect() == []


def test_mean_of_an_empty_table_is_nan(spark, scratch):
    import math

    from quarry.plans import staff

    spark.createDataFrame([], "salary long").write.parquet(f"{scratch}/staff.parquet")
    assert [math.isnan(r[0]) for r in staff.average_salary_sql(spark, scratch).collect()] == [True]
