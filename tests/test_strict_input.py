"""Inputs that used to be lost or misread; the messages are made up for the tests."""

import json

from pyspark.sql import functions as F

from quarry.functions.orders import plain_decimal, with_order_columns
from quarry.operators.orders import field_types
from quarry.plans.text import multi_stream_grep

ORDER = json.dumps({"user_id": "u", "order_id": "o", "categroy_id": "3", "product_id": "p", "product_num": "1", "amount": "2.5"})


def test_a_message_is_one_whole_object(spark):
    good = [ORDER, f" {ORDER}\n", ORDER[:-1] + ', "x": 1, "x": 2}']
    bad = [ORDER + tail for tail in (" junk", "}", ORDER, ",1", "]")] + [f"[{ORDER}]", None]
    rows = with_order_columns(spark.createDataFrame([(v,) for v in good + bad], "value string")).collect()
    assert {r.value for r in rows if r.valid} == set(good) and len(rows) == 10


def test_amounts_of_any_size_read_back(spark):
    amounts = [1.2e-19, 1e-20, -3.25e-7, 0.0, 2.5, 1e7, 1.2345678901234567e8, 1e30, -9.87e22, 5e-324, 1.7976931348623157e308]
    rows = spark.createDataFrame([(a,) for a in amounts], "a double").select("a", plain_decimal(F.col("a")).alias("t")).collect()
    assert all(float(r.t) == r.a and "E" not in r.t and "." in r.t for r in rows)


def test_every_channel_is_searched(spark, scratch):
    spark.sql("SELECT channel, TIMESTAMP '2025-06-02 00:00:00' AS received_at, 'the' AS line FROM range(4) t(channel)") \
        .write.parquet(f"{scratch}/timed_lines.parquet")
    assert multi_stream_grep(spark, scratch).first().matches == 4


def test_field_types_of_values_with_line_breaks(spark):
    texts = ['{"a":\n1}', '{"a": 2.5, "b": "x"}', "junk", None, "3"]
    values = spark.createDataFrame([(t,) for t in texts], "value string").withColumn("record_time", F.timestamp_seconds(F.lit(5)))
    found = {r.field: (r.type, r.batch_start.second) for r in field_types(values).collect()}
    assert found == {"a": ("double", 4), "b": ("string", 4), "_corrupt_record": ("string", 4)}
