"""Decoders and tokenizers on odd rows built here (all values are made up for the tests)."""

from datetime import datetime

from pyspark.sql import functions as F

from quarry.functions.common import floor_div
from quarry.functions.orders import decode_orders, encode_order, invalid_orders, order_row_key
from quarry.functions.people import invalid_people, parse_people, parse_with_names
from quarry.functions.text import jvm_token_count, tokenize
from quarry.functions.timed import decode_timed_lines, invalid_timed_lines

T0 = datetime(2025, 6, 2, 0, 0, 0)


def test_timed_lines(spark):
    lines = ["1748822428827 wel v41286", "1748822433002 ka", "1748866252024, the, v61199",
             "1748901919236:ixbel:v28512", " 1748822428827 lead", "t1748836785469 anyony v1",
             "", "1748822428827", "99999999999999999999 big x", "1748822428827 café v9",
             "1748822428827  double  space extra tokens"]
    df = spark.createDataFrame([(i, 1, T0, ln) for i, ln in enumerate(lines)],
                               "line_id long, channel int, received_at timestamp, line string")
    got = {r.line_id: (r.key, r.value) for r in decode_timed_lines(df).collect()}
    assert got == {0: ("wel", "v41286"), 1: ("ka", None), 2: ("the", "v61199"), 3: ("ixbel", "v28512"),
                   9: ("caf", "v9"), 10: ("double", "space")}
    assert sorted(r.line_id for r in invalid_timed_lines(df).collect()) == [4, 5, 6, 7, 8]
    counts = [r.n for r in df.select(jvm_token_count(F.col("line")).alias("n")).orderBy("line_id").collect()]
    assert counts[:5] == [3, 2, 3, 3, 3] and counts[6] == 1 and counts[7] == 1


def test_tokenize_keep_empty(spark):
    df = spark.createDataFrame([(1, "...hello, world."), (2, "..."), (3, "a")], "line_id long, line string")
    plain = [(r.line_id, r.position, r.word) for r in tokenize(df).orderBy("line_id", "position").collect()]
    assert plain == [(1, 1, "hello"), (1, 2, "world"), (3, 1, "a")]
    kept = [(r.line_id, r.position, r.word) for r in tokenize(df, keep_empty=True).orderBy("line_id", "position").collect()]
    assert kept == [(1, 1, ""), (1, 2, "hello"), (1, 3, "world"), (3, 1, "a")]


GOOD = '{"user_id":"7","order_id":"o1","categroy_id":"007","product_id":"p","product_num":"3","amount":"12.50"}'


def messages(spark, values):
    rows = [("user_order", 0, i, T0, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, log_partition int, log_offset long, record_time timestamp, value string")


def test_order_validity(spark):
    values = [
        GOOD,
        ' { "amount" : "1" , "product_num":"1","extra":[1,2], "product_id":"p","categroy_id":"1",'
        '"order_id":"o","user_id":"u" } ',
        "{'user_id':'7','order_id':'o1','categroy_id':'1','product_id':'p','product_num':'3','amount':'1'}",
        "12345",
        GOOD[:-5],
        GOOD.replace('"12.50"', '"N/A"'),
        None,
        GOOD.replace('"product_num":"3",', ""),
        GOOD.replace('"3"', "3"),
        GOOD.replace('"user_id":"7"', '"user_id":""'),
        GOOD.replace('"007"', '"2147483648"'),
    ]
    df = messages(spark, values)
    ok = {r.log_offset: (r.category_id, r.product_num, r.amount) for r in decode_orders(df).collect()}
    assert ok == {0: (7, 3, 12.5), 1: (1, 1, 1.0)}
    assert sorted(r.log_offset for r in invalid_orders(df).collect()) == list(range(2, 11))


def test_encode_round_trips(spark):
    df = messages(spark, [GOOD, GOOD.replace('"12.50"', '"0.1"').replace('"o1"', '"o\\"q"')])
    decoded = decode_orders(df)
    encoded = decoded.select("log_offset", encode_order(decoded).alias("value"))
    first = encoded.where("log_offset = 0").collect()[0].value
    assert first == ('{"user_id":"7","order_id":"o1","categroy_id":"7","product_id":"p",'
                     '"product_num":"3","amount":"12.5"}')
    again = decode_orders(encoded.select(F.lit("t").alias("topic"), F.lit(0).alias("log_partition"),
                                         "log_offset", F.lit(T0).alias("record_time"), "value"))
    cols = ["log_offset", "user_id", "order_id", "category_id", "product_id", "product_num", "amount"]
    assert sorted(again.select(*cols).collect()) == sorted(decoded.select(*cols).collect())


def test_row_key_sorts_newest_first(spark):
    df = spark.createDataFrame([("7", datetime(2025, 6, 2, 0, 0, 1)), ("7", datetime(2025, 6, 2, 0, 0, 2))],
                               "user_id string, t timestamp")
    keys = [r.k for r in df.select(order_row_key(F.col("user_id"), F.col("t")).alias("k")).collect()]
    assert keys[0] == "7" + str(9223372036854775807 - 1748822401000)
    assert sorted(keys)[0] == keys[1]
    early = spark.createDataFrame([("1", datetime(1969, 12, 31, 23, 59, 59))], "user_id string, t timestamp")
    key = early.select(order_row_key(F.col("user_id"), F.col("t")).alias("k")).collect()[0].k
    assert key == "1" + str(9223372036854775807 + 1000)


def test_person_lines(spark):
    lines = ["Ann, 30", "  Bo ,   18  ", "Cy,19", "Di, -4", "Ed, unknown", "Fay, 20, Fay", "", "Gus"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = {r.line_id: (r.name, r.age) for r in parse_people(df).collect()}
    assert got == {0: ("Ann", 30), 1: ("  Bo ", 18), 2: ("Cy", 19), 3: ("Di", -4), 5: ("Fay", 20)}
    assert sorted(r.line_id for r in invalid_people(df).collect()) == [4, 6, 7]
    named = {r.line_id: (r.name, r.age) for r in parse_with_names(df, ["name", "age"]).collect()}
    assert named[1] == ("Bo", "18") and named[4] == ("Ed", "unknown") and 6 not in named and 7 not in named


def test_division_is_exact_beyond_double_precision(spark):
    values = [9_007_199_254_740_993_999, -9_007_199_254_740_993_001, -1, 0, 999]
    rows = spark.createDataFrame([(v,) for v in values], "v long").select("v", floor_div(F.col("v"), 1000).alias("q"))
    assert all(r["q"] == r["v"] // 1000 for r in rows.collect())


def test_field_types_fit_all_values_of_an_interval(spark):
    """Made-up messages in two intervals of two seconds, some of them no JSON objects."""
    from datetime import datetime

    from quarry.operators.orders import field_types

    values = [(0, '{"a": 1, "b": [1, 2.5], "c": {"y": "t", "x": null}, "e": null}'), (0, "{'a': 2.5, 'b': [], 'c': {'z': true}}"),
              (1, '{"a": 99999999999999999999, "d": [{"k": 1}, {"k": "s", "l": []}]}'), (1, "12"), (1, None), (1, "  "),
              (2, '{"a": "x", "b": ["t"]}'), (3, '{"a": 1, "b": [[1]]}'), (3, '{"a": 1, "b": [[1]]}')]
    rows = [(datetime(2025, 6, 2, 12, 0, s), v) for s, v in values]
    got = field_types(spark.createDataFrame(rows, "record_time timestamp, value string").repartition(3))
    assert sorted((r.batch_start.second, r.field, r.type) for r in got.collect()) == [
        (0, "_corrupt_record", "string"), (0, "a", "double"), (0, "b", "array<double>"),
        (0, "c", "struct<x:string,y:string,z:boolean>"), (0, "d", "array<struct<k:string,l:array<string>>>"), (0, "e", "string"),
        (2, "a", "string"), (2, "b", "array<string>")]
