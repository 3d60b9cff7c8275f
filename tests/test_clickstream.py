"""Clickstream operators on small inputs built here, including odd lines."""

import random
import re
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from quarry.functions.views import decode_views, invalid_views
from quarry.operators import clickstream as ops

T0 = datetime(2025, 6, 2, 0, 0, 0)
LOG_SCHEMA = "seq long, arrived_at timestamp, line string"


def test_decode_rules(spark):
    lines = [
        "/a\t200\t02139\t5",            # zip with a leading zero
        "/a\t200\t02139\t5\textra",     # fifth field ignored
        "/a\t200\t02139\t5\r",          # carriage return: invalid
        "/a\tOK\t02139\t5",             # status not a number
        "/a 200 02139 5",               # spaces instead of tabs
        "/a\t200\t021a9\t5",            # letters in the zip
        "/a\t200\t02139\t2147483648",   # beyond INT
        "",                             # empty line
        "\t-1\t0\t-7",                  # empty url, signed numbers: valid
    ]
    df = spark.createDataFrame([(i, T0, ln) for i, ln in enumerate(lines)], LOG_SCHEMA)
    good = {r.seq: (r.url, r.status, r.zip_code, r.user_id) for r in decode_views(df).collect()}
    assert good == {0: ("/a", 200, 2139, 5), 1: ("/a", 200, 2139, 5), 8: ("", -1, 0, -7)}
    assert sorted(r.seq for r in invalid_views(df).collect()) == [2, 3, 4, 5, 6, 7]


def views_df(spark, rows):
    return spark.createDataFrame(rows, "arrived_at timestamp, url string, status int, zip_code int, user_id int")


def test_active_users_windows_end_on_even_seconds(spark):
    rows = [(T0 + timedelta(seconds=s), "/", 200, 1, u) for s, u in ((1, 1), (1.5, 1), (3, 2), (100, 3))]
    got = {(r.window_end - T0).total_seconds(): r.active_users
           for r in ops.active_users(views_df(spark, rows)).collect() if r.window_end <= T0 + timedelta(seconds=30)}
    assert got[2] == 1 and all(got[e] == 2 for e in range(4, 17, 2)) and got[18] == 1
    assert set(got) == set(range(2, 19, 2))


def test_error_rate_flags_exactly_one_in_twenty(spark):
    rows = [(T0, "/", 404 if i == 0 else 200, 7, i) for i in range(20)]
    got = ops.error_rate_per_zip(views_df(spark, rows), 30, 2).collect()
    assert len(got) == 15 and all(r.flagged and r.errors == 1 and r.views == 20 for r in got)


def test_approx_distinct_is_exact_when_small_and_close_when_large(spark):
    # Made-up traffic: window sizes from 1 to 20000 distinct users.
    spans = [(k, n) for k, n in enumerate([1, 7, 60, 100, 101, 800, 3000, 9000, 20000])]
    df = spark.createDataFrame([(k, n) for k, n in spans], "k int, n int")
    views = (df.select("k", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("u"))
             .select((F.lit(T0).cast("timestamp") + F.expr("make_interval(0,0,0,0,0,0,k * 100)")).alias("arrived_at"),
                     F.lit("/").alias("url"), F.lit(200).alias("status"), F.lit(1).alias("zip_code"),
                     (F.col("u") * 7919 + F.col("k")).cast("int").alias("user_id")))
    exact = {r.window_start: r.active_users for r in ops.active_users(views).collect()}
    approx = {r.window_start: r.active_users_est for r in ops.active_users_approx(views).collect()}
    assert set(exact) == set(approx)
    errors = []
    for w, n in exact.items():
        if n <= 100:
            assert approx[w] == n
        else:
            errors.append(abs(approx[w] - n) / n)
    assert errors and max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_known_user_matches_caps_at_ten_per_batch(spark):
    rows = [(T0, "/", 200, 1, 4242)] * 25 + [(T0, "/", 200, 1, 1), (T0 + timedelta(seconds=1), "/", 200, 1, 2)]
    known = spark.createDataFrame([(4242, "crawler"), (4242, "CRAWLER"), (1, None), (2, "two")],
                                  "user_id int, name string")
    got = ops.known_user_matches(views_df(spark, rows), known).collect()
    per_batch = {}
    for r in got:
        per_batch.setdefault(r.batch_start, []).append(r.name)
    assert len(per_batch[T0]) == 10
    assert per_batch[T0 + timedelta(seconds=1)] == ["two"]


def test_sliding_counts_every_view_in_five_windows(spark):
    rows = [(T0 + timedelta(seconds=3.5), "/x", 200, 1, 1)]
    got = ops.views_per_url(views_df(spark, rows), 10, 2).collect()
    starts = sorted((r.window_start - T0).total_seconds() for r in got)
    assert starts == [-6, -4, -2, 0, 2] and all(r.views == 1 for r in got)


def test_window_totals_equal_a_count_per_window(spark):
    rng = random.Random(2)
    rows = [(T0 + timedelta(seconds=rng.choice([rng.uniform(0, 90), rng.uniform(3900, 4100)])), rng.choice(["/a", "/b", None]),
             rng.choice([200, 404]), rng.randint(1, 2), rng.randint(1, 3)) for _ in range(120)]
    got = {(r.window_end, r.zip_code): (r.views, r.errors) for r in ops.error_rate_per_zip(views_df(spark, rows)).collect()}
    ends = [T0 + timedelta(seconds=2 * k) for k in range(-5, 2200)]
    want = {}
    for end in ends:
        for t, _, status, code, _ in rows:
            if end - timedelta(seconds=30) <= t < end:
                views, errors = want.get((end, code), (0, 0))
                want[end, code] = views + 1, errors + (status != 200)
    assert got == want
    users = {r.window_end: r.active_users for r in ops.active_users(views_df(spark, rows)).collect()}
    seen = {end: len({r[4] for r in rows if end - timedelta(seconds=15) <= r[0] < end}) for end in ends}
    assert users == {end: n for end, n in seen.items() if n}


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_for_single_windows_arise_after_the_last_shuffle(spark):
    views = views_df(spark, [(T0, "/", 200, 1, 1)])
    for df in (ops.error_rate_per_zip(views), ops.views_per_url(views, 10, 2)):
        plan = plan_of(df)
        assert 0 < plan.index("explode(sequence") < plan.index("Exchange")


def test_board_shuffles_ticks_not_keys_per_tick(spark):
    views = views_df(spark, [(T0, "/", 200, 1, 1)])
    plan = plan_of(ops.traffic_board(views, spark.createDataFrame([(1,)], "user_id int")))
    dealt = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert dealt and not any("window_end" in by and "key" in by for by in dealt)
