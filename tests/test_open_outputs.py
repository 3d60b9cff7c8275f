"""Jobs whose rows are partly open (which matches, which rows) checked by their rules."""

import collections
import os

import pytest

from quarry.plans import clickstream, staff
from tests.conftest import data_root
from tests.oracle import duck

MATCHES = """
WITH parts AS (SELECT arrived_at, string_split(line, chr(9)) AS p FROM view_log),
v AS (
  SELECT epoch_us(arrived_at) // 1000000 AS s, TRY_CAST(p[4] AS INTEGER) AS user_id FROM parts
  WHERE len(p) >= 4
    AND regexp_full_match(p[2], '-?[0-9]+') AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL
    AND regexp_full_match(p[3], '-?[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
    AND regexp_full_match(p[4], '-?[0-9]+') AND TRY_CAST(p[4] AS INTEGER) IS NOT NULL
)
SELECT v.s, k.name FROM v JOIN known_users k USING (user_id)
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_popular_users_follow_the_rule(spark, folder):
    path = os.path.join(data_root(), folder)
    matches = collections.defaultdict(collections.Counter)
    for s, name in duck(path).execute(MATCHES).fetchall():
        matches[s][name] += 1
    got = collections.defaultdict(collections.Counter)
    for r in clickstream.popular_users_seen(spark, path).collect():
        got[int(r.batch_start.timestamp())][r.name] += 1
    assert set(got) == set(matches)
    for s, names in got.items():
        assert sum(names.values()) == min(10, sum(matches[s].values()))
        assert all(names[n] <= matches[s][n] for n in names)


def test_approximate_users_equal_exact_on_small_windows(spark, sf001):
    exact = {r.window_start: r.active_users for r in clickstream.active_user_count(spark, sf001).collect()}
    approx = {r.window_start: r.active_users_est for r in clickstream.active_user_count_approx(spark, sf001).collect()}
    assert approx == exact


def test_limit_rows_returns_whole_rows(spark, sf001):
    rows = staff.staff_limit_rows(spark, sf001, n=10).collect()
    assert len(rows) == 10 and len({r.username for r in rows}) == 10
    ordered = staff.staff_limit_rows(spark, sf001, n=3, order=["username"]).collect()
    everyone = sorted(r.username for r in spark.read.parquet(f"{sf001}/staff.parquet").collect())
    assert [r.username for r in ordered] == everyone[:3]
    assert staff.staff_limit_rows(spark, sf001, n=10 ** 6).count() == len(everyone)


def test_describe_reports_staff_columns(spark, sf001):
    got = [tuple(r) for r in staff.staff_describe(spark, sf001).collect()]
    assert got == [(1, "username", "bigint", True), (2, "employee_name", "string", True),
                   (3, "dept", "string", True), (4, "salary", "bigint", True), (5, "age", "int", True),
                   (6, "favorite_color", "string", True), (7, "favorite_numbers", "array<int>", True)]


def test_typed_projection_fails_on_missing_field(spark, sf001):
    from quarry.operators.relational import MissingFieldError, bind_record

    with pytest.raises(MissingFieldError):
        bind_record(spark.read.parquet(f"{sf001}/staff.parquet"), [("name", "employee_nam", "string")])


def test_shared_view_refuses_a_taken_name(spark, sf001):
    staff.staff_shared_view(spark, sf001)
    with pytest.raises(Exception):
        staff.staff_shared_view(spark, sf001, replace=False)


def test_sql_mean_groups_and_nan(spark, sf001):
    import math

    from pyspark.sql import functions as F

    from quarry.functions.aggregates import average_salary, partial_average_sql, register_average_salary

    by_dept = {r.dept: r.average_salary for r in staff.average_salary_sql(spark, sf001, group_by="dept").collect()}
    native = {r.dept: r.a for r in spark.read.parquet(f"{sf001}/staff.parquet").groupBy("dept")
              .agg(average_salary("salary").alias("a")).collect()}
    assert by_dept.keys() == native.keys() and None in by_dept
    assert all(math.isclose(by_dept[k], native[k]) or (math.isnan(by_dept[k]) and math.isnan(native[k]))
               for k in native)
    register_average_salary(spark)
    spark.createDataFrame([(1, None), (2, None)], "id long, salary long").createOrReplaceTempView("no_salary")
    assert math.isnan(spark.sql("SELECT averageSalary(salary) AS a FROM no_salary").collect()[0].a)
    assert math.isnan(spark.sql(partial_average_sql("no_salary", "salary")).collect()[0].average_salary)
    assert math.isnan(spark.table("no_salary").agg(average_salary(F.col("salary"))).collect()[0][0])


def test_schema_inference_reports_wire_fields(spark, sf001):
    from quarry.plans import orders

    rows = orders.order_schema_inference(spark, sf001).collect()
    assert len({(r.batch_start, r.field) for r in rows}) == len(rows)
    assert all(r.batch_start.second % 2 == 0 and r.batch_start.microsecond == 0 for r in rows)
    types = {r.field: r.type for r in rows}
    for name in ("user_id", "order_id", "categroy_id", "product_id", "product_num", "amount"):
        assert types[name] == "string"


def test_console_preview_prints_batches_and_keeps_rows(spark, sf0001, capsys):
    from quarry.plans import text

    rows = text.batch_console_preview(spark, sf0001, rows=5)
    assert "-------- batch 0 --------" in capsys.readouterr().out
    assert sorted(r.line_id for r in rows.collect()) == sorted(
        r.line_id for r in text.timed_lines_decode(spark, sf0001).collect())
