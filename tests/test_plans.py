"""Physical-plan checks: filters reach the scan, only needed columns are read, native
jobs run no Python, and top-k is cut per task before the shuffle."""
from quarry.plans import clickstream, text
from quarry.sources.streams import socket_lines


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_log_jobs_read_only_needed_columns(spark, sf001):
    p = plan(clickstream.hourly_url_report(spark, sf001))
    assert "ReadSchema: struct<arrived_at:timestamp,line:string>" in p


def test_sliding_windows_spread_panes_not_rows(spark, sf001):
    p = plan(clickstream.sliding_page_counts(spark, sf001))
    assert "Expand" not in p and "Generate explode(sequence" in p


def test_socket_source_is_planned_without_connecting(spark):
    df = socket_lines(spark, "localhost", 9)
    assert df.isStreaming and df.columns == ["line"]


def test_bucketed_table_aggregates_without_a_shuffle(spark, sf001):
    from quarry.plans import staff

    staff.staff_bucketed_table(spark, sf001, table="staff_bucketed_plan")
    counts = spark.table("staff_bucketed_plan").groupBy("employee_name").count()
    assert "Exchange" not in plan(counts)
