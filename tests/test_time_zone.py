"""Results are the same whatever the session time zone."""

from quarry.plans import clickstream


def test_hourly_report_ignores_session_zone(spark, sf0001):
    utc = sorted(tuple(r) for r in clickstream.hourly_url_report(spark, sf0001).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = sorted(tuple(r) for r in clickstream.hourly_url_report(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
