"""Publishing rows to a message topic.

Records are keyless (null key) with the row's text as value.  With brokers given, rows go
to Kafka with ``acks=all`` and unbounded retries (at-least-once: a retried send may
repeat, never drop).  Without brokers – a laptop or a test – the same records are
appended to a folder with the topic's record columns, so downstream code is exercised
unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "2147483647",
    "kafka.enable.idempotence": "true",
    "kafka.max.in.flight.requests.per.connection": "5",
}


def keyless_records(df: DataFrame, value_col: str) -> DataFrame:
    return df.select(F.lit(None).cast("string").alias("key"), F.col(value_col).alias("value"))


def publish(df: DataFrame, value_col: str, topic: str, brokers: str | None = None,
            folder: str | None = None, options: dict[str, str] | None = None) -> None:
    """Write ``value_col`` of every row as one keyless record of ``topic``."""
    records = keyless_records(df, value_col)
    if brokers:
        writer = (records.write.format("kafka")
                  .option("kafka.bootstrap.servers", brokers).option("topic", topic))
        for key, value in {**PRODUCER_OPTIONS, **(options or {})}.items():
            writer = writer.option(key, value)
        writer.save()
        return
    if not folder:
        raise ValueError("publish needs brokers or a folder")
    records.withColumn("topic", F.lit(topic)).write.mode("append").parquet(f"{folder}/{topic}")


def publish_stream(stream: DataFrame, value_col: str, topic: str, brokers: str,
                   checkpoint_dir: str, options: dict[str, str] | None = None):
    """Continuously publish a streaming DataFrame; progress lives in ``checkpoint_dir``."""
    writer = (keyless_records(stream, value_col).writeStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers).option("topic", topic)
              .option("checkpointLocation", checkpoint_dir))
    for key, value in {**PRODUCER_OPTIONS, **(options or {})}.items():
        writer = writer.option(key, value)
    return writer.start()
