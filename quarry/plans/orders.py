"""Order-topic jobs over ``order_messages(topic, log_partition, log_offset, record_time, value)``.

The table holds the records of the ``user_order`` topic as a stream source returns them;
streaming jobs replay it file by file exactly as they would consume the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.orders import (ORDER_COLUMNS, decode_orders, distinct_messages, encode_order,
                                     with_order_columns)
from quarry.functions.orders import order_row_key as row_key_of
from quarry.operators import orders as ops
from quarry.plans.clickstream import user_visits, views
from quarry.session import run_dir
from quarry.sources.files import read_split, write_split_by_validity
from quarry.sources.streams import replay_table
from quarry.sources.tables import read_table
from quarry.sources.topics import publish
from quarry.streaming.compaction import compact, read_merged
from quarry.streaming.minutes import follow_users
from quarry.streaming.runner import read_batches, run_stream
from quarry.streaming.topic_table import land_topic, topic_fields

MESSAGES = "order_messages"
DECODED = ["log_partition", "log_offset", "record_time", *ORDER_COLUMNS]


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-topic records of ``data_dir``, as a table."""
    return read_table(spark, data_dir, MESSAGES)


def order_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed orders of the distinct valid messages; invalid ones go to the quarantine side.

    One pass decodes every distinct message and writes accepted and rejected messages as
    the two validity partitions of one table; the accepted side is returned.
    """
    out = f"{run_dir(spark, 'order_decode')}/messages"
    decoded = with_order_columns(distinct_messages(messages(spark, data_dir)))
    keep = ["topic", "log_partition", "log_offset", "record_time", "value", *ORDER_COLUMNS]
    write_split_by_validity(decoded, out, keep)
    schema = decoded.select(*keep).schema
    return read_split(spark, out, schema).select(*DECODED)


def order_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest-first row key of each distinct valid message."""
    orders = decode_orders(distinct_messages(messages(spark, data_dir)))
    return orders.select("log_partition", "log_offset", "user_id",
                         row_key_of(F.col("user_id"), F.col("record_time")).alias("row_key"))


def order_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded orders re-encoded as wire messages."""
    orders = decode_orders(distinct_messages(messages(spark, data_dir)))
    return orders.select("log_partition", "log_offset", encode_order(orders).alias("message"))


def order_publish(spark: SparkSession, data_dir: str, brokers: str | None = None,
                  topic: str = "user_order_clean") -> DataFrame:
    """Publish the encoded orders as keyless records and read the topic back.

    ``brokers`` (Kafka bootstrap servers) come from the caller; without them the records
    go to a topic folder under the shared folder.
    """
    encoded = order_encode(spark, data_dir)
    out = run_dir(spark, "order_publish")
    publish(encoded, "message", topic, brokers=brokers, folder=out)
    if brokers:
        back = (spark.read.format("kafka").option("kafka.bootstrap.servers", brokers)
                .option("subscribe", topic).load().select(F.col("value").cast("string").alias("message")))
        return back
    return spark.read.parquet(f"{out}/{topic}").select(F.col("value").alias("message"))


def category_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units, amount and distinct users per category."""
    return ops.category_totals(messages(spark, data_dir))


def hourly_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order volume per UTC hour of record time."""
    return ops.hourly_totals(messages(spark, data_dir))


def order_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entry per order, however often producers sent it."""
    return ops.order_ledger(messages(spark, data_dir))


def order_last_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid order with the page its buyer viewed last before ordering."""
    return ops.with_last_view(messages(spark, data_dir), views(spark, data_dir))


def visit_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, buying visits, orders and revenue by entry page."""
    return ops.conversion(messages(spark, data_dir), user_visits(spark, data_dir))


def late_order_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition, valid messages whose record time is behind an earlier message."""
    return ops.late_order_share(messages(spark, data_dir))


AUDIT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("log_partition", T.IntegerType()),
    T.StructField("from_offset", T.LongType()), T.StructField("until_offset", T.LongType()),
])


def ingest_orders(spark: SparkSession, stream: DataFrame, out: str) -> None:
    """Consume an order stream into a wide-column order table.

    Per micro-batch: drop redelivered copies, quarantine messages that do not decode,
    write the six cells of each valid order under the batch's own folder (a replayed
    batch overwrites, so the sink is idempotent) and append the consumed offset ranges
    to the audit table.  Progress lives in ``out/_checkpoint``: rerunning resumes where
    the last completed batch ended.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = with_order_columns(distinct_messages(batch)).persist()  # each message is decoded once
        (batch.where(~F.col("valid")).select("topic", "log_partition", "log_offset", "record_time", "value")
         .write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}"))
        valid = batch.where("valid").withColumn("row_key", row_key_of(F.col("user_id"), F.col("record_time")))
        cells = ops.order_cells(valid)
        cells.write.mode("overwrite").parquet(f"{out}/cells/batch_id={batch_id}")
        ops.offset_ranges(batch).write.mode("overwrite").parquet(f"{out}/audit/batch_id={batch_id}")
        batch.unpersist()

    run_stream(stream, f"{out}/_checkpoint", write)


CELL_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()), T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()), T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()), T.StructField("value", T.StringType()),
])


def ingested_table(spark: SparkSession, out: str) -> DataFrame:
    """The order table as readers see it: the newest write of every cell."""
    return read_merged(spark, f"{out}/cells", CELL_SCHEMA, ops.newest_order_cells)


def compact_orders(spark: SparkSession, out: str) -> None:
    """Fold the batches ingested so far into one table in the order of row keys."""
    compact(spark, f"{out}/cells", CELL_SCHEMA, ops.newest_order_cells, ["row_key", "family", "qualifier"])


def order_ingest_upsert(spark: SparkSession, data_dir: str,
                        out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream the topic from its earliest offset into the order table; return its cells."""
    out = out or run_dir(spark, "order_ingest_upsert")
    ingest_orders(spark, replay_table(spark, data_dir, MESSAGES, files_per_batch), out)
    compact_orders(spark, out)
    return ingested_table(spark, out).select("row_key", "family", "qualifier", "value")


def order_offset_audit(spark: SparkSession, data_dir: str,
                       out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Offset ranges consumed per topic partition, appended per batch and then merged."""
    out = out or run_dir(spark, "order_offset_audit")
    stream = replay_table(spark, data_dir, MESSAGES, files_per_batch, columns=["topic", "log_partition", "log_offset"])

    def write(batch: DataFrame, batch_id: int) -> None:
        ops.offset_ranges(batch).write.mode("overwrite").parquet(f"{out}/audit/batch_id={batch_id}")

    run_stream(stream, f"{out}/_checkpoint", write)
    return ops.combine_ranges(read_batches(spark, f"{out}/audit", AUDIT_SCHEMA))


def order_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and types of the order messages in each two seconds of record time."""
    return ops.field_types(messages(spark, data_dir))


def order_topic_table(spark: SparkSession, data_dir: str,
                      out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Land the topic as a table with a column for each JSON field; return its contents by field."""
    out = out or run_dir(spark, "order_topic_table")
    land_topic(replay_table(spark, data_dir, MESSAGES, files_per_batch, columns=["topic", "log_partition", "log_offset", "value"]), out)
    return topic_fields(spark, out)


def known_user_minutes(spark: SparkSession, data_dir: str,
                       out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """What each known user views and orders per minute, from the log and the topic as running streams."""
    log = replay_table(spark, data_dir, "view_log", files_per_batch, columns=["arrived_at", "line"])
    topic = replay_table(spark, data_dir, MESSAGES, files_per_batch)
    known = read_table(spark, data_dir, "known_users", ["user_id", "name"])
    return follow_users(log, topic, known, out or run_dir(spark, "known_user_minutes"))
