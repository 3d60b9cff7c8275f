"""Order-stream metrics and the wide-column layout of orders.

Inputs are message rows ``topic, log_partition, log_offset, record_time, value``;
redelivered copies share (topic, partition, offset) and are dropped first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.common import floor_div
from quarry.functions.json_fields import json_shapes, united_type
from quarry.functions.orders import (MESSAGE_KEY, ORDER_COLUMNS, decode_orders, distinct_messages,
                                     with_order_columns)
from quarry.operators.joins import latest_before
from quarry.operators.windows import tumbling_start

# family, qualifier and the decoded column holding each cell of an order row.
ORDER_CELLS = [
    ("order", "user_id", "user_id"),
    ("order", "order_id", "order_id"),
    ("order", "categroy_id", "category_id"),
    ("order", "amount", "amount_text"),
    ("product", "product_id", "product_id"),
    ("product", "product_num", "product_num"),
]
POSITION = ["log_partition", "log_offset"]


def order_cells(orders: DataFrame) -> DataFrame:
    """Six cells per keyed order: ``row_key, family, qualifier, value`` plus log position."""
    cells = F.array(*[F.struct(F.lit(fam).alias("family"), F.lit(q).alias("qualifier"),
                               F.col(src).cast("string").alias("value"))
                      for fam, q, src in ORDER_CELLS])
    return orders.select("row_key", *POSITION, F.inline(cells))


def newest_order_cells(cells: DataFrame) -> DataFrame:
    """Resolve cells written by several messages: the greatest (partition, offset) wins."""
    winner = F.max(F.struct(*POSITION, "value")).alias("_cell")
    return cells.groupBy("row_key", "family", "qualifier").agg(winner).select("row_key", "family", "qualifier", "_cell.*")


def category_totals(messages: DataFrame) -> DataFrame:
    """Orders, units, amount and distinct users per category over distinct valid messages."""
    orders = decode_orders(distinct_messages(messages), keep=[])
    return orders.groupBy("category_id").agg(
        F.count("*").alias("orders"),
        F.sum(F.col("product_num").cast("long")).alias("units"),
        F.sum("amount").alias("amount"),
        F.countDistinct("user_id").alias("distinct_users"))


def order_ledger(messages: DataFrame) -> DataFrame:
    """One entry per order: producers that retry send the same six fields at a new position.

    ``messages`` counts the valid messages of the order, ``first_sent`` and ``last_sent`` are
    their earliest and latest record times.
    """
    orders = decode_orders(messages, keep=[*MESSAGE_KEY, "record_time"]).distinct()
    return orders.groupBy(*ORDER_COLUMNS).agg(
        F.count("*").alias("messages"), F.min("record_time").alias("first_sent"),
        F.max("record_time").alias("last_sent"))


def with_last_view(messages: DataFrame, views: DataFrame) -> DataFrame:
    """Each valid order with the page its buyer viewed last before it was sent."""
    orders = decode_orders(messages, keep=[*MESSAGE_KEY, "record_time"]).select(
        *MESSAGE_KEY, "record_time", "user_id", "order_id").distinct()
    viewed = views.withColumn("user_id", F.col("user_id").cast("string"))
    return latest_before(orders, viewed, "user_id", "user_id", "record_time", ["arrived_at", "seq", "url"]).select(
        *orders.columns, F.col("latest.seq").alias("view_seq"), F.col("latest.arrived_at").alias("viewed_at"),
        F.col("latest.url").alias("url"))


def conversion(messages: DataFrame, visits: DataFrame, silence_s: int = 1800) -> DataFrame:
    """Visits, visits with an order, orders and amount by the page on which visits began.

    An order belongs to the visit under way, or to one that ended at most ``silence_s`` seconds
    before.  Orders outside all visits share one row without a page.
    """
    orders = order_ledger(messages).select("user_id", "amount", "first_sent")
    keyed = visits.withColumn("user_id", F.col("user_id").cast("string"))
    placed = latest_before(orders, keyed, "user_id", "user_id", "first_sent", ["started_at", "ended_at", "entry_url"], silence_s)
    pause = F.unix_micros("first_sent") - F.unix_micros("latest.ended_at")
    visit = F.when(pause <= silence_s * 1_000_000, F.struct("user_id", "latest.started_at", "latest.entry_url"))
    bought = placed.groupBy(visit.alias("visit")).agg(F.count("*").alias("orders"), F.sum("amount").alias("amount"))
    zero = F.lit(0).cast("long")
    parts = visits.groupBy("entry_url").agg(F.count("*").alias("visits")).select(
        "entry_url", "visits", zero.alias("buying"), zero.alias("orders"), F.lit(0.0).alias("amount"))
    parts = parts.union(bought.select("visit.entry_url", zero, F.col("visit").isNotNull().cast("long"), "orders", "amount"))
    return parts.groupBy("entry_url").agg(F.sum("visits").alias("visits"), F.sum("buying").alias("buying_visits"),
                                          F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))


def hourly_totals(messages: DataFrame) -> DataFrame:
    """Orders, units, amount and distinct users per UTC hour of record time."""
    orders = decode_orders(distinct_messages(messages), keep=["record_time"])
    return orders.groupBy(tumbling_start("record_time", 3600).alias("hour_start")).agg(
        F.count("*").alias("orders"),
        F.sum(F.col("product_num").cast("long")).alias("units"),
        F.sum("amount").alias("amount"),
        F.countDistinct("user_id").alias("distinct_users"))


def field_types(messages: DataFrame, batch_s: int = 2) -> DataFrame:
    """``batch_start, field, type``: the JSON fields sent in each interval of record time.

    Equal shapes are united before they are shuffled, so an interval costs a few rows per task.
    """
    fields = messages.select(tumbling_start("record_time", batch_s).alias("batch_start"), F.inline(json_shapes("value")))
    found = fields.groupBy("batch_start", "field").agg(F.collect_set("shape").alias("shapes"))
    return found.select("batch_start", "field", united_type("shapes").alias("type"))


def offset_ranges(messages: DataFrame, block_offsets: int = 1 << 20) -> DataFrame:
    """Runs of consecutive offsets per topic partition: ``from_offset, until_offset``.

    Runs are found within blocks of ``block_offsets`` offsets, so that no task orders a whole
    partition; a run that crosses blocks is listed in parts.
    """
    seen = messages.select(*MESSAGE_KEY).distinct().withColumn("_block", floor_div(F.col("log_offset"), block_offsets))
    rank = F.row_number().over(Window.partitionBy("topic", "log_partition", "_block").orderBy("log_offset"))
    return (seen.withColumn("_run", F.col("log_offset") - rank).groupBy("topic", "log_partition", "_block", "_run")
            .agg(F.min("log_offset").alias("from_offset"), (F.max("log_offset") + 1).alias("until_offset"))
            .drop("_block", "_run"))


def combine_ranges(ranges: DataFrame) -> DataFrame:
    """Offsets consumed per topic partition, from the runs of any number of batches.

    Runs overlap where a record was delivered again in a later batch; each offset counts once.
    """
    before = (Window.partitionBy("topic", "log_partition").orderBy("from_offset", "until_offset")
              .rowsBetween(Window.unboundedPreceding, -1))
    covered = F.greatest("from_offset", F.max("until_offset").over(before))
    fresh = ranges.withColumn("_new", F.greatest(F.lit(0), F.col("until_offset") - covered))
    merged = fresh.groupBy("topic", "log_partition").agg(
        F.min("from_offset").alias("from_offset"),
        F.max("until_offset").alias("until_offset"),
        F.sum("_new").alias("records"))
    return merged.withColumn("gaps", F.col("until_offset") - F.col("from_offset") - F.col("records"))


def late_messages(messages: DataFrame, block_offsets: int = 1 << 20) -> DataFrame:
    """Flag messages whose record time is earlier than that of some earlier message.

    Adds ``earlier_max`` (latest record time at a smaller offset of the partition) and
    ``late``.  A partition of a log can hold billions of messages, so the running maximum
    is a two-level scan instead of one window over the partition: offsets are cut into
    blocks of ``block_offsets``; a window inside each block gives the running maximum
    there and the block's maximum, a window over the small table of block maxima gives
    each block its carry-in from earlier blocks, and a join adds it back.  No
    task ever holds more than one block, and both windows read the same shuffle.
    """
    block = F.floor(F.col("log_offset") / F.lit(block_offsets)).cast("long")
    in_block = Window.partitionBy("log_partition", "_block")
    scanned = (messages.withColumn("_block", block)
               .withColumn("_within", F.max("record_time").over(
                   in_block.orderBy("log_offset").rowsBetween(Window.unboundedPreceding, -1)))
               .withColumn("_bmax", F.max("record_time").over(in_block)))
    per_block = scanned.groupBy("log_partition", "_block").agg(F.max("_bmax").alias("_bmax"))
    before_block = Window.partitionBy("log_partition").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = per_block.select(F.col("log_partition").alias("_cp"), F.col("_block").alias("_cb"),
                             F.max("_bmax").over(before_block).alias("_carry"))
    # A null-safe condition keeps the optimizer from adding a filter to one branch only,
    # so both branches canonicalise alike and share one shuffle of the messages.
    on = F.col("log_partition").eqNullSafe(F.col("_cp")) & F.col("_block").eqNullSafe(F.col("_cb"))
    joined = scanned.join(carry, on, "left").drop("_cp", "_cb")
    earlier = F.greatest(F.col("_carry"), F.col("_within"))
    return (joined.withColumn("earlier_max", earlier)
            .withColumn("late", F.coalesce(F.col("record_time") < F.col("earlier_max"), F.lit(False)))
            .drop("_block", "_carry", "_within", "_bmax"))


def late_order_share(messages: DataFrame, block_offsets: int = 1 << 20) -> DataFrame:
    """Per partition: valid messages, late ones and the largest lateness in ms."""
    flagged = late_messages(
        with_order_columns(distinct_messages(messages))
        .select("log_partition", "log_offset", "record_time", "valid"), block_offsets)
    lag = F.unix_millis("earlier_max") - F.unix_millis("record_time")
    valid = flagged.where("valid")
    return valid.groupBy("log_partition").agg(
        F.count("*").alias("messages"),
        F.count_if("late").alias("late"),
        F.max(F.when(F.col("late"), lag)).alias("max_lag_ms"))
