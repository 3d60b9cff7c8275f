"""Follow known users across two running streams: the page-view log and the order topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.orders import MESSAGE_KEY, decode_orders
from quarry.functions.views import decode_views
from quarry.operators.windows import tumbling_start
from quarry.streaming.compaction import compact, read_merged
from quarry.streaming.delivery import first_deliveries
from quarry.streaming.runner import run_stream

COUNTS = "minute_start timestamp, user_id int, views long, errors long, orders long, amount double"
MEASURES = ["views", "errors", "orders", "amount"]


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("minute_start", "user_id").agg(*[F.sum(m).alias(m) for m in MEASURES])


def _schema() -> T.StructType:
    return T.StructType.fromDDL(COUNTS)


def follow_users(log: DataFrame, messages: DataFrame, known: DataFrame, out: str) -> DataFrame:
    """Views, errors, orders and amount per minute of the users in ``known(user_id, name)``.

    Both inputs are streams.  They are united into one, so either may start first or pause, and one
    checkpoint covers both.  Each batch writes its own counts, which readers add up, so a
    view or order counts in its minute however late it comes.  Rerun with the same ``out`` to
    resume; :func:`compact_minutes` folds finished batches.
    """
    users = known.groupBy("user_id").agg(F.min("name").alias("name"))
    both = log.select(F.col("arrived_at").alias("time"), "line").unionByName(
        messages.select(*MESSAGE_KEY, F.col("record_time").alias("time"), "value"), allowMissingColumns=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        save = lambda df, part: df.write.mode("overwrite").parquet(f"{out}/{part}/batch_id={batch_id}")
        views = decode_views(batch.where("topic is null"), keep=["time"]).select(
            "time", F.col("user_id").cast("string").alias("user"), F.lit(1).cast("long").alias("views"),
            (F.col("status") != 200).cast("long").alias("errors"))
        sent = batch.where("topic is not null").select(*MESSAGE_KEY, "time", "value")
        save(sent.select(*MESSAGE_KEY).distinct(), "taken")
        orders = decode_orders(first_deliveries(sent, f"{out}/taken", batch_id), keep=["time"]).select(
            "time", F.col("user_id").alias("user"), F.lit(1).cast("long").alias("orders"), "amount")
        # Counted before they meet the list, so a crawler's views never gather in one task.
        counts = (views.unionByName(orders, allowMissingColumns=True)
                  .groupBy(tumbling_start("time", 60).alias("minute_start"), "user")
                  .agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES]))
        named = users.select("user_id", F.col("user_id").cast("string").alias("user"))
        save(counts.join(named, "user").select("minute_start", "user_id", *MEASURES), "counts")

    run_stream(both, f"{out}/_checkpoint", write)
    counts = read_merged(log.sparkSession, f"{out}/counts", _schema(), _summed)
    return counts.join(users, "user_id").select("minute_start", "user_id", "name", *MEASURES)


def compact_minutes(spark, out: str) -> None:
    """Fold the counts of the batches so far into one table in the order of time."""
    compact(spark, f"{out}/counts", _schema(), _summed, ["minute_start", "user_id"])
