"""The clickstream board as a stream: every tick is published once, when it is complete.

Views may arrive out of order, by ``lateness_s`` seconds at most.  So a tick is complete when a view
that much younger has arrived.  Until then its views are kept as partial counts per pane of a
second or two, which later batches add to.  Panes expire when their last tick is published: the
work of a batch depends on its own views and on the lateness, not on how long the stream has run.

Views that come later than that count only for the ticks still open; ``late_views`` counts those
that have come too late for all of their ticks.

Folders are named by the batch, so a batch that is replayed after a failure publishes the same
ticks in the same place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.common import floor_div
from quarry.functions.views import decode_views
from quarry.operators.clickstream import TS, board_of, merged_panes, traffic_panes
from quarry.streaming.runner import latest_batch, read_batches, run_stream

# Microseconds between ticks, and how many ticks a view belongs to.
STEP = 2_000_000
TICKS = 15

PANES = "kind string, pane long, key string, views long, errors long"
CLOCK = "published long, newest long, late_views long"


def _tick(time: str) -> Column:
    """The last tick at or before a time, as steps since the epoch."""
    return floor_div(F.unix_micros(F.col(time)), STEP)


def _open_panes(panes: DataFrame, published: int | None) -> DataFrame:
    """Panes that count for ticks after ``published``."""
    if published is None:
        return panes
    start = F.when(F.col("kind") == "user", floor_div(F.col("pane") + 1, 2)).otherwise(F.col("pane"))
    return panes.where(start + TICKS > published)


def _since(board: DataFrame, published: int | None) -> DataFrame:
    return board if published is None else board.where(_tick("tick") > published)


def live_board(log: DataFrame, known: DataFrame, out: str, lateness_s: int) -> DataFrame:
    """Publish the board of a stream of log lines under ``out``; returns all ticks so far.

    Rerun with the same ``out`` to resume.  Ticks that are not complete when the stream stops
    are in the result, but they are published by the run that completes them.
    """
    spark = log.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        folder = lambda part, number: f"{out}/{part}/batch_id={number}"
        panes = traffic_panes(decode_views(batch, keep=[TS]))
        published = newest = None
        if batch_id:
            published, newest, _ = session.read.schema(CLOCK).parquet(folder("clock", batch_id - 1)).first()
            earlier = session.read.schema(PANES).parquet(folder("panes", batch_id - 1))
            panes = merged_panes(_open_panes(earlier, published).union(panes))
        panes.write.mode("overwrite").parquet(folder("panes", batch_id))

        panes = session.read.schema(PANES).parquet(folder("panes", batch_id))
        late = _late_views(panes, published)
        last = panes.where("kind = 'url'").agg(F.max("pane")).first()[0]  # panes and ticks have the same length
        newest = max((n for n in (newest, last) if n is not None), default=None)
        complete = None if newest is None else max(newest - -(-lateness_s * 1_000_000 // STEP), published or 0)
        due = _since(board_of(_open_panes(panes, published), known), published)
        due = due.where(_tick("tick") <= F.lit(complete)) if complete is not None else due.limit(0)
        due.write.mode("overwrite").parquet(folder("ticks", batch_id))
        session.createDataFrame([(complete, newest, late)], CLOCK).coalesce(1).write.mode("overwrite").parquet(folder("clock", batch_id))

    run_stream(log, f"{out}/_checkpoint", write)
    return published_ticks(spark, out).unionByName(open_ticks(spark, known, out))


def _late_views(panes: DataFrame, published: int | None) -> int:
    if published is None:
        return 0
    late = panes.where("kind = 'url'").where(F.col("pane") + TICKS <= published)
    return late.agg(F.coalesce(F.sum("views"), F.lit(0))).first()[0]


def _schema(spark: SparkSession, text: str):
    return spark.createDataFrame([], text).schema


def published_ticks(spark: SparkSession, out: str) -> DataFrame:
    """The ticks published so far, one row each."""
    columns = "tick timestamp, views long, top_url string, active_users long, known_users long, error_zips long"
    return read_batches(spark, f"{out}/ticks", _schema(spark, columns)).drop("batch_id")


def open_ticks(spark: SparkSession, known: DataFrame, out: str) -> DataFrame:
    """The board of the ticks that later views may still change."""
    published = latest_batch(read_batches(spark, f"{out}/clock", _schema(spark, CLOCK))).first()[0]
    panes = latest_batch(read_batches(spark, f"{out}/panes", _schema(spark, PANES)))
    return _since(board_of(_open_panes(panes, published), known), published)
