"""Run a streaming DataFrame into a Parquet table, one folder per micro-batch.

Each micro-batch overwrites its own ``batch_id=<n>`` folder, so a batch replayed after a
failure replaces its earlier partial output instead of adding to it: together with the
checkpoint (which owns the source offsets) this makes the sink exactly-once.

Output modes:

* ``append``   – each row is final when emitted; readers take every batch.
* ``update``   – a key may be re-emitted in later batches; readers keep its newest row
  (:func:`latest_per_key`).
* ``complete`` – every batch holds the whole result; readers take the newest batch
  (:func:`latest_batch`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BatchFn = Callable[[DataFrame, int], None]

PARTITIONS = "spark.sql.shuffle.partitions"
ADAPTIVE = "spark.sql.adaptive.enabled"


def batch_writer(out_dir: str, transform: Callable[[DataFrame], DataFrame] | None = None) -> BatchFn:
    """A ``foreachBatch`` function writing each batch to ``out_dir/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        rows.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return write


def _under_settings(on_batch: BatchFn, own: dict[str, str]) -> BatchFn:
    """Run ``on_batch`` under the settings ``own``; the stream gets its own back for the next batch."""

    def run(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        streams = {key: conf.get(key) for key in own}
        try:
            for key, value in own.items():
                conf.set(key, value)
            on_batch(batch, batch_id)
        finally:
            for key, value in streams.items():
                conf.set(key, value)

    return run


def run_stream(stream: DataFrame, checkpoint_dir: str, on_batch: BatchFn,
               output_mode: str = "append", available_now: bool = True,
               processing_time: str | None = None, query_name: str | None = None,
               state_partitions: int | None = None):
    """Start ``stream`` with a ``foreachBatch`` sink.

    With ``available_now`` (the default) the query reads everything available, in as many
    micro-batches as the source's rate limits ask for, and stops; this is how a job
    catches up after a stop.  Otherwise it runs on ``processing_time`` and the caller owns
    the returned query.

    Stateful operators get one state store per shuffle partition, fixed in the checkpoint
    at the first start.  ``state_partitions`` (default: the cluster's core count) sets that
    number for a new query; the session's own setting is restored afterwards.  It holds for what
    ``on_batch`` does too: a large batch is dealt over as many tasks as in any other job.
    """
    spark = stream.sparkSession
    own = {key: spark.conf.get(key) for key in (PARTITIONS, ADAPTIVE)}
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_under_settings(on_batch, own)))
    if query_name:
        writer = writer.queryName(query_name)
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    spark.conf.set(PARTITIONS, str(partitions))
    try:
        if available_now:
            query = writer.trigger(availableNow=True).start()
            query.awaitTermination()
            return query
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()
    finally:
        spark.conf.set(PARTITIONS, own[PARTITIONS])


def run_to_table(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                 output_mode: str = "append",
                 transform: Callable[[DataFrame], DataFrame] | None = None):
    """Run ``stream`` until the available input is read, writing batches under ``out_dir``.

    Returns the finished query, whose progress reports (rows, watermark) stay readable.
    """
    return run_stream(stream, checkpoint_dir, batch_writer(out_dir, transform), output_mode)


def read_batches(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """All batches written by :func:`batch_writer`, with their ``batch_id``."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(out_dir)


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """Final result of an update-mode stream: each key's row from its newest batch."""
    values = [c for c in batches.columns if c not in keys and c != "batch_id"]
    newest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_row")
    return batches.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def latest_batch(batches: DataFrame) -> DataFrame:
    """Final result of a complete-mode stream: the rows of the newest batch.

    The number of the newest batch is looked up first, so that only its folder is read.
    """
    newest = batches.agg(F.max("batch_id")).first()[0]
    return batches.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")
