"""Fold the batches of a stream's output into one sorted table, so readers need not merge all history.

A stream writes ``folder/batch_id=<n>``; :func:`compact` writes all finished batches, merged, to
``compacted/upto=<n>`` beside it.  Readers take the newest finished table and the batches after it.
A table counts as finished when Spark has marked the write as a success, so a compaction that
crashes is ignored and can be run again.  Nothing is deleted: batches and older tables that no reader
uses any more may be removed by the owner of the folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.tables import finished_folders
from quarry.streaming.runner import read_batches

Merge = Callable[[DataFrame], DataFrame]


def _newest(spark: SparkSession, folder: str) -> int | None:
    names = finished_folders(spark, f"{folder}_compacted")
    return max((int(n.removeprefix("upto=")) for n in names), default=None)


def read_merged(spark: SparkSession, folder: str, schema: T.StructType, merge: Merge) -> DataFrame:
    """All batches under ``folder``, merged: the compacted table where there is one, and newer batches."""
    upto, batches = _newest(spark, folder), read_batches(spark, folder, schema)
    if upto is None:
        return merge(batches.drop("batch_id"))
    table = spark.read.schema(schema).parquet(f"{folder}_compacted/upto={upto}")
    newer = batches.where(F.col("batch_id") > upto).drop("batch_id")
    return table if newer.isEmpty() else merge(table.unionByName(newer))


def compact(spark: SparkSession, folder: str, schema: T.StructType, merge: Merge, sort_by: list[str]) -> None:
    """Write the merged batches as a table in the order of ``sort_by``, unless there is nothing new.

    ``merge`` keeps the columns and may be applied to its own results again.
    """
    last = read_batches(spark, folder, schema).agg(F.max("batch_id")).first()[0]
    if last is None or last == _newest(spark, folder):
        return
    merged = read_merged(spark, folder, schema, merge)
    (merged.select(*schema.names).repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
     .write.mode("overwrite").parquet(f"{folder}_compacted/upto={last}"))
