"""Running totals that every micro-batch carries on from the one before.

Each batch reads the totals that the last batch wrote (a seed table at first), numbers its
own occurrences on from there and writes the new totals beside its rows.  All folders are
named by the batch, so a batch that is replayed after a failure starts from the same
totals and replaces what it had written.  Occurrences are ranked in blocks, so a word that
makes up a fifth of the text does not gather in one task.

Lines may arrive after younger ones.  They move the later occurrences of their words up, so such
a batch also corrects these rows.  The rows are the same however the lines are dealt to batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.words import occurrences, running_totals, seeded_snapshot, word_counts
from quarry.streaming.runner import latest_per_key, read_batches, run_stream

ROWS = "file_time timestamp, line_id long, position int, word string, total long"
SPAN = "first struct<file_time: timestamp, line_id: long>, last struct<file_time: timestamp, line_id: long>"
CORRECTED = "line_id long, position int, total long"


def seeded_running_stream(lines: DataFrame, seeds: DataFrame, out: str, weight: int = 1) -> DataFrame:
    """One row per word occurrence of a stream of lines, with the total it brings the word to.

    Rerun with the same ``out`` to resume.  Returns the rows of all batches so far.
    """

    place = F.struct("file_time", "line_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        save = lambda df, part: df.write.mode("overwrite").parquet(f"{out}/{part}/batch_id={batch_id}")
        totals = spark.read.parquet(f"{out}/totals/batch_id={batch_id - 1}") if batch_id else seeds
        save(seeded_snapshot(word_counts(batch), totals, weight), "totals")
        save(batch.agg(F.min(place).alias("first"), F.max(place).alias("last")), "spans")
        new = occurrences(batch)
        if not batch_id or not _is_late(spark, batch_id):
            save(running_totals(new, totals, weight), "rows")
            return
        first = spark.read.schema(SPAN).parquet(f"{out}/spans/batch_id={batch_id}").select("first")
        earlier = read_batches(spark, f"{out}/rows", T.StructType.fromDDL(ROWS)).where(F.col("batch_id") < batch_id)
        # Occurrences after the first new line are numbered anew, for the words that have new ones.
        moved = (earlier.join(new.select("word").distinct(), "word", "left_semi").crossJoin(F.broadcast(first))
                 .where(place > F.col("first")).select("file_time", "line_id", "position", "word"))
        before = totals.join(moved.groupBy("word").agg(F.count("*").alias("_n")), "word", "left").select(
            "word", (F.col("total") - weight * F.coalesce("_n", F.lit(0))).alias("total"))
        both = new.withColumn("_new", F.lit(True)).unionByName(moved.withColumn("_new", F.lit(False)))
        numbered = running_totals(both.drop("_new"), before, weight)
        own = both.where("_new").select("line_id", "position")
        save(numbered.join(own, ["line_id", "position"], "left_semi").select("file_time", "line_id", "position", "word", "total"), "rows")
        save(numbered.join(own, ["line_id", "position"], "left_anti").select("line_id", "position", "total"), "corrections")

    def _is_late(spark, batch_id: int) -> bool:
        """Whether a line of the batch belongs before one of an earlier batch."""
        spans = read_batches(spark, f"{out}/spans", T.StructType.fromDDL(SPAN))
        own = F.col("batch_id") == batch_id
        first, last = spans.agg(F.min(F.when(own, F.col("first"))), F.max(F.when(F.col("batch_id") < batch_id, F.col("last")))).first()
        return first is not None and last is not None and first < last

    spark = lines.sparkSession
    # Corrections are rare; an empty batch keeps their folder readable.
    spark.createDataFrame([], CORRECTED).write.mode("overwrite").parquet(f"{out}/corrections/batch_id=-1")
    run_stream(lines, f"{out}/_checkpoint", write)
    rows = read_batches(spark, f"{out}/rows", T.StructType.fromDDL(ROWS)).select("line_id", "position", "word", "total")
    corrections = read_batches(spark, f"{out}/corrections", T.StructType.fromDDL(CORRECTED))
    if corrections.isEmpty():
        return rows
    newest = latest_per_key(corrections, ["line_id", "position"]).withColumnRenamed("total", "_total")
    return rows.join(newest, ["line_id", "position"], "left").select(
        "line_id", "position", "word", F.coalesce("_total", "total").alias("total"))


def snapshot_each_batch(counts: DataFrame, seeds: DataFrame, out: str, checkpoint_dir: str,
                        weight: int = 1) -> None:
    """Every batch, write the full table of seeded totals, untouched seeds included.

    ``counts(word, count)`` is a running count in complete mode; each batch joins it with
    the seed table, so the newest batch folder is the current snapshot.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        seeded_snapshot(batch, seeds, weight).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    run_stream(counts, checkpoint_dir, write, output_mode="complete")
