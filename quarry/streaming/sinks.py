"""Console and in-session sinks for watching a stream while it runs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def console(stream: DataFrame, output_mode: str = "append", processing_time: str | None = None,
            rows: int = 20, truncate: bool = False, checkpoint_dir: str | None = None):
    """Print each micro-batch's result rows on the console of the Spark driver process.

    ``processing_time`` (e.g. '3 seconds') fixes the trigger; without it batches run as
    fast as data arrives.  The console sink is for watching: it keeps no output.
    """
    writer = (stream.writeStream.format("console").outputMode(output_mode)
              .option("numRows", rows).option("truncate", str(truncate).lower()))
    if checkpoint_dir:
        writer = writer.option("checkpointLocation", checkpoint_dir)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
