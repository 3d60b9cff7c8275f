"""Streaming sources: table replay, watched folders, sockets and message topics.

Every reader returns a streaming DataFrame; operators in ``quarry.operators`` accept it
unchanged.  Only replayable sources (files, topics) give exactly-once results after a
restart; the socket reader is for development only.
"""

from __future__ import annotations

import functools
import posixpath
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.sources.tables import is_file, table_path

# Columns of a message-topic record, named as in the order tables.
TOPIC_COLUMNS = ["topic", "log_partition", "log_offset", "record_time", "value"]

# Most bytes of table files in one micro-batch, unless a job limits the files.
BATCH_BYTES = 64 << 30


def replay_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None,
                 columns: list[str] | None = None) -> DataFrame:
    """Read a Parquet table as a stream, file by file.

    A table that is a folder of part files streams ``max_files_per_trigger`` files per
    micro-batch, or by default as many as make up ``BATCH_BYTES``; a table that is a single
    file arrives as one batch.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if is_file(spark, path):
        reader = reader.option("pathGlobFilter", posixpath.basename(path))
        df = reader.parquet(posixpath.dirname(path))
    else:
        df = reader.parquet(path)
    return df.select(*columns) if columns else df


def replay_in_order(rows: DataFrame, folder: str, by: list[str], all_at_once: bool = False) -> DataFrame:
    """Replay a table as a stream with one micro-batch for each value of ``by``, in their order.

    A file stream takes the file with the oldest modification time first, whatever is in it.  So
    the rows are written to ``folder`` with one file for each value, and the files are dated in
    the order of the values, which needs a file system that keeps given times (object stores
    do not).  With ``all_at_once`` everything arrives in one micro-batch.
    """
    spark = rows.sparkSession
    values = rows.select(*by).distinct()  # one row for each micro-batch
    numbered = values.select(*[F.col(c).alias(f"_{c}") for c in by],
                             (F.row_number().over(Window.orderBy(*by)) - 1).alias("_batch"))
    same = functools.reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by])
    batches = max(1, values.count())
    rows.join(numbered, same).repartitionById(batches, "_batch").select(*rows.columns).write.parquet(folder)
    date_in_order(spark, folder)
    reader = spark.readStream.schema(rows.schema)
    return (reader if all_at_once else reader.option("maxFilesPerTrigger", 1)).parquet(folder)


def date_in_order(spark: SparkSession, folder: str) -> None:
    """Give the data files of a folder modification times that rise with their names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = sorted((f.getPath() for f in files.listStatus(path) if f.getPath().getName().startswith("part-")),
                   key=lambda p: int(p.getName().split("-")[1]))
    now = int(time.time() * 1000)
    for number, part in enumerate(parts):
        files.setTimes(part, now + number, -1)
        if files.getFileStatus(part).getModificationTime() != now + number:
            raise ValueError(f"the file system of {folder} does not keep modification times")


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Read text lines from a TCP peer (``line``).  Not replayable: development only."""
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .load().select(F.col("value").alias("line")))


def read_topic(spark: SparkSession, brokers: str, topics: str,
               starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
               options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to message topics and return their records as order-table columns.

    ``brokers`` and ``topics`` come from the caller.  Offsets are tracked in the query
    checkpoint, not committed to the broker, so progress and output move together.
    ``max_offsets_per_trigger`` bounds a micro-batch, so a backlog after a stop is read
    in batches of known size.  Needs the Kafka connector on the class path.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return kafka_columns(reader.load())


def kafka_columns(raw: DataFrame) -> DataFrame:
    """Map Kafka source columns onto ``topic, log_partition, log_offset, record_time, value``."""
    return raw.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("log_partition"),
        F.col("offset").cast("long").alias("log_offset"),
        F.col("timestamp").alias("record_time"),
        F.col("value").cast("string").alias("value"),
    )
