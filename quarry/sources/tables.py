"""Reading the input tables of a data folder.

A table ``name`` lives at ``<data_dir>/<name>.parquet``: a single file for small inputs or a
directory of part files for large ones.  Readers only name the columns they need so the
Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one input table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file (as opposed to a folder) on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isFile()


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` whose write Spark has marked as a success."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    marker = lambda found: spark.sparkContext._jvm.org.apache.hadoop.fs.Path(found, "_SUCCESS")
    return [f.getPath().getName() for f in files.listStatus(folder) if f.isDirectory() and files.exists(marker(f.getPath()))]
