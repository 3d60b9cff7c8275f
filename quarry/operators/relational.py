"""Projections, labels, maps, typed binding, limits and schema reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class MissingFieldError(ValueError):
    """A declared record field has no source column."""


def bind_record(df: DataFrame, fields: list[tuple[str, str, str]]) -> DataFrame:
    """Bind columns by name to a declared record of ``(field, source column, type)``.

    A field whose source column is missing raises :class:`MissingFieldError` instead of
    producing a null column.  Values are cast to the declared type.
    """
    missing = [src for _, src, _ in fields if src not in df.columns]
    if missing:
        raise MissingFieldError(f"no column for declared field(s): {', '.join(missing)}")
    return df.select(*[F.col(src).cast(typ).alias(name) for name, src, typ in fields])


def label(prefix: str, column: str) -> Column:
    """``prefix`` followed by the column as text; a null value reads 'null'."""
    return F.concat(F.lit(prefix), F.coalesce(F.col(column).cast("string"), F.lit("null")))


def rows_to_map(df: DataFrame, columns: list[str]) -> Column:
    """A name-to-text map of ``columns``; null values stay null entries."""
    pairs = []
    for c in columns:
        pairs += [F.lit(c), F.col(c).cast("string")]
    return F.create_map(*pairs)


def limit_rows(df: DataFrame, n: int = 10, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows: any ``n`` without an order, else the first ``n`` by it.

    With an order Spark keeps a top-``n`` per task and merges those, never sorting the
    whole table.
    """
    return (df.orderBy(*order) if order else df).limit(n)


def describe_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``position, column_name, data_type, nullable`` of every column, in table order."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    schema = T.StructType([
        T.StructField("position", T.IntegerType(), False), T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False), T.StructField("nullable", T.BooleanType(), False)])
    return spark.createDataFrame(rows, schema)


def group_count(df: DataFrame, key: str) -> DataFrame:
    """Rows per value of ``key``; null is its own group."""
    return df.groupBy(key).agg(F.count("*").alias("count"))
