"""Aggregates that the caller defines, and custom means of a long column.

:class:`Aggregate` holds the four functions of an aggregate (zero, reduce, merge and finish) and
:func:`aggregate_by` applies them to the groups of a table.  Every task first reduces its own rows to
one buffer for each group, and only buffers are shuffled, so a group of any size costs one row
per task.  :data:`GEOMETRIC_MEAN` is an example.

The mean comes in two forms of the same statistic (sum of non-null values / their count, NaN when there are
none):

* :func:`average_salary` – a native aggregate built from ``sum`` and ``count`` buffers
  (zero, reduce, merge and finish in Spark's own partial aggregation).  Use this one on
  large inputs: each task reduces its rows to one buffer before the shuffle.
* :func:`register_average_salary` – a vectorized (Arrow) aggregate registered by name so
  SQL can call ``averageSalary(values)``.  Spark does not combine Python aggregates
  map-side, so every row of a group reaches one task.  For large inputs call it as
  ``averageSalary(sums, counts)`` on partial sums that Spark computed natively
  (:func:`partial_average_sql`).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType

from quarry.session import ship_by_value

# Groups whose buffers a task holds before it hands them on.
GROUPS = 100_000


@dataclass(frozen=True)
class Aggregate:
    """An aggregate in four functions.

    ``zero`` is the buffer of no rows, a tuple with the fields that ``buffer`` declares.
    ``reduce(buffer, rows)`` takes some rows of a group in, as a pandas frame of the aggregated
    columns; ``merge(a, b)`` unites two buffers; ``finish(buffer)`` gives the result, whose type is
    ``result``.  The result should not depend on how rows are split, nor on their order.
    """

    zero: tuple
    reduce: Callable[[tuple, pd.DataFrame], tuple]
    merge: Callable[[tuple, tuple], tuple]
    finish: Callable[[tuple], Any]
    buffer: str
    result: str


def aggregate_by(df: DataFrame, keys: list[str], columns: list[str], aggregate: Aggregate, name: str) -> DataFrame:
    """``keys`` and ``name``, the aggregate over ``columns``, for each group; null keys are a group."""
    ship_by_value(sys.modules[__name__])
    rows = df.select(*keys, *columns)
    key_fields = [rows.schema[k] for k in keys]
    partial_schema = T.StructType([*key_fields, T.StructField("_buffer", T.StructType.fromDDL(aggregate.buffer))])
    result_schema = T.StructType([*key_fields, *T.StructType.fromDDL(f"`{name}` {aggregate.result}").fields])
    partial_type, result_type = to_arrow_schema(partial_schema), to_arrow_schema(result_schema)
    fields = T.StructType.fromDDL(aggregate.buffer).names

    def table(groups: dict[tuple, Any], schema: pa.Schema) -> pa.Table:
        columns = [*zip(*groups), list(groups.values())] if groups else [[] for _ in schema]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers: dict[tuple, tuple] = {}
        for batch in batches:
            numbered = pa.Table.from_batches([batch]).append_column("_row", pa.array(np.arange(len(batch))))
            groups = numbered.group_by(keys).aggregate([("_row", "list")])
            values = batch.select(columns).to_pandas()
            for *key, at in zip(*[groups[k].to_pylist() for k in keys], groups["_row_list"].to_pylist()):
                key = tuple(key)
                buffers[key] = aggregate.reduce(buffers.get(key, aggregate.zero), values.iloc[at])
            if len(buffers) >= GROUPS:
                yield from packed(buffers).to_batches()
                buffers = {}
        yield from packed(buffers).to_batches()

    def packed(buffers: dict[tuple, tuple]) -> pa.Table:
        return table({k: dict(zip(fields, b)) for k, b in buffers.items()}, partial_type)

    def merge(part: pa.Table) -> pa.Table:
        buffer = aggregate.zero
        for other in part["_buffer"].to_pylist():
            buffer = aggregate.merge(buffer, tuple(other.values()))
        return table({tuple(part[k][0].as_py() for k in keys): aggregate.finish(buffer)}, result_type)

    return rows.mapInArrow(reduce, partial_schema).groupBy(*keys).applyInArrow(merge, result_schema)


# Logarithms are summed as whole numbers of this fraction: exact, so in any order.
_UNIT = 2.0 ** 52


def _add_logarithms(buffer: tuple, rows: pd.DataFrame) -> tuple:
    values = rows.iloc[:, 0].dropna()
    logs = np.rint(np.log(values[values > 0].to_numpy(float)) * _UNIT).astype(np.int64)
    # Upper and lower bits apart, since the sum may pass 64 bits.
    total = (int((logs >> 32).sum()) << 32) + int((logs & 0xFFFFFFFF).sum())
    return int(buffer[0]) + total, buffer[1] + len(logs)


GEOMETRIC_MEAN = Aggregate(
    zero=(0, 0), reduce=_add_logarithms, merge=lambda a, b: (int(a[0]) + int(b[0]), a[1] + b[1]),
    finish=lambda b: math.exp(int(b[0]) / b[1] / _UNIT) if b[1] else None,
    buffer="logarithms decimal(38,0), n long", result="double")
"""The n-th root of the product of the n values above 0; null if there are none."""


def average_salary(col: Column | str) -> Column:
    """Mean of the non-null values as DOUBLE; NaN on no values (not null)."""
    c = F.col(col) if isinstance(col, str) else col
    total = F.sum(c.cast("long"))
    n = F.count(c)
    return F.when(n == 0, F.lit(float("nan"))).otherwise(total.cast("double") / n)


def _average(values: pa.Array, counts: pa.Array = None) -> float:
    """Mean of the non-null values, or of partial sums with their counts."""
    n = len(values) - values.null_count if counts is None else pc.sum(counts).as_py() or 0
    return float(pc.sum(values).as_py()) / n if n else float("nan")


def register_average_salary(spark: SparkSession, name: str = "averageSalary") -> None:
    """Register the mean under ``name`` for SQL."""
    ship_by_value(sys.modules[__name__])
    spark.udf.register(name, F.arrow_udf(_average, DoubleType()))


def partial_average_sql(table: str, column: str, name: str = "averageSalary",
                      group_by: str | None = None, slices: int = 1024) -> str:
    """SQL computing the mean through the registered function on map-side partial buffers.

    Rows are first reduced to at most ``slices`` (sum, count) buffers per group by native
    aggregation, so the Python aggregate sees a bounded input whatever the table size.
    """
    g_sel = f"{group_by}, " if group_by else ""
    g_by = f"GROUP BY {group_by}" if group_by else ""
    # An empty buffer, so that an empty table has a mean (NaN) too.
    none = "" if group_by else " UNION ALL SELECT 0, 0"
    return (
        f"SELECT {g_sel}{name}(s, c) AS average_salary FROM ("
        f" SELECT {g_sel}sum({column}) AS s, count({column}) AS c FROM {table}"
        f" GROUP BY {g_sel}pmod(hash({column}), {slices}){none}) partial {g_by}"
    )
