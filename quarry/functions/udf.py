"""Caller-supplied functions applied to every row, vectorized over Arrow batches.

Use built-in column expressions whenever they can express the logic; these helpers are
for the rest.  The function sees a pandas DataFrame holding a batch of rows (never a
whole partition at once) and returns the rows it produces, so Python is called once
per batch, not once per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema) -> DataFrame:
    """One output row per input row: ``fn`` maps a batch to a batch of the same length."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = fn(batch)
            if len(out) != len(batch):
                raise ValueError("map_rows: the function must return one row per input row")
            yield out

    return df.mapInPandas(apply, schema)


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema) -> DataFrame:
    """Any number of output rows per input row: ``fn`` maps a batch to a batch of any length."""
    return df.mapInPandas(lambda batches: map(fn, batches), schema)
