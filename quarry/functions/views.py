"""Page-view log lines: ``url<TAB>status<TAB>zip<TAB>user_id``.

A line is valid when it has at least four tab-separated fields and fields 2 to 4 are
each exactly an optional '-' and digits that fit INT (no spaces, no carriage return).
The url is field 1, taken as is; fields past the fourth are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.common import once, strict_int

VIEW_COLUMNS = ["url", "status", "zip_code", "user_id"]


def view_fields(parts: Column) -> Column:
    """Struct of ``url, status, zip_code, user_id`` from the tab-split fields of a line."""
    status, zip_code, user_id = (strict_int(F.get(parts, i)) for i in (1, 2, 3))
    return F.struct(F.get(parts, 0).alias("url"), status.alias("status"), zip_code.alias("zip_code"),
                    user_id.alias("user_id"), (F.size(parts) >= 4).alias("enough"))


def with_decoded_views(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the decoded view columns and a ``valid`` flag, keeping the input columns.

    Each line is split once and its fields converted once (see ``once``).
    """
    cols = df.columns
    split = once(df, "_parts", F.split(F.col(line_col), "\t", -1))
    fields = once(split, "_v", view_fields(F.col("_parts")))
    valid = (F.col("_v.enough") & F.col("_v.status").isNotNull() & F.col("_v.zip_code").isNotNull()
             & F.col("_v.user_id").isNotNull())
    return fields.select(*cols, *[F.col(f"_v.{c}").alias(c) for c in VIEW_COLUMNS],
                         F.coalesce(valid, F.lit(False)).alias("valid"))


def decode_views(df: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Valid views only: ``keep`` columns (default ``seq, arrived_at``) plus the view fields."""
    keep = keep if keep is not None else ["seq", "arrived_at"]
    decoded = with_decoded_views(df.select(*keep, line_col), line_col)
    return decoded.where("valid").select(*keep, *VIEW_COLUMNS)


def invalid_views(df: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """The lines that do not decode, for a quarantine table."""
    keep = keep if keep is not None else ["seq", "arrived_at"]
    decoded = with_decoded_views(df.select(*keep, line_col), line_col)
    return decoded.where(~F.col("valid")).select(*keep, line_col)


def format_view_line() -> Column:
    """The log line of a decoded view: fields joined by tabs, integers in plain decimal."""
    return F.concat_ws("\t", F.col("url"), *[F.col(c).cast("string") for c in VIEW_COLUMNS[1:]])
