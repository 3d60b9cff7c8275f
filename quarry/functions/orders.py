"""Order messages on the ``user_order`` topic.

The producer sends a JSON object whose six values are all JSON strings, with the wire
name ``categroy_id`` (sic).  A value is valid when it parses strictly (double quotes
only, not truncated, nothing after it), is an object, and holds all six fields as
strings: ``categroy_id`` and ``product_num`` decimal integers fitting INT, ``amount`` a
decimal number, and ``user_id``, ``order_id``, ``product_id`` non-empty.  Extra fields,
field order and white space do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.common import DECIMAL_NUMBER, once, strict_int

# Field names as they travel on the wire, in the producer's order.
WIRE_FIELDS = ["user_id", "order_id", "categroy_id", "product_id", "product_num", "amount"]
ORDER_COLUMNS = ["user_id", "order_id", "category_id", "product_id", "product_num", "amount"]
MESSAGE_KEY = ["topic", "log_partition", "log_offset"]
MAX_LONG = 9223372036854775807


def _string_or_null(field: Column) -> Column:
    """The text of a variant field when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))


def order_columns_from_fields(raw: dict[str, Column]) -> list[Column]:
    """Typed order fields plus ``valid`` from the six wire fields as text (null if absent)."""
    category = strict_int(raw["categroy_id"])
    units = strict_int(raw["product_num"])
    amount = F.when(raw["amount"].rlike(DECIMAL_NUMBER), raw["amount"].try_cast("double"))
    valid = (category.isNotNull() & units.isNotNull() & amount.isNotNull()
             & (F.length(raw["user_id"]) > 0) & (F.length(raw["order_id"]) > 0)
             & (F.length(raw["product_id"]) > 0))
    return [raw["user_id"].alias("user_id"), raw["order_id"].alias("order_id"),
            category.alias("category_id"), raw["product_id"].alias("product_id"),
            units.alias("product_num"), amount.alias("amount"),
            raw["amount"].alias("amount_text"),
            F.coalesce(valid, F.lit(False)).alias("valid")]


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    A redelivered record is an exact copy of the first delivery (same position, time and
    value), so deduplicating whole rows is the same as deduplicating positions; it plans
    as a hash aggregate with map-side combining instead of a sort-based one.
    """
    return df.distinct()


def with_order_columns(messages: DataFrame) -> DataFrame:
    """Add the typed order fields and ``valid``, parsing each value once.

    The parser stops at the end of the first JSON value and ignores what follows.  So the
    message is parsed as the first element of an array whose second element is a marker
    made from the message: only a message that is one whole value leaves the marker in its
    place.  Repeated fields are legal JSON, which the session has to allow.

    The parsed document and the six field texts are each computed once per row
    (:func:`quarry.functions.common.once`); the checks then read plain columns.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    cols = messages.columns
    marker = F.hex(F.xxhash64("value"))
    framed = F.concat(F.lit("["), F.col("value"), F.lit(',"'), marker, F.lit('"]'))
    parsed = once(messages, "_doc", F.try_parse_json(framed))
    whole = F.variant_get(F.col("_doc"), "$[1]", "string") == marker
    texts = F.struct(*[F.when(whole, _string_or_null(F.variant_get(F.col("_doc"), f"$[0].{n}", "variant"))).alias(n)
                       for n in WIRE_FIELDS])
    fields = once(parsed, "_txt", texts)
    return fields.select(*cols, *order_columns_from_fields({n: F.col(f"_txt.{n}") for n in WIRE_FIELDS}))


def decode_orders(messages: DataFrame, keep: list[str] | None = None,
                  with_amount_text: bool = False) -> DataFrame:
    """Valid orders: ``keep`` (default partition, offset, record time) plus the six fields."""
    keep = keep if keep is not None else ["log_partition", "log_offset", "record_time"]
    extra = ["amount_text"] if with_amount_text else []
    return (with_order_columns(messages).where("valid")
            .select(*keep, *ORDER_COLUMNS, *extra))


def invalid_orders(messages: DataFrame) -> DataFrame:
    """Messages that do not decode, with their position, for a quarantine table."""
    return (with_order_columns(messages).where(~F.col("valid"))
            .select("topic", "log_partition", "log_offset", "record_time", "value"))


def order_row_key(user_id: Column, record_time: Column) -> Column:
    """``user_id`` followed by MAX_LONG minus the record time in ms.

    Row keys of one user sort newest first in byte order.  There is no separator, so
    lookups by user go through the ``user_id`` column, never through a key prefix.
    """
    # Decimal arithmetic keeps the text exact even for times before 1970, where the
    # difference no longer fits a BIGINT.
    reversed_ms = F.lit(MAX_LONG).cast("decimal(20,0)") - F.unix_millis(record_time).cast("decimal(20,0)")
    return F.concat(user_id, reversed_ms.cast("string"))


def plain_decimal(number: Column) -> Column:
    """Text of a DOUBLE without an exponent: the decimal point is moved in the text."""
    text = number.cast("string")
    part = lambda i: F.regexp_extract(text, r"\A(-?)([0-9])\.([0-9]+)E(-?[0-9]+)\z", i)
    digits, power = F.concat(part(2), F.regexp_replace(part(3), r"0+\z", "")), part(4).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, "0")
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return F.when(text.contains("E"), F.concat(part(1), F.when(power < 0, small).otherwise(large))).otherwise(text)


def encode_order(df: DataFrame) -> Column:
    """Wire JSON with every value quoted, fields in producer order, no spaces.

    Integers are written in plain decimal and the amount as the shortest decimal text that
    reads back to the same double, with at least one digit after the point.
    """
    return F.to_json(F.struct(
        F.col("user_id").alias("user_id"),
        F.col("order_id").alias("order_id"),
        F.col("category_id").cast("string").alias("categroy_id"),
        F.col("product_id").alias("product_id"),
        F.col("product_num").cast("string").alias("product_num"),
        plain_decimal(F.col("amount")).alias("amount"),
    ))
