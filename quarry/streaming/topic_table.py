"""Land a topic of JSON messages as a table whose columns come from the messages.

Every micro-batch finds the fields in its messages, adds them to the columns known so far and
writes its rows with one typed column for each field.  A new field is a new column, and a field
whose values no longer fit its type gets a wider one; earlier rows stay as they are, and readers
see them under the latest columns.  Messages that hold no JSON object go to a quarantine with
their position.

All folders are named by the batch, so a batch that is replayed after a failure replaces what it had
written.  A message that was delivered in an earlier batch too is landed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.json_fields import column_type, json_fields
from quarry.functions.orders import MESSAGE_KEY
from quarry.streaming.delivery import POSITION, first_deliveries
from quarry.streaming.runner import run_stream

# A topic with more fields than this is no table; the job stops rather than write it.
MAX_COLUMNS = 5000
COLUMNS = "field string, name string, kinds array<string>"


@dataclass
class Field:
    """A field of the messages and the column that holds it."""

    field: str
    name: str
    kinds: set[str]

    @property
    def type(self) -> str:
        return column_type(self.kinds)

    def typed(self, text: Column) -> Column:
        return F.from_json(text, self.type) if self.type == "array<string>" else text.cast(self.type)

    @property
    def exact(self) -> bool:
        """Whether the column gives the value back as it was sent."""
        return self.type in ("string", "bigint", "boolean")


def _columns(spark: SparkSession, out: str, batch_id: int) -> list[Field]:
    rows = spark.read.schema(COLUMNS).parquet(f"{out}/columns/batch_id={batch_id}").collect()
    return [Field(r.field, r.name, set(r.kinds)) for r in sorted(rows, key=lambda r: r.name)]


def _with_new(known: list[Field], found: dict[str, set[str]]) -> list[Field]:
    """The columns after a batch.  Names are unique whatever the case, and differ from the position's."""
    fields = {f.field: Field(f.field, f.name, f.kinds | found.get(f.field, set())) for f in known}
    taken = {f.name.lower() for f in known} | {*MESSAGE_KEY, "_sent", "batch_id"}
    for field in sorted(found.keys() - fields.keys()):
        name = field or "_"
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        fields[field] = Field(field, name, found[field])
    if len(fields) > MAX_COLUMNS:
        raise ValueError(f"the topic has more than {MAX_COLUMNS} different fields")
    return sorted(fields.values(), key=lambda f: f.name)


def _schema(columns: list[Field]) -> T.StructType:
    schema = T.StructType.fromDDL(POSITION)
    for f in columns:
        schema = schema.add(f.name, T.StructType.fromDDL(f"v {f.type}")["v"].dataType)
    return schema.add("_sent", T.MapType(T.StringType(), T.StringType())).add("batch_id", "long")


def land_topic(messages: DataFrame, out: str) -> None:
    """Run a stream of ``topic, log_partition, log_offset, value`` into the table under ``out``.

    Rerun with the same ``out`` to resume.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = first_deliveries(batch.select(*MESSAGE_KEY, "value"), f"{out}/taken", batch_id)
        save = lambda df, part: df.write.mode("overwrite").parquet(f"{out}/{part}/batch_id={batch_id}")
        parsed = new.withColumn("fields", json_fields("value")).persist()
        save(parsed.select(*MESSAGE_KEY), "taken")
        save(parsed.where("fields is null").select(*MESSAGE_KEY, "value"), "quarantine")

        found = parsed.select(F.inline("fields")).groupBy("field").agg(F.collect_set("kind").alias("kinds"))
        known = _columns(spark, out, batch_id - 1) if batch_id else []
        columns = _with_new(known, {r.field: set(r.kinds) for r in found.limit(MAX_COLUMNS + 1).collect()})
        save(spark.createDataFrame([(f.field, f.name, sorted(f.kinds)) for f in columns], COLUMNS).coalesce(1), "columns")

        texts = F.map_from_entries(F.transform("fields", lambda f: F.struct(f["field"], f["text"])))
        landed = parsed.where("fields is not null").select(*MESSAGE_KEY, texts.alias("texts"))
        inexact = [f.field for f in columns if not f.exact]
        sent = F.map_filter("texts", lambda name, _: name.isin(inexact))
        save(landed.select(*MESSAGE_KEY, *[f.typed(F.col("texts")[F.lit(f.field)]).alias(f.name) for f in columns],
                           sent.alias("_sent")), "table")
        parsed.unpersist()

    run_stream(messages, f"{out}/_checkpoint", write)


def _versions(spark: SparkSession, out: str) -> Iterator[tuple[list[Field], DataFrame]]:
    """The rows written under each set of columns; there are as many as the columns have changed."""
    known = (spark.read.schema(f"{COLUMNS}, batch_id long").parquet(f"{out}/columns").groupBy("batch_id")
             .agg(F.sort_array(F.collect_list(F.struct("name", "field", F.sort_array("kinds").alias("kinds")))).alias("columns")))
    batches = spark.read.schema("batch_id long").parquet(f"{out}/taken").select("batch_id").distinct()
    for row in batches.join(known, "batch_id", "left").groupBy("columns").agg(F.collect_list("batch_id").alias("ids")).collect():
        columns = [Field(c["field"], c["name"], set(c["kinds"])) for c in row["columns"] or []]
        yield columns, spark.read.schema(_schema(columns)).parquet(f"{out}/table").where(F.col("batch_id").isin(row["ids"]))


def _sent(field: Field) -> Column:
    """The content of a field as it was sent."""
    text = F.lit(None).cast("string") if field.type == "array<string>" else F.col(f"`{field.name}`").cast("string")
    return F.coalesce(F.col("_sent")[F.lit(field.field)], text)


def _latest(versions: list[tuple[list[Field], DataFrame]]) -> list[Field]:
    kinds, names = {}, {}
    for columns, _ in versions:
        for f in columns:
            kinds.setdefault(f.field, set()).update(f.kinds)
            names[f.field] = f.name
    return [Field(field, names[field], kinds[field]) for field in sorted(names, key=names.get)]


def topic_table(spark: SparkSession, out: str) -> DataFrame:
    """The landed messages with one typed column for each field found so far."""
    versions = list(_versions(spark, out))
    latest, table = _latest(versions), None
    for columns, rows in versions:
        own = {f.field: f for f in columns}
        part = rows.select(*MESSAGE_KEY, *[
            (f.typed(_sent(own[f.field])) if f.field in own else F.lit(None).cast(f.type)).alias(f.name) for f in latest])
        table = part if table is None else table.union(part)
    return table


def topic_fields(spark: SparkSession, out: str) -> DataFrame:
    """The contents of the table, one row for each message and field that is not null: ``field, type, value``."""
    versions = list(_versions(spark, out))
    types = {f.field: f.type for f in _latest(versions)}
    result = spark.createDataFrame([], f"{POSITION}, field string, type string, value string")
    for columns, rows in versions:
        if columns:
            each = F.array(*[F.struct(F.lit(f.field).alias("field"), F.lit(types[f.field]).alias("type"),
                                      _sent(f).alias("value")) for f in columns])
            result = result.union(rows.select(*MESSAGE_KEY, F.inline(each)).where("value is not null"))
    return result
