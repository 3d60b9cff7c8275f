"""Take each message of a topic once, although the topic may deliver it again in a later batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.orders import MESSAGE_KEY

POSITION = "topic string, log_partition int, log_offset long"


def first_deliveries(messages: DataFrame, taken_dir: str, batch_id: int) -> DataFrame:
    """The messages of a batch that no earlier batch has taken, each once.

    The caller writes the positions of what a batch takes to ``taken_dir/batch_id=<n>``.  Only
    messages at or below the highest offset taken so far are looked up, which is none
    unless the topic delivers messages again.
    """
    messages = messages.distinct()
    if not batch_id:
        return messages
    taken = (messages.sparkSession.read.schema(f"{POSITION}, batch_id long").parquet(taken_dir)
             .where(F.col("batch_id") < batch_id))
    highest = taken.groupBy("topic", "log_partition").agg(F.max("log_offset").alias("_top"))
    again = messages.join(highest, ["topic", "log_partition"]).where("log_offset <= _top").select(*MESSAGE_KEY)
    if again.isEmpty():
        return messages
    return messages.join(taken.join(again, MESSAGE_KEY, "left_semi"), MESSAGE_KEY, "left_anti")
