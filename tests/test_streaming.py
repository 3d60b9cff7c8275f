"""Streams replayed in several micro-batches, stopped and restarted: no loss, no repeats,
and the same answer as the batch job.  Inputs are small tables built here; the word
lines, orders and timed lines are made up for the tests."""

import glob
import os
import re
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from quarry.operators import words
from quarry.operators.joins import interval_join
from quarry.operators.orders import combine_ranges
from quarry.plans import clickstream, orders, text
from quarry.plans.orders import ingest_orders, ingested_table
from quarry.sources.streams import replay_in_order, replay_table
from quarry.streaming.minutes import compact_minutes
from quarry.streaming.runner import latest_per_key, read_batches, run_stream, run_to_table
from quarry.streaming.state import seeded_running_stream
from quarry.streaming.topic_table import topic_table

T0 = datetime(2025, 6, 2, 12, 0, 0)
TEXT_SCHEMA = "line_id long, file_name string, file_time timestamp, line_no int, line string"


def append(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def text_rows(start, lines, file_no):
    return [(start + i, f"f{file_no}", T0 + timedelta(minutes=file_no), i + 1, line)
            for i, line in enumerate(lines)]


FILE1 = ["hello world", "Hello, hello!", "", "  café hello\t"]
FILE2 = ["world world", "...", "hello_1 x"]


def test_running_word_count_resumes(spark, scratch):
    table = f"{scratch}/data/text_lines.parquet"
    out = f"{scratch}/out"
    append(spark, text_rows(1, FILE1, 1), TEXT_SCHEMA, table)
    counts = words.word_counts(replay_table(spark, f"{scratch}/data", "text_lines", columns=["line"]))
    run_to_table(counts, f"{out}/counts", f"{out}/ck", output_mode="update")
    append(spark, text_rows(10, FILE2, 2), TEXT_SCHEMA, table)
    counts = words.word_counts(replay_table(spark, f"{scratch}/data", "text_lines", columns=["line"]))
    run_to_table(counts, f"{out}/counts", f"{out}/ck", output_mode="update")
    batches = read_batches(spark, f"{out}/counts", counts.schema)
    assert batches.select("batch_id").distinct().count() >= 2
    final = {r.word: r["count"] for r in latest_per_key(batches, ["word"]).collect()}
    assert final == {"hello": 3, "world": 3, "Hello": 1, "caf": 1, "hello_1": 1, "x": 1}


def test_seeded_state_stream_matches_batch_across_restart(spark, scratch):
    table = f"{scratch}/data/text_lines.parquet"
    out = f"{scratch}/out"
    seeds = spark.createDataFrame([("hello", 5), ("Hello", 1), ("unseen", 9)], "word string, total int")

    def run():
        stream = replay_table(spark, f"{scratch}/data", "text_lines",
                              columns=["line_id", "file_time", "line"], max_files_per_trigger=1)
        return seeded_running_stream(stream, seeds, out, weight=2)

    append(spark, text_rows(1, FILE1, 1), TEXT_SCHEMA, table)
    run()
    append(spark, text_rows(10, FILE2, 2), TEXT_SCHEMA, table)
    append(spark, text_rows(20, FILE1, 3), TEXT_SCHEMA, table)
    got = sorted(tuple(r) for r in run().collect())
    lines = spark.read.parquet(table)
    want = sorted(tuple(r) for r in words.seeded_running_totals(lines, seeds, weight=2).collect())
    assert got == want
    hello = [t for (_, _, w, t) in sorted(got) if w == "hello"]
    assert sorted(hello) == [7, 9, 11, 13, 15, 17]


def test_seeded_totals_do_not_depend_on_batches(spark, scratch):
    """The youngest file comes first, and one batch has lines on both sides of earlier ones."""
    table = f"{scratch}/data/text_lines.parquet"
    seeds = spark.createDataFrame([("hello", 5), ("unseen", 9)], "word string, total int")
    stream = lambda: replay_table(spark, f"{scratch}/data", "text_lines", columns=["line_id", "file_time", "line"],
                                  max_files_per_trigger=1)
    parts = [text_rows(30, FILE1, 4), text_rows(10, FILE2, 2), text_rows(1, FILE1, 1) + text_rows(40, FILE2, 5),
             text_rows(20, ["hello new", "hello world"], 3), text_rows(50, ["other"], 6)]
    for rows in parts:
        append(spark, rows, TEXT_SCHEMA, table)
        got = seeded_running_stream(stream(), seeds, f"{scratch}/out", weight=2)
        want = words.seeded_running_totals(spark.read.parquet(table), seeds, weight=2)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_replay_follows_a_column_not_the_files(spark, scratch):
    """Younger rows are written first, and one value is spread over both files."""
    table = f"{scratch}/table"
    append(spark, [(3, "x"), (2, "b"), (10, "y")], "step int, v string", table)
    append(spark, [(1, "a"), (2, "c"), (None, "first")], "step int, v string", table)
    stream = replay_in_order(spark.read.parquet(table), f"{scratch}/staged", ["step"])
    run_to_table(stream, f"{scratch}/out", f"{scratch}/ck")
    rows = read_batches(spark, f"{scratch}/out", stream.schema).orderBy("batch_id", "v").collect()
    assert [(r.batch_id, r.v) for r in rows] == [(0, "first"), (1, "a"), (2, "b"), (2, "c"), (3, "x"), (4, "y")]


def test_batches_are_dealt_over_as_many_tasks_as_other_jobs(spark, scratch):
    append(spark, [(i,) for i in range(50)], "n int", f"{scratch}/table")
    seen = []

    def write(batch, batch_id):
        plan = batch.distinct()._jdf.queryExecution().executedPlan().toString()
        seen.append(re.search(r"hashpartitioning\(.*?, (\d+)\)", plan)[1])

    run_stream(spark.readStream.schema("n int").parquet(f"{scratch}/table"), f"{scratch}/ck", write, state_partitions=1)
    assert seen == [spark.conf.get("spark.sql.shuffle.partitions")] != ["1"]


ORDER_SCHEMA = "topic string, log_partition int, log_offset long, record_time timestamp, value string"


def order(offset, user, order_id, part=0, ms=0, category="3", amount="10.5"):
    value = (f'{{"user_id":"{user}","order_id":"{order_id}","categroy_id":"{category}",'
             f'"product_id":"p","product_num":"2","amount":"{amount}"}}')
    return ("user_order", part, offset, T0 + timedelta(milliseconds=ms), value)


def test_order_ingest_resumes_without_loss_or_repeats(spark, scratch):
    table = f"{scratch}/data/order_messages.parquet"
    out = f"{scratch}/out"
    first = [order(1, "7", "a", ms=1), order(1, "7", "a", ms=1),        # redelivered copy
             order(2, "8", "b", ms=2), ("user_order", 0, 3, T0, "{'user_id': '1'}")]
    second = [order(2, "8", "b", ms=2),                                   # delivered again
              order(4, "7", "a2", ms=1),                                  # same row key as offset 1
              order(5, "9", "c", ms=5, amount="N/A"), order(6, "12", "d", ms=6)]
    append(spark, first, ORDER_SCHEMA, table)
    ingest_orders(spark, replay_table(spark, f"{scratch}/data", "order_messages"), out)
    append(spark, second, ORDER_SCHEMA, table)
    ingest_orders(spark, replay_table(spark, f"{scratch}/data", "order_messages"), out)
    cells = {(r.row_key, r.qualifier): r.value for r in ingested_table(spark, out).collect()}
    for _ in range(2):                               # compacted or not, the table is the same
        orders.compact_orders(spark, out)
        assert {(r.row_key, r.qualifier): r.value for r in ingested_table(spark, out).collect()} == cells
    os.remove(f"{out}/cells_compacted/upto=1/_SUCCESS")  # as if the compaction had crashed
    assert {(r.row_key, r.qualifier): r.value for r in ingested_table(spark, out).collect()} == cells
    orders.compact_orders(spark, out)
    append(spark, [order(9, "7", "a3", ms=1)], ORDER_SCHEMA, table)
    ingest_orders(spark, replay_table(spark, f"{scratch}/data", "order_messages"), out)
    assert "a3" in {r.value for r in ingested_table(spark, out).collect()}
    key7 = "7" + str(9223372036854775807 - int(T0.timestamp() * 1000) - 1)
    assert cells[(key7, "order_id")] == "a2"
    assert len(cells) == 6 * 3                     # users 7, 8 and 12
    quarantined = spark.read.parquet(f"{out}/quarantine").select("log_offset").collect()
    assert sorted(r.log_offset for r in quarantined) == [3, 5]
    audit = combine_ranges(spark.read.parquet(f"{out}/audit")).first()
    assert (audit.from_offset, audit.until_offset, audit.records, audit.gaps) == (1, 10, 7, 2)


def test_board_publishes_each_tick_once_across_restarts(spark, scratch):
    """Views arrive in four files over two runs; a pause and a malformed line are among them."""
    known = [(1, "a"), (1, "A"), (9, None)]
    spark.createDataFrame(known, "user_id int, name string").write.parquet(f"{scratch}/data/known_users.parquet")
    table, schema = f"{scratch}/data/view_log.parquet", "seq long, arrived_at timestamp, line string"
    rows = [(i, T0 + timedelta(milliseconds=700 * i + (60_000 if i > 70 else 0)),
             f"/p{i % 3}\t{404 if i % 7 == 0 else 200}\t{i % 4}\t{i % 5}" if i % 11 else "broken") for i in range(100)]
    run = lambda: clickstream.live_traffic_board(spark, f"{scratch}/data", f"{scratch}/out", files_per_batch=1, lateness_s=4)
    append(spark, rows[:30], schema, table)
    append(spark, rows[30:50], schema, table)
    assert run().count() > 10
    append(spark, rows[50:71], schema, table)
    append(spark, rows[71:], schema, table)
    got = sorted(map(tuple, run().collect()))
    views = clickstream.views(spark, f"{scratch}/data")
    whole = clickstream.ops.traffic_board(views, spark.createDataFrame(known, "user_id int, name string"))
    assert got == sorted(map(tuple, whole.collect()))
    published = spark.read.parquet(f"{scratch}/out/ticks")
    assert published.select("batch_id").distinct().count() == 4
    assert published.count() == published.select("tick").distinct().count() > 30
    # Panes expire: the last batch keeps fewer than the views before the pause gave.
    kept = spark.read.parquet(f"{scratch}/out/panes").groupBy("batch_id").agg(F.min("pane")).orderBy("batch_id").collect()
    assert kept[-1][1] > kept[0][1]


def test_board_counts_views_from_files_in_any_order(spark, scratch):
    """The views are made up; the youngest come first, some files overlap, one has no view."""
    spark.createDataFrame([(1,)], "user_id int").write.parquet(f"{scratch}/data/known_users.parquet")
    table, schema = f"{scratch}/data/view_log.parquet", "seq long, arrived_at timestamp, line string"
    rows = [(i, T0 + timedelta(seconds=3 * i), f"/p{i % 3}\t{404 if i % 7 == 0 else 200}\t{i % 4}\t{i % 5}")
            for i in range(90)]
    for part in ([(0, T0, "broken")], rows[60:], rows[:20], rows[20:60:2], rows[21:60:2],
                 [(90, T0 + timedelta(seconds=600), "/p0\t200\t1\t1")]):
        append(spark, part, schema, table)
        got = clickstream.live_traffic_board(spark, f"{scratch}/data", f"{scratch}/out", files_per_batch=1, lateness_s=270)
    whole = clickstream.ops.traffic_board(clickstream.views(spark, f"{scratch}/data"),
                                          spark.createDataFrame([(1,)], "user_id int"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, whole.collect()))
    published = spark.read.parquet(f"{scratch}/out/ticks")
    assert published.count() == published.select("tick").distinct().count() > 0


def test_late_lines_are_dropped_by_the_registered_window_job(spark, scratch):
    """Lines that come in a later file than windows that closed before them are not counted."""
    table = f"{scratch}/data/timed_lines.parquet"
    schema = "line_id long, channel int, received_at timestamp, line string"
    job = lambda: text.windowed_word_count_watermark(spark, f"{scratch}/data", f"{scratch}/out", files_per_batch=1)
    for i, lines in enumerate([["1000 a"], ["60000 b"], ["2000 late", "61000 b"], ["200000 c"]]):
        append(spark, [(10 * i + k, 1, T0, line) for k, line in enumerate(lines)], schema, table)
        got = job()
    counts = {(r.window_start.timestamp() % 86400, r.word): r["count"] for r in got.collect()}
    assert {word for _, word in counts} == {"a", "b"}
    assert sum(n for (_, word), n in counts.items() if word == "b") == 4


def test_line_source_serves_late_files_once_by_channel(spark, scratch):
    """A file that appears after younger ones, with an older time, is served too."""
    feed, out = f"{scratch}/data/timed_lines.parquet", f"{scratch}/out"
    schema = "line_id long, channel int, line string"
    run = lambda: text.custom_line_source(spark, f"{scratch}/data", out, files_per_batch=2)
    append(spark, [(9, 1, "1000 a"), (2, 2, ""), (3, 1, " x")], schema, feed)
    run()
    append(spark, [(4, 2, "2000 b v"), (0, 1, "smaller id"), (5, 3, "new channel")], schema, feed)
    append(spark, [(7, 1, "between"), (8, 2, "y")], schema, feed)
    append(spark, [(6, 1, "last file")], schema, feed)
    late = max(glob.glob(f"{feed}/*.parquet"), key=os.path.getmtime)
    os.utime(late, (1, 1))
    run()
    got = run()                                      # nothing new: nothing repeated
    assert sorted(r.line_id for r in got.collect()) == [0, 2, 3, 4, 5, 6, 7, 8, 9]
    assert len(glob.glob(f"{out}/lines/batch_id=*")) == 3
    files = [spark.read.parquet(f).collect() for f in glob.glob(f"{out}/lines/*/*.parquet")]
    for rows in files:                               # one task, and so one file, for each channel
        assert len({r.channel for r in rows}) <= 1 and [r.line_id for r in rows] == sorted(r.line_id for r in rows)


def test_windowed_watermark_drops_late_rows(spark, scratch):
    """10 s windows sliding by 5 s under a 10 s watermark, fed one line per batch."""
    out = f"{scratch}/out"
    schema = "event_time timestamp, key string"
    epoch = datetime(1970, 1, 1)
    batches = [["1000 a"], ["30000 b"], ["2000 x"], ["3000 y", "17000 p"], ["60000 z"]]
    for i, lines in enumerate(batches):
        rows = [(epoch + timedelta(milliseconds=int(ln.split()[0])), ln.split()[1]) for ln in lines]
        append(spark, rows, schema, f"{scratch}/data/events.parquet")
        events = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                  .parquet(f"{scratch}/data/events.parquet").withWatermark("event_time", "10 seconds"))
        counts = words.windowed_counts(events, 10, 5)
        run_to_table(counts, f"{out}/counts", f"{out}/ck", output_mode="append")
    got = read_batches(spark, f"{out}/counts", counts.schema).collect()
    seen = {(int((r.window_start - epoch).total_seconds()), r.word): r["count"] for r in got}
    # Each run ends with a batch that advances the watermark and closes windows, so
    # 'x' (2 s) arrives after its windows closed and is dropped, like 'y'.
    assert seen == {(-5, "a"): 1, (0, "a"): 1, (15, "p"): 1, (25, "b"): 1, (30, "b"): 1}


def test_interval_join_bounds_are_inclusive(spark):
    b = spark.createDataFrame([(T0, "k", 2)], "t2 timestamp, k2 string, id2 int")
    a = spark.createDataFrame([(T0 + timedelta(milliseconds=ms), "k", ms) for ms in (-1, 0, 3000, 3001)],
                              "t1 timestamp, k1 string, id1 int")
    got = sorted(r.id1 for r in interval_join(a, b, "k1", "k2", "t1", "t2", 0, 3).collect())
    assert got == [0, 3000]


def test_interval_join_takes_the_largest_times(spark, scratch):
    """One line with a time near the end of all timestamps is valid and does not end the job."""
    schema = "line_id long, channel int, received_at timestamp, line string"
    lines = [(1, 1, T0, "9223372036854775 k a"), (2, 2, T0, "9223372036854774 k b"), (3, 1, T0, "5000 k a"), (4, 2, T0, "2000 k b"),
             (5, 2, T0, "1999 k b"), (6, 2, T0, "5001 k b")]
    append(spark, lines, schema, f"{scratch}/data/timed_lines.parquet")
    pairs = text.channel_interval_join(spark, f"{scratch}/data").select("line_id1", "line_id2")
    assert sorted(tuple(r) for r in pairs.collect()) == [(1, 2), (3, 4)]


def _join_with_policy(spark, scratch, policy):
    from quarry.functions.timed import decode_timed_lines

    schema = "line_id long, channel int, received_at timestamp, line string"
    folder = f"{scratch}/{policy}/data/timed_lines.parquet"
    batches = [[(1, 1, T0, "100000 k a"), (2, 2, T0, "99000 k b")],
               [(3, 1, T0, "1000000 z c")],                       # channel 1 races ahead
               [(4, 1, T0, "201000 q d"), (5, 2, T0, "200000 q e")]]
    for rows in batches:
        append(spark, rows, schema, folder)

    def side(channel, delay):
        stream = replay_table(spark, f"{scratch}/{policy}/data", "timed_lines", max_files_per_trigger=1)
        decoded = decode_timed_lines(stream.where(F.col("channel") == channel), min_tokens=3)
        return decoded.withWatermark("event_time", delay)

    a = side(1, "5 seconds").select(F.col("line_id").alias("id1"), F.col("event_time").alias("t1"),
                                    F.col("key").alias("k1"))
    b = side(2, "8 seconds").select(F.col("line_id").alias("id2"), F.col("event_time").alias("t2"),
                                    F.col("key").alias("k2"))
    pairs = interval_join(a, b, "k1", "k2", "t1", "t2", 0, 3)
    out = f"{scratch}/{policy}/out"
    spark.conf.set("spark.sql.streaming.multipleWatermarkPolicy", policy)
    try:
        query = run_to_table(pairs, f"{out}/pairs", f"{out}/ck")
    finally:
        spark.conf.set("spark.sql.streaming.multipleWatermarkPolicy", "min")
    watermarks = [p["eventTime"].get("watermark") for p in query.recentProgress if "eventTime" in p]
    got = sorted((r.id1, r.id2) for r in read_batches(spark, f"{out}/pairs", pairs.schema).collect())
    return got, watermarks[-1]


def test_watermark_policy_sets_the_shared_watermark(spark, scratch):
    """The slower input holds the shared watermark back under 'min'; the faster one sets it
    under 'max', so join state on the slower side is evicted sooner."""
    pairs_min, mark_min = _join_with_policy(spark, scratch, "min")
    pairs_max, mark_max = _join_with_policy(spark, scratch, "max")
    assert mark_min == "1970-01-01T00:03:12.000Z"      # 200 s - 8 s, from channel 2
    assert mark_max == "1970-01-01T00:16:35.000Z"      # 1000 s - 5 s, from channel 1
    assert (1, 2) in pairs_min and (1, 2) in pairs_max


def test_topic_table_gains_columns(spark, scratch):
    """Made-up messages: a field turns up late, one changes its type, one batch has no object at all."""
    table, out = f"{scratch}/data/order_messages.parquet", f"{scratch}/out"
    message = lambda offset, value: ("t", 0, offset, T0, value)
    batches = [
        [message(1, '{"id": 1, "n": 1, "Id": "x", "topic": true}'), message(2, "12"), message(2, "12"), message(3, None)],
        [message(4, "{'id': 2, 'n': 1.50, 'tags': ['a', 'it\\'s \"b\"'], 'more': {'k' : [1.0, null]}}"), message(1, '{"id": 1, "n": 1, "Id": "x", "topic": true}')],
        [message(5, "no object")],
        [message(6, '{"id": "text", "n": null, "tags": []}'), message(7, "{}")]]
    for rows in batches:
        append(spark, rows, ORDER_SCHEMA, table)
        got = orders.order_topic_table(spark, f"{scratch}/data", out, files_per_batch=1)
    assert sorted(tuple(r)[2:] for r in got.collect()) == sorted([
        (1, "id", "string", "1"), (1, "n", "double", "1"), (1, "Id", "string", "x"), (1, "topic", "boolean", "true"),
        (4, "id", "string", "2"), (4, "n", "double", "1.50"), (4, "tags", "array<string>", '["a","it\'s \\"b\\""]'),
        (4, "more", "string", '{"k":[1.0,null]}'), (6, "id", "string", "text"), (6, "tags", "array<string>", "[]")])
    wide = {r.log_offset: r.asDict() for r in topic_table(spark, out).collect()}
    assert sorted(wide) == [1, 4, 6, 7] and wide[4]["tags"] == ["a", 'it\'s "b"'] and wide[1]["n"] == 1.0
    assert wide[1]["topic_"] is True and {wide[1]["Id"], wide[1]["id_"]} == {"x", "1"}
    quarantined = spark.read.parquet(f"{out}/quarantine").select("log_offset").collect()
    assert sorted(r.log_offset for r in quarantined) == [2, 3, 5]


def test_known_users_across_two_streams(spark, scratch):
    """The topic starts after the log and delivers a message twice; all rows are made up."""
    data, out = f"{scratch}/data", f"{scratch}/out"
    spark.createDataFrame([(7, "b"), (7, "a"), (8, None)], "user_id int, name string").write.parquet(f"{data}/known_users.parquet")
    view = lambda seq, s, user, status=200: (seq, T0 + timedelta(seconds=s), f"/p\t{status}\t1\t{user}")
    log = "seq long, arrived_at timestamp, line string"
    append(spark, [], ORDER_SCHEMA, f"{data}/order_messages.parquet")
    append(spark, [view(1, 1, 7), view(2, 61, 7, 500), view(3, 2, 9)], log, f"{data}/view_log.parquet")
    orders.known_user_minutes(spark, data, out, files_per_batch=1)
    append(spark, [order(1, "7", "x"), order(2, "07", "y")], ORDER_SCHEMA, f"{data}/order_messages.parquet")
    append(spark, [order(1, "7", "x"), order(3, "8", "z")], ORDER_SCHEMA, f"{data}/order_messages.parquet")
    append(spark, [view(4, 3, 7)], log, f"{data}/view_log.parquet")
    got = sorted(tuple(r) for r in orders.known_user_minutes(spark, data, out, files_per_batch=1).collect())
    minute = T0 + timedelta(minutes=1)
    assert got == [(T0, 7, "a", 2, 0, 1, 10.5), (T0, 8, None, 0, 0, 1, 10.5), (minute, 7, "a", 1, 1, 0, 0.0)]
    compact_minutes(spark, out)
    assert sorted(map(tuple, orders.known_user_minutes(spark, data, out).collect())) == got


def test_united_streams_may_start_at_different_times(spark, scratch):
    schema = "received_at timestamp, line string"
    lines = {name: [(T0 + timedelta(milliseconds=400 * i), f"{'the' if i % 3 else 'no'} {name}") for i in range(20)] for name in "ab"}
    feed = lambda name: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/{name}")
    append(spark, [], schema, f"{scratch}/b")
    for part in (slice(0, 9), slice(9, 20)):
        append(spark, lines["a"][part], schema, f"{scratch}/a")
        text.union_grep([feed("a"), feed("b")], f"{scratch}/out")
    append(spark, lines["b"], schema, f"{scratch}/b")
    got = text.union_grep([feed("a"), feed("b")], f"{scratch}/out")
    want = text.matches_per_batch(spark.createDataFrame(lines["a"] + lines["b"], schema))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
