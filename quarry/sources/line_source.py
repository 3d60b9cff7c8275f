"""A user-defined streaming source that feeds timed lines by channel and resumes exactly where it stopped.

The feed is an append-only Parquet table (a file or a folder of immutable files) of
``line_id, channel, line``.  Files may appear at any time, also with an older modification
time than those served before.  So the read position is a log of the files served: each
micro-batch has a numbered entry, written before the batch starts, that names its files and the
channels in them.  Spark stores the entry's number in the query checkpoint and runs the same
entry again after a crash, so an idempotent sink sees each row once.

Every channel is a partition of its own and arrives in the order of ``line_id``.  A task reads
row groups in the order of their smallest id and hands on the rows that no later group can
precede, so it holds only row groups that overlap.  ``max_files`` bounds an entry, which keeps
a long backlog in batches of known size.
"""

from __future__ import annotations

import json

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = "line_id bigint, channel int, line string"


def _arrow_schema():
    import pyarrow as pa
    return pa.schema([("line_id", pa.int64()), ("channel", pa.int32()), ("line", pa.string())])


ARROW_SCHEMA = _arrow_schema()


MAX_FILES = 10_000


class Channel(InputPartition):
    """One channel of the files of a micro-batch."""

    def __init__(self, channel: int | None, files: list[str]):
        self.channel = channel
        self.files = files


class ServedLog:
    """Which files each micro-batch serves, in a folder with one JSON file for each batch."""

    def __init__(self, folder: str):
        from pyarrow.fs import FileSystem
        self.store, self.folder = FileSystem.from_uri(folder)
        self.store.create_dir(self.folder)

    def last(self) -> int:
        from pyarrow.fs import FileSelector
        names = [f.base_name for f in self.store.get_file_info(FileSelector(self.folder))]
        return max((int(n[:-5]) for n in names if n.endswith(".json")), default=-1)

    def read(self, number: int) -> dict:
        with self.store.open_input_stream(f"{self.folder}/{number}.json") as file:
            return json.loads(file.read())

    def add(self, number: int, entry: dict) -> None:
        """Write an entry; it appears as a whole or not at all."""
        with self.store.open_output_stream(f"{self.folder}/{number}.writing") as file:
            file.write(json.dumps(entry).encode())
        self.store.move(f"{self.folder}/{number}.writing", f"{self.folder}/{number}.json")


class TimedLineFeedReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.log_folder = options["log"]
        self.max_files = int(options.get("max_files") or MAX_FILES)
        self.channels = [int(c) for c in (options.get("channels") or "").split(",") if c]
        self.seen, self.known = -1, set()  # entries read so far and their files

    def _store(self):
        from pyarrow.fs import FileSystem
        return FileSystem.from_uri(self.path)

    def new_files(self) -> list[str]:
        """Files that no entry of the log names, oldest first, ``max_files`` at most."""
        from pyarrow.fs import FileSelector, FileType
        log = ServedLog(self.log_folder)
        for number in range(self.seen + 1, log.last() + 1):
            self.known.update(log.read(number)["files"])
            self.seen = number
        store, path = self._store()
        info = store.get_file_info(path)
        found = [info] if info.type == FileType.File else store.get_file_info(FileSelector(path, recursive=True))
        new = sorted((f.mtime_ns or 0, f.path) for f in found if f.type == FileType.File
                     and not f.base_name.startswith(("_", ".")) and f.path not in self.known)
        return [path for _, path in new[:self.max_files]]

    def _channels_in(self, files: list[str]) -> list[int | None]:
        """The channels of some files, from their statistics where these name a single one."""
        import pyarrow.parquet as pq
        store, found = self._store()[0], set()
        for path in files:
            file = pq.ParquetFile(path, filesystem=store)
            at = file.schema_arrow.names.index("channel")
            for group in range(file.num_row_groups):
                stats = file.metadata.row_group(group).column(at).statistics
                if stats and stats.has_min_max and stats.min == stats.max and stats.null_count == 0:
                    found.add(stats.min)
                else:
                    found.update(file.read_row_group(group, columns=["channel"])["channel"].unique().to_pylist())
        return sorted(found, key=lambda c: (c is None, c))

    def initialOffset(self) -> dict:
        return {"entry": -1}

    def latestOffset(self) -> dict:
        files = self.new_files()
        if files:
            ServedLog(self.log_folder).add(self.seen + 1, {"files": files, "channels": self._channels_in(files)})
            self.known.update(files)
            self.seen += 1
        return {"entry": self.seen}

    def partitions(self, start: dict, end: dict):
        log = ServedLog(self.log_folder)
        entries = [log.read(number) for number in range(start["entry"] + 1, end["entry"] + 1)]
        files = [f for entry in entries for f in entry["files"]]
        channels = {c for entry in entries for c in entry["channels"] if not self.channels or c in self.channels}
        return [Channel(c, files) for c in sorted(channels, key=lambda c: (c is None, c))]

    def read(self, partition: Channel):
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.parquet as pq
        groups = []
        for path in partition.files:
            file = pq.ParquetFile(path, filesystem=self._store()[0])
            at = file.schema_arrow.names.index("line_id")
            for number in range(file.num_row_groups):
                stats = file.metadata.row_group(number).column(at).statistics
                groups.append((stats.min if stats and stats.has_min_max else -(1 << 63), path, number))
        own = pc.field("channel").is_null() if partition.channel is None else pc.field("channel") == partition.channel
        held, groups = ARROW_SCHEMA.empty_table(), sorted(groups)
        for (_, path, number), later in zip(groups, [*(low for low, _, _ in groups[1:]), None]):
            rows = pq.ParquetFile(path, filesystem=self._store()[0]).read_row_group(number, columns=ARROW_SCHEMA.names)
            held = pa.concat_tables([held, rows.select(ARROW_SCHEMA.names).filter(own).cast(ARROW_SCHEMA)]).sort_by("line_id")
            ready = len(held) if later is None else pc.sum(pc.less(held["line_id"], later)).as_py() or 0
            # Arrow batches go to Spark without converting rows to Python objects.
            yield from held.slice(0, ready).to_batches()
            held = held.slice(ready)

    def commit(self, end: dict) -> None:
        """Nothing to release: the feed is immutable and the log is kept."""


class TimedLineFeed(DataSource):
    """The feed ``path`` with its read position in ``log``; ``channels`` and ``max_files`` limit it."""

    @classmethod
    def name(cls) -> str:
        return "timed_line_feed"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> TimedLineFeedReader:
        return TimedLineFeedReader(self.options)


def register(spark) -> None:
    import sys

    from quarry.session import ship_by_value

    ship_by_value(sys.modules[__name__])
    spark.dataSource.register(TimedLineFeed)


def feed_stream(spark, path: str, log: str, channels: str = "", max_files: int = MAX_FILES):
    """The feed as a stream: all channels, or those listed with commas between them.

    ``log`` is the folder of the read position; like the checkpoint, it belongs to one query.
    """
    register(spark)
    return (spark.readStream.format("timed_line_feed").option("path", path).option("log", log)
            .option("channels", channels).option("max_files", max_files).load())


def is_behind(path: str, log: str) -> bool:
    """Whether the feed holds files that have not been served."""
    return bool(TimedLineFeedReader({"path": path, "log": log}).new_files())
