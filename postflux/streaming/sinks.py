"""Sinks of the streaming jobs.

``foreachBatch`` delivers a micro-batch at least once, so every sink here is
idempotent per batch id: a replayed batch never counts twice and changes no
other batch's rows.  Batch ids start at 0 again under a new checkpoint, so a
sink folder belongs to the query that first wrote to it, and another query's
batches are refused (``claim``) instead of being mistaken for replays.

* ``SnapshotStore`` - one small published object per batch; readers take the
  latest committed one, so publishing a new snapshot replaces the old one
  atomically and reading never changes it.
* ``HistoryTable``  - rows appended per batch; the folders of many batches are merged
  into few larger ones, and readers see each row once at any time.
* ``TotalsTable``   - per-key totals to which each batch adds the keys it changed;
  merging folds a key's additions into one row.
* ``publish_records`` / ``write_text_lines`` - topic records and text lines.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from postflux.session import hadoop_path

_BATCH_DIR = re.compile(r"batch_id=(\d+)")
_MERGED_DIR = re.compile(r"merged=(\d+)-(\d+)-(\d+)")
#: Size of the files that merging aims at.
MERGED_FILE_BYTES = 128 << 20


def latest_batch(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The highest batch id under ``root`` (below ``before``) whose write finished (``_SUCCESS`` present)."""
    fs, jroot, _ = hadoop_path(spark, root)
    if not fs.exists(jroot):
        return None
    names = [_BATCH_DIR.fullmatch(status.getPath().getName()) for status in fs.listStatus(jroot)]
    ids = sorted((int(m.group(1)) for m in names if m), reverse=True)
    # Only the newest batch can be unfinished, so this asks for one or two files, not for all past batches.
    return next((b for b in ids if (before is None or b < before) and _committed(spark, f"{root}/batch_id={b}")), None)


def claim(batch: DataFrame, root: str) -> None:
    """Tie the sink folder ``root`` to the streaming query that ``batch`` comes from.

    A query keeps its id as long as it keeps its checkpoint.  Raises ``ValueError``
    if the folder belongs to a query with another one.  Outside a stream there is
    no query, and nothing happens.
    """
    spark = batch.sparkSession
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if query is None:
        return
    fs, jroot, jvm = hadoop_path(spark, root)
    mark = jvm.org.apache.hadoop.fs.Path(jroot, f"_query-{query}")
    if fs.exists(mark):
        return
    if fs.globStatus(jvm.org.apache.hadoop.fs.Path(jroot, "_query-*")):
        raise ValueError(f"{root} holds the results of another checkpoint; start the new one with a new folder")
    fs.createNewFile(mark)


def _committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/_SUCCESS")


class SnapshotStore:
    """Published snapshots, one folder per batch id; the highest committed one is current.

    ``schema`` (DDL) avoids reading file footers to learn the columns on every read.
    """

    def __init__(self, root: str, schema: str | None = None):
        self.root = root.rstrip("/")
        self.schema = schema

    def path(self, batch_id: int) -> str:
        return f"{self.root}/batch_id={batch_id}"

    def publish(self, snapshot: DataFrame, batch_id: int) -> None:
        """Publish the snapshot of one batch; one that readers can see already stays as it is."""
        claim(snapshot, self.root)
        if not _committed(snapshot.sparkSession, self.path(batch_id)):
            snapshot.write.mode("overwrite").parquet(self.path(batch_id))

    def latest_id(self, spark: SparkSession, before: int | None = None) -> int | None:
        return latest_batch(spark, self.root, before)

    def read_latest(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The current snapshot (or the last one published before batch ``before``)."""
        batch = self.latest_id(spark, before)
        if batch is None:
            return None
        reader = spark.read.schema(self.schema) if self.schema else spark.read
        return reader.parquet(self.path(batch))


class HistoryTable:
    """Rows appended batch by batch, kept in few folders however many batches there were.

    Each batch is a folder of its own.  Once ``fan`` folders of a level have gathered, they are
    rewritten as one of the next level, named after its first and last batch: a row is
    rewritten once a level.  A folder counts from the moment its write is complete, and hides
    all folders within its range, so a reader sees each row once, whenever it looks.  Only
    batches before the running one are merged: that one may be replayed.

    ``combine`` (optional) may reduce the merged rows, such as several counts of one key to their sum.
    """

    def __init__(self, root: str, combine: Callable[[DataFrame], DataFrame] | None = None, fan: int = 16):
        self.root = root.rstrip("/")
        self.combine = combine
        self.fan = fan
        self._written: set[str] = set()
        self._hidden: list[str] = []

    def parts(self, spark: SparkSession, before: int | None = None) -> list[tuple[int, int, int, str]]:
        """``first, last, level, path`` of the folders that hold the batches before ``before``, each batch once."""
        fs, jroot, _ = hadoop_path(spark, self.root)
        found = []
        for status in fs.listStatus(jroot) if fs.exists(jroot) else []:
            name = status.getPath().getName()
            if match := _BATCH_DIR.fullmatch(name):
                found.append((int(match[1]), int(match[1]), 0, f"{self.root}/{name}"))
            elif match := _MERGED_DIR.fullmatch(name):
                found.append((int(match[2]), int(match[3]), int(match[1]), f"{self.root}/{name}"))
        parts: list[tuple[int, int, int, str]] = []
        for part in sorted(found, key=lambda p: (p[0], -p[1])):
            fits = (not parts or part[0] > parts[-1][1]) and (before is None or part[1] < before)
            if fits and _committed(spark, part[3]):
                parts.append(part)
        return parts

    def latest_id(self, spark: SparkSession, before: int | None = None) -> int | None:
        parts = self.parts(spark, before)
        return parts[-1][1] if parts else None

    def append(self, rows: DataFrame, batch_id: int) -> bool:
        """Add the rows of one batch; False, and no change, if it has been added before."""
        spark = rows.sparkSession
        claim(rows, self.root)
        parts = self.parts(spark)
        if any(first <= batch_id <= last for first, last, _, _ in parts):
            return False
        self._merge(spark, [p for p in parts if p[1] < batch_id])
        path = f"{self.root}/batch_id={batch_id}"
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(path)
        self._written.add(path)
        return True

    def _merge(self, spark: SparkSession, parts: list[tuple[int, int, int, str]]) -> None:
        level, chosen = 0, 0
        # Full levels at the end are merged at once, so no row is written twice in one go.
        while (same := [p[2] for p in parts[: len(parts) - chosen]][::-1]) and _leading(same, level) >= self.fan - (level > 0):
            chosen += _leading(same, level)
            level += 1
        if not chosen:
            return
        merged = parts[-chosen:]
        fs, _, jvm = hadoop_path(spark, self.root)
        size = sum(fs.getContentSummary(jvm.org.apache.hadoop.fs.Path(p[3])).getLength() for p in merged)
        rows = spark.read.parquet(*[p[3] for p in merged])
        if self.combine:
            rows = self.combine(rows)
        path = f"{self.root}/merged={level}-{merged[0][0]}-{merged[-1][1]}"
        rows.coalesce(size // MERGED_FILE_BYTES + 1).write.mode("overwrite").parquet(path)
        self._written.add(path)
        # What this run wrote and merged is removed one merge later, when no reader should be at it any more.
        for old in self._hidden:
            fs.delete(jvm.org.apache.hadoop.fs.Path(old), True)
        self._hidden = [p[3] for p in merged if p[3] in self._written]
        self._written -= set(self._hidden)

    def read(self, spark: SparkSession, schema: str | StructType, before: int | None = None, after: int = -1) -> DataFrame:
        """The rows (``schema``) and their ``batch_id``, of batches after ``after`` and before ``before``."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        schema = StructType([*schema.fields, StructField("batch_id", LongType())])
        paths = [path for _, last, _, path in self.parts(spark, before) if last > after]
        if not paths:
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(schema).parquet(*paths)
        return rows if after < 0 else rows.where(F.col("batch_id") > after)


def _leading(levels: list[int], level: int) -> int:
    return next((i for i, other in enumerate(levels) if other != level), len(levels))


class TotalsTable:
    """Per-key running totals; each batch writes only the keys that it changed.

    ``merge(batch_counts, batch_id, schema)`` adds a batch's counts.  A key's total is the sum of its
    rows, and its ``updated_at`` the latest of theirs; merged folders hold one row for each key.
    Batches that were added before are left alone, so replays are idempotent.
    """

    def __init__(self, root: str, key: str = "tag", fan: int = 16):
        self.key = key
        self.history = HistoryTable(root, self._summed, fan)

    def _summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.key).agg(
            F.sum("counts").cast("bigint").alias("counts"), F.max("updated_at").alias("updated_at"), F.max("batch_id").alias("batch_id")
        )

    def read_latest(self, spark: SparkSession, schema: str, before: int | None = None) -> DataFrame:
        """Totals of all keys after the last batch (before batch ``before``)."""
        return self._summed(self.history.read(spark, schema, before)).drop("batch_id")

    def merge(self, batch_counts: DataFrame, batch_id: int, schema: str) -> bool:
        """Add the ``(key, counts, updated_at)`` rows of one batch; False if already added."""
        return self.history.append(batch_counts.select(*StructType.fromDDL(schema).names), batch_id)


def publish_records(records: DataFrame, topic: str, fmt: str, target: str):
    """Writer for topic records ``(key, value)`` of one topic.

    ``fmt="kafka"`` publishes to the brokers ``target``; any other format
    appends records with the topic record columns ``key, value, topic`` to files
    under ``target``.  Returns the ``DataStreamWriter`` for a streaming input.
    """
    out = records.select(F.col("key").cast("binary"), F.col("value").cast("binary"), F.lit(topic).alias("topic"))
    writer = out.writeStream
    if fmt == "kafka":
        return writer.format("kafka").option("kafka.bootstrap.servers", target).option("topic", topic)
    return writer.format(fmt).option("path", target)


def write_text_lines(lines: DataFrame, out: str, order: Sequence[str] = (), value_col: str = "value") -> None:
    """Write ``value_col`` as UTF-8 text files, one LF-terminated line per row.

    Rows are sorted within each task (no shuffle), so a table stored in ``order``
    keeps that order inside every file.
    """
    ordered = lines.sortWithinPartitions(*order) if order else lines
    ordered.select(F.col(value_col).alias("value")).write.mode("overwrite").option("lineSep", "\n").text(out)


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def read_sink(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Rows a file sink committed under ``path``; empty (with ``schema``) if nothing was written yet.

    ``schema`` is a DDL string or a ``StructType``.
    """
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(path)


__all__ = [
    "HistoryTable",
    "SnapshotStore",
    "TotalsTable",
    "claim",
    "exists",
    "latest_batch",
    "read_sink",
    "publish_records",
    "write_text_lines",
]
