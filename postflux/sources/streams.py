"""Stream readers with declared schemas.

Every stream reads a folder (or one file of a folder) of arriving files, or a
message topic.  File streams record which files are done in the query's
checkpoint, so a restart never re-reads finished files.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflux.session import hadoop_path
from postflux.sources.schemas import FEED_LINE_SCHEMA, LANDED_RECORD_SCHEMA, RELAY_LINE_SCHEMA, TOPIC_RECORD_SCHEMA


def _file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "text":
        reader = reader.option("lineSep", "\n")  # a CR belongs to its line
    fs, stored, _ = hadoop_path(spark, path)
    if fs.exists(stored) and fs.getFileStatus(stored).isFile():
        # A single stored file: watch its folder for files of that name.
        return reader.option("pathGlobFilter", stored.getName()).load(stored.getParent().toString())
    return reader.load(path)


VALUE_SCHEMA = StructType().add("value", "string")


def read_line_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    value_only: bool = False,
) -> DataFrame:
    """The text-line stream: ``arrived_at TIMESTAMP, value STRING``.

    ``fmt="text"`` reads newline-framed UTF-8 text files (as the relay writes
    them); each line becomes ``value`` and ``arrived_at`` is the processing time.
    ``value_only=True`` reads the one-column schema ``value STRING``.
    """
    if fmt == "text":
        lines = _file_stream(spark, path, VALUE_SCHEMA, "text", max_files_per_trigger)
        return lines if value_only else lines.select(F.current_timestamp().alias("arrived_at"), "value")
    schema = VALUE_SCHEMA if value_only else RELAY_LINE_SCHEMA
    return _file_stream(spark, path, schema, fmt, max_files_per_trigger)


def read_feed_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The raw post feed: ``line_id BIGINT, arrived_at TIMESTAMP, raw STRING``.

    ``fmt="text"`` reads text files with one message a line.  They have no line
    ids (null), and ``arrived_at`` is the processing time.
    """
    if fmt == "text":
        lines = _file_stream(spark, path, VALUE_SCHEMA, "text", max_files_per_trigger)
        return lines.select(
            F.lit(None).cast("bigint").alias("line_id"), F.current_timestamp().alias("arrived_at"), F.col("value").alias("raw")
        )
    return _file_stream(spark, path, FEED_LINE_SCHEMA, fmt, max_files_per_trigger)


#: ``earliest``, ``latest``, or the first offset to read of each partition.
Offsets = str | Mapping[int, int]


def _from_offsets(records: DataFrame, stored: DataFrame, starting: Offsets, starts: str | None) -> DataFrame:
    """``records`` from their starting offsets on, as a filter that the scan applies.

    The offsets of the first run are kept in the folder ``starts``, so that a restart doesn't
    start later than the run before it ended.
    """
    if starting == "earliest":
        return records
    spark = records.sparkSession
    if starting == "latest":
        first = stored.groupBy("partition").agg((F.max("offset") + 1).alias("offset"))
    else:
        first = spark.createDataFrame(list(starting.items()), "partition int, offset bigint")
    if starts:
        fs, done, _ = hadoop_path(spark, f"{starts}/_SUCCESS")
        if not fs.exists(done):
            first.coalesce(1).write.mode("overwrite").parquet(starts)
        first = spark.read.schema("partition int, offset bigint").parquet(starts)
    keep = F.lit(True)
    for partition, offset in first.collect():  # partitions not named are read from their start
        keep = keep & ((F.col("partition") != partition) | (F.col("offset") >= offset))
    return records.where(keep)


def read_topic_stream(
    spark: SparkSession,
    topic: str,
    source: str,
    fmt: str = "kafka",
    starting_offsets: Offsets = "latest",
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    starts: str | None = None,
    schema: StructType = TOPIC_RECORD_SCHEMA,
) -> DataFrame:
    """Subscribe to ``topic`` and return records with the standard record schema.

    ``starting_offsets`` is ``earliest`` for replays, ``latest`` for live runs, or the first
    offset of each partition.  With ``fmt="kafka"`` ``source`` is the broker list.  Any other
    format reads stored records (files with the columns of ``schema``) from the folder or file
    ``source``; give a restartable job a folder ``starts`` that remembers where its first run began.
    """
    if fmt == "kafka":
        if not isinstance(starting_offsets, str):
            starting_offsets = json.dumps({topic: {str(p): o for p, o in starting_offsets.items()}})
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", "true")
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        records = reader.load()
    else:
        records = _file_stream(spark, source, schema, fmt, max_files_per_trigger)
        stored = spark.read.schema(schema).format(fmt).load(source).where(F.col("topic") == topic)
        records = _from_offsets(records, stored, starting_offsets, starts)
    return records.where(F.col("topic") == topic).select(*schema.fieldNames())


def read_landed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archived topic records with the time each one reached the broker (``arrived_at``)."""
    return _file_stream(spark, path, LANDED_RECORD_SCHEMA, max_files_per_trigger=max_files_per_trigger)
