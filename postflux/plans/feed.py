"""Jobs over the raw feed and the stored topic records: parsing, quarantine, relay, decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postflux.operators import feed as FD
from postflux.session import new_run_dir
from postflux.sources.schemas import TOPIC_RECORD_SCHEMA
from postflux.sources.streams import read_topic_stream
from postflux.sources.tables import read_table, table_path
from postflux.streaming.jobs import run_quarantine
from postflux.streaming.runner import run_available
from postflux.streaming.sinks import read_sink, write_text_lines


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines")


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_records")


def parse_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted feed messages with their text and optional post fields."""
    return FD.parse_feed_lines(_feed(spark, folder))


def quarantine_malformed_lines(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Feed lines that cannot be used, each with the kind of error, written to a quarantine table by a stream."""
    base = run_dir or new_run_dir(spark, "quarantine_malformed_lines")
    return run_quarantine(spark, table_path(folder, "feed_lines"), f"{base}/checkpoint", f"{base}/quarantine", kind="feed")


def reject_counts_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Bad feed lines per minute of arrival and kind of error."""
    return FD.reject_counts_per_minute(_feed(spark, folder))


def relay_text_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Relay side of the hashtag job: each accepted post's text as newline-framed lines.

    Writes the lines as UTF-8 text files under ``out`` (a fresh folder below the
    shared state folder by default), in feed order, and returns
    ``line_id, line_no, value``.
    """
    frames = FD.relay_frames(FD.accepted_raw(_feed(spark, folder)))
    write_text_lines(frames, out or new_run_dir(spark, "relay_text_lines"), order=["line_id", "line_no"])
    return frames


def read_topic(
    spark: SparkSession,
    folder: str,
    topic: str = FD.POST_TOPIC,
    starting_offsets: str = "earliest",
    run_dir: str | None = None,
) -> DataFrame:
    """Every record of ``topic`` with the standard record schema, read as a subscription.

    The stored records stand in for the topic (same record schema); with a
    broker, ``read_topic_stream(..., fmt="kafka", starting_offsets=...)`` reads
    the live topic, ``earliest`` for replays and ``latest`` for live runs.
    """
    base = run_dir or new_run_dir(spark, "read_topic")
    records = read_topic_stream(
        spark, topic, table_path(folder, "topic_records"), fmt="parquet", starting_offsets=starting_offsets
    )
    writer = records.writeStream.format("parquet").option("path", f"{base}/records").option(
        "checkpointLocation", f"{base}/checkpoint"
    )
    run_available(writer)
    return read_sink(spark, f"{base}/records", TOPIC_RECORD_SCHEMA)


def decode_record_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's payload decoded as UTF-8 text."""
    return FD.decode_records(_records(spark, folder))


def parse_topic_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted posts of the post topic with their text."""
    return FD.topic_posts(_records(spark, folder))


def quarantine_topic_records(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Records of the post topic the sentiment job cannot use, with the reason, written to a quarantine table."""
    base = run_dir or new_run_dir(spark, "quarantine_topic_records")
    return run_quarantine(
        spark, table_path(folder, "topic_records"), f"{base}/checkpoint", f"{base}/quarantine", kind="topic"
    )


READ_TOPIC_SQL = (
    "SELECT key, value, topic, partition, \"offset\", timestamp, timestampType "
    "FROM topic_records WHERE topic = 'post-stream'"
)
