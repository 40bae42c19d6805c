"""Entry points of the three streaming jobs, taking locations rather than DataFrames.

Each function starts its query, runs it (drained with ``availableNow`` by
default, or live with a processing-time trigger for a given time), and
returns what its sink holds.  ``python -m postflux`` exposes the same entry
points on the command line.  ``seconds`` runs a job live for that long, after which
it reads what has arrived; ``max_files_per_trigger`` bounds the input of a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflux.operators import feed as FD
from postflux.operators.filters import DEFAULT_TERMS
from postflux.operators.hashtags import TOP_K, unpack_snapshot
from postflux.operators.terms import read_terms
from postflux.session import configure, hadoop_path
from postflux.sources import lexicon as L
from postflux.sources.schemas import LANDED_RECORD_SCHEMA, LEXICON_SCHEMA
from postflux.sources.streams import Offsets, read_feed_stream, read_line_stream, read_topic_stream
from postflux.streaming import archive as AR
from postflux.streaming import ingest as IG
from postflux.streaming import sentiment as SJ
from postflux.streaming import trending as TR
from postflux.streaming.runner import run_available, run_for, run_live
from postflux.streaming.sinks import SnapshotStore, read_sink


def _run(writer, seconds: float | None) -> None:
    if seconds is None:
        run_available(writer)
    else:
        run_for(writer, seconds)


def run_ingest(
    spark: SparkSession,
    feed: str,
    topic: str,
    checkpoint: str,
    target: str,
    terms: Sequence[str] = DEFAULT_TERMS,
    fmt: str = "kafka",
    feed_format: str = "parquet",
    seconds: float | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame | None:
    """Forward feed messages mentioning ``terms`` to ``topic``.

    ``target`` is the broker list for ``fmt="kafka"`` or a folder for a file
    format; for a folder the written records are returned.
    """
    configure(spark)
    lines = read_feed_stream(spark, feed, feed_format, max_files_per_trigger)
    _run(IG.ingest_writer(lines, topic, fmt, target, checkpoint, terms), seconds)
    if fmt == "kafka":
        return None
    return read_sink(spark, target, "key binary, value binary, topic string", fmt)


def run_tracked_ingest(
    spark: SparkSession,
    feed: str,
    terms: str,
    checkpoint: str,
    output: str,
    feed_format: str = "parquet",
    seconds: float | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Forward feed messages that mention any of thousands of terms, each with the terms found.

    ``terms`` is a table whose column ``word`` lists them.  Returns ``line_id, terms, value``.
    """
    configure(spark)
    listed = read_terms(spark.read.schema("word string").parquet(terms))
    lines = read_feed_stream(spark, feed, feed_format, max_files_per_trigger)
    _run(IG.tracked_writer(lines, listed, output, checkpoint), seconds)
    return read_sink(spark, output, IG.TRACKED_SCHEMA)


def run_sentiment_monitor(
    spark: SparkSession,
    topic: str,
    lexicon: str,
    checkpoint: str,
    history: str,
    source: str,
    fmt: str = "kafka",
    starting_offsets: str = "earliest",
    scope: str = "text",
    keep_empty: bool = False,
    seconds: float | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score ``topic`` against the word lists at ``lexicon`` and return the numbered series.

    The lists (a table of ``label, line_no, word``) are read once for the whole
    run.  ``source`` is the broker list for ``fmt="kafka"`` or a folder of stored records.
    """
    configure(spark)
    lookup = L.word_lookup(L.load_lexicon(spark.read.schema(LEXICON_SCHEMA).parquet(lexicon), keep_empty))
    records = read_topic_stream(spark, topic, source, fmt, starting_offsets, max_files_per_trigger, starts=f"{checkpoint}-start")
    _run(SJ.sentiment_writer(records, lookup, checkpoint, history, scope, topic=topic), seconds)
    return SJ.series_from_history(spark, history)


def run_trending(
    spark: SparkSession,
    lines: str,
    checkpoint: str,
    snapshots: str,
    k: int = TOP_K,
    lines_format: str = "parquet",
    seconds: float | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep running hashtag totals over the line stream at ``lines``; return the last published top-k.

    The stream is read with the one-column schema ``value STRING``.
    """
    stream = read_line_stream(spark, lines, fmt=lines_format, value_only=True, max_files_per_trigger=max_files_per_trigger)
    _run(TR.trending_writer(stream, checkpoint, snapshots, k), seconds)
    latest = SnapshotStore(snapshots).read_latest(spark)
    if latest is None:
        return spark.createDataFrame([], "rank int, tag string, counts bigint")
    return unpack_snapshot(latest)


def run_archive(
    spark: SparkSession,
    topic: str,
    source: str,
    checkpoint: str,
    archive: str,
    starting_offsets: Offsets = "earliest",
    fmt: str = "parquet",
    seconds: float | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the messages of ``topic`` in the table ``archive``, each once however often it was sent.

    ``source`` holds landed records, with the time each reached the broker.  A first run starts at
    ``starting_offsets``; later ones go on where the last one ended.
    """
    records = read_topic_stream(
        spark, topic, source, fmt, starting_offsets, max_files_per_trigger, starts=f"{checkpoint}-start", schema=LANDED_RECORD_SCHEMA
    )
    _run(AR.archive_writer(records, checkpoint, archive), seconds)
    return AR.read_archive(spark, archive)


def run_trending_sentiment(
    spark: SparkSession,
    topic: str,
    source: str,
    lexicon: str,
    checkpoint: str,
    output: str,
    k: int = TOP_K,
    fmt: str = "parquet",
    seconds: float | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Live monitor of a topic: each minute's top hashtags and the sentiment words of the posts that carry them.

    ``trending.read_minute_sentiment`` reads the minutes at any time, also while the job runs.
    """
    configure(spark)
    lookup = L.word_lookup(L.load_lexicon(spark.read.schema(LEXICON_SCHEMA).parquet(lexicon)))
    records = read_topic_stream(spark, topic, source, fmt, "earliest", max_files_per_trigger, schema=LANDED_RECORD_SCHEMA)
    try:
        _run(TR.minute_sentiment_writer(records, lookup, checkpoint, output, topic), seconds)
    finally:
        lookup.release()
    return TR.read_minute_sentiment(spark, output, k)


def run_quarantine(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    table: str,
    kind: str = "feed",
    topic: str = "post-stream",
    fmt: str = "parquet",
    seconds: float | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Write the messages that cannot be used, with their reason, to the quarantine ``table``.

    ``kind="feed"`` reads feed lines (``line_id, raw, reason``); ``kind="topic"``
    reads topic records of ``topic`` (``partition, offset, reason``).  Bad
    messages are rows, not failures, so the stream carries on past them.
    """
    configure(spark)
    if kind == "feed":
        rejected = FD.quarantine_lines(read_feed_stream(spark, source, fmt, max_files_per_trigger))
        schema = "line_id bigint, raw string, reason string"
    else:
        records = read_topic_stream(spark, topic, source, fmt, "earliest", max_files_per_trigger)
        rejected = FD.quarantine_records(records, topic)
        schema = "partition int, offset bigint, reason string"
    writer = rejected.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    _run(writer, seconds)
    return read_sink(spark, table, schema)


def run_trending_from_feed(
    spark: SparkSession,
    feed: str,
    checkpoint: str,
    snapshots: str,
    relay: str,
    k: int = TOP_K,
    feed_format: str = "parquet",
    seconds: float | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Whole hashtag job: parse and filter the feed, relay text lines to ``relay``, count, publish.

    Two queries share ``checkpoint`` as a parent folder: the relay (feed to
    text lines) and the counter (text lines to snapshots).
    """
    configure(spark)
    feed_stream = read_feed_stream(spark, feed, feed_format, max_files_per_trigger)
    _run(TR.relay_writer(feed_stream, f"{checkpoint}/relay", relay), seconds)
    return run_trending(spark, relay, f"{checkpoint}/counter", snapshots, k, lines_format="text", seconds=seconds, max_files_per_trigger=max_files_per_trigger)


def run_sentiment_files(
    spark: SparkSession,
    feed: str,
    positive: str,
    negative: str,
    checkpoint: str,
    history: str,
    seconds: float | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score feed dumps, a folder of text files with one message a line, and return the numbered series.

    ``positive`` and ``negative`` are text files with one word a line.  A post
    belongs to the second of its ``timestamp_ms``; posts without one, or beyond the year 9999, are left out.
    """
    configure(spark)
    lookup = L.word_lookup(L.load_lexicon(L.read_word_lists(spark, positive, negative)))
    # The last second of the year 9999 is 253402300799.
    posts = FD.parse_feed_lines(read_feed_stream(spark, feed, "text", max_files_per_trigger)).where("unix_seconds(ts) < 253402300800")
    _run(SJ.scores_writer(posts.select(F.col("ts").alias("timestamp"), "text"), lookup, checkpoint, history), seconds)
    return SJ.series_from_history(spark, history)


def run_trending_live(
    spark: SparkSession,
    feed: str,
    checkpoint: str,
    output: str,
    stopped: Callable[[list[StreamingQuery]], bool] = lambda queries: False,
    k: int = TOP_K,
    feed_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Live hashtag job: relay and counter run together and publish the top-k of every second.

    Runs until ``stopped`` (asked with both running queries) or Ctrl-C, then reads what has
    arrived and returns ``second, rank, tag, counts``.  ``max_files_per_trigger`` bounds a batch.
    ``output`` gets the relayed lines and the snapshots; ``trending.read_snapshots`` reads
    them at any time, also while the job runs.
    """
    configure(spark)
    relayed = f"{output}/lines"
    fs, folder, _ = hadoop_path(spark, relayed)
    fs.mkdirs(folder)  # the counter starts before the relay has written anything
    lines = read_feed_stream(spark, feed, feed_format, max_files_per_trigger)
    relay = TR.timed_relay_writer(lines, f"{checkpoint}/relay", relayed)
    counter = TR.snapshots_writer(read_line_stream(spark, relayed), f"{checkpoint}/counter", output, k)
    run_live([relay, counter], stopped)
    return TR.read_snapshots(spark, output)


__all__ = [
    "run_archive",
    "run_ingest",
    "run_quarantine",
    "run_sentiment_files",
    "run_sentiment_monitor",
    "run_tracked_ingest",
    "run_trending",
    "run_trending_from_feed",
    "run_trending_live",
    "run_trending_sentiment",
]
