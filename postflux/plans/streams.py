"""Streaming jobs over the stored feed, topic and relay tables.

Each job reads its table as a stream with a declared schema, runs until the
available input is processed (or until it is stopped and restarted from its
checkpoint, for the resume jobs), and returns what its sink holds.  State,
checkpoints and sinks go to a fresh folder under ``spark.checkpoint.dir`` for
every run; ``run_dir`` may name another folder instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflux.functions.time import floor_time
from postflux.operators import feed as FD
from postflux.operators import sentiment as S
from postflux.operators.hashtags import TOP_K, hashtag_counts, rising_tags, unpack_snapshot
from postflux.operators.running_topk import running_top_k
from postflux.session import configure, new_run_dir
from postflux.sources import lexicon as L
from postflux.sources.replay import stage_arrivals
from postflux.sources.streams import read_feed_stream, read_landed_stream, read_line_stream, read_topic_stream
from postflux.sources.tables import read_table, table_path
from postflux.streaming import ingest as IG
from postflux.streaming import jobs as JB
from postflux.streaming import sentiment as SJ
from postflux.streaming import trending as TR
from postflux.streaming.per_batch import batch_sql
from postflux.streaming.runner import run_available, run_until_batches
from postflux.streaming.sinks import HistoryTable, SnapshotStore, read_sink

# Micro-batches a replayed table is read in when a job is stopped part-way.
REPLAY_BATCHES = 8
# Length of the bounded sentiment run, in seconds of stream time.
BOUNDED_RUN_SECONDS = 10


def _dir(spark: SparkSession, job: str, run_dir: str | None) -> str:
    return run_dir or new_run_dir(spark, job)


def _staged(spark: SparkSession, folder: str, table: str, landing: str, order: str) -> tuple[str, int]:
    """The table as arriving files, as many as shuffles have partitions, and how many of them a batch reads."""
    a_batch = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // REPLAY_BATCHES)
    return stage_arrivals(read_table(spark, folder, table), landing, REPLAY_BATCHES * a_batch, order), a_batch


def _empty_ranking(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "rank int, tag string, counts bigint")


def _lookup(spark: SparkSession, folder: str, keep_empty: bool = False) -> L.WordLookup:
    return L.word_lookup(L.load_lexicon(read_table(spark, folder, "lexicon_words"), keep_empty))


# ---------------------------------------------------------------- line stream

def read_relay_lines(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """The text-line stream as it arrives, unchanged, landed as Parquet files."""
    base = _dir(spark, "read_relay_lines", run_dir)
    lines = read_line_stream(spark, table_path(folder, "relay_lines"))
    writer = lines.writeStream.format("parquet").option("path", f"{base}/lines").option(
        "checkpointLocation", f"{base}/checkpoint"
    )
    run_available(writer)
    return read_sink(spark, f"{base}/lines", "arrived_at timestamp, value string")


def running_hashtag_totals(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Every tag with its running total after the whole line stream (state in a checkpoint)."""
    base = _dir(spark, "running_hashtag_totals", run_dir)
    lines = read_line_stream(spark, table_path(folder, "relay_lines"))
    run_available(TR.totals_writer(lines, f"{base}/checkpoint", f"{base}/totals"))
    latest = SnapshotStore(f"{base}/totals").read_latest(spark)
    if latest is None:
        return spark.createDataFrame([], "tag string, counts bigint")
    return latest.select("tag", F.col("counts").cast("bigint"))


def _trending(spark: SparkSession, lines: DataFrame, base: str, k: int = TOP_K) -> SnapshotStore:
    run_available(TR.trending_writer(lines, f"{base}/checkpoint", f"{base}/snapshots", k))
    return SnapshotStore(f"{base}/snapshots")


def trending_hashtags(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Final top 8 of the running hashtag totals over the line stream."""
    base = _dir(spark, "trending_hashtags", run_dir)
    return JB.run_trending(
        spark, table_path(folder, "relay_lines"), f"{base}/checkpoint", f"{base}/snapshots", lines_format="parquet"
    )


def publish_latest_snapshot(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """The published top-8 snapshot readers fetch after the stream ends."""
    base = _dir(spark, "publish_latest_snapshot", run_dir)
    store = _trending(spark, read_line_stream(spark, table_path(folder, "relay_lines")), base)
    latest = store.read_latest(spark)
    if latest is None:
        return spark.createDataFrame(
            [([], [], '{"sWords":[],"sCounts":[]}')], "words array<string>, counts array<bigint>, payload string"
        )
    return latest.select("words", "counts", "payload")


def trending_resume_after_stop(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Hashtag job stopped part-way and restarted from its checkpoint; totals carry over."""
    base = _dir(spark, "trending_resume_after_stop", run_dir)
    landing, a_batch = _staged(spark, folder, "relay_lines", f"{base}/landing", "arrived_at")

    def writer():
        lines = read_line_stream(spark, landing, max_files_per_trigger=a_batch)
        return TR.trending_writer(lines, f"{base}/checkpoint", f"{base}/snapshots")

    run_until_batches(writer(), REPLAY_BATCHES // 2)
    run_available(writer())
    latest = SnapshotStore(f"{base}/snapshots").read_latest(spark)
    return _empty_ranking(spark) if latest is None else unpack_snapshot(latest)


def hashtag_counts_per_second(spark: SparkSession, folder: str) -> DataFrame:
    """New hashtag occurrences in each one-second batch of the line stream."""
    lines = read_table(spark, folder, "relay_lines").select(floor_time("arrived_at", 1).alias("second"), "value")
    return hashtag_counts(lines, text_col="value", by=["second"]).select("second", "tag", "counts")


def merge_hashtag_totals(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Stored per-tag totals table after merging every batch of the line stream into it."""
    base = _dir(spark, "merge_hashtag_totals", run_dir)
    lines = read_line_stream(spark, table_path(folder, "relay_lines"))
    run_available(TR.merge_totals_writer(lines, f"{base}/checkpoint", f"{base}/totals"))
    return TR.TotalsTable(f"{base}/totals").read_latest(spark, "tag string, counts bigint, updated_at timestamp")


def approximate_trending_stream(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Running top 8 of the line stream kept in fixed-size sketches."""
    base = _dir(spark, "approximate_trending_stream", run_dir)
    lines = read_line_stream(spark, table_path(folder, "relay_lines"))
    run_available(TR.approximate_trending_writer(lines, f"{base}/checkpoint", f"{base}/summaries"))
    return TR.approximate_top(spark, f"{base}/summaries")


def trending_last_minutes(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Every minute, the top 8 hashtags of the last 15 minutes of the line stream, from one stored sketch a minute."""
    base = _dir(spark, "trending_last_minutes", run_dir)
    lines = read_line_stream(spark, table_path(folder, "relay_lines"))
    run_available(TR.minute_sketches_writer(lines, f"{base}/checkpoint", f"{base}/minutes"))
    return TR.top_of_last_minutes(TR.read_minute_sketches(spark, f"{base}/minutes"))


def trending_snapshots(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """The top-8 snapshot of cumulative totals at every second of the line stream.

    Seconds run from the first second holding a hashtag through the last second
    of any line, including seconds without lines.  Every batch ranks its seconds
    with a SQL query and publishes them keyed by second.
    """
    base = _dir(spark, "trending_snapshots", run_dir)
    lines = read_line_stream(spark, table_path(folder, "relay_lines"))
    run_available(TR.snapshots_writer(lines, f"{base}/checkpoint", base))
    return TR.read_snapshots(spark, base)


def trending_snapshots_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The same per-second snapshots computed in one batch pass over the stored lines."""
    lines = read_table(spark, folder, "relay_lines").select(floor_time("arrived_at", 1).alias("second"), "value")
    increments = hashtag_counts(lines, text_col="value", by=["second"])
    until = lines.agg(F.max(F.unix_seconds("second"))).first()[0]
    if until is None:
        return _empty_ranking(spark).select(F.lit(None).cast("timestamp").alias("second"), "*")
    return running_top_k(increments, TOP_K, until)


def trending_from_feed(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Whole hashtag job from the raw feed: parse, filter, relay as lines, count, publish the top 8."""
    base = _dir(spark, "trending_from_feed", run_dir)
    return JB.run_trending_from_feed(
        spark, table_path(folder, "feed_lines"), f"{base}/checkpoint", f"{base}/snapshots", f"{base}/relay"
    )


def trending_live(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Live hashtag job on the raw feed, stopped once relay and counter have both worked: the top 8 of every second."""
    base = _dir(spark, "trending_live", run_dir)
    worked = lambda queries: all(q.lastProgress is not None for q in queries)
    return JB.run_trending_live(spark, table_path(folder, "feed_lines"), f"{base}/checkpoint", base, worked)


def rising_hashtags(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Per minute of the line stream, the 8 hashtags whose use grew most against the minute before."""
    base = _dir(spark, "rising_hashtags", run_dir)
    lines = read_line_stream(spark, table_path(folder, "relay_lines"))
    run_available(TR.minute_counts_writer(lines, f"{base}/checkpoint", f"{base}/minutes"))
    return rising_tags(HistoryTable(f"{base}/minutes").read(spark, TR.MINUTE_COUNTS_SCHEMA))


# Hashtag occurrences per micro-batch, as a user would write it against the batch view.
BATCH_TAG_COUNTS_SQL = """
SELECT tag, count(*) AS counts
FROM (SELECT explode(regexp_extract_all(value, '(?<![^ \\r\\n])[^ \\r\\n#]*+#[^ \\r\\n]*', 0)) AS tag FROM batch)
GROUP BY tag
"""


def per_batch_sql(spark: SparkSession, folder: str, sql: str = BATCH_TAG_COUNTS_SQL, run_dir: str | None = None) -> DataFrame:
    """Run ``sql`` on every micro-batch of the line stream (as view ``batch``); keep each result."""
    base = _dir(spark, "per_batch_sql", run_dir)
    results = HistoryTable(f"{base}/results")
    lines = read_line_stream(spark, table_path(folder, "relay_lines"))
    handle = batch_sql(sql, results.append, view="batch", on_error="report",
                       error_sink=lambda report, b: report.write.mode("overwrite").parquet(f"{base}/errors/batch_id={b}"))
    run_available(lines.writeStream.foreachBatch(handle).option("checkpointLocation", f"{base}/checkpoint"))
    # The result columns come from analysing the query against the batch schema.
    spark.createDataFrame([], lines.schema).createOrReplaceTempView("batch")
    return results.read(spark, spark.sql(sql).schema)


# ---------------------------------------------------------------- ingest

_RECORDS = "key binary, value binary, topic string"


def ingest_forward(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Records the ingest job writes to the post topic: matching feed messages, unchanged."""
    base = _dir(spark, "ingest_forward", run_dir)
    return JB.run_ingest(
        spark, table_path(folder, "feed_lines"), FD.POST_TOPIC, f"{base}/checkpoint", f"{base}/topic", fmt="parquet"
    )


def ingest_resume_after_stop(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Ingest job stopped part-way and restarted from its checkpoint (at-least-once delivery)."""
    configure(spark)
    base = _dir(spark, "ingest_resume_after_stop", run_dir)
    landing, a_batch = _staged(spark, folder, "feed_lines", f"{base}/landing", "line_id")

    def writer():
        feed = read_feed_stream(spark, landing, max_files_per_trigger=a_batch)
        return IG.ingest_writer(feed, FD.POST_TOPIC, "parquet", f"{base}/topic", f"{base}/checkpoint")

    run_until_batches(writer(), REPLAY_BATCHES // 2)
    run_available(writer())
    return read_sink(spark, f"{base}/topic", _RECORDS)


def ingest_tracked_terms(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Feed messages that mention any word of the two word lists, unchanged, each with the words found."""
    base = _dir(spark, "ingest_tracked_terms", run_dir)
    return JB.run_tracked_ingest(
        spark, table_path(folder, "feed_lines"), table_path(folder, "lexicon_words"), f"{base}/checkpoint", f"{base}/matches"
    )


def filtered_post_feed(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Parsed feed posts passing the subscription filter, landed as files by a checkpointed stream."""
    configure(spark)
    base = _dir(spark, "filtered_post_feed", run_dir)
    feed = read_feed_stream(spark, table_path(folder, "feed_lines"))
    run_available(IG.filtered_feed_writer(feed, f"{base}/posts", f"{base}/checkpoint"))
    return read_sink(
        spark, f"{base}/posts", "line_id bigint, post_id bigint, ts timestamp, lang string, lon double, lat double, text string"
    )


def post_store(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """The table of stored posts after the feed has been read: one row per post id, its latest delivery."""
    configure(spark)
    base = _dir(spark, "post_store", run_dir)
    feed = read_feed_stream(spark, table_path(folder, "feed_lines"))
    run_available(IG.posts_writer(feed, f"{base}/posts", f"{base}/checkpoint"))
    return IG.read_posts(spark, f"{base}/posts")


# ---------------------------------------------------------------- sentiment

def _topic_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    return read_topic_stream(spark, FD.POST_TOPIC, source, fmt="parquet", starting_offsets="earliest",
                             max_files_per_trigger=max_files)


def _run_sentiment(spark, folder, base, scope="text", keep_empty=False, bucket="timestamp"):
    configure(spark)
    lookup = _lookup(spark, folder, keep_empty)
    records = _topic_stream(spark, table_path(folder, "topic_records"))
    run_available(SJ.sentiment_writer(records, lookup, f"{base}/checkpoint", f"{base}/history", scope, bucket))
    return f"{base}/history"


def sentiment_monitor(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Whole sentiment job: topic records to a numbered per-second positive/negative series."""
    base = _dir(spark, "sentiment_monitor", run_dir)
    return JB.run_sentiment_monitor(
        spark,
        FD.POST_TOPIC,
        table_path(folder, "lexicon_words"),
        f"{base}/checkpoint",
        f"{base}/history",
        table_path(folder, "topic_records"),
        fmt="parquet",
        starting_offsets="earliest",
    )


def sentiment_history(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Stored per-bucket history, two labelled rows per bucket, batches summed on read."""
    base = _dir(spark, "sentiment_history", run_dir)
    return SJ.read_history(spark, _run_sentiment(spark, folder, base))


def sentiment_monitor_verbatim(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Series with the literal scoring: whole raw payload tokenized, empty word counted."""
    base = _dir(spark, "sentiment_monitor_verbatim", run_dir)
    return SJ.series_from_history(spark, _run_sentiment(spark, folder, base, scope="raw", keep_empty=True))


def series_extent(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Axis extent of the sentiment series: last tick and peak count plus a margin of 40."""
    return S.series_extent(sentiment_monitor(spark, folder, run_dir))


def sentiment_first_ten_seconds(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Bounded run of the sentiment job: the series of the first ten seconds of the stream."""
    configure(spark)
    base = _dir(spark, "sentiment_first_ten_seconds", run_dir)
    lookup = _lookup(spark, folder)
    records = _topic_stream(spark, table_path(folder, "topic_records"))
    writer = SJ.sentiment_writer(records, lookup, f"{base}/checkpoint", f"{base}/history")
    run_available(writer)
    series = S.from_label_rows(SJ.read_history(spark, f"{base}/history"))
    start = series.agg(F.min("bucket")).scalar()
    first = series.where(
        (F.col("bucket") >= start) & (F.col("bucket") < start + F.expr(f"INTERVAL {BOUNDED_RUN_SECONDS} SECONDS"))
    )
    return S.sentiment_series(first)


def sentiment_resume_after_stop(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Sentiment job stopped part-way and restarted from its checkpoint; equals an uninterrupted run."""
    configure(spark)
    base = _dir(spark, "sentiment_resume_after_stop", run_dir)
    lookup = _lookup(spark, folder)
    landing, a_batch = _staged(spark, folder, "topic_records", f"{base}/landing", "offset")

    def writer():
        records = _topic_stream(spark, landing, max_files=a_batch)
        return SJ.sentiment_writer(records, lookup, f"{base}/checkpoint", f"{base}/history")

    run_until_batches(writer(), REPLAY_BATCHES // 2)
    run_available(writer())
    return SJ.series_from_history(spark, f"{base}/history")


def sentiment_by_arrival_batch(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Sentiment counts per second in which records reached the broker, as a job that ignores record times buckets them."""
    return SJ.arrival_labels(_arrivals(spark, folder, _dir(spark, "sentiment_by_arrival_batch", run_dir)))


def late_sentiment_corrections(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """How much each second's sentiment counts changed after they were first published, through late records."""
    return SJ.late_corrections(_arrivals(spark, folder, _dir(spark, "late_sentiment_corrections", run_dir)))


def trending_sentiment(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Every minute's top 8 hashtags of the post topic, with the sentiment words of the posts that carry them."""
    base = _dir(spark, "trending_sentiment", run_dir)
    return JB.run_trending_sentiment(
        spark, FD.POST_TOPIC, table_path(folder, "landed_records"), table_path(folder, "lexicon_words"), f"{base}/checkpoint", f"{base}/minutes"
    )


def archive_topic(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """The messages of the post topic, each archived once however often it was sent."""
    base = _dir(spark, "archive_topic", run_dir)
    return JB.run_archive(spark, FD.POST_TOPIC, table_path(folder, "landed_records"), f"{base}/checkpoint", f"{base}/archive")


def _arrivals(spark: SparkSession, folder: str, base: str) -> DataFrame:
    configure(spark)
    records = read_landed_stream(spark, table_path(folder, "landed_records"))
    run_available(SJ.arrivals_writer(records, _lookup(spark, folder), f"{base}/checkpoint", f"{base}/history"))
    return HistoryTable(f"{base}/history").read(spark, SJ.ARRIVAL_SCHEMA)



# ---------------------------------------------------------------- reference SQL

# Hashtag occurrences of the relay lines, with the second each line arrived in.
_RELAY_TAGS_CTE = """
tags AS (
  SELECT * FROM (
    SELECT to_timestamp(epoch_us(arrived_at) // 1000000) AS second,
           unnest(string_split_regex(value, '[ \\r\\n]')) AS tag
    FROM relay_lines)
  WHERE contains(tag, '#'))
"""
_RELAY_TOP8 = f"""
WITH {_RELAY_TAGS_CTE}, c AS (SELECT tag, count(*)::BIGINT AS counts FROM tags GROUP BY tag)
SELECT CAST(row_number() OVER (ORDER BY counts DESC, tag) AS INTEGER) AS rank, tag, counts
FROM c ORDER BY counts DESC, tag LIMIT 8
"""

READ_RELAY_LINES_SQL = "SELECT arrived_at, value FROM relay_lines"
RUNNING_HASHTAG_TOTALS_SQL = f"WITH {_RELAY_TAGS_CTE} SELECT tag, count(*)::BIGINT AS counts FROM tags GROUP BY tag"
TRENDING_HASHTAGS_SQL = _RELAY_TOP8
TRENDING_RESUME_AFTER_STOP_SQL = _RELAY_TOP8
PUBLISH_LATEST_SNAPSHOT_SQL = f"""
WITH {_RELAY_TAGS_CTE}, c AS (SELECT tag, count(*)::BIGINT AS counts FROM tags GROUP BY tag),
t AS (SELECT tag, counts FROM c ORDER BY counts DESC, tag LIMIT 8),
p AS (SELECT coalesce(list(tag ORDER BY counts DESC, tag), []) AS words,
             coalesce(list(counts ORDER BY counts DESC, tag), [])::BIGINT[] AS counts FROM t)
SELECT words, counts, to_json({{'sWords': words, 'sCounts': counts}})::VARCHAR AS payload FROM p
"""
HASHTAG_COUNTS_PER_SECOND_SQL = (
    f"WITH {_RELAY_TAGS_CTE} SELECT second, tag, count(*)::BIGINT AS counts FROM tags GROUP BY second, tag"
)
MERGE_HASHTAG_TOTALS_SQL = (
    f"WITH {_RELAY_TAGS_CTE} SELECT tag, count(*)::BIGINT AS counts, max(second) AS updated_at FROM tags GROUP BY tag"
)
# Brute force: every second in range against every earlier per-second total.
TRENDING_SNAPSHOTS_SQL = f"""
WITH {_RELAY_TAGS_CTE},
inc AS (SELECT second, tag, count(*) AS n FROM tags GROUP BY second, tag),
cum AS (SELECT second, tag, sum(n) OVER (PARTITION BY tag ORDER BY second) AS total FROM inc),
secs AS (
  SELECT unnest(generate_series(
    (SELECT min(second) FROM tags),
    (SELECT max(to_timestamp(epoch_us(arrived_at) // 1000000)) FROM relay_lines),
    INTERVAL 1 SECOND)) AS s),
latest AS (SELECT s, tag, max(total) AS total FROM secs JOIN cum ON cum.second <= secs.s GROUP BY s, tag),
r AS (SELECT s AS second, row_number() OVER (PARTITION BY s ORDER BY total DESC, tag) AS rank, tag, total FROM latest)
SELECT second, CAST(rank AS INTEGER) AS rank, tag, total::BIGINT AS counts FROM r WHERE rank <= 8
"""
TRENDING_SNAPSHOTS_BACKFILL_SQL = TRENDING_SNAPSHOTS_SQL
RISING_HASHTAGS_SQL = f"""
WITH {_RELAY_TAGS_CTE},
c AS (SELECT date_trunc('minute', second) AS minute, tag, count(*) AS n FROM tags GROUP BY 1, 2),
g AS (SELECT c.minute, c.tag, c.n AS counts, c.n - coalesce(b.n, 0) AS growth
      FROM c LEFT JOIN c b ON b.tag = c.tag AND b.minute = c.minute - INTERVAL 1 MINUTE),
r AS (SELECT minute, row_number() OVER (PARTITION BY minute ORDER BY growth DESC, tag)::INTEGER AS rank, tag,
             counts::BIGINT AS counts, growth::BIGINT AS growth FROM g WHERE growth > 0)
SELECT * FROM r WHERE rank <= 8
"""
ARCHIVE_TOPIC_SQL = """
SELECT partition, min("offset") AS "offset", timestamp, arg_min(arrived_at, "offset") AS arrived_at, key, value, count(*) AS copies
FROM landed_records WHERE topic = 'post-stream' GROUP BY partition, key, value, timestamp
"""
