"""The sentiment job: topic records to per-second positive and negative word counts.

Each micro-batch is scored inside ``foreachBatch``: the accepted posts are
tokenized, looked up in the word lists (loaded once per job and broadcast
behind a size check) and summed per one-second bucket of the record
timestamp.  The two labelled rows per bucket are appended to a history table
partitioned by batch id with dynamic overwrite, so a replayed batch rewrites
only its own partition.  Because buckets come from record timestamps, a late
record simply adds to its own second when the history is read: batches that
share a bucket are summed on read, and nothing waits for a watermark.

``scope="raw"`` scores the whole decoded payload without parsing it (words in
any field count, words glued to JSON punctuation do not), and
``bucket="batch"`` buckets by micro-batch id instead of record time, which is
how a processing-time job counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflux.functions.time import floor_time
from postflux.operators import feed as FD
from postflux.operators import sentiment as S
from postflux.sources.lexicon import WordLookup
from postflux.streaming.sinks import HistoryTable

HISTORY_SCHEMA = "bucket timestamp, label string, counts bigint"
BATCH_HISTORY_SCHEMA = "bucket bigint, label string, counts bigint"


def scored_posts(records: DataFrame, scope: str = "text", topic: str = FD.POST_TOPIC) -> DataFrame:
    """``partition, offset, timestamp, text`` of the records the job scores."""
    if scope == "text":
        return FD.topic_posts(records, topic)
    if scope == "raw":
        return FD.raw_payloads(records, topic)
    raise ValueError("scope must be 'text' or 'raw'")


def sentiment_writer(
    records: DataFrame,
    lookup: WordLookup,
    checkpoint: str,
    history: str,
    scope: str = "text",
    bucket: str = "timestamp",
    topic: str = FD.POST_TOPIC,
):
    """Writer of the sentiment job; start it with a trigger from ``postflux.streaming.runner``."""
    return scores_writer(scored_posts(records, scope, topic), lookup, checkpoint, history, bucket)


def scores_writer(posts: DataFrame, lookup: WordLookup, checkpoint: str, history: str, bucket: str = "timestamp"):
    """Writer that scores ``posts`` (``timestamp, text``), from whatever source, into the history table."""
    table = HistoryTable(history)
    if bucket not in ("timestamp", "batch"):
        raise ValueError("bucket must be 'timestamp' or 'batch'")

    def append(batch: DataFrame, batch_id: int) -> None:
        if bucket == "timestamp":
            hits = S.bucket_hits(batch, lookup, "timestamp", 1)
        else:
            hits = S.hits_by(batch.withColumn("bucket", F.lit(batch_id).cast("bigint")), lookup, by=["bucket"])
        table.append(S.label_rows(hits), batch_id)

    return posts.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)


ARRIVAL_SCHEMA = "published_at timestamp, bucket timestamp, posts bigint, positive bigint, negative bigint"


def arrivals_writer(records: DataFrame, lookup: WordLookup, checkpoint: str, history: str, topic: str = FD.POST_TOPIC):
    """Writer that keeps hits by the second a record reached the broker and the second it belongs to.

    ``records`` also has ``arrived_at``.  Sums of these rows are the same however the
    stream is cut into micro-batches.
    """
    table = HistoryTable(history)
    posts = FD.topic_posts(records, topic, keep=["arrived_at"]).select(
        floor_time("arrived_at", 1).alias("published_at"), floor_time("timestamp", 1).alias("bucket"), "text"
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        table.append(S.hits_by(batch, lookup, by=["published_at", "bucket"]), batch_id)

    return posts.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)


def arrival_labels(arrivals: DataFrame) -> DataFrame:
    """Two labelled rows for each second of arrival, whatever second the records belong to."""
    sums = arrivals.groupBy(F.col("published_at").alias("bucket")).agg(F.sum("positive").alias("positive"), F.sum("negative").alias("negative"))
    return S.label_rows(sums)


def late_corrections(arrivals: DataFrame) -> DataFrame:
    """Per bucket: its counts as first published, and what records that arrived later added to them."""
    counts = ("posts", "positive", "negative")
    published = arrivals.groupBy("bucket", "published_at").agg(*[F.sum(c).alias(c) for c in counts])
    both = published.groupBy("bucket").agg(
        F.min(F.struct("published_at", *counts)).alias("first"), *[F.sum(c).alias(c) for c in counts]
    )
    return both.select(
        "bucket",
        "first.published_at",
        "first.positive",
        "first.negative",
        (F.col("positive") - F.col("first.positive")).alias("positive_change"),
        (F.col("negative") - F.col("first.negative")).alias("negative_change"),
        (F.col("posts") - F.col("first.posts")).alias("late_records"),
    )


def read_history(spark, history: str, bucket: str = "timestamp") -> DataFrame:
    """Stored labelled rows summed per ``(bucket, label)`` across batches."""
    schema = HISTORY_SCHEMA if bucket == "timestamp" else BATCH_HISTORY_SCHEMA
    rows = HistoryTable(history).read(spark, schema)
    return rows.groupBy("bucket", "label").agg(F.sum("counts").cast("bigint").alias("counts"))


def series_from_history(spark, history: str) -> DataFrame:
    """``tick, bucket, positive, negative`` built from the stored history."""
    return S.sentiment_series(S.from_label_rows(read_history(spark, history)))
