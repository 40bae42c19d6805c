"""The hashtag job: running totals over a text-line stream and a published top-k.

Totals live in Spark's checkpointed streaming-aggregation state and never
expire.  The job runs the aggregate in ``update`` mode, so each batch carries
only the tags it changed.  The new top-k is ranked from the best of those tags and the
previously published top-k.  This is exact
because totals only grow: a tag that did not change and was outside the last
top-k cannot enter it.  The best changed tags come from a SQL query over the batch, and the
snapshot (two aligned lists and their JSON form) replaces the previous one
atomically.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflux.functions.json import feed_fields, post_text
from postflux.functions.text import hashtags
from postflux.functions.time import floor_time
from postflux.operators import feed as FD
from postflux.operators import running_topk, sketches
from postflux.operators.filters import subscription_test
from postflux.operators.hashtags import TOP_K, hashtag_counts, snapshot_payload, top_k_per_group
from postflux.operators.sentiment import hashtag_sentiment
from postflux.session import use_rocksdb_state
from postflux.sources.lexicon import WordLookup
from postflux.streaming.per_batch import batch_sql, reported
from postflux.streaming.sinks import HistoryTable, SnapshotStore, TotalsTable

log = logging.getLogger(__name__)

SNAPSHOT_SCHEMA = "words array<string>, counts array<bigint>, payload string"

# Ranking run on each batch of changed totals.
RANK_TOTALS_SQL = "SELECT tag, counts FROM tag_with_counts ORDER BY counts DESC, tag LIMIT {k}"


def line_tags(lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every hashtag occurrence of a line stream."""
    return lines.select(*keep, F.explode(hashtags(value_col)).alias("tag"))


def running_totals(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Streaming aggregate ``tag, counts`` kept in checkpointed (RocksDB) state."""
    use_rocksdb_state(lines.sparkSession)
    return line_tags(lines, value_col).groupBy("tag").agg(F.count(F.lit(1)).alias("counts"))


def trending_writer(
    lines: DataFrame,
    checkpoint: str,
    snapshots: str,
    k: int = TOP_K,
    on_error: str = "raise",
):
    """Writer of the live top-k job; start it with a trigger from ``postflux.streaming.runner``."""
    store = SnapshotStore(snapshots, SNAPSHOT_SCHEMA)
    # The last published top-k, kept on the driver so the next batch need not read it back.
    last: dict[int, dict[str, int]] = {}

    def previous(spark: SparkSession, batch_id: int) -> dict[str, int]:
        """The top-k before this batch."""
        if batch_id == 0 or batch_id - 1 in last:
            return last.get(batch_id - 1, {})
        if store.latest_id(spark, before=batch_id) == batch_id - 1:
            snapshot = store.read_latest(spark, before=batch_id).first()
            return dict(zip(snapshot.words, snapshot.counts, strict=True))
        # The batch before was counted but not published; only the stream's state knows its tags.
        state = spark.read.format("statestore").option("batchId", batch_id - 1).load(checkpoint)
        totals = state.select("key.tag", F.col("value.count").alias("counts"))
        return dict(top_totals(totals, k).collect())

    def publish(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        # At most k changed tags and k earlier ones; a changed tag's new total is the higher one.
        best = dict(changed.collect())
        best = previous(spark, batch_id) | best
        top = sorted(best.items(), key=lambda item: (-item[1], item[0].encode()))[:k]
        ranked = spark.createDataFrame([(i, *item) for i, item in enumerate(top, 1)], "rank int, tag string, counts bigint")
        store.publish(snapshot_payload(ranked.coalesce(1)), batch_id)
        last.clear()
        last[batch_id] = dict(top)
        log.info("batch %s published %s", batch_id, top)

    rank = batch_sql(
        RANK_TOTALS_SQL.format(k=int(k)),
        publish,
        view="tag_with_counts",
        on_error=on_error,
        error_sink=lambda report, b: report.write.mode("overwrite").parquet(f"{snapshots}/_errors/batch_id={b}"),
        consume=False,
    )
    return running_totals(lines).writeStream.outputMode("update").foreachBatch(rank).option("checkpointLocation", checkpoint)


def top_totals(totals: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the highest counts, ties in the order of their tags."""
    return totals.orderBy(F.desc("counts"), "tag").limit(k)


def totals_writer(lines: DataFrame, checkpoint: str, totals: str):
    """Writer that emits every tag with its running total after each batch (``complete`` mode)."""
    store = SnapshotStore(totals)
    return (
        running_totals(lines)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: store.publish(batch, batch_id))
        .option("checkpointLocation", checkpoint)
    )


def merge_totals_writer(lines: DataFrame, checkpoint: str, table: str, time_col: str = "arrived_at"):
    """Writer that upserts each batch's per-tag counts into a stored totals table.

    ``updated_at`` is the latest second (``floor(time_col)``) in which the tag occurred.
    """
    totals = TotalsTable(table, key="tag")

    def merge(batch: DataFrame, batch_id: int) -> None:
        counts = line_tags(batch.withColumn("second", floor_time(time_col, 1)), keep=("second",)).groupBy("tag").agg(
            F.count(F.lit(1)).cast("bigint").alias("counts"), F.max("second").alias("updated_at")
        )
        totals.merge(counts, batch_id, TOTALS_SCHEMA)

    return lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)


SKETCH_TYPE = "struct<sketch: binary, maxItemsTracked: int, itemDataType: string, itemDataTypeDDL: string>"


def _sketches(root: str, by: tuple[str, ...] = ()) -> HistoryTable:
    """Stored top-items sketches; merging leaves one for each value of ``by``."""
    merged = lambda rows: rows.groupBy(*by).agg(sketches.merged_sketch("sketch").alias("sketch"), F.max("batch_id").alias("batch_id"))
    return HistoryTable(root, combine=merged)


MINUTE_SENTIMENT_SCHEMA = "minute timestamp, tag string, counts bigint, positive bigint, negative bigint"


def _minute_sums(rows: DataFrame) -> DataFrame:
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("counts", "positive", "negative")]
    return rows.groupBy("minute", "tag").agg(*sums, F.max("batch_id").alias("batch_id"))


def minute_sentiment_writer(records: DataFrame, lookup: WordLookup, checkpoint: str, table: str, topic: str = FD.POST_TOPIC):
    """Writer that keeps, for each minute of arrival and hashtag, its uses and the sentiment words of the posts that carry it."""
    history = HistoryTable(table, combine=_minute_sums)
    posts = FD.topic_posts(records, topic, keep=["arrived_at"]).select(floor_time("arrived_at", 60).alias("minute"), "text")

    def append(batch: DataFrame, batch_id: int) -> None:
        history.append(hashtag_sentiment(batch, lookup, by=["minute"]).drop("posts"), batch_id)

    return posts.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)


def read_minute_sentiment(spark: SparkSession, table: str, k: int = TOP_K) -> DataFrame:
    """``minute, rank, tag, counts, positive, negative`` of each minute's ``k`` most used hashtags."""
    return top_k_per_group(_minute_sums(HistoryTable(table).read(spark, MINUTE_SENTIMENT_SCHEMA)).drop("batch_id"), ["minute"], k)


def approximate_trending_writer(lines: DataFrame, checkpoint: str, summaries: str):
    """Writer of a running top-k whose state is a few fixed-size sketches, however many distinct tags there are."""
    table = _sketches(summaries)

    def append(batch: DataFrame, batch_id: int) -> None:
        table.append(line_tags(batch).agg(sketches.top_sketch("tag").alias("sketch")), batch_id)

    return lines.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)


def approximate_top(spark: SparkSession, summaries: str, k: int = TOP_K) -> DataFrame:
    """``rank, tag, counts`` over all that ``approximate_trending_writer`` has stored."""
    rows = _sketches(summaries).read(spark, f"sketch {SKETCH_TYPE}")
    return sketches.sketch_top(rows.agg(sketches.merged_sketch("sketch").alias("sketch")), k)


def minute_sketches_writer(lines: DataFrame, checkpoint: str, summaries: str, time_col: str = "arrived_at"):
    """Writer that keeps one top-items sketch for each minute that holds a line.

    Lines that come late are added to the sketch of their own minute.
    """
    table = _sketches(summaries, by=("minute",))

    def append(batch: DataFrame, batch_id: int) -> None:
        tags = batch.select(floor_time(time_col, 60).alias("minute"), F.explode_outer(hashtags("value")).alias("tag"))
        table.append(tags.groupBy("minute").agg(sketches.top_sketch("tag").alias("sketch")), batch_id)

    return lines.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)


def read_minute_sketches(spark: SparkSession, summaries: str) -> DataFrame:
    """``minute, sketch``, in one or more rows a minute."""
    return _sketches(summaries, by=("minute",)).read(spark, f"minute timestamp, sketch {SKETCH_TYPE}").drop("batch_id")


def top_of_range(minutes: DataFrame, start: datetime, end: datetime, k: int = TOP_K) -> DataFrame:
    """``rank, tag, counts`` of the whole minutes from ``start`` to before ``end``, from their sketches."""
    inside = minutes.where((F.col("minute") >= F.lit(start)) & (F.col("minute") < F.lit(end)))
    return sketches.sketch_top(inside.agg(sketches.merged_sketch("sketch").alias("sketch")), k)


def top_of_last_minutes(minutes: DataFrame, length: int = 15, k: int = TOP_K) -> DataFrame:
    """For each minute with a sketch: ``minute, rank, tag, counts`` over it and the ``length`` - 1 minutes before."""
    by_minute = minutes.groupBy("minute").agg(sketches.merged_sketch("sketch").alias("sketch"))
    # Each sketch counts for its own minute and the following ones, if they hold a line.
    ahead = F.explode(F.sequence(F.lit(0), F.lit(length - 1))).alias("ahead")
    spread = by_minute.select("minute", "sketch", ahead).select(
        F.timestamp_seconds(F.unix_seconds("minute") + 60 * F.col("ahead")).alias("minute"), (F.col("ahead") == 0).alias("own"), "sketch"
    )
    ranges = spread.groupBy("minute").agg(F.bool_or("own").alias("own"), sketches.merged_sketch("sketch").alias("sketch"))
    return sketches.sketch_top(ranges.where("own").drop("own"), k)


# Ranking run on each batch's per-second candidates (view ``second_totals``).
RANK_SECONDS_SQL = """
SELECT timestamp_seconds(b) AS second, CAST(rank AS INT) AS rank, key AS tag, CAST(total AS BIGINT) AS counts
FROM (SELECT b, key, total, row_number() OVER (PARTITION BY b ORDER BY total DESC, key) AS rank
      FROM second_totals)
WHERE rank <= {k}
"""
SNAPSHOT_ROWS_SCHEMA = "second timestamp, rank int, tag string, counts bigint"
INCREMENTS_SCHEMA = "t bigint, tag string, n bigint"
TOTALS_SCHEMA = "tag string, counts bigint, updated_at timestamp"


def snapshots_writer(
    lines: DataFrame,
    checkpoint: str,
    root: str,
    k: int = TOP_K,
    time_col: str = "arrived_at",
    on_error: str = "report",
):
    """Writer that publishes the top-k of cumulative totals for every second, batch by batch.

    Each line belongs to the second ``floor(time_col)``.  A batch logs its tag counts per second, and all
    seconds from the earliest one that changed are ranked anew: from the snapshot before that second, which still
    stands, and the tags used since.  So lines that come late correct the seconds already
    published, and the rows of a later batch replace those of an earlier one.  The ranking is a SQL query over
    the view ``second_totals``.  A batch that can't be ranked or published is reported under ``<root>/_errors``
    and the stream continues; the next batch publishes what the failed one could not.
    """
    published = HistoryTable(f"{root}/snapshots")
    increments = HistoryTable(f"{root}/increments")
    totals = TotalsTable(f"{root}/totals")
    # The last published second, by the batch that published it; looked up in the table after a restart.
    ends: dict[int | None, int] = {}

    rank = batch_sql(
        RANK_SECONDS_SQL.format(k=int(k)),
        published.append,
        view="second_totals",
        consume=False,
    )

    def log_counts(batch: DataFrame, batch_id: int) -> None:
        # A row without a tag keeps the second of every line, so quiet seconds get their snapshot.
        tags = F.explode_outer(hashtags("value")).alias("tag")
        counts = batch.select(F.unix_seconds(floor_time(time_col, 1)).alias("t"), tags).groupBy("t", "tag").agg(F.count(F.lit(1)).alias("n"))
        increments.append(counts, batch_id)
        own = increments.read(batch.sparkSession, INCREMENTS_SCHEMA, before=batch_id + 1, after=batch_id - 1).where("tag is not null")
        own = own.groupBy("tag").agg(F.sum("n").alias("counts"), F.timestamp_seconds(F.max("t")).alias("updated_at"))
        totals.merge(own, batch_id, TOTALS_SCHEMA)

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cached: list[DataFrame] = []

        def keep(df: DataFrame) -> DataFrame:
            # Cache and fill now: each level is read by the next one and by the final ranking.
            df = df.persist()
            cached.append(df)
            df.count()
            return df

        try:
            # Batches that were logged but not published count as changes too.
            done = published.latest_id(spark, before=batch_id)
            new = increments.read(spark, INCREMENTS_SCHEMA, before=batch_id + 1, after=-1 if done is None else done)
            first, last = new.agg(F.min(F.when(F.col("tag").isNotNull(), F.col("t"))), F.max("t")).first()
            stands = published.read(spark, SNAPSHOT_ROWS_SCHEMA, before=batch_id)
            until = ends[done] if done in ends else stands.agg(F.max(F.unix_seconds("second"))).first()[0]
            if last is None or (first is None and (until is None or last <= until)):
                return
            start = min(s for s in (first, None if until is None else until + 1) if s is not None)

            logged = increments.read(spark, INCREMENTS_SCHEMA, before=batch_id + 1)
            since = keep(logged.where((F.col("t") >= start) & F.col("tag").isNotNull()).groupBy("t", F.col("tag").alias("key")).agg(F.sum("n").alias("n")))
            changed = since.groupBy("key").agg(F.sum("n").alias("new"))
            before = changed.join(totals.read_latest(spark, TOTALS_SCHEMA, before=batch_id + 1), F.col("key") == F.col("tag"))
            entries = running_topk.running_totals(since).join(before.select("key", (F.col("counts") - F.col("new")).alias("before")), "key")
            seed = _snapshots(stands.where(F.col("second") == F.timestamp_seconds(F.lit(start - 1))))
            entries = entries.select("t", "key", (F.col("before") + F.col("total")).alias("total")).unionByName(
                seed.select(F.lit(start - 1).cast("bigint").alias("t"), F.col("tag").alias("key"), F.col("counts").alias("total"))
            )
            end = max(last, until or last)
            candidates = running_topk.snapshot_candidates(entries, k, end, cut=keep, start=start - 1)
            rank(candidates.where(F.col("b") >= start), batch_id)
            ends.clear()
            ends[batch_id] = end
        finally:
            for df in cached:
                df.unpersist()

    report = lambda row, b: row.write.mode("overwrite").parquet(f"{root}/_errors/batch_id={b}")
    publish_or_report = reported(publish, on_error, report)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # What can't be logged must end the stream, or its lines would be lost; a restart reads them again.
        log_counts(batch, batch_id)
        publish_or_report(batch, batch_id)

    return lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)


MINUTE_COUNTS_SCHEMA = "minute timestamp, tag string, counts bigint"


def minute_counts_writer(lines: DataFrame, checkpoint: str, history: str, time_col: str = "arrived_at"):
    """Writer that adds each batch's tag counts per minute to a history table (``rising_tags`` ranks them)."""
    table = HistoryTable(history)

    def append(batch: DataFrame, batch_id: int) -> None:
        minutes = batch.select(floor_time(time_col, 60).alias("minute"), "value")
        table.append(hashtag_counts(minutes, text_col="value", by=["minute"]), batch_id)

    return lines.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)


def _snapshots(rows: DataFrame) -> DataFrame:
    """Each second's rows from the last batch that published it."""
    newest = F.max("batch_id").over(Window.partitionBy("second"))
    return rows.withColumn("_newest", newest).where(F.col("batch_id") == F.col("_newest")).select("second", "rank", "tag", "counts")


def read_snapshots(spark, root: str) -> DataFrame:
    """Published per-second snapshots; a second published again keeps only its latest rows."""
    return _snapshots(HistoryTable(f"{root}/snapshots").read(spark, SNAPSHOT_ROWS_SCHEMA))


def timed_relay_writer(feed: DataFrame, checkpoint: str, out: str):
    """Writer of ``arrived_at, value``: the text of subscribed posts, and null for every other line.

    Lines without text still tell the counter how far the feed has come, so quiet seconds get their snapshot.
    """
    fields = feed_fields("doc")
    parsed = FD.classify(feed).select("arrived_at", "reason", fields["lang"].alias("lang"), fields["lon"].alias("lon"), fields["lat"].alias("lat"), post_text("doc").alias("text"))
    lines = parsed.select("arrived_at", F.when(F.col("reason").isNull() & subscription_test(), F.col("text")).alias("value"))
    return lines.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)


def relay_writer(feed: DataFrame, checkpoint: str, out: str, filtered: bool = True):
    """Writer of the relay: accepted (and, by default, subscribed) posts' text as LF-terminated lines."""
    fields = feed_fields("doc")
    posts = FD.rows_where(
        FD.classify(feed),
        F.col("reason").isNull(),
        {
            "line_id": F.col("line_id"),
            "lang": fields["lang"],
            "lon": fields["lon"],
            "lat": fields["lat"],
            "text": post_text("doc"),
        },
    )
    if filtered:
        posts = posts.where(subscription_test())
    frames = FD.relay_frames(posts)
    return (
        frames.select("value")
        .writeStream.format("text")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )


__all__ = [
    "RANK_TOTALS_SQL",
    "approximate_top",
    "approximate_trending_writer",
    "line_tags",
    "merge_totals_writer",
    "read_snapshots",
    "snapshots_writer",
    "relay_writer",
    "running_totals",
    "totals_writer",
    "trending_writer",
]
