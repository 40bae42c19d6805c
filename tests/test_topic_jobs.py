"""The topic archive, starting offsets and the per-minute monitor; hashtag events and suggested words."""

import collections
import json
import re

import pytest
from pyspark.sql import functions as F
from postflux.plans import posts, sentiment, streams
from postflux.sources.schemas import LANDED_RECORD_SCHEMA
from postflux.streaming import jobs

from helpers import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("query, sql", [
    (streams.archive_topic, streams.ARCHIVE_TOPIC_SQL),
    (posts.hashtag_events, posts.HASHTAG_EVENTS_SQL),
    (sentiment.suggest_lexicon_words, sentiment.SUGGEST_LEXICON_WORDS_SQL),
])
def test_jobs_match_sql(spark, request, folder, query, sql):
    folder = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, folder), folder, sql)


def _land(spark, folder, rows):
    """Add one file of landed records: (partition, offset, value); made up for the test."""
    frame = spark.createDataFrame(rows, "partition int, offset long, v string").select(
        F.lit(None).cast("binary").alias("key"), F.col("v").cast("binary").alias("value"), F.lit("post-stream").alias("topic"),
        "partition", "offset", F.timestamp_seconds(F.lit(5)).alias("timestamp"), F.lit(0).alias("timestampType"),
        F.timestamp_seconds("offset").alias("arrived_at"),
    )
    frame.to(LANDED_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("starting, first", [
    ("earliest", {(0, 1, 2), (0, 2, 1), (1, 1, 1)}),
    ("latest", set()),
    ({0: 2, 1: 9}, {(0, 2, 1), (0, 3, 1)}),
])
def test_archive_starts_and_goes_on_where_it_should(spark, scratch, starting, first):
    run = lambda: {(r.partition, r.offset, r.copies) for r in jobs.run_archive(
        spark, "post-stream", f"{scratch}/in", f"{scratch}/ck", f"{scratch}/archive", starting).collect()}
    _land(spark, f"{scratch}/in", [(0, 1, "a"), (0, 2, None), (0, 3, "a"), (1, 1, "a")])
    assert run() == first
    assert run() == first  # nothing new
    _land(spark, f"{scratch}/in", [(0, 4, "a"), (0, 5, "b"), (2, 0, "a")])
    again = {"earliest": {(0, 1, 3), (0, 2, 1), (1, 1, 1)}, "latest": {(0, 4, 1)}}.get(str(starting), {(0, 2, 1), (0, 3, 2)})
    assert run() == again | {(0, 5, 1), (2, 0, 1)}


def test_minutes_show_the_sentiment_of_their_top_hashtags(spark, data_root):
    folder = f"{data_root}/sf0.001"
    words = collections.defaultdict(set)
    for r in spark.read.parquet(f"{folder}/lexicon_words.parquet").collect():
        words[r.label].add(r.word)
    minutes = collections.defaultdict(lambda: collections.defaultdict(lambda: [0, 0, 0]))
    records = spark.read.parquet(f"{folder}/landed_records.parquet").where("topic = 'post-stream' AND value IS NOT NULL")
    for r in records.select("value", F.unix_seconds("arrived_at").alias("s")).collect():
        try:
            post = json.loads(bytes(r.value).decode("utf-8", "replace").strip(" \t\r\n"))
        except ValueError:
            continue
        text = post.get("text") if isinstance(post, dict) else None
        if isinstance(text, str):
            tags = [t for t in re.split("[ \r\n]", text) if "#" in t]
            tokens = re.sub("[^\x00-\x7f]", "", text).split(" ")
            hits = [sum(t != "" and t in words[label] for t in tokens) for label in ("pfeelings", "nfeelings")]
            for tag, n in collections.Counter(tags).items():
                sums = minutes[r.s // 60][tag]
                sums[:] = sums[0] + n, sums[1] + hits[0], sums[2] + hits[1]
    want = {
        (m, rank, tag, *sums) for m, tags in minutes.items()
        for rank, (tag, sums) in enumerate(sorted(tags.items(), key=lambda t: (-t[1][0], t[0]))[:8], 1)
    }
    got = streams.trending_sentiment(spark, folder).select((F.unix_seconds("minute") / 60).cast("long"), "rank", "tag", "counts", "positive", "negative")
    assert {tuple(r) for r in got.collect()} == want
