"""Every job runs on tables without rows and returns its columns with no (or neutral) rows."""

import pytest

from postflux.plans import feed, posts, sentiment, streams, summaries
from postflux.sources.schemas import TABLE_SCHEMAS

JOBS = [
    posts.hashtag_counts,
    posts.top_hashtags,
    posts.top_hashtag_payload,
    posts.top_hashtags_per_minute,
    posts.filter_posts,
    posts.bucket_post_counts,
    sentiment.sentiment_series,
    sentiment.post_sentiment_scores,
    sentiment.sentiment_by_hashtag,
    summaries.approximate_top_hashtags,
    summaries.frequent_hashtags,
    summaries.approximate_distinct_hashtags,
    feed.parse_feed_lines,
    feed.quarantine_malformed_lines,
    feed.parse_topic_posts,
    streams.read_relay_lines,
    streams.running_hashtag_totals,
    streams.trending_hashtags,
    streams.publish_latest_snapshot,
    streams.merge_hashtag_totals,
    streams.approximate_trending_stream,
    streams.trending_snapshots,
    streams.per_batch_sql,
    streams.ingest_forward,
    streams.filtered_post_feed,
    streams.sentiment_monitor,
    streams.series_extent,
    streams.trending_from_feed,
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty-tables"))
    for name, schema in TABLE_SCHEMAS.items():
        rows = [] if name != "lexicon_words" else [("pfeelings", 1, "good"), ("nfeelings", 1, "bad")]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_job_runs_without_rows(spark, empty_dir, job):
    rows = job(spark, empty_dir).collect()
    if job is posts.top_hashtag_payload or job is streams.publish_latest_snapshot:
        assert len(rows) == 1 and rows[0].words == [] and rows[0].counts == []
    elif job is summaries.approximate_distinct_hashtags:
        assert [r.distinct_tags for r in rows] == [0]
    else:
        assert rows == []
