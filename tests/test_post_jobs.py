"""Jobs over the stored post log and the word lists, compared with their reference SQL."""

import pytest
from pyspark.sql import functions as F

from postflux.operators import filters
from postflux.operators.hashtags import (
    hashtag_counts, related_tags, rising_tags, snapshot_payload, tag_authors, top_k, top_k_per_group, unpack_snapshot,
)
from postflux.plans import posts as P
from postflux.plans import sentiment as S

from helpers import assert_matches_sql

POST_JOBS = [
    "filter_language",
    "filter_bbox",
    "filter_track",
    "filter_posts",
    "filter_posts_all",
    "tokenize_posts",
    "strip_non_ascii",
    "split_post_lines",
    "hashtag_tokens",
    "hashtag_counts",
    "top_hashtags",
    "top_hashtag_payload",
    "hashtag_counts_per_minute",
    "top_hashtags_per_minute",
    "top_hashtags_per_language",
    "filtered_top_hashtags",
    "bucket_post_counts",
    "arrival_delay_per_minute",
    "related_hashtags",
    "hashtag_authors",
]
SENTIMENT_JOBS = [
    "load_lexicon",
    "validate_lexicon",
    "lexicon_flags",
    "sentiment_flag_rows",
    "sentiment_counts",
    "sentiment_series",
    "post_sentiment_scores",
    "sentiment_per_minute",
    "sentiment_by_hashtag",
    "sentiment_by_language",
    "sentiment_series_per_language",
    "lexicon_word_usage",
]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name", POST_JOBS)
def test_post_job_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_matches_sql(getattr(P, name)(spark, folder), folder, getattr(P, name.upper() + "_SQL"))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name", SENTIMENT_JOBS)
def test_sentiment_job_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_matches_sql(getattr(S, name)(spark, folder), folder, getattr(S, name.upper() + "_SQL"))


def _counts(spark, rows):
    return spark.createDataFrame(rows, "tag string, counts bigint")


def test_top_k_breaks_ties_by_tag(spark):
    counts = _counts(spark, [("#b", 3), ("#a", 3), ("C#", 4), ("#", 1), ("#A", 1), ("#a,", 1), ("#c", 1), ("#d", 1), ("#e", 1)])
    got = [tuple(r) for r in top_k(counts, 8).collect()]
    assert got == [(1, "C#", 4), (2, "#a", 3), (3, "#b", 3), (4, "#", 1), (5, "#A", 1), (6, "#a,", 1), (7, "#c", 1), (8, "#d", 1)]


def test_snapshot_payload_and_round_trip(spark):
    ranked = top_k(_counts(spark, [("C#", 4), ("#b", 3), ("#a", 2), ('q"x', 1)]), 3)
    snap = snapshot_payload(ranked).first()
    assert snap.words == ["C#", "#b", "#a"]
    assert snap.counts == [4, 3, 2]
    assert snap.payload == '{"sWords":["C#","#b","#a"],"sCounts":[4,3,2]}'
    assert [tuple(r) for r in unpack_snapshot(snapshot_payload(ranked)).collect()] == [(1, "C#", 4), (2, "#b", 3), (3, "#a", 2)]


def test_empty_snapshot_has_empty_lists(spark):
    snap = snapshot_payload(top_k(_counts(spark, []), 8)).collect()
    assert len(snap) == 1
    assert snap[0].words == [] and snap[0].counts == []
    assert snap[0].payload == '{"sWords":[],"sCounts":[]}'


def test_top_k_per_group_keeps_null_group(spark):
    counts = spark.createDataFrame(
        [(None, "#a", 2), (None, "#b", 2), ("en", "#a", 1)] + [("fr", f"#t{i}", i) for i in range(12)],
        "lang string, tag string, counts bigint",
    )
    got = top_k_per_group(counts, ["lang"], 8)
    assert got.where(F.col("lang").isNull()).count() == 2
    assert got.where(F.col("lang") == "fr").count() == 8
    assert got.where(F.col("lang") == "fr").agg(F.min("counts")).first()[0] == 4


def test_subscription_filter_cases(spark):
    # Hand-made posts for the test: language en, box (-74, 40, -73, 41), term '#'.
    rows = [
        (1, "en", -73.5, 40.5, "x #a", True, True),
        (2, "en", -74.0, 41.0, "x", True, False),
        (3, "en", None, None, "x #a", True, False),
        (4, "en", None, None, "x", False, False),
        (5, "en", -72.9, 40.5, "x", False, False),
        (6, "fr", -73.5, 40.5, "x #a", False, False),
        (7, None, -73.5, 40.5, "x #a", False, False),
        (8, "en", -73.5, None, None, False, False),
        (9, "EN", -73.5, 40.5, "#", False, False),
    ]
    posts = spark.createDataFrame(
        rows, "post_id long, lang string, lon double, lat double, text string, any_ boolean, all_ boolean"
    )
    keep_any = {r.post_id for r in filters.filter_posts(posts).collect()}
    keep_all = {r.post_id for r in filters.filter_posts(posts, combine="all").collect()}
    assert keep_any == {r[0] for r in rows if r[5]}
    assert keep_all == {r[0] for r in rows if r[6]}


def test_hashtag_counts_count_repeats(spark):
    # Hand-made posts for the test.
    posts = spark.createDataFrame(
        [("#a #a #b",), ("C# #A #a, #",), ("#a #a #b",), (None,), ("",)], "text string"
    )
    got = dict(hashtag_counts(posts).collect())
    assert got == {"#a": 4, "#b": 2, "C#": 1, "#A": 1, "#a,": 1, "#": 1}


def test_sentiment_hand_cases(spark, scratch):
    # Hand-made word lists and posts for the test.
    words = spark.createDataFrame(
        [("pfeelings", 1, "good"), ("pfeelings", 2, "good"), ("pfeelings", 3, "great"), ("pfeelings", 4, "love"),
         ("pfeelings", 5, "wild"), ("pfeelings", 6, ""), ("nfeelings", 1, "bad"), ("nfeelings", 2, "awful"),
         ("nfeelings", 3, "wild"), ("nfeelings", 4, "bad\r")],
        "label string, line_no int, word string",
    )
    from postflux.operators import sentiment as SO
    from postflux.sources import lexicon as L

    lookup = L.word_lookup(L.load_lexicon(words))
    posts = spark.createDataFrame(
        [
            (1, "2026-10-18 16:00:00.100", "good good bad"),
            (2, "2026-10-18 16:00:00.900", "Good good! wild"),
            (3, "2026-10-18 16:00:02.000", "goéod  meh"),
            (4, "2026-10-18 16:00:03.000", "meh"),
            (5, "2026-10-18 16:00:04.000", None),
        ],
        "post_id long, ts string, text string",
    ).withColumn("ts", F.to_timestamp("ts"))
    rows = SO.sentiment_series(SO.bucket_hits(posts, lookup, "ts")).orderBy("tick").collect()
    series = [(r.tick, r.positive, r.negative) for r in rows]
    assert series == [(0, 3, 2), (1, 1, 0), (2, 0, 0)]
    extent = SO.series_extent(SO.bucket_hits(posts, lookup, "ts")).first()
    assert (extent.x_max, extent.y_max) == (2, 43)
    empty = SO.series_extent(SO.bucket_hits(posts.where("false"), lookup, "ts"))
    assert empty.count() == 0
    with_empty = L.word_lookup(L.load_lexicon(words, keep_empty=True))
    hits = {r.bucket.second: (r.positive, r.negative) for r in SO.bucket_hits(posts, with_empty, "ts").collect()}
    assert hits[2] == (2, 1)
    scores = {r.post_id: (r.positive, r.negative) for r in SO.post_scores(posts, lookup).collect()}
    assert scores == {1: (2, 1), 2: (1, 1), 3: (1, 0), 4: (0, 0)}


def test_scoring_the_raw_payload_keeps_json_punctuation(spark):
    from postflux.operators import feed as FD
    from postflux.operators import sentiment as SO
    from postflux.sources import lexicon as L

    # Made-up word list and topic record for the test.
    words = spark.createDataFrame(
        [("pfeelings", 1, "good"), ("pfeelings", 2, "great"), ("pfeelings", 3, "love")],
        "label string, line_no int, word string",
    )
    lookup = L.word_lookup(L.load_lexicon(words))
    records = spark.createDataFrame(
        [(None, b'{"text":"good love great"}', "post-stream", 0, 0)],
        "key binary, value binary, topic string, partition int, offset long",
    ).withColumn("timestamp", F.to_timestamp(F.lit("2026-10-18 16:00:00")))
    text_hits = SO.bucket_hits(FD.topic_posts(records), lookup, "timestamp").first()
    raw_hits = SO.bucket_hits(FD.raw_payloads(records), lookup, "timestamp").first()
    assert (text_hits.positive, raw_hits.positive) == (3, 1)


def test_reach_and_company_of_hashtags(spark):
    # Made-up posts: post 1 is stored twice, post 2 repeats a tag, post 4 has one tag only.
    rows = [(1, 7, "#a #b"), (1, 7, "#a #b"), (2, 8, "#a #a #c"), (3, 7, "#b\n#a"), (4, 9, "#a"), (5, 9, None)]
    posts = spark.createDataFrame(rows, "post_id long, user_id long, text string")
    assert {tuple(r) for r in related_tags(posts).collect()} == {("#a", 1, "#b", 2), ("#a", 2, "#c", 1), ("#b", 1, "#a", 2), ("#c", 1, "#a", 1)}
    assert {tuple(r) for r in tag_authors(posts).collect()} == {("#a", 4, 3, 7, 2), ("#b", 2, 1, 7, 2), ("#c", 1, 1, 8, 1)}


def test_rising_tags_compare_calendar_minutes(spark):
    rows = [(0, "#a", 5), (60, "#a", 4), (60, "#a", 3), (60, "#b", 2), (180, "#a", 1), (180, "#b", 1)]
    counts = spark.createDataFrame(rows, "s long, tag string, counts long").select(F.timestamp_seconds("s").alias("minute"), "tag", "counts")
    got = rising_tags(counts).select(F.unix_seconds("minute"), "rank", "tag", "counts", "growth").collect()
    assert {tuple(r) for r in got} == {
        (0, 1, "#a", 5, 5), (60, 1, "#a", 7, 2), (60, 2, "#b", 2, 2), (180, 1, "#a", 1, 1), (180, 2, "#b", 1, 1)
    }
