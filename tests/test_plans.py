"""Physical plan checks: pushed filters, pruned scans, partial aggregation, broadcast, group limits."""

from postflux.operators import feed as FD
from postflux.plans import feed as PF
from postflux.plans import posts as P
from postflux.plans import sentiment as S
from postflux.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df):
    return df._jdf.queryExecution().sparkPlan().toString()


def _formatted(spark, df):
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_hashtag_counts_prunes_and_aggregates_partially(spark, sf001):
    plan = _plan(P.hashtag_counts(spark, sf001))
    assert "ReadSchema: struct<text:string>" in plan
    assert "partial_count" in plan
    assert "EvalPython" not in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = _formatted(spark, P.filter_posts(spark, sf001))
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,en), Or(" in plan
    assert "StringContains(text,#)" in plan
    plan = _formatted(spark, P.filter_bbox(spark, sf001))
    assert "GreaterThanOrEqual(lon,-74.0)" in plan and "LessThanOrEqual(lat,41.0)" in plan


def test_top_k_is_a_per_task_top_k(spark, sf001):
    plan = _plan(P.top_hashtags(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, sf001):
    plan = _optimized(P.top_hashtags_per_minute(spark, sf001))
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan


def test_lexicon_is_broadcast(spark, sf001):
    for df in (S.sentiment_counts(spark, sf001), S.lexicon_flags(spark, sf001), S.post_sentiment_scores(spark, sf001)):
        plan = _plan(df)
        assert "BroadcastHashJoin" in plan
        assert "SortMergeJoin" not in plan
        assert "EvalPython" not in plan


def test_messages_are_parsed_once_in_each_wrapping(spark, sf001):
    # Acceptance needs two parses, as an array's element and as an object's value; a pushed filter would double them.
    feed = read_table(spark, sf001, "feed_lines")
    records = read_table(spark, sf001, "topic_records")
    for df in (
        PF.parse_feed_lines(spark, sf001),
        PF.parse_topic_posts(spark, sf001),
        FD.quarantine_lines(feed),
        FD.quarantine_records(records),
        FD.reject_counts_per_minute(feed),
    ):
        assert _plan(df).count("parseJson") == 2


def test_large_lexicon_falls_back_to_a_shuffled_join(spark, sf001, monkeypatch):
    from postflux.sources import lexicon as L

    broadcast_rows = S.sentiment_counts(spark, sf001).collect()
    monkeypatch.setattr(L, "MAX_BROADCAST_WORDS", 0)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = S.sentiment_counts(spark, sf001)
        plan = _formatted(spark, df)
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
        assert sorted(df.collect()) == sorted(broadcast_rows)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
