"""Live runs, the posts table, late records and text inputs, on small made-up messages."""

import json

import pytest
from pyspark.sql import functions as F

from postflux.functions.text import contains_any
from postflux.plans import streams
from postflux.sources import lexicon
from postflux.sources.schemas import FEED_LINE_SCHEMA, LANDED_RECORD_SCHEMA
from postflux.sources.streams import read_landed_stream
from postflux.streaming import jobs, sentiment, trending
from postflux.streaming.runner import run_available

from helpers import assert_matches_sql


def _land(spark, folder, first_id, messages):
    """Add one arriving file of (second, message) pairs to a feed folder."""
    rows = [(first_id + i, second, m if isinstance(m, str) else json.dumps(m)) for i, (second, m) in enumerate(messages)]
    lines = spark.createDataFrame(rows, "line_id long, s long, raw string").select("line_id", F.timestamp_seconds("s").alias("arrived_at"), "raw")
    lines.to(FEED_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _post(text, **fields):
    return {"text": text, "lang": "en"} | fields


def test_snapshots_appear_while_the_feed_runs_and_the_stop_drains_it(spark, scratch):
    feed, seen = f"{scratch}/feed", []
    _land(spark, feed, 1, [(10, _post("#a #a #b")), (11, "{cut"), (12, _post("no tag"))])

    def stopped(queries):
        rows = trending.read_snapshots(spark, f"{scratch}/out").count()
        if rows and not seen:
            seen.append((rows, [q.isActive for q in queries]))
            _land(spark, feed, 4, [(14, _post("#b\n#b #c"))])  # arrives just before the stop
        return bool(seen)

    got = jobs.run_trending_live(spark, feed, f"{scratch}/ck", f"{scratch}/out", stopped, max_files_per_trigger=1)
    assert seen == [(6, [True, True])]
    by_second = {}
    for r in got.select(F.unix_seconds("second").alias("s"), "rank", "tag", "counts").orderBy("s", "rank").collect():
        by_second.setdefault(r.s, []).append((r.tag, r.counts))
    early = [("#a", 2), ("#b", 1)]
    assert by_second == {10: early, 11: early, 12: early, 13: early, 14: [("#b", 3), ("#a", 2), ("#c", 1)]}


def test_late_records_change_a_published_second(spark, scratch):
    rows = [(100.2, 100.9, "good bad"), (100.5, 100.7, "good"), (100.1, 103.0, "good x"), (101.0, 104.0, "x")]
    records = spark.createDataFrame(
        [(t, a, json.dumps({"text": text})) for t, a, text in rows] + [(100.0, 100.1, None)], "t double, a double, v string"
    ).select(
        F.lit(None).cast("binary").alias("key"), F.col("v").cast("binary").alias("value"), F.lit("post-stream").alias("topic"),
        F.lit(0).alias("partition"), F.lit(1).cast("long").alias("offset"), F.col("t").cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"), F.col("a").cast("timestamp").alias("arrived_at"),
    )
    records.to(LANDED_RECORD_SCHEMA).write.parquet(f"{scratch}/landed")
    words = spark.createDataFrame([("pfeelings", "good"), ("nfeelings", "bad")], "label string, word string")
    writer = sentiment.arrivals_writer(read_landed_stream(spark, f"{scratch}/landed"), lexicon.word_lookup(words), f"{scratch}/ck", f"{scratch}/h")
    run_available(writer)
    arrivals = sentiment.HistoryTable(f"{scratch}/h").read(spark, sentiment.ARRIVAL_SCHEMA)
    seconds = [F.unix_seconds(c).alias(c) for c in ("bucket", "published_at")]
    got = sentiment.late_corrections(arrivals).select(*seconds, "positive", "negative", "positive_change", "negative_change", "late_records")
    assert {tuple(r) for r in got.collect()} == {(100, 100, 2, 1, 1, 0, 1), (101, 104, 0, 0, 0, 0, 0)}
    labels = sentiment.arrival_labels(arrivals).select(F.unix_seconds("bucket"), "label", "counts")
    assert {tuple(r) for r in labels.collect()} == {
        (s, label, n) for s, p, m in ((100, 2, 1), (103, 1, 0), (104, 0, 0)) for label, n in (("pfeelings", p), ("nfeelings", m))
    }


def test_sentiment_over_text_files(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    messages = [_post("good é good", timestamp_ms="5999"), _post("bad", timestamp_ms="7000"), _post("good"), _post("good", timestamp_ms="253402300800000")]
    (tmp_path / "feed" / "a.json").write_bytes("\r\n".join(map(json.dumps, messages)).encode() + b"\n{cut\n\n")
    (tmp_path / "good.txt").write_bytes(b"good\n\n")
    (tmp_path / "bad.txt").write_bytes(b"bad\ngood\r\n")
    got = jobs.run_sentiment_files(spark, *(f"file://{tmp_path}/{x}" for x in ("feed", "good.txt", "bad.txt", "ck", "history")))
    assert [tuple(r) for r in got.select("tick", F.unix_seconds("bucket"), "positive", "negative").orderBy("tick").collect()] == [(0, 5, 2, 0), (1, 7, 0, 1)]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_rising_hashtags_match_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_matches_sql(streams.rising_hashtags(spark, folder), folder, streams.RISING_HASHTAGS_SQL)


def test_terms_match_by_simple_case_folding(spark):
    rows = [("\u017fun", "sun", True), ("\u0130x", "i", False), ("\u0131x", "I", False), ("\u03bf\u03c2", "\u039f\u03a3", True), ("\u212aelvin", "KEL", True), ("a.b", "A.B", True), ("axb", "A.B", False)]
    for text, term, found in rows:
        assert spark.createDataFrame([(text,)], "t string").select(contains_any("t", [term])).first()[0] is found, (text, term)
