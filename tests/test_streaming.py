"""Streaming jobs: stream equals batch, restarts, idempotent sinks, error handling."""

import collections

import pytest
from pyspark.sql import functions as F

from postflux.operators import feed as FD
from postflux.operators import filters
from postflux.operators.hashtags import hashtag_counts, top_k, unpack_snapshot
from postflux.plans import feed as PF
from postflux.plans import streams as ST
from postflux.sources.replay import stage_arrivals
from postflux.sources.streams import read_line_stream
from postflux.sources.tables import read_table
from postflux.streaming import trending as TR
from postflux.streaming.per_batch import batch_sql
from postflux.streaming.runner import run_available
from postflux.streaming.sinks import HistoryTable, SnapshotStore, TotalsTable, latest_batch

from helpers import assert_matches_sql, bag


def _batch_top8(spark, folder):
    lines = read_table(spark, folder, "relay_lines")
    return [tuple(r) for r in top_k(hashtag_counts(lines, text_col="value"), 8).collect()]


def test_trending_stream_equals_batch_across_files(spark, sf001, scratch):
    landing = stage_arrivals(read_table(spark, sf001, "relay_lines"), f"{scratch}/landing", 5, "arrived_at")
    lines = read_line_stream(spark, landing, max_files_per_trigger=1)
    run_available(TR.trending_writer(lines, f"{scratch}/ck", f"{scratch}/snap"))
    store = SnapshotStore(f"{scratch}/snap")
    assert latest_batch(spark, f"{scratch}/snap") == 4
    final = [tuple(r) for r in unpack_snapshot(store.read_latest(spark)).collect()]
    assert final == _batch_top8(spark, sf001)
    before = store.read_latest(spark).collect()
    assert store.read_latest(spark).collect() == before


def test_running_totals_never_fall_and_end_at_batch_counts(spark, sf001, scratch):
    landing = stage_arrivals(read_table(spark, sf001, "relay_lines"), f"{scratch}/landing", 4, "arrived_at")
    lines = read_line_stream(spark, landing, max_files_per_trigger=1)
    run_available(TR.totals_writer(lines, f"{scratch}/ck", f"{scratch}/totals"))
    store = SnapshotStore(f"{scratch}/totals")
    seen = {}
    for batch in range(latest_batch(spark, f"{scratch}/totals") + 1):
        now = dict(spark.read.parquet(store.path(batch)).select("tag", "counts").collect())
        assert all(now[tag] >= c for tag, c in seen.items())
        seen = now
    exact = dict(hashtag_counts(read_table(spark, sf001, "relay_lines"), text_col="value").collect())
    assert seen == exact


def test_restart_resumes_totals(spark, sf001, scratch):
    got = ST.trending_resume_after_stop(spark, sf001, run_dir=scratch)
    assert [tuple(r) for r in got.collect()] == _batch_top8(spark, sf001)


def test_new_checkpoint_starts_from_zero(spark, sf001, scratch):
    ST.trending_hashtags(spark, sf001, run_dir=f"{scratch}/first")
    again = ST.trending_hashtags(spark, sf001, run_dir=f"{scratch}/second")
    assert [tuple(r) for r in again.collect()] == _batch_top8(spark, sf001)


def test_lines_without_tags_publish_empty_snapshot(spark, scratch):
    # Made-up lines for the test.
    spark.createDataFrame([("no tags here",), ("",)], "value string").withColumn(
        "arrived_at", F.current_timestamp()
    ).select("arrived_at", "value").write.parquet(f"{scratch}/in")
    lines = read_line_stream(spark, f"{scratch}/in")
    run_available(TR.trending_writer(lines, f"{scratch}/ck", f"{scratch}/snap"))
    snap = SnapshotStore(f"{scratch}/snap").read_latest(spark).first()
    assert snap.words == [] and snap.payload == '{"sWords":[],"sCounts":[]}'


def test_history_replay_overwrites_only_its_batch(spark, scratch):
    table = HistoryTable(f"{scratch}/h")
    rows = spark.createDataFrame([("2026-10-18 16:00:00", "pfeelings", 2)], "bucket string, label string, counts bigint")
    rows = rows.withColumn("bucket", F.to_timestamp("bucket"))
    table.append(rows, 0)
    table.append(rows.withColumn("counts", F.lit(5).cast("bigint")), 1)
    table.append(rows, 0)
    schema = "bucket timestamp, label string, counts bigint"
    assert sorted(r.counts for r in table.read(spark, schema).collect()) == [2, 5]


def test_totals_merge_is_idempotent(spark, scratch):
    table = TotalsTable(f"{scratch}/t")
    schema = "tag string, counts bigint, updated_at timestamp"
    first = spark.sql("SELECT '#a' AS tag, 2L AS counts, timestamp'2026-10-18 16:00:00' AS updated_at")
    second = spark.sql(
        "SELECT * FROM VALUES ('#a', 1L, timestamp'2026-10-18 16:00:05'), ('#b', 3L, timestamp'2026-10-18 16:00:05')"
        " AS t(tag, counts, updated_at)"
    )
    assert table.merge(first, 0, schema)
    assert table.merge(second, 1, schema)
    assert not table.merge(second, 1, schema)
    got = {r.tag: (r.counts, r.updated_at.second) for r in table.read_latest(spark, schema).collect()}
    assert got == {"#a": (3, 5), "#b": (3, 5)}


def test_merge_hashtag_totals_matches_sql(spark, sf001):
    assert_matches_sql(ST.merge_hashtag_totals(spark, sf001), sf001, ST.MERGE_HASHTAG_TOTALS_SQL)


def test_per_batch_sql_reports_failures_and_continues(spark, sf001, scratch):
    landing = stage_arrivals(read_table(spark, sf001, "relay_lines"), f"{scratch}/landing", 3, "arrived_at")
    results = HistoryTable(f"{scratch}/out")
    errors = []
    handle = batch_sql(
        "SELECT count(*) AS n FROM batch WHERE no_such_column > 0",
        results.append,
        on_error="report",
        error_sink=lambda report, b: errors.append(b),
    )
    lines = read_line_stream(spark, landing, max_files_per_trigger=1)
    run_available(lines.writeStream.foreachBatch(handle).option("checkpointLocation", f"{scratch}/ck"))
    assert errors == [0, 1, 2]
    failing = batch_sql("SELECT no_such_column FROM batch", results.append, on_error="raise")
    with pytest.raises(Exception):
        run_available(read_line_stream(spark, landing).writeStream.foreachBatch(failing).option(
            "checkpointLocation", f"{scratch}/ck2"))


def test_per_batch_sql_counts_every_tag(spark, sf001, scratch):
    got = ST.per_batch_sql(spark, sf001, run_dir=scratch)
    totals = dict(got.groupBy("tag").agg(F.sum("counts")).collect())
    exact = dict(hashtag_counts(read_table(spark, sf001, "relay_lines"), text_col="value").collect())
    assert totals == exact


def test_ingest_forwards_matching_lines_unchanged(spark, sf001, scratch):
    got = ST.ingest_forward(spark, sf001, run_dir=f"{scratch}/a")
    feed = read_table(spark, sf001, "feed_lines")
    accepted = FD.accepted_raw(feed).where(F.col("text").contains("#"))
    want = collections.Counter(r.raw.encode("utf-8") for r in accepted.collect())
    rows = got.collect()
    assert collections.Counter(bytes(r.value) for r in rows) == want
    assert all(r.key is None and r.topic == "post-stream" for r in rows)
    resumed = collections.Counter(bytes(r.value) for r in ST.ingest_resume_after_stop(spark, sf001, run_dir=f"{scratch}/b").collect())
    assert set(resumed) == set(want)
    assert all(resumed[v] >= n for v, n in want.items())


def test_filtered_post_feed_equals_batch_filter(spark, sf001, scratch):
    got = ST.filtered_post_feed(spark, sf001, run_dir=scratch)
    want = filters.filter_posts(PF.parse_feed_lines(spark, sf001))
    assert bag(got.collect()) == bag(want.collect())


def test_sentiment_restart_equals_uninterrupted_run(spark, sf001, scratch):
    whole = ST.sentiment_monitor(spark, sf001, run_dir=f"{scratch}/a")
    resumed = ST.sentiment_resume_after_stop(spark, sf001, run_dir=f"{scratch}/b")
    assert bag(whole.collect()) == bag(resumed.collect())
    first = ST.sentiment_first_ten_seconds(spark, sf001, run_dir=f"{scratch}/c").collect()
    rows = sorted(whole.collect(), key=lambda r: r.bucket)
    start = rows[0].bucket
    want = [(i, r.bucket, r.positive, r.negative) for i, r in enumerate(x for x in rows if (x.bucket - start).total_seconds() < 10)]
    assert [tuple(r) for r in sorted(first, key=lambda r: r.tick)] == want
    extent = ST.series_extent(spark, sf001, run_dir=f"{scratch}/d").first()
    assert extent.x_max == len(rows) - 1
    assert extent.y_max == max(max(r.positive, r.negative) for r in rows) + 40


def test_approximate_trending_stream_bounds(spark, sf001, scratch):
    got = ST.approximate_trending_stream(spark, sf001, run_dir=scratch).collect()
    exact = dict(hashtag_counts(read_table(spark, sf001, "relay_lines"), text_col="value").collect())
    n = sum(exact.values())
    c8 = sorted(exact.values(), reverse=True)[7]
    for r in got:
        assert abs(r.counts - exact[r.tag]) <= 0.001 * n
        assert exact[r.tag] >= c8 - 0.002 * n
    listed = {r.tag for r in got}
    assert all(tag in listed for tag, c in exact.items() if c > c8 + 0.002 * n)


STREAM_JOBS_WITH_SQL = [
    "read_relay_lines",
    "running_hashtag_totals",
    "trending_hashtags",
    "publish_latest_snapshot",
    "hashtag_counts_per_second",
    "trending_snapshots",
    "trending_snapshots_backfill",
]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name", STREAM_JOBS_WITH_SQL)
def test_stream_job_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_matches_sql(getattr(ST, name)(spark, folder), folder, getattr(ST, name.upper() + "_SQL"))


def test_arrival_batches_add_up_to_the_whole_stream(spark, sf001, scratch):
    batches = ST.sentiment_by_arrival_batch(spark, sf001, run_dir=f"{scratch}/a")
    buckets = ST.late_sentiment_corrections(spark, sf001, run_dir=f"{scratch}/b")
    per_label = dict(batches.groupBy("label").agg(F.sum("counts")).collect())
    totals = buckets.agg(F.sum(F.expr("positive + positive_change")), F.sum(F.expr("negative + negative_change"))).first()
    assert per_label == {"pfeelings": totals[0], "nfeelings": totals[1]}
    assert batches.groupBy("bucket").count().where("count != 2").count() == 0


def test_restart_does_not_reread_finished_files(spark, sf001, scratch):
    first = ST.read_relay_lines(spark, sf001, run_dir=scratch).count()
    again = ST.read_relay_lines(spark, sf001, run_dir=scratch).count()
    assert first == again == read_table(spark, sf001, "relay_lines").count()


def test_quarantine_tables_hold_every_rejected_message(spark, sf001, scratch):
    lines = PF.quarantine_malformed_lines(spark, sf001, run_dir=f"{scratch}/feed")
    assert bag(lines.collect()) == bag(FD.quarantine_lines(read_table(spark, sf001, "feed_lines")).collect())
    records = PF.quarantine_topic_records(spark, sf001, run_dir=f"{scratch}/topic")
    want = FD.quarantine_records(read_table(spark, sf001, "topic_records"))
    assert bag(records.collect()) == bag(want.collect())


def test_running_top8_across_batches_and_a_restart(spark, scratch):
    # Made-up lines for the test, one text file per arriving batch.
    batches = [
        ["no tags here"],
        ["#a #a #b", "C# #A #a, #"],
        [],
        ["#b #b #c #d #e"],
        ["C# C# C#"],
    ]
    landing = f"{scratch}/landing"

    def arrive(i):
        rows = spark.createDataFrame([(v,) for v in batches[i]], "value string")
        rows.coalesce(1).write.mode("append").text(landing)

    def run():
        lines = read_line_stream(spark, landing, fmt="text", max_files_per_trigger=1, value_only=True)
        run_available(TR.trending_writer(lines, f"{scratch}/ck", f"{scratch}/snap", k=8))

    for i in range(3):
        arrive(i)
    run()
    for i in (3, 4):
        arrive(i)
    run()
    store = SnapshotStore(f"{scratch}/snap")
    seen = {}
    for b in range(latest_batch(spark, f"{scratch}/snap") + 1):
        row = spark.read.parquet(store.path(b)).first()
        seen[b] = " ".join(f"{w}={c}" for w, c in zip(row.words, row.counts))
    assert list(seen.values()) == [
        "",
        "#a=2 #=1 #A=1 #a,=1 #b=1 C#=1",
        "#a=2 #=1 #A=1 #a,=1 #b=1 C#=1",
        "#b=3 #a=2 #=1 #A=1 #a,=1 #c=1 #d=1 #e=1",
        "C#=4 #b=3 #a=2 #=1 #A=1 #a,=1 #c=1 #d=1",
    ]
