"""Location-based job entry points, the command line and bounded live runs."""

from postflux.__main__ import main
from postflux.operators.hashtags import hashtag_counts, top_k
from postflux.sources.streams import read_line_stream
from postflux.sources.tables import read_table, table_path
from postflux.streaming import jobs
from postflux.streaming import trending as TR
from postflux.streaming.runner import run_for
from postflux.streaming.sinks import SnapshotStore


def _batch_top8(spark, folder):
    lines = read_table(spark, folder, "relay_lines")
    return [tuple(r) for r in top_k(hashtag_counts(lines, text_col="value"), 8).collect()]


def test_bounded_live_run_publishes_and_stops(spark, sf001, scratch):
    lines = read_line_stream(spark, table_path(sf001, "relay_lines"))
    query = run_for(TR.trending_writer(lines, f"{scratch}/ck", f"{scratch}/snap"), seconds=4)
    assert not query.isActive
    assert SnapshotStore(f"{scratch}/snap").read_latest(spark) is not None


def test_command_line_trending_job(spark, sf001, scratch):
    main([
        "trending", "--lines", table_path(sf001, "relay_lines"), "--lines-format", "parquet",
        "--checkpoint", f"{scratch}/ck", "--snapshots", f"{scratch}/snap",
    ])
    latest = SnapshotStore(f"{scratch}/snap").read_latest(spark)
    got = [(i + 1, w, c) for i, (w, c) in enumerate(zip(latest.first().words, latest.first().counts))]
    assert got == _batch_top8(spark, sf001)


def test_quarantine_entry_point_for_topic_records(spark, sf001, scratch):
    got = jobs.run_quarantine(spark, table_path(sf001, "topic_records"), f"{scratch}/ck", f"{scratch}/q", kind="topic")
    assert got.columns == ["partition", "offset", "reason"]
    assert got.count() > 0
