"""Live snapshots after a failed batch, and streams over one file given as a URI."""

import datetime
import pathlib

import pytest

from postflux.sources.streams import read_line_stream
from postflux.streaming import runner, trending
from postflux.streaming.sinks import HistoryTable, SnapshotStore, TotalsTable


def _second(n):
    return datetime.datetime(2026, 1, 1, 0, 0, n)


def _write(spark, folder, name, second, lines):
    rows = spark.createDataFrame([(_second(second), v) for v in lines], "arrived_at timestamp, value string")
    rows.coalesce(1).write.parquet(f"{folder}/{name}")


def test_ranking_is_right_after_a_failed_batch(spark, scratch, monkeypatch):
    arrivals, out, state = f"{scratch}/in", f"{scratch}/out", f"{scratch}/state"
    batches = [["#a #a #b"], ["#x"] * 5 + ["#a"], ["#c"]]
    append = HistoryTable.append

    def failing(self, rows, batch_id):
        if batch_id == 1 and self.root.endswith("snapshots"):
            raise OSError("made-up failure of the store")
        return append(self, rows, batch_id)

    monkeypatch.setattr(HistoryTable, "append", failing)
    for n, lines in enumerate(batches):
        _write(spark, arrivals, f"part={n}", n, lines)
        lines = read_line_stream(spark, arrivals)
        runner.run_available(trending.snapshots_writer(lines, state, out))
    rows = trending.read_snapshots(spark, out).where("second = '2026-01-01 00:00:02'").orderBy("rank").collect()
    assert [(r.tag, r.counts) for r in rows] == [("#x", 5), ("#a", 3), ("#b", 1), ("#c", 1)]


def test_running_totals_are_ranked_right_after_a_failed_batch(spark, scratch, monkeypatch):
    arrivals, out, state = f"{scratch}/in", f"{scratch}/out", f"{scratch}/state"
    publish = SnapshotStore.publish

    def failing(self, snapshot, batch_id):
        if batch_id == 1:
            raise OSError("made-up failure of the store")
        publish(self, snapshot, batch_id)

    monkeypatch.setattr(SnapshotStore, "publish", failing)
    for n, lines in enumerate([["#a #a #b"], ["#x"] * 5 + ["#a"], ["#c"]]):
        _write(spark, arrivals, f"part={n}", n, lines)
    lines = read_line_stream(spark, arrivals, max_files_per_trigger=1)
    runner.run_available(trending.trending_writer(lines, state, out, on_error="report"))
    snapshot = SnapshotStore(out).read_latest(spark).first()
    assert list(zip(snapshot.words, snapshot.counts, strict=True)) == [("#x", 5), ("#a", 3), ("#b", 1), ("#c", 1)]


def test_stream_over_one_file_given_as_uri(spark, data_root, scratch):
    path = pathlib.Path(f"{data_root}/sf0.001/relay_lines.parquet").resolve().as_uri()
    lines = read_line_stream(spark, path)
    query = lines.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/ck").option("path", f"{scratch}/out")
    runner.run_available(query)
    assert spark.read.parquet(f"{scratch}/out").count() == spark.read.parquet(path).count()


TOTALS = "tag string, counts bigint, updated_at timestamp"


def _stores(root):
    """A batch function for each store, and a reader of what the store holds."""
    history, snapshots, totals = HistoryTable(f"{root}/h"), SnapshotStore(f"{root}/s"), TotalsTable(f"{root}/t")
    return {
        "history": (history.append, lambda spark: history.read(spark, TOTALS).select("tag", "counts")),
        "snapshots": (snapshots.publish, lambda spark: snapshots.read_latest(spark).select("tag", "counts")),
        "totals": (lambda rows, b: totals.merge(rows, b, TOTALS), lambda spark: totals.read_latest(spark, TOTALS).select("tag", "counts")),
    }


@pytest.mark.parametrize("store", ["history", "snapshots", "totals"])
def test_store_refuses_the_batches_of_another_checkpoint(spark, scratch, store):
    write, read = _stores(scratch)[store]

    def run(checkpoint):
        lines = read_line_stream(spark, f"{scratch}/in").selectExpr("value AS tag", "1L AS counts", "arrived_at AS updated_at")
        runner.run_available(lines.writeStream.foreachBatch(write).option("checkpointLocation", f"{scratch}/{checkpoint}"))

    _write(spark, f"{scratch}/in", "part=0", 0, ["#old"])
    run("first")
    with pytest.raises(Exception, match="another checkpoint"):
        run("second")
    assert [tuple(r) for r in read(spark).collect()] == [("#old", 1)]
    _write(spark, f"{scratch}/in", "part=1", 1, ["#new"])
    run("first")
    assert ("#new", 1) in [tuple(r) for r in read(spark).collect()]


def test_replay_leaves_a_published_snapshot_in_place(spark, scratch):
    store = SnapshotStore(f"{scratch}/s")
    store.publish(spark.sql("SELECT '#a' AS tag"), 0)
    reader = store.read_latest(spark)
    store.publish(spark.sql("SELECT '#a' AS tag"), 0)
    assert [r.tag for r in reader.collect()] == ["#a"]
