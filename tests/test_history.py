"""Stored results of streams: merging of small folders, and corrections of published seconds."""

import collections
import random

import pytest
from pyspark.sql import functions as F

from postflux.sources.streams import read_line_stream
from postflux.streaming import runner, trending
from postflux.streaming.sinks import HistoryTable, TotalsTable

TOTALS = "tag string, counts bigint, updated_at timestamp"


def _rows(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v long").coalesce(1)


def test_merged_folders_hold_each_row_once(spark, scratch):
    table = HistoryTable(f"{scratch}/h", fan=3)
    for batch in range(14):
        if batch != 5:  # a batch that wrote nothing
            assert table.append(_rows(spark, [batch, batch]), batch)
        want = sorted(2 * [b for b in range(batch + 1) if b != 5])
        assert sorted(r.v for r in table.read(spark, "v long").collect()) == want
    parts = table.parts(spark)
    assert [p[:3] for p in parts][0] == (0, 9, 2) and len(parts) <= 5
    assert not table.append(_rows(spark, [99]), 4)  # replay of a merged batch
    assert sorted({r.v for r in table.read(spark, "v long", before=13, after=11).collect()}) == [12]


def test_reader_during_a_merge_sees_each_row_once(spark, scratch, monkeypatch):
    table, seen = HistoryTable(f"{scratch}/h", fan=2), []

    def combine(rows):
        seen.append(sorted(r.v for r in HistoryTable(f"{scratch}/h").read(spark, "v long").collect()))
        return rows

    table.combine = combine
    opened = []
    for batch in range(5):
        table.append(_rows(spark, [batch]), batch)
        opened.append(table.read(spark, "v long"))
    assert seen == [[0, 1], [0, 1, 2, 3]]
    # A reader that listed the folders before the last merge can still read them.
    assert sorted(r.v for r in opened[3].collect()) == [0, 1, 2, 3]


def test_a_batch_writes_only_the_totals_it_changes(spark, scratch):
    table = TotalsTable(f"{scratch}/t", fan=4)
    counts = collections.Counter()
    rng = random.Random(5)
    for batch in range(11):
        new = collections.Counter(rng.choices("abcdefgh", k=3))
        rows = [(t, n, batch) for t, n in new.items()]
        frame = spark.createDataFrame(rows, "tag string, counts long, s long").select("tag", "counts", F.timestamp_seconds("s").alias("updated_at"))
        assert table.merge(frame, batch, TOTALS)
        assert spark.read.parquet(f"{scratch}/t/batch_id={batch}").count() == len(new)
        counts += new
    assert {r.tag: r.counts for r in table.read_latest(spark, TOTALS).collect()} == counts
    merged = [p for p in table.history.parts(spark) if p[2]]
    assert merged and all(spark.read.parquet(p[3]).groupBy("tag").count().where("count > 1").isEmpty() for p in merged)


def _top(lines, k=8):
    """Each second's top-k of all lines up to it, in plain Python."""
    tags = [(s, t) for s, text in lines for t in text.split(" ") if "#" in t]
    out = {}
    for second in range(min(s for s, _ in tags), max(s for s, _ in lines) + 1):
        counts = collections.Counter(t for s, t in tags if s <= second)
        out[second] = sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:k]
    return out


@pytest.mark.parametrize("batches", [
    [[(10, "#a #a #a"), (12, "#b")], [(11, "#c #c #c #c #c")]],
    [[(50, "quiet")], [(52, "#x")], [(49, "#y #y"), (55, "quiet")], [(53, "#x #x #z")], [(40, "none")]],
    None,
])
def test_late_lines_correct_published_seconds(spark, scratch, batches):
    if batches is None:
        rng = random.Random(8)
        word = lambda: rng.choice(["#" + c for c in "abcdefghijklmnop"] + ["x"])
        batches = [[(100 + 9 * b - rng.choice([0, 0, 3, 40]), " ".join(word() for _ in range(4))) for _ in range(12)] for b in range(5)]
    for n, rows in enumerate(batches):
        frame = spark.createDataFrame(rows, "s long, value string").select(F.timestamp_seconds("s").alias("arrived_at"), "value")
        frame.coalesce(1).write.parquet(f"{scratch}/in/part={n}")
        runner.run_available(trending.snapshots_writer(read_line_stream(spark, f"{scratch}/in"), f"{scratch}/ck", f"{scratch}/out"))
    got = collections.defaultdict(list)
    for r in trending.read_snapshots(spark, f"{scratch}/out").select(F.unix_seconds("second").alias("s"), "rank", "tag", "counts").orderBy("s", "rank").collect():
        got[r.s].append((r.tag, r.counts))
    assert got == _top([line for rows in batches for line in rows])
