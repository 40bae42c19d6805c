"""Top hashtags of the last minutes from stored sketches, against exact counts."""

import collections
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from postflux.operators import sketches
from postflux.plans import streams
from postflux.sources.streams import read_line_stream
from postflux.streaming import runner, trending


def _tags(text):
    return [t for line in text.replace("\r", "\n").split("\n") for t in line.split(" ") if "#" in t]


def _exact(lines, minute, length):
    return collections.Counter(t for m, text in lines for t in _tags(text) if minute - length < m <= minute)


def test_last_minutes_lie_within_their_bounds(spark, sf001):
    got = collections.defaultdict(list)
    for r in streams.trending_last_minutes(spark, sf001).select(F.unix_seconds("minute").alias("m"), "rank", "tag", "counts").collect():
        got[r.m // 60].append((r.rank, r.tag, r.counts))
    rows = spark.read.parquet(f"{sf001}/relay_lines.parquet").select(F.unix_seconds("arrived_at").alias("s"), "value").collect()
    lines = [(r.s // 60, r.value) for r in rows]
    for minute in {m for m, _ in lines}:
        exact = _exact(lines, minute, 15)
        n, ranked = exact.total(), sorted(exact.values(), reverse=True)
        eighth = ranked[7] if len(ranked) > 7 else 0
        listed = sorted(got.pop(minute, []))
        assert [r for r, _, _ in listed] == list(range(1, min(8, len(exact)) + 1))
        assert [c for _, _, c in listed] == sorted((c for _, _, c in listed), reverse=True)
        assert all(abs(c - exact[t]) <= 0.001 * n and exact[t] >= eighth - 0.002 * n for _, t, c in listed)
        assert {t for t, c in exact.items() if c > eighth + 0.002 * n} <= {t for _, t, _ in listed}
    assert not got


def test_late_lines_and_any_range_of_minutes(spark, scratch):
    """Sketches of several batches, some for minutes seen before; made-up lines."""
    rng = random.Random(6)
    lines = []
    for batch in range(3):
        new = [(rng.choice([100, 101, 103, 130 + batch]), f"#t{min(int(rng.paretovariate(1)), 30)} x") for _ in range(200)]
        frame = spark.createDataFrame([(60 * m + 7, v) for m, v in new], "s long, value string")
        frame.select(F.timestamp_seconds("s").alias("arrived_at"), "value").coalesce(1).write.parquet(f"{scratch}/in/part={batch}")
        runner.run_available(trending.minute_sketches_writer(read_line_stream(spark, f"{scratch}/in"), f"{scratch}/ck", f"{scratch}/m"))
        lines += new
    minutes = trending.read_minute_sketches(spark, f"{scratch}/m")
    start = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(minutes=101)
    got = trending.top_of_range(minutes, start, start + timedelta(minutes=30), k=100).collect()
    assert {r.tag: r.counts for r in got} == _exact(lines, 130, 30)
    last = trending.top_of_last_minutes(minutes, length=2, k=100).where(F.unix_seconds("minute") == 60 * 101).collect()
    assert {r.tag: r.counts for r in last} == _exact(lines, 101, 2)


def test_sketch_counts_stay_close_with_more_tags_than_it_tracks(spark):
    rows = spark.range(400_000).selectExpr("CASE WHEN id % 10 = 0 THEN concat('#hot', id % 70) ELSE concat('#', id) END AS tag")
    halves = rows.groupBy(F.crc32("tag") % 2).agg(sketches.top_sketch("tag").alias("sketch"))
    assert halves.agg(F.max(F.octet_length("sketch.sketch"))).first()[0] < 400_000
    top = sketches.sketch_top(halves.agg(sketches.merged_sketch("sketch").alias("sketch")), 7).collect()
    exact = dict(rows.groupBy("tag").count().where("count > 1").collect())
    assert {r.tag for r in top} == set(exact)
    assert all(abs(r.counts - exact[r.tag]) <= 400 for r in top)


def test_a_timed_run_leaves_no_input_unread(spark, scratch):
    spark.range(6).selectExpr("timestamp_seconds(id) AS arrived_at", "'#a' AS value").repartition(6).write.parquet(f"{scratch}/in")
    lines = read_line_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
    writer = lines.writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ck")
    runner.run_for(writer, 0.5)
    assert spark.read.parquet(f"{scratch}/out").count() == 6
