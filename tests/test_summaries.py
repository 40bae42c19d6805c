"""Bounded-memory summaries and the running top-k, against exact brute force."""

import collections
import datetime
import random

from pyspark.sql import functions as F

from postflux.operators import sketches
from postflux.operators.running_topk import running_top_k
from postflux.plans import posts as P
from postflux.plans import summaries as SM


def _exact_counts(spark, folder):
    return dict(P.hashtag_counts(spark, folder).collect())


def test_approximate_distinct_within_five_percent(spark, sf001):
    exact = len(_exact_counts(spark, sf001))
    est = SM.approximate_distinct_hashtags(spark, sf001).first().distinct_tags
    assert abs(est - exact) <= 0.05 * exact


def test_approximate_distinct_per_minute_within_five_percent(spark, sf001):
    exact = dict(
        P.hashtag_counts_per_minute(spark, sf001).groupBy("minute").agg(F.count("*").alias("n")).collect()
    )
    est = dict(SM.approximate_distinct_hashtags_per_minute(spark, sf001).collect())
    assert set(est) == set(exact)
    for minute, n in exact.items():
        assert abs(est[minute] - n) <= 0.05 * n


def _check_heavy_hitters(rows, exact):
    n = sum(exact.values())
    c8 = sorted(exact.values(), reverse=True)[7] if len(exact) >= 8 else 0
    listed = {r.tag for r in rows}
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert [r.counts for r in rows] == sorted((r.counts for r in rows), reverse=True)
    for r in rows:
        assert abs(r.counts - exact[r.tag]) <= 0.001 * n
        assert exact[r.tag] >= c8 - 0.002 * n
    for tag, c in exact.items():
        if c > c8 + 0.002 * n:
            assert tag in listed


def test_approximate_top_hashtags_bounds(spark, sf001):
    _check_heavy_hitters(SM.approximate_top_hashtags(spark, sf001).collect(), _exact_counts(spark, sf001))


def test_frequent_hashtags_bounds(spark, sf001):
    exact = _exact_counts(spark, sf001)
    n = sum(exact.values())
    got = dict(SM.frequent_hashtags(spark, sf001).collect())
    for tag, c in exact.items():
        if c >= 0.001 * n:
            assert tag in got
    for tag, c in got.items():
        assert exact[tag] >= 0.0005 * n
        assert exact[tag] - 0.0005 * n <= c <= exact[tag]


def test_misra_gries_with_tiny_capacity_keeps_its_bound(spark):
    # Made-up skewed stream for the test: one hot item, a few warm ones, a long tail.
    rng = random.Random(7)
    items = ["hot"] * 3000 + [f"warm{i}" for i in range(10) for _ in range(200)] + [f"t{i}" for i in range(5000)]
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "tag string").repartition(7)
    capacity = 20
    summary = sketches.frequent_items(df, "tag", capacity).collect()
    exact = collections.Counter(items)
    n = len(items)
    assert len(summary) <= capacity
    assert all(r.n == n for r in summary)
    for r in summary:
        assert exact[r.item] - n / (capacity + 1) <= r.counts <= exact[r.item]
    assert {r.item for r in summary} >= {"hot"}


def _brute_snapshots(increments, until, k):
    seconds = sorted({s for s, _, _ in increments})
    totals = collections.Counter()
    by_second = collections.defaultdict(list)
    for s, tag, n in increments:
        by_second[s].append((tag, n))
    out = []
    s = seconds[0]
    while s <= until:
        for tag, n in by_second.get(s, []):
            totals[tag] += n
        ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        out += [(s, i + 1, tag, c) for i, (tag, c) in enumerate(ranked)]
        s += datetime.timedelta(seconds=1)
    return out


def test_running_top_k_matches_brute_force(spark):
    # Made-up increments spanning minute, hour and day boundaries.
    rng = random.Random(11)
    base = datetime.datetime(2026, 10, 18, 23, 58, 50)
    increments = {}
    for _ in range(400):
        s = base + datetime.timedelta(seconds=rng.choice(list(range(0, 200)) + [3700, 3701, 86400 + 5]))
        tag = f"#t{rng.randint(0, 25)}"
        increments[(s, tag)] = increments.get((s, tag), 0) + rng.randint(1, 4)
    rows = [(s, t, n) for (s, t), n in increments.items()]
    until = max(s for s, _, _ in rows) + datetime.timedelta(seconds=3)
    df = spark.createDataFrame(rows, "second timestamp, tag string, counts bigint")
    got = running_top_k(df, 3, int(until.timestamp())).collect()
    want = _brute_snapshots(rows, until, 3)
    assert sorted(tuple(r) for r in got) == sorted(want)
