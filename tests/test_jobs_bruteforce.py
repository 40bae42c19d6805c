"""Whole jobs against plain-Python brute force over the stored tables."""

import collections
import datetime
import json
import re

import duckdb

from postflux.plans import feed as PF
from postflux.plans import streams as ST


def _reject_constant(name):
    raise ValueError(name)


def _accepted_text(raw):
    try:
        obj = json.loads(raw, parse_constant=_reject_constant)
    except ValueError:
        return None
    if isinstance(obj, dict) and isinstance(obj.get("text"), str) and "text" in obj:
        return obj
    return None


def _lexicon(folder, keep_empty):
    rows = duckdb.connect().execute(f"SELECT label, word FROM '{folder}/lexicon_words.parquet'").fetchall()
    lists = {"pfeelings": set(), "nfeelings": set()}
    for label, word in rows:
        if word != "" or keep_empty:
            lists[label].add(word)
    if keep_empty:
        for words in lists.values():
            words.add("")
    return lists


def _series(buckets):
    return [(i, b, p, n) for i, (b, (p, n)) in enumerate(sorted(buckets.items()))]


def _brute_sentiment(folder, verbatim):
    lists = _lexicon(folder, keep_empty=verbatim)
    records = duckdb.connect().execute(
        f"SELECT topic, timestamp, value FROM '{folder}/topic_records.parquet'"
    ).fetchall()
    buckets = {}
    for topic, ts, value in records:
        if topic != "post-stream" or value is None:
            continue
        payload = bytes(value).decode("utf-8", errors="replace")
        if verbatim:
            text = payload
        else:
            obj = _accepted_text(payload)
            if obj is None:
                continue
            text = obj["text"]
        tokens = "".join(ch for ch in text if ord(ch) < 128).split(" ")
        second = ts.astimezone(datetime.timezone.utc).replace(tzinfo=None, microsecond=0)
        p, n = buckets.get(second, (0, 0))
        buckets[second] = (
            p + sum(t in lists["pfeelings"] for t in tokens),
            n + sum(t in lists["nfeelings"] for t in tokens),
        )
    return _series(buckets)


def _rows(df):
    out = []
    for r in df.collect():
        bucket = r.bucket
        out.append((r.tick, bucket, r.positive, r.negative))
    return sorted(out)


def test_sentiment_monitor_matches_brute_force(spark, sf001, scratch):
    assert _rows(ST.sentiment_monitor(spark, sf001, run_dir=scratch)) == _brute_sentiment(sf001, verbatim=False)


def test_verbatim_monitor_matches_brute_force(spark, sf001, scratch):
    assert _rows(ST.sentiment_monitor_verbatim(spark, sf001, run_dir=scratch)) == _brute_sentiment(sf001, verbatim=True)


def _py_lines(text):
    if text.endswith("\r"):
        text = text[:-1]
    return re.split(r"\r\n|\r|\n", text)


def test_relay_lines_match_brute_force_and_files(spark, sf001, scratch):
    feed = duckdb.connect().execute(f"SELECT line_id, raw FROM '{sf001}/feed_lines.parquet'").fetchall()
    want = collections.Counter()
    for line_id, raw in feed:
        obj = _accepted_text(raw)
        if obj is not None:
            for i, piece in enumerate(_py_lines(obj["text"]), start=1):
                want[(line_id, i, piece)] += 1
    got = PF.relay_text_lines(spark, sf001, out=f"{scratch}/relay")
    assert collections.Counter(tuple(r) for r in got.collect()) == want
    files = collections.Counter(r.value for r in spark.read.text(f"{scratch}/relay").collect())
    assert files == collections.Counter(piece for (_, _, piece), n in want.items() for _ in range(n))


def test_trending_from_feed_matches_brute_force(spark, sf001, scratch):
    feed = duckdb.connect().execute(f"SELECT raw FROM '{sf001}/feed_lines.parquet'").fetchall()
    counts = collections.Counter()
    for (raw,) in feed:
        obj = _accepted_text(raw)
        if obj is None or obj.get("lang") != "en":
            continue
        point = obj.get("coordinates")
        pair = point.get("coordinates") if isinstance(point, dict) else None
        in_box = (
            isinstance(pair, list)
            and len(pair) == 2
            and all(type(v) in (int, float) for v in pair)
            and -74 <= pair[0] <= -73
            and 40 <= pair[1] <= 41
        )
        if not (in_box or "#" in obj["text"]):
            continue
        counts.update(p for p in re.split(r"[ \r\n]", obj["text"]) if "#" in p)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:8]
    want = [(i + 1, tag, c) for i, (tag, c) in enumerate(ranked)]
    got = [tuple(r) for r in ST.trending_from_feed(spark, sf001, run_dir=scratch).collect()]
    assert got == want
