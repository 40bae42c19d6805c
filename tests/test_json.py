"""Acceptance of raw JSON messages, checked by hand and against Python's json module."""

import collections
import datetime
import json

import duckdb
import pytest
from pyspark.sql import functions as F

from postflux.functions.json import feed_fields, parse_reason, with_document
from postflux.operators import feed as FD
from postflux.plans import feed as PF

from helpers import norm


def _reject_constant(name):
    raise ValueError(name)


def py_classify(raw):
    """Reference classifier: strict JSON, last repeated key wins."""
    if raw is None:
        return "invalid_json", None
    try:
        obj = json.loads(raw, parse_constant=_reject_constant)
    except ValueError:
        return "invalid_json", None
    if not isinstance(obj, dict) or "text" not in obj:
        return "missing_text", None
    if not isinstance(obj["text"], str):
        return "non_string_text", None
    return None, obj


# The last millisecond that a Python datetime holds.
LAST_DATETIME_MS = 253_402_300_799_999


def py_fields(obj):
    pid = obj.get("id")
    pid = pid if type(pid) is int and -(2**63) <= pid < 2**63 else None
    lang = obj.get("lang") if isinstance(obj.get("lang"), str) else None
    lon = lat = None
    point = obj.get("coordinates")
    if isinstance(point, dict):
        pair = point.get("coordinates")
        if isinstance(pair, list) and len(pair) == 2 and all(type(v) in (int, float) for v in pair):
            lon, lat = float(pair[0]), float(pair[1])
    stamp = obj.get("timestamp_ms")
    ts = None
    if isinstance(stamp, str) and stamp.isascii() and stamp.isdigit() and int(stamp) <= LAST_DATETIME_MS:
        ts = datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=int(stamp))
    return pid, ts, lang, lon, lat


# Hand-made messages for the test (not real feed data).
CASES = [
    ('{"text":"hi #a","id":1}', None),
    ('{"text":""}', None),
    ("", "invalid_json"),
    ("   \t ", "invalid_json"),
    ('{"text":"a', "invalid_json"),
    ("{'text':'a'}", "invalid_json"),
    ('{"limit":1}', "missing_text"),
    ('[{"text":"a"}]', "missing_text"),
    ('{"text":null}', "non_string_text"),
    ('{"text":5}', "non_string_text"),
    ('{"text":{"a":1}}', "non_string_text"),
    ('{"text":5,"text":"b"}', None),
    ('{"text":"a","text":5}', "non_string_text"),
    ('{"text":"a"} xyz', "invalid_json"),
    ('{"text":"a"}{"b":1}', "invalid_json"),
    ('{"text":"a"}]', "invalid_json"),
    ('{"text":"a"},{"b":1}', "invalid_json"),
    ('{"text":"a"} "x}"', "invalid_json"),
    (' \r\n{"text":"a"}\r', None),
    ('{"text":"a\\"}{"}', None),
    ('{"text":"x","d":' + "[" * 12 + "]" * 12 + "}", None),
    ('{"text":"x","d":' + "[" * 12 + "]" * 12 + "}}", "invalid_json"),
    ('{"text":NaN}', "invalid_json"),
    ("5", "missing_text"),
    ("5 6", "invalid_json"),
    ('"text"', "missing_text"),
    ("null", "missing_text"),
    ("5\u0085", "invalid_json"),
    ('{"text":"a"}\u2028', "invalid_json"),
]


def test_hand_cases(spark):
    df = spark.createDataFrame([(i, raw) for i, (raw, _) in enumerate(CASES)], "i int, raw string")
    got = {r.i: r.reason for r in FD.classify(df).select("i", "reason").collect()}
    for i, (raw, want) in enumerate(CASES):
        assert got[i] == want, raw
        assert py_classify(raw)[0] == want, raw


def test_fields_of_wrong_type_are_null(spark):
    # Hand-made messages for the test.
    raws = [
        '{"text":"a","id":5,"lang":"en","coordinates":{"type":"Point","coordinates":[-73.5,40]},"timestamp_ms":"1792339209378"}',
        '{"text":"a","id":"5","lang":7,"coordinates":{"coordinates":[true,"x"]},"timestamp_ms":1792339209378}',
        '{"text":"a","id":1.0,"coordinates":null,"timestamp_ms":"12a"}',
        '{"text":"a","id":123456789012345678901234,"coordinates":{"coordinates":[1,2,3]}}',
        '{"text":"a","timestamp_ms":"123\\n"}',
    ]
    feed = spark.createDataFrame([(i, None, r) for i, r in enumerate(raws)], "line_id long, arrived_at timestamp, raw string")
    rows = {r.line_id: r for r in FD.parse_feed_lines(feed).collect()}
    assert rows[0].post_id == 5 and rows[0].lang == "en" and rows[0].lon == -73.5 and rows[0].lat == 40.0
    assert rows[0].ts == datetime.datetime(2026, 10, 18, 16, 0, 9, 378000)
    for i in (1, 2, 3):
        assert rows[i].post_id is None and rows[i].lon is None and rows[i].lat is None and rows[i].ts is None
    assert rows[4].ts is None
    assert rows[1].lang is None


def test_topic_reasons(spark):
    # Hand-made records for the test.
    records = spark.createDataFrame(
        [
            (None, b'{"text":"good"}', "post-stream", 0, 0),
            (None, None, "post-stream", 0, 1),
            (None, b"", "post-stream", 0, 2),
            (None, b'{"text":"caf\xe9"}', "post-stream", 0, 3),
            (b"client", b'{"event":"connect"}', "post-audit", 0, 0),
        ],
        "key binary, value binary, topic string, partition int, offset long",
    ).withColumn("timestamp", F.current_timestamp())
    posts = {r.offset: r.text for r in FD.topic_posts(records).collect()}
    reasons = {r.offset: r.reason for r in FD.quarantine_records(records).collect()}
    assert posts == {0: "good", 3: "caf�"}
    assert reasons == {1: "null_value", 2: "invalid_json"}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_feed_matches_python_json(spark, request, which):
    folder = request.getfixturevalue(which)
    lines = duckdb.connect().execute(f"SELECT line_id, raw FROM '{folder}/feed_lines.parquet'").fetchall()
    want_ok, want_bad = collections.Counter(), collections.Counter()
    for line_id, raw in lines:
        reason, obj = py_classify(raw)
        if reason:
            want_bad[(line_id, raw, reason)] += 1
        else:
            want_ok[tuple(norm(v) for v in (line_id, *py_fields(obj), obj["text"]))] += 1
    got_ok = collections.Counter(tuple(norm(v) for v in r) for r in PF.parse_feed_lines(spark, folder).collect())
    got_bad = collections.Counter(tuple(r) for r in PF.quarantine_malformed_lines(spark, folder).collect())
    assert got_ok == want_ok
    assert got_bad == want_bad
    assert sum(got_ok.values()) + sum(got_bad.values()) == len(lines)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_topic_matches_python_json(spark, request, which):
    folder = request.getfixturevalue(which)
    records = duckdb.connect().execute(
        f"SELECT topic, partition, \"offset\", value FROM '{folder}/topic_records.parquet'"
    ).fetchall()
    want_ok, want_bad = collections.Counter(), collections.Counter()
    for topic, partition, offset, value in records:
        if topic != "post-stream":
            continue
        if value is None:
            want_bad[(partition, offset, "null_value")] += 1
            continue
        reason, obj = py_classify(bytes(value).decode("utf-8", errors="replace"))
        if reason:
            want_bad[(partition, offset, reason)] += 1
        else:
            want_ok[(partition, offset, obj["text"])] += 1
    got_ok = collections.Counter((r.partition, r.offset, r.text) for r in PF.parse_topic_posts(spark, folder).collect())
    got_bad = collections.Counter(tuple(r) for r in PF.quarantine_topic_records(spark, folder).collect())
    assert got_ok == want_ok
    assert got_bad == want_bad


def test_decoded_payloads_match_python(spark, sf001):
    records = duckdb.connect().execute(
        f"SELECT topic, partition, \"offset\", value FROM '{sf001}/topic_records.parquet'"
    ).fetchall()
    want = collections.Counter(
        (t, p, o, None if v is None else bytes(v).decode("utf-8", errors="replace")) for t, p, o, v in records
    )
    got = collections.Counter(tuple(r) for r in PF.decode_record_values(spark, sf001).collect())
    assert got == want


def test_reject_counts_add_up(spark, sf001):
    counts = PF.reject_counts_per_minute(spark, sf001)
    total = counts.agg(F.sum("lines")).first()[0]
    assert total == PF.quarantine_malformed_lines(spark, sf001).count()
    assert counts.where(F.second("minute") != 0).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_reject_counts_match_python_json(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = duckdb.connect().execute(f"SELECT arrived_at, raw FROM '{folder}/feed_lines.parquet'").fetchall()
    want = collections.Counter()
    for arrived_at, raw in rows:
        reason, _ = py_classify(raw)
        if reason:
            minute = arrived_at.astimezone(datetime.timezone.utc).replace(tzinfo=None, second=0, microsecond=0)
            want[(minute, reason)] += 1
    got = {(r.minute, r.reason): r.lines for r in PF.reject_counts_per_minute(spark, folder).collect()}
    assert got == dict(want)


def test_long_array_and_long_digit_string(spark):
    # Made-up messages: 100,000 nested objects, and a time with leading zeros.
    many = '{"text":"a #b","items":[' + ",".join('{"i":[1]}' for _ in range(100_000)) + "]}"
    late = '{"text":"x","timestamp_ms":"' + "0" * 30 + '1500"}'
    beyond = '{"text":"x","timestamp_ms":"99999999999999999999"}'
    df = with_document(spark.createDataFrame([(1, many), (2, many + "]"), (3, late), (4, beyond)], "id int, raw string"), "raw")
    rows = df.select("id", parse_reason("doc").alias("reason"), feed_fields("doc")["ts"].alias("ts")).orderBy("id").collect()
    assert [r.reason for r in rows] == [None, "invalid_json", None, None]
    assert rows[2].ts == datetime.datetime(1970, 1, 1, 0, 0, 1, 500000)
    assert rows[3].ts is None
