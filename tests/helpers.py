"""Comparison helpers shared by the tests."""

import collections
import datetime

import duckdb

TABLES = ["post_log", "feed_lines", "topic_records", "relay_lines", "lexicon_words", "landed_records"]


def norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def bag(rows):
    return collections.Counter(tuple(norm(v) for v in r) for r in rows)


def duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    result = con.execute(sql)
    return [d[0] for d in result.description], result.fetchall()


def assert_matches_sql(df, folder, sql):
    cols, rows = duck_rows(folder, sql)
    assert df.columns == cols
    got, want = bag(df.collect()), bag(rows)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
