"""Raw feed messages and topic records: acceptance, parsing, quarantine, relay framing.

All of it is row-local (no shuffle) and JVM-side: the message is parsed once
into a VARIANT, and the reason and fields are read from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflux.functions.json import (
    NULL_VALUE,
    decode_utf8,
    feed_fields,
    parse_reason,
    with_document,
    post_text,
)
from postflux.functions.text import split_lines
from postflux.functions.time import floor_time
from postflux.session import configure

POST_TOPIC = "post-stream"


def rows_where(df: DataFrame, condition: Column, columns: dict[str, Column]) -> DataFrame:
    """Rows meeting ``condition``, projected to ``columns``, with the costly inputs computed once.

    A plain filter on a parsed column is pushed below the parse, which would
    then run twice per row (once for the test, once for the output).  A
    generator that emits zero or one row keeps the test and the projection in
    one pass over the already parsed columns.
    """
    packed = F.struct(*[c.alias(name) for name, c in columns.items()])
    kept = df.select(F.explode(F.when(condition, F.array(packed))).alias("_row"))
    return kept.select(*[F.col(f"_row.{name}").alias(name) for name in columns])


def classify(df: DataFrame, raw_col: str = "raw") -> DataFrame:
    """Add ``doc`` (the parsed message or null) and ``reason`` (null when accepted)."""
    configure(df.sparkSession)
    return with_document(df, raw_col, "doc").withColumn("reason", parse_reason("doc"))


def parse_feed_lines(feed: DataFrame) -> DataFrame:
    """Accepted feed lines with their text and optional post fields.

    ``line_id, post_id, ts, lang, lon, lat, text``; repeated lines keep their own line id.
    """
    fields = feed_fields("doc")
    return rows_where(
        classify(feed),
        F.col("reason").isNull(),
        {
            "line_id": F.col("line_id"),
            "post_id": fields["post_id"],
            "ts": fields["ts"],
            "lang": fields["lang"],
            "lon": fields["lon"],
            "lat": fields["lat"],
            "text": post_text("doc"),
        },
    )


def deliveries(feed: DataFrame) -> DataFrame:
    """Accepted feed lines with a post id: ``post_id, line_id, user_id, ts, lang, lon, lat, text``."""
    fields = feed_fields("doc")
    columns = {"post_id": fields["post_id"], "line_id": F.col("line_id")}
    columns |= {name: fields[name] for name in ("user_id", "ts", "lang", "lon", "lat")} | {"text": post_text("doc")}
    return rows_where(classify(feed), F.col("reason").isNull() & fields["post_id"].isNotNull(), columns)


def accepted_raw(feed: DataFrame) -> DataFrame:
    """Feed lines that are accepted, with ``text`` and the ``raw`` message unchanged."""
    columns = {c: F.col(c) for c in feed.columns}
    columns["text"] = post_text("doc")
    return rows_where(classify(feed), F.col("reason").isNull(), columns)


def quarantine_lines(feed: DataFrame) -> DataFrame:
    """Rejected feed lines: ``line_id, raw, reason``."""
    return rows_where(
        classify(feed),
        F.col("reason").isNotNull(),
        {"line_id": F.col("line_id"), "raw": F.col("raw"), "reason": F.col("reason")},
    )


def reject_counts_per_minute(feed: DataFrame, time_col: str = "arrived_at") -> DataFrame:
    """Rejected lines per minute of arrival and reason: ``minute, reason, lines``."""
    rejected = rows_where(
        classify(feed),
        F.col("reason").isNotNull(),
        {"minute": floor_time(time_col, 60), "reason": F.col("reason")},
    )
    return rejected.groupBy("minute", "reason").agg(
        F.count(F.lit(1)).alias("lines")
    )


def relay_frames(posts: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Post text cut into the lines the newline-framed relay delivers.

    ``id_col, line_no, value``: one final CR is absorbed, then CRLF, CR and LF
    each end a line ('a' -> [a], 'a\\n' -> [a, ''], 'a\\r' -> [a], '' -> ['']).
    """
    return posts.where(F.col("text").isNotNull()).select(
        id_col, F.posexplode(split_lines("text")).alias("pos0", "value")
    ).select(id_col, (F.col("pos0") + 1).cast("int").alias("line_no"), "value")


def decode_records(records: DataFrame) -> DataFrame:
    """Each record's payload as UTF-8 text: ``topic, partition, offset, payload``."""
    return records.select("topic", "partition", "offset", decode_utf8("value").alias("payload"))


def classify_records(records: DataFrame, topic: str = POST_TOPIC) -> DataFrame:
    """Records of ``topic`` with ``payload``, ``doc`` and ``reason`` (``null_value`` first)."""
    decoded = records.where(F.col("topic") == topic).withColumn("payload", decode_utf8("value"))
    classified = classify(decoded, "payload")
    return classified.withColumn(
        "reason", F.when(F.col("value").isNull(), F.lit(NULL_VALUE)).otherwise(F.col("reason"))
    )


def topic_posts(records: DataFrame, topic: str = POST_TOPIC, keep: Sequence[str] = ()) -> DataFrame:
    """Accepted posts of ``topic``: ``partition, offset, timestamp, text`` and the ``keep`` columns."""
    return rows_where(
        classify_records(records, topic),
        F.col("reason").isNull(),
        {
            "partition": F.col("partition"),
            "offset": F.col("offset"),
            "timestamp": F.col("timestamp"),
            "text": post_text("doc"),
        }
        | {name: F.col(name) for name in keep},
    )


def quarantine_records(records: DataFrame, topic: str = POST_TOPIC) -> DataFrame:
    """Rejected records of ``topic``: ``partition, offset, reason``."""
    return rows_where(
        classify_records(records, topic),
        F.col("reason").isNotNull(),
        {"partition": F.col("partition"), "offset": F.col("offset"), "reason": F.col("reason")},
    )


def raw_payloads(records: DataFrame, topic: str = POST_TOPIC) -> DataFrame:
    """Non-null payloads of ``topic`` as text, unparsed (for scoring the whole message)."""
    return records.where((F.col("topic") == topic) & F.col("value").isNotNull()).select(
        "partition", "offset", "timestamp", decode_utf8("value").alias("text")
    )
