"""Acceptance rules for raw JSON post messages, as Spark column expressions.

A message is accepted when it is exactly one JSON document (JSON white space
around it allowed) that is an object whose top-level ``text`` is a string.  A
repeated key counts by its last occurrence (see ``postflux.session``).  A
rejected message gets the first failing reason:

* ``invalid_json``    - not exactly one JSON document: empty or blank, cut short,
  single-quoted, or followed by more text;
* ``missing_text``    - a document that is not an object or has no ``text`` key;
* ``non_string_text`` - ``text`` is null, a number, an object, ...

``try_parse_json`` stops after the first complete value, so a message is parsed
twice, once as the only element of an array and once as the only value of an
object.  Text after the first document can complete one of the two, never both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INVALID_JSON = "invalid_json"
MISSING_TEXT = "missing_text"
NON_STRING_TEXT = "non_string_text"
NULL_VALUE = "null_value"

# The last millisecond a TIMESTAMP can hold; later ones give null.
_LAST_MILLIS = 9_223_372_036_854_775
_NUMERIC_TYPES = r"^(?:BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_document(df: DataFrame, raw_col: str, out: str = "doc") -> DataFrame:
    """Add ``out``: the message as a VARIANT, or null when it is not exactly one JSON document.

    Each step is its own column so Spark evaluates it once per row.
    """
    raw = F.col(raw_col)
    staged = df.withColumn("_pf_list", F.try_parse_json(F.concat(F.lit("["), raw, F.lit("]")))).withColumn(
        "_pf_entry", F.try_parse_json(F.concat(F.lit('{"d":'), raw, F.lit("}")))
    )
    first = F.try_variant_get("_pf_list", "$[0]", "variant")
    return staged.withColumn(out, F.when(F.col("_pf_entry").isNotNull(), first)).drop("_pf_list", "_pf_entry")


def _field(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, path, "variant")


def _type_of(doc: Column, path: str) -> Column:
    return F.schema_of_variant(_field(doc, path))


def parse_reason(doc: Column | str) -> Column:
    """Reason a parsed message is rejected, or null when it is accepted."""
    doc = _col(doc)
    text_v = _field(doc, "$.text")
    return (
        F.when(doc.isNull(), F.lit(INVALID_JSON))
        .when(text_v.isNull(), F.lit(MISSING_TEXT))
        .when(F.schema_of_variant(text_v) != "STRING", F.lit(NON_STRING_TEXT))
    )


def post_text(doc: Column | str) -> Column:
    """Top-level ``text`` when it is a string, unchanged (truncated text stays truncated)."""
    doc = _col(doc)
    return F.when(_type_of(doc, "$.text") == "STRING", F.try_variant_get(doc, "$.text", "string"))


def feed_fields(doc: Column | str) -> dict[str, Column]:
    """Optional post fields the filters and buckets need; a wrong type gives null.

    * ``post_id`` - top-level ``id`` if it is an integer that fits a BIGINT
    * ``user_id`` - ``user.id`` if it is an integer that fits a BIGINT
    * ``lang``    - top-level ``lang`` if it is a string
    * ``lon``, ``lat`` - the two numbers of ``coordinates.coordinates``
    * ``ts``      - top-level ``timestamp_ms`` (a string of digits) as epoch milliseconds
    """
    doc = _col(doc)
    lon_path, lat_path = "$.coordinates.coordinates[0]", "$.coordinates.coordinates[1]"
    point_ok = (
        _type_of(doc, lon_path).rlike(_NUMERIC_TYPES)
        & _type_of(doc, lat_path).rlike(_NUMERIC_TYPES)
        & _field(doc, "$.coordinates.coordinates[2]").isNull()
    )
    stamp = F.try_variant_get(doc, "$.timestamp_ms", "string")
    digits = (_type_of(doc, "$.timestamp_ms") == "STRING") & stamp.rlike(r"\A[0-9]+\z")
    millis = F.when(digits, stamp.try_cast("bigint"))
    return {
        "post_id": F.when(_type_of(doc, "$.id") == "BIGINT", F.try_variant_get(doc, "$.id", "bigint")),
        "user_id": F.when(_type_of(doc, "$.user.id") == "BIGINT", F.try_variant_get(doc, "$.user.id", "bigint")),
        "ts": F.when(millis <= _LAST_MILLIS, F.timestamp_millis(millis)),
        "lang": F.when(_type_of(doc, "$.lang") == "STRING", F.try_variant_get(doc, "$.lang", "string")),
        "lon": F.when(point_ok, F.try_variant_get(doc, lon_path, "double")),
        "lat": F.when(point_ok, F.try_variant_get(doc, lat_path, "double")),
    }


def decode_utf8(value: Column | str) -> Column:
    """Bytes as UTF-8 text, each invalid byte sequence becoming U+FFFD; null stays null."""
    return F.make_valid_utf8(_col(value).cast("string"))
