"""Declared schemas, stored-table readers, stream readers and the word lists."""

from postflux.sources.schemas import (
    FEED_LINE_SCHEMA,
    LEXICON_SCHEMA,
    POST_SCHEMA,
    RELAY_LINE_SCHEMA,
    TOPIC_RECORD_SCHEMA,
)
from postflux.sources.streams import read_feed_stream, read_line_stream, read_topic_stream
from postflux.sources.tables import read_table

__all__ = [
    "FEED_LINE_SCHEMA",
    "LEXICON_SCHEMA",
    "POST_SCHEMA",
    "RELAY_LINE_SCHEMA",
    "TOPIC_RECORD_SCHEMA",
    "read_feed_stream",
    "read_line_stream",
    "read_table",
    "read_topic_stream",
]
