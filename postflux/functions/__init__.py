"""Column expressions shared by the operators; all run inside the JVM."""

from postflux.functions.json import feed_fields, parse_reason, post_text
from postflux.functions.text import (
    hashtags,
    sentiment_tokens,
    split_lines,
    strip_non_ascii,
    tokenize,
)
from postflux.functions.time import floor_time

__all__ = [
    "feed_fields",
    "floor_time",
    "hashtags",
    "parse_reason",
    "post_text",
    "sentiment_tokens",
    "split_lines",
    "strip_non_ascii",
    "tokenize",
]
