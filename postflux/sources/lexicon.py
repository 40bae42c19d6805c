"""The positive and negative word lists and the token lookup built from them.

The lists are read once per job.  The lookup has one row per distinct word
with a 0/1 flag per list, so a word in both lists flags both and a repeated
line never multiplies a token.  It is broadcast to the token side only after
its rows and bytes have been measured against limits; a larger lookup falls
back to a shuffled join, where adaptive execution splits hot tokens.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Labels of the two word lists, as their files are named.
POSITIVE = "pfeelings"
NEGATIVE = "nfeelings"

# Broadcast the lookup only up to this many words and this many bytes of words.
MAX_BROADCAST_WORDS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def load_lexicon(words: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per distinct ``(label, word)`` with a non-empty word.

    Words are kept exactly as stored (case, hyphens, a trailing CR or space,
    non-ASCII letters).  ``keep_empty=True`` adds the empty string to both
    lists, as splitting a list file on LF yields it for the final newline.
    """
    lexicon = words.where(F.col("word") != "").select("label", "word")
    if keep_empty:
        spark = words.sparkSession
        empty = spark.createDataFrame([(POSITIVE, ""), (NEGATIVE, "")], "label string, word string")
        lexicon = lexicon.unionByName(empty)
    return lexicon.distinct()


def read_word_lists(spark: SparkSession, positive: str, negative: str) -> DataFrame:
    """``label, word`` from two text files with one word a line; only LF ends a line."""
    read = lambda path, label: spark.read.text(path, lineSep="\n").select(F.lit(label).alias("label"), F.col("value").alias("word"))
    return read(positive, POSITIVE).unionByName(read(negative, NEGATIVE))


@dataclass(frozen=True)
class WordLookup:
    """Token lookup table ``(word, positive, negative)`` and its checked size."""

    table: DataFrame
    words: int
    size_bytes: int = 0

    @property
    def broadcastable(self) -> bool:
        return self.words <= MAX_BROADCAST_WORDS and self.size_bytes <= MAX_BROADCAST_BYTES

    def for_join(self) -> DataFrame:
        return F.broadcast(self.table) if self.broadcastable else self.table

    def release(self) -> None:
        self.table.unpersist()


def word_lookup(lexicon: DataFrame) -> WordLookup:
    """Build and cache the lookup once; its row count decides the join strategy."""
    table = (
        lexicon.groupBy(F.col("word").alias("lex_word"))
        .agg(
            F.max(F.when(F.col("label") == POSITIVE, 1).otherwise(0)).cast("int").alias("lex_positive"),
            F.max(F.when(F.col("label") == NEGATIVE, 1).otherwise(0)).cast("int").alias("lex_negative"),
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # Rows and UTF-8 bytes of the words plus a per-row overhead, measured in one pass.
    size = table.agg(
        F.count(F.lit(1)).alias("words"),
        F.coalesce(F.sum(F.octet_length("lex_word") + 24), F.lit(0)).alias("size_bytes"),
    ).first()
    return WordLookup(table=table, words=int(size.words), size_bytes=int(size.size_bytes))


def flag_tokens(tokens: DataFrame, lookup: WordLookup, token_col: str = "token") -> DataFrame:
    """Add 0/1 ``positive`` and ``negative`` flags to every token; misses keep 0 and 0."""
    joined = tokens.join(lookup.for_join(), F.col(token_col) == F.col("lex_word"), "left")
    return joined.select(
        *[F.col(c) for c in tokens.columns],
        F.coalesce(F.col("lex_positive"), F.lit(0)).alias("positive"),
        F.coalesce(F.col("lex_negative"), F.lit(0)).alias("negative"),
    )
