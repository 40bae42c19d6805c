"""Sentiment scoring: lexicon hits per token, per post, per time bucket, as a series.

A token is a piece of the text after deleting non-ASCII characters and
splitting at single spaces (empty pieces kept).  It adds 1 to ``positive`` if
it is in the positive list and 1 to ``negative`` if it is in the negative list;
both may apply.  Matching is exact and case-sensitive.  Counts are word
occurrences, not posts, and buckets with tokens but no hits keep their zeros.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflux.functions.text import hashtags, sentiment_tokens
from postflux.functions.time import floor_time
from postflux.session import shared_dir
from postflux.sources.lexicon import NEGATIVE, POSITIVE, WordLookup, flag_tokens

# Head-room the series chart adds above its highest count.
EXTENT_MARGIN = 40


def token_rows(df: DataFrame, keep: Sequence[str] = (), text_col: str = "text") -> DataFrame:
    """One row per token with its 1-based ``pos``; null text gives no rows."""
    return df.where(F.col(text_col).isNotNull()).select(
        *keep, F.posexplode(sentiment_tokens(text_col)).alias("pos0", "token")
    ).select(*keep, (F.col("pos0") + 1).cast("int").alias("pos"), "token")


def lexicon_flags(df: DataFrame, lookup: WordLookup, keep: Sequence[str] = (), text_col: str = "text") -> DataFrame:
    """Every token with 0/1 ``positive`` and ``negative`` flags."""
    return flag_tokens(token_rows(df, keep, text_col), lookup)


def flag_rows(flags: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Two labelled rows per token: ``(label, flag)`` for each list (the union of both flag streams)."""
    return flags.select(
        *keep,
        F.explode(
            F.array(
                F.struct(F.lit(POSITIVE).alias("label"), F.col("positive").alias("flag")),
                F.struct(F.lit(NEGATIVE).alias("label"), F.col("negative").alias("flag")),
            )
        ).alias("f"),
    ).select(*keep, "f.label", F.col("f.flag").cast("int").alias("flag"))


def hits_by(df: DataFrame, lookup: WordLookup, by: Sequence[str], text_col: str = "text") -> DataFrame:
    """``posts``, ``positive`` and ``negative`` sums per group ``by``.

    Every text yields at least one token, so a row's first token counts the row.
    """
    flags = lexicon_flags(df, lookup, keep=by, text_col=text_col)
    return flags.groupBy(*by).agg(
        F.count(F.when(F.col("pos") == 1, 1)).alias("posts"),
        F.sum("positive").cast("bigint").alias("positive"),
        F.sum("negative").cast("bigint").alias("negative"),
    )


def word_usage(df: DataFrame, lookup: WordLookup, text_col: str = "text") -> DataFrame:
    """How often each listed word occurs as a token: ``word, positive, negative, occurrences``."""
    tokens = df.select(F.explode(sentiment_tokens(text_col)).alias("token"))
    # Only listed words go on to the count, and each task folds them first.
    used = tokens.join(lookup.for_join(), F.col("token") == F.col("lex_word")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    return lookup.table.join(used, F.col("token") == F.col("lex_word"), "left").select(
        F.col("lex_word").alias("word"),
        F.col("lex_positive").alias("positive"),
        F.col("lex_negative").alias("negative"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("occurrences"),
    )


def post_scores(df: DataFrame, lookup: WordLookup, keep: Sequence[str] = ("post_id",), text_col: str = "text") -> DataFrame:
    """One row per input row (repeats included) with its ``positive`` and ``negative`` hits.

    Rows get a task-local id before their tokens are exploded; the partial
    aggregate folds each row's tokens back together inside the task, so the
    shuffle carries one small row per post.
    """
    with_id = df.where(F.col(text_col).isNotNull()).withColumn("row_id", F.monotonically_increasing_id())
    sums = hits_by(with_id, lookup, by=["row_id", *keep], text_col=text_col)
    return sums.select(*keep, "positive", "negative")


def hashtag_sentiment(df: DataFrame, lookup: WordLookup, text_col: str = "text", by: Sequence[str] = ()) -> DataFrame:
    """Per hashtag (and group ``by``): ``posts`` carrying it, its ``counts``, and the summed hits of those posts.

    A post's hits count once per tag even if the tag repeats in it.
    """
    # A text holds a hashtag exactly when it contains '#': the piece around it is one.
    with_id = df.where(F.col(text_col).contains("#")).select(
        *by,
        F.monotonically_increasing_id().alias("row_id"),
        hashtags(text_col).alias("tags"),
        text_col,
    )
    scored = hits_by(with_id, lookup, by=["row_id", *by, "tags"], text_col=text_col)
    # One row for each use of a tag, the first of which carries the post's hits.
    uses = scored.select(*by, "tags", F.posexplode("tags").alias("at", "tag"), "positive", "negative")
    first = F.array_position("tags", F.col("tag")) == F.col("at") + 1
    return uses.groupBy(*by, "tag").agg(
        F.count_if(first).alias("posts"),
        F.count(F.lit(1)).alias("counts"),
        F.sum(F.when(first, F.col("positive")).otherwise(0)).cast("bigint").alias("positive"),
        F.sum(F.when(first, F.col("negative")).otherwise(0)).cast("bigint").alias("negative"),
    )


def telling_words(df: DataFrame, lookup: WordLookup, text_col: str = "text") -> DataFrame:
    """Unlisted words that keep company with positive or negative ones: ``word, p, n, score``.

    A text is positive if it has more positive than negative hits, negative if fewer.  ``p`` and ``n``
    count the positive and the negative texts that hold a word.  The score compares the word's odds in both, in
    units of its standard error: far above 0 for a positive word, far below for a negative one.
    """
    with_id = df.select(F.monotonically_increasing_id().alias("row_id"), text_col)
    word = F.when((F.col("token") != "") & (F.col("positive") + F.col("negative") == 0), F.col("token"))
    texts = lexicon_flags(with_id, lookup, keep=["row_id"], text_col=text_col).groupBy("row_id").agg(
        F.sign(F.sum("positive") - F.sum("negative")).alias("side"), F.collect_set(word).alias("words")
    ).where("side != 0")
    both = lambda p, n: (F.count_if(F.col("side") > 0).alias(p), F.count_if(F.col("side") < 0).alias(n))
    words = texts.select("side", F.explode("words").alias("word")).groupBy("word").agg(*both("p", "n"))
    # One row with the number of texts on each side goes to every task.
    words = words.join(F.broadcast(texts.agg(*both("all_p", "all_n"))))
    odds = lambda some, all_: F.log((F.col(some) + 0.5) / (F.col(all_) - F.col(some) + 0.5))
    error = F.sqrt(1 / (F.col("p") + 0.5) + 1 / (F.col("n") + 0.5))
    return words.select("word", "p", "n", ((odds("p", "all_p") - odds("n", "all_n")) / error).alias("score"))


def bucket_hits(df: DataFrame, lookup: WordLookup, time_col: str, seconds: int = 1, text_col: str = "text") -> DataFrame:
    """``bucket``, ``posts``, ``positive``, ``negative`` per tumbling bucket of ``time_col``."""
    bucketed = df.where(F.col(text_col).isNotNull()).select(
        floor_time(time_col, seconds).alias("bucket"), text_col
    )
    return hits_by(bucketed, lookup, by=["bucket"], text_col=text_col)


def label_rows(series: DataFrame, bucket_col: str = "bucket") -> DataFrame:
    """Two rows per bucket: ``(bucket, label, counts)`` for the positive and negative list."""
    return series.select(
        bucket_col,
        F.explode(
            F.array(
                F.struct(F.lit(POSITIVE).alias("label"), F.col("positive").alias("counts")),
                F.struct(F.lit(NEGATIVE).alias("label"), F.col("negative").alias("counts")),
            )
        ).alias("r"),
    ).select(bucket_col, "r.label", F.col("r.counts").cast("bigint").alias("counts"))


def from_label_rows(rows: DataFrame, bucket_col: str = "bucket") -> DataFrame:
    """Sum labelled rows back into one ``(bucket, positive, negative)`` row per bucket."""
    return rows.groupBy(bucket_col).agg(
        F.sum(F.when(F.col("label") == POSITIVE, F.col("counts")).otherwise(0)).cast("bigint").alias("positive"),
        F.sum(F.when(F.col("label") == NEGATIVE, F.col("counts")).otherwise(0)).cast("bigint").alias("negative"),
    )


def number_by_time(
    series: DataFrame, time_col: str = "bucket", tick_col: str = "tick", by: Sequence[str] = ()
) -> DataFrame:
    """Number the rows 0, 1, 2, ... in ``time_col`` order (an ordinal, not a time), in each group ``by``.

    The ordinal is built in two levels so no task holds the whole series: rows
    are ranked within their hour, and each hour adds the number of rows of all
    earlier hours (a running sum over one small row per hour).  The series (at
    most one row per time bucket) is checkpointed first, so both levels read it
    instead of recomputing it from the raw posts.
    """
    shared_dir(series.sparkSession)
    series = series.checkpoint(eager=True)
    hour = floor_time(time_col, 3600)
    local = series.withColumn("_hour", hour).withColumn(
        "_local", F.row_number().over(Window.partitionBy(*by, "_hour").orderBy(time_col))
    )
    per_hour = series.groupBy(*by, hour.alias("_hour")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_hour.select(
        *by,
        "_hour",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*by).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    same = F.col("l._hour") == F.col("o._hour")
    for name in by:  # null is a group of its own
        same = same & F.col(f"l.{name}").eqNullSafe(F.col(f"o.{name}"))
    numbered = local.alias("l").join(offsets.alias("o"), same)
    return numbered.select(
        (F.col("_offset") + F.col("_local") - 1).cast("bigint").alias(tick_col), *[F.col(f"l.{c}") for c in series.columns]
    )


def sentiment_series(series: DataFrame, bucket_col: str = "bucket") -> DataFrame:
    """``tick, bucket, positive, negative``: the non-empty buckets numbered in time order."""
    return number_by_time(series.select(bucket_col, "positive", "negative"), bucket_col).select(
        "tick", bucket_col, "positive", "negative"
    )


def series_extent(series: DataFrame, margin: int = EXTENT_MARGIN) -> DataFrame:
    """One row ``x_max`` (last tick) and ``y_max`` (peak count + margin); none for an empty series."""
    return (
        series.agg(
            F.count(F.lit(1)).alias("n"),
            F.greatest(F.max("positive"), F.max("negative")).alias("peak"),
        )
        .where(F.col("n") > 0)
        .select(
            (F.col("n") - 1).cast("bigint").alias("x_max"),
            (F.col("peak") + margin).cast("bigint").alias("y_max"),
        )
    )
