"""Hashtag occurrences, counts, rankings and the published top-k snapshot.

Counting is a hash aggregate with a partial (map-side) step, so a hashtag that
dominates the stream is collapsed to one row per task before the shuffle.
Rankings use ``counts`` descending with ties broken by ``tag`` ascending in
code-point order (UTF-8 byte order), so every ranking is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflux.functions.text import hashtags

TOP_K = 8


def hashtag_occurrences(df: DataFrame, text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """One row per hashtag occurrence, carrying the ``keep`` columns of its row."""
    return df.select(*keep, F.explode(hashtags(text_col)).alias("tag"))


def count_tags(tags: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``counts`` of each tag, optionally per group ``by``."""
    return tags.groupBy(*by, "tag").agg(F.count(F.lit(1)).alias("counts"))


def hashtag_counts(df: DataFrame, text_col: str = "text", by: Sequence[str] = ()) -> DataFrame:
    return count_tags(hashtag_occurrences(df, text_col, keep=by), by)


def _rank_order() -> list[Column]:
    return [F.col("counts").desc(), F.col("tag").asc()]


def top_k(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` highest ``(tag, counts)`` rows with their ``rank`` 1..k.

    The sort-and-limit plans as a per-task top-k merged in one task of at most
    ``k`` rows per input task; the rank window then runs over ``k`` rows only.
    """
    top = counts.orderBy(*_rank_order()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*_rank_order())).cast("int").alias("rank"),
        "tag",
        "counts",
    )


def top_k_per_group(
    counts: DataFrame, group: Sequence[str], k: int = TOP_K, score: str = "counts", item: str = "tag"
) -> DataFrame:
    """The ``k`` rows of each group with the highest ``score``, ties by ``item``, with their ``rank``.

    The rank filter lets Spark insert a group limit before the shuffle, so each
    task sends at most ``k`` rows per group however many tags a group has.
    """
    w = Window.partitionBy(*group).orderBy(F.col(score).desc(), F.col(item).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(*group, "rank", *[c for c in counts.columns if c not in group])


def shared_posts(posts: DataFrame, text_col: str = "text", id_col: str = "post_id") -> DataFrame:
    """``a, b, posts``: the posts that hold both tags, for every two tags of one text (``a`` before ``b``).

    A post counts once for a pair, however many rows hold it.  Copies are folded
    before tags are paired, and each pair is counted from one side only.
    """
    held = posts.where(F.col(text_col).contains("#")).select(
        F.col(id_col).alias("post"), F.array_sort(F.array_distinct(hashtags(text_col))).alias("tags")
    )
    firsts = held.where(F.size("tags") > 1).distinct().select("post", "tags", F.posexplode("tags").alias("at", "a"))
    pairs = firsts.select("post", "a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("b"))
    return pairs.groupBy("a", "b").agg(F.count_distinct("post").alias("posts"))


def related_tags(posts: DataFrame, k: int = TOP_K, text_col: str = "text", id_col: str = "post_id") -> DataFrame:
    """For each tag the ``k`` others found in most of its posts: ``tag, rank, related, posts``."""
    sides = F.explode(F.array(*[F.struct(F.col(x).alias("tag"), F.col(y).alias("related")) for x, y in ("ab", "ba")]))
    both = shared_posts(posts, text_col, id_col).select(sides.alias("side"), "posts").select("side.*", "posts")
    return top_k_per_group(both, ["tag"], k, score="posts", item="related")


def tag_authors(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Reach of each tag: ``tag, posts, authors, top_author, top_author_posts``.

    Posts and authors are distinct ids; the top author has the most posts, ties to the smallest id.
    """
    held = posts.where(F.col(text_col).contains("#")).select(
        "post_id", "user_id", F.explode(F.array_distinct(hashtags(text_col))).alias("tag")
    )
    per_author = held.groupBy("tag", "user_id").agg(F.count_distinct("post_id").alias("n"))
    authors = per_author.groupBy("tag").agg(
        F.count("user_id").alias("authors"), F.min(F.struct((-F.col("n")).alias("n"), "user_id")).alias("top")
    )
    # A post id may have been stored under two authors, so posts are not the sum over authors.
    totals = held.groupBy("tag").agg(F.count_distinct("post_id").alias("posts"))
    return totals.join(authors, "tag").select(
        "tag", "posts", "authors", F.col("top.user_id").alias("top_author"), (-F.col("top.n")).alias("top_author_posts")
    )


def rising_tags(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per minute the ``k`` tags that grew most against the minute before: ``minute, rank, tag, counts, growth``.

    ``counts`` has ``minute, tag, counts``, in any number of rows for a tag and minute.
    Each row also counts against the next minute, so no tag's history meets in one window.
    """
    n = F.col("counts").cast("bigint")
    effect = lambda minute, uses, growth: F.struct(minute.alias("minute"), uses.alias("counts"), growth.alias("growth"))
    following = F.timestamp_seconds(F.unix_seconds("minute") + 60)
    effects = F.array(effect(F.col("minute"), n, n), effect(following, F.lit(0).cast("bigint"), -n))
    summed = counts.select("tag", F.explode(effects).alias("e")).groupBy("e.minute", "tag").agg(
        F.sum("e.counts").alias("counts"), F.sum("e.growth").alias("growth")
    )
    return top_k_per_group(summed.where(F.col("growth") > 0), ["minute"], k, score="growth")


def snapshot_payload(ranked: DataFrame) -> DataFrame:
    """Pack a ranking of at most k rows into one row: aligned ``words`` and
    ``counts`` lists and ``payload``, the JSON object ``{"sWords", "sCounts"}``.

    An empty ranking gives empty lists.
    """
    items = F.array_sort(F.collect_list(F.struct("rank", "tag", "counts")))
    packed = ranked.agg(items.alias("items"))
    words = F.transform("items", lambda x: x["tag"])
    counts = F.transform("items", lambda x: x["counts"].cast("bigint"))
    return packed.select(words.alias("words"), counts.alias("counts")).select(
        "words",
        "counts",
        F.to_json(F.struct(F.col("words").alias("sWords"), F.col("counts").alias("sCounts"))).alias("payload"),
    )


def unpack_snapshot(snapshot: DataFrame) -> DataFrame:
    """Ranking rows ``(rank, tag, counts)`` of a packed snapshot."""
    return snapshot.select(
        F.posexplode(F.arrays_zip(F.col("words").alias("tag"), F.col("counts").alias("counts")))
    ).select(
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("col.tag").alias("tag"),
        F.col("col.counts").alias("counts"),
    )
