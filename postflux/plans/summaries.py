"""Approximate hashtag jobs: distinct counts and heavy hitters with bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflux.functions.time import floor_time
from postflux.operators import hashtags as tags
from postflux.operators import sketches
from postflux.sources.tables import read_table

# Relative standard error of the distinct-count sketch (results must be within 5%).
DISTINCT_RSD = 0.01
# Frequent hashtags: report tags with at least this share of all occurrences ...
FREQUENT_SUPPORT = 0.001
# ... allowing counts to fall short by at most this share.
FREQUENT_ERROR = 0.0005


def _tags(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    posts = read_table(spark, folder, "post_log")
    if "minute" in keep:
        posts = posts.withColumn("minute", floor_time("ts", 60))
    return tags.hashtag_occurrences(posts, keep=keep)


def approximate_distinct_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct hashtags in the stored posts."""
    return _tags(spark, folder).agg(sketches.approx_distinct("tag", DISTINCT_RSD).alias("distinct_tags"))


def approximate_distinct_hashtags_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct hashtags in each one-minute window of creation time."""
    return (
        _tags(spark, folder, keep=("minute",))
        .groupBy("minute")
        .agg(sketches.approx_distinct("tag", DISTINCT_RSD).alias("distinct_tags"))
    )


def approximate_top_hashtags(spark: SparkSession, folder: str, k: int = tags.TOP_K) -> DataFrame:
    """Heavy hitters: the top ``k`` hashtags from a fixed-size sketch."""
    return sketches.sketch_top(_tags(spark, folder).agg(sketches.top_sketch("tag").alias("sketch")), k)


def frequent_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtags with at least 0.1% of all occurrences, counts short by at most 0.05%."""
    hits = sketches.heavy_hitters(_tags(spark, folder), "tag", FREQUENT_SUPPORT, FREQUENT_ERROR)
    return hits.select(F.col("item").alias("tag"), "counts")
