"""License notices in texts: MinHash bands retrieve templates, exact containment confirms them.

Texts are read in overlapping windows of twice a template's length, so every notice lies
whole in one of them and makes up a known share of it; the number of bands follows
from that share.  A window can only agree with a template in a band if it has one of
the template's shingles, so windows without any are never built.  Everything runs as
Spark SQL expressions over whole texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflux.llm.common import let, row_key, table
from postflux.llm.notices import NOTICES

SHINGLE = 5
CONTAINMENT = 0.8
#: Chance that a window holding ``CONTAINMENT`` of a template agrees with it in a band.
RECALL = 0.999
#: Templates, at most: their shingles are part of the query's plan.
MAX_TEMPLATES = 1_000


def words_of(text: Column) -> Column:
    """The lower-cased words of a text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles(words: Column, length: Column) -> Column:
    """Hashes of all runs of ``length`` words, in text order; a shorter text has none."""
    starts = F.sequence(F.lit(1), F.size(words) - length + 1)
    return F.when(F.size(words) < length, F.array().cast("array<bigint>")).otherwise(
        F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, length)))
    )


def bands_for(recall: float = RECALL) -> int:
    """Bands of one row each that reach ``recall`` for the least share a notice has of its window."""
    # A window of 2 t shingles with 0.8 t of a template's t shingles: 0.8 t of 2.2 t.
    return math.ceil(math.log(1 - recall) / math.log(1 - CONTAINMENT / (3 - CONTAINMENT)))


def _bands(grams: Column) -> Column:
    low = lambda seed: F.array_min(F.transform(grams, lambda g: F.xxhash64(g, seed)))
    return F.transform(F.sequence(F.lit(1), F.lit(bands_for())), lambda k: F.xxhash64(low(k), k))


def _windows(words: Column, length: int, templates: dict[int, set[int]]) -> Column:
    """The windows of a text around shingles of templates, whose shingles are given by their number (the width)."""

    def around(grams: Column, places: Column, width: int, known: set[int]) -> Column:
        # Windows start at every multiple of a width and are two widths long.
        start = lambda at, k: F.greatest((F.floor(at / width) - k) * width, F.lit(0)).cast("int")
        own = F.filter(places, lambda p: p["gram"].isin(*known))
        starts = F.array_distinct(F.flatten(F.transform(own, lambda p: F.array(start(p["at"], 0), start(p["at"], 1)))))
        return F.transform(
            starts,
            lambda s: F.struct(s.alias("start"), F.lit(width).alias("width"), F.slice(grams, s + 1, 2 * width).alias("grams")),
        )

    def of(grams: Column) -> Column:
        known = set().union(*templates.values())
        places = F.array_compact(
            F.transform(grams, lambda g, i: F.when(g.isin(*known), F.struct(g.alias("gram"), i.alias("at"))))
        )
        return let(places, lambda p: F.flatten(F.array(*[around(grams, p, w, own) for w, own in sorted(templates.items())])))

    return let(shingles(words, F.lit(length)), of)


def _without_overlaps(found: Column) -> Column:
    """Of notices that overlap, like versions of a license or a line within a longer notice, the one with most words there."""

    def add(kept: Column, n: Column) -> Column:
        last = F.get(kept, F.size(kept) - 1)
        apart = F.coalesce(n["word"] >= last["end"], F.lit(True))
        better = F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(n))
        return F.when(apart, F.concat(kept, F.array(n))).when(n["agreed"] > last["agreed"], better).otherwise(kept)

    return F.aggregate(found, F.slice(found, 1, 0), add)


def find_notices(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """One row for each notice found: ``doc_id``, ``license``, ``word`` (where it starts) and ``containment``.

    ``docs`` has ``doc_id`` and ``text``; null and empty texts have no notices, and
    rows equal in both are one document.  A notice of fewer than five words is one
    shingle of its own length.
    """
    if len(notices) > MAX_TEMPLATES:
        raise ValueError(f"more than {MAX_TEMPLATES} notices: scan for them in several runs")
    spark = docs.sparkSession
    templates = spark.createDataFrame(list(notices), "license string, notice string").select("license", words_of(F.col("notice")).alias("words"))
    templates = templates.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(SHINGLE)))
    templates = templates.select("license", "length", shingles(F.col("words"), F.col("length")).alias("wanted"))
    templates = templates.withColumn("width", F.size("wanted"))
    known: dict[int, dict[int, set[int]]] = {}
    for r in templates.collect():
        known.setdefault(r["length"], {}).setdefault(r["width"], set()).update(r["wanted"])

    near = let(words_of(F.col("text")), lambda w: F.flatten(F.array(*[_windows(w, n, own) for n, own in sorted(known.items())])))
    windows = docs.select("doc_id", row_key().alias("row"), F.explode(near).alias("w")).select("doc_id", "row", "w.*")
    banded = windows.select("*", F.explode(_bands(F.col("grams"))).alias("band"))
    wanted = templates.select("license", "length", "wanted", "width", F.explode(_bands(F.col("wanted"))).alias("band"))
    met = banded.join(F.broadcast(wanted), ["width", "band"])
    shared = F.array_intersect("wanted", "grams")
    # Where the notice starts, also when the window has only its later part.
    lead = F.get(shared, F.lit(0))
    word = F.col("start") + F.array_position("grams", lead) - F.array_position("wanted", lead)
    exact = met.select(
        "doc_id", "row", word.alias("word"), (word + F.col("width") + F.col("length") - 1).alias("end"),
        (F.size(shared) + F.col("length")).alias("agreed"), (F.size(shared) / F.size("wanted")).alias("containment"), "license",
    )
    exact = exact.where(F.col("containment") >= CONTAINMENT)
    best = F.max(F.struct("agreed", "containment", "license", "end")).alias("b")
    places = exact.groupBy("doc_id", "row", "word").agg(best).select("doc_id", "row", F.struct("word", "b.*").alias("n"))
    notices_of = places.groupBy("doc_id", "row").agg(_without_overlaps(F.sort_array(F.collect_list("n"))).alias("n"))
    return notices_of.select("doc_id", F.explode("n").alias("n")).select("doc_id", "n.license", "n.word", "n.containment")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """All license notices in the documents."""
    return find_notices(table(spark, folder, "documents"))
