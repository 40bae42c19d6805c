"""The feed subscription filter: language, bounding box and tracked terms.

A null field makes its own test unknown (null), which a filter treats as
false; the tests contain no negation, so unknown never turns into a pass.
Keeping them free of null-to-false wrappers lets Spark push the language and
box tests into the Parquet scan.  The box is ``(west, south, east,
north)`` with edges included.  Terms match as substrings without regard to
case.  The subscription keeps ``language AND (box OR term)``; ``combine="all"``
requires all three.  Every filter keeps matching rows whole and unchanged, so
repeated rows stay repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflux.functions.text import contains_any
from postflux.operators.terms import mentioned_terms

# Subscription defaults of the trending job: English posts from the New York
# City area, or English posts that mention '#'.
DEFAULT_LANGUAGES = ("en",)
DEFAULT_BOX = (-74.0, 40.0, -73.0, 41.0)
DEFAULT_TERMS = ("#",)
# Up to so many terms are searched for one by one inside the scan; more are looked up together.
FEW_TERMS = 20


def language_test(lang: Column | str = "lang", languages: Sequence[str] = DEFAULT_LANGUAGES) -> Column:
    c = F.col(lang) if isinstance(lang, str) else lang
    return c.isin(list(languages))


def bbox_test(
    lon: Column | str = "lon",
    lat: Column | str = "lat",
    box: tuple[float, float, float, float] = DEFAULT_BOX,
) -> Column:
    west, south, east, north = box
    x = F.col(lon) if isinstance(lon, str) else lon
    y = F.col(lat) if isinstance(lat, str) else lat
    return x.between(west, east) & y.between(south, north)


def track_test(text: Column | str = "text", terms: Sequence[str] = DEFAULT_TERMS) -> Column:
    if len(terms) > FEW_TERMS:
        return F.size(mentioned_terms(text, terms)) > 0
    return contains_any(text, list(terms))


def subscription_test(
    languages: Sequence[str] = DEFAULT_LANGUAGES,
    box: tuple[float, float, float, float] = DEFAULT_BOX,
    terms: Sequence[str] = DEFAULT_TERMS,
    combine: str = "any",
    lang: str = "lang",
    lon: str = "lon",
    lat: str = "lat",
    text: str = "text",
) -> Column:
    """``language AND (box OR term)``, or all three with ``combine="all"``."""
    in_box = bbox_test(lon, lat, box)
    tracked = track_test(text, terms)
    if combine == "all":
        return language_test(lang, languages) & in_box & tracked
    if combine != "any":
        raise ValueError("combine must be 'any' or 'all'")
    return language_test(lang, languages) & (in_box | tracked)


def filter_language(posts: DataFrame, languages: Sequence[str] = DEFAULT_LANGUAGES) -> DataFrame:
    return posts.where(language_test("lang", languages))


def filter_bbox(posts: DataFrame, box: tuple[float, float, float, float] = DEFAULT_BOX) -> DataFrame:
    return posts.where(bbox_test("lon", "lat", box))


def filter_track(posts: DataFrame, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    return posts.where(track_test("text", terms))


def filter_posts(
    posts: DataFrame,
    languages: Sequence[str] = DEFAULT_LANGUAGES,
    box: tuple[float, float, float, float] = DEFAULT_BOX,
    terms: Sequence[str] = DEFAULT_TERMS,
    combine: str = "any",
) -> DataFrame:
    return posts.where(subscription_test(languages, box, terms, combine))
