"""Tracking of thousands of terms, against a plain search for each one."""

import json
import random

from pyspark.sql import functions as F

from postflux.functions.text import contains_any
from postflux.operators import filters, terms
from postflux.plans import streams


def _fold(text):
    """Simple case folding of the letters used in these tests."""
    special = {"ſ": "s", "K": "k", "ς": "σ", "ẞ": "ß", "İ": "İ"}
    return "".join(special.get(c, c.lower()) for c in text)


def test_terms_match_a_plain_search():
    rng = random.Random(9)
    letters = "aAbBßẞéÉsSſkKKσΣςİı #日"
    draw = lambda most: "".join(rng.choices(letters, k=rng.randint(1, most)))
    listed = [draw(7) for _ in range(3000)]
    index = terms.TermIndex(listed)
    for text in ["", "x", *(draw(60) for _ in range(200))]:
        assert index.mentioned(text) == sorted({t for t in listed if _fold(t) in _fold(text)})


def test_few_and_many_terms_filter_alike(spark):
    rng = random.Random(2)
    words = ["ſun", "KEL", "İx", "ı", "ος", "a.b", "#", "é"]
    texts = [None, "", *("".join(rng.choices("sSuUnNKkelELİıiIxXΟΣοa.bBeéÉ ", k=8)) for _ in range(500))]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    one_by_one = contains_any("text", words)
    together = F.size(terms.mentioned_terms("text", words)) > 0
    assert df.where(~one_by_one.eqNullSafe(together)).count() == 0
    padding = [f"no such term {i}" for i in range(filters.FEW_TERMS)]
    assert filters.filter_track(df, [*words, *padding]).count() == df.where(one_by_one).count()


def test_tracked_terms_of_the_feed(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    got = {r.line_id: r for r in streams.ingest_tracked_terms(spark, folder, run_dir=scratch).collect()}
    listed = {r.word for r in spark.read.parquet(f"{folder}/lexicon_words.parquet").collect()} - {""}
    raws = {r.line_id: r.raw for r in spark.read.parquet(f"{folder}/feed_lines.parquet").collect()}
    for line_id, raw in raws.items():
        try:
            post = json.loads(raw.strip(" \t\r\n"))
            text = post.get("text") if isinstance(post, dict) else None
        except ValueError:
            text = None
        found = sorted(t for t in listed if isinstance(text, str) and _fold(t) in _fold(text))
        assert (got[line_id].terms if line_id in got else []) == found
        assert not found or bytes(got[line_id].value) == raw.encode()
