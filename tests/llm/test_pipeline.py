"""The whole corpus pipeline over a small table; all texts are made up for the test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from postflux.llm import decontaminate, near_join


def _documents(rng):
    common = "the of and to in is that for".split()
    words = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randint(3, 9))) for _ in range(2000)]
    prose = lambda n: " ".join(rng.choice(common if rng.random() < 0.4 else words) for _ in range(n)).capitalize() + "."
    leak = prose(40)
    clean = [prose(120) for _ in range(30)]
    near = clean[0].replace(clean[0].split()[60], "changed", 1)
    private = prose(60) + " Write to anna.smith@mail.example.com today. " + prose(60)
    return clean, [clean[1], near, "too short", clean[2] + " " + leak, private, None, ""], leak


def test_stages_keep_what_they_should(spark, scratch):
    clean, others, leak = _documents(random.Random(1))
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(clean + others)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = docs
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, scratch).cache()
        left[name] = {r.doc_id for r in kept.select("doc_id").collect()}
        assert kept.columns == docs.columns or name == "token ids"
        if name == "private data":
            assert kept.where(F.col("text").contains("anna.smith")).count() == 0
    every = set(range(len(rows)))
    assert left["quality rules"] == every - {32, 35, 36}
    assert left["near duplicates"] == left["quality rules"] - {30, 31}
    assert left["benchmark leaks"] == left["near duplicates"] - {33}
    assert left["token ids"] == left["private data"] == left["benchmark leaks"]
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == left["token ids"]


def test_extra_columns_pass_through(spark):
    """Columns named like those that the stages use inside."""
    rows = [(1, "some words here", "a"), (1, "some words here", "b"), (2, "other words there", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, x string").withColumns({c: F.col("x") for c in ("tid", "root", "leaks", "leaks_0", "k")})
    benchmark = spark.createDataFrame([(1, "other words there")], "item_id long, text string")
    once = near_join.keep_one(docs)
    assert once.columns == docs.columns and sorted(r.doc_id for r in once.collect()) == [1, 2]
    clean = decontaminate.clean_only(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r.leaks for r in clean.collect()) == ["a", "b"]
