"""Language identification against context trees in plain Python, and on held-out texts.

The languages are made up for the tests: each draws its words from its own syllables.
"""

import collections
import math
import random

import numpy as np
import pytest

from postflux.llm import language

SYLLABLES = {"aa": "ka to mi ru ne so", "bb": "sch ung ver ein ö", "cc": "ka tion ment ité à"}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)

    def text(lang):
        parts = SYLLABLES[lang].split()
        return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(rng.randint(4, 40)))

    return [(i, text(lang), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), [8, 3, 1], k=400))]


def plain_bits(texts, text):
    """Bits of ``text`` in the tree of ``texts``, followed byte by byte."""
    order, start = language.ORDER, bytes(language.ORDER)
    seen = collections.Counter()
    for data in (start + t.encode() for t in texts):
        seen.update(data[i - k : i + 1] for i in range(order, len(data)) for k in range(order + 1))
    follow = collections.defaultdict(dict)
    for string, n in seen.items():
        if n >= language.SEEN:
            follow[string[:-1]][string[-1]] = n
    data, bits = start + text.encode(), 0
    for i in range(order, len(data)):
        for k in range(order, -1, -1):
            known = follow.get(data[i - k : i], {})
            total = sum(known.values()) + len(known)
            if data[i] in known:
                bits -= math.log2(known[data[i]] / total)
                break
            if known:
                bits -= math.log2(len(known) / total)
        else:
            bits += 8
    return bits


def test_code_lengths_match_plain_trees(spark, rows, monkeypatch):
    trees = language.learn(spark.createDataFrame(rows[:60], "doc_id long, text string, lang string"))
    texts = ["", "x", "\0\0\0", "katomi Ökatio 日本", *(t for _, t, _ in rows[50:70])]
    want = [[plain_bits([t for _, t, own in rows[:60] if own == lang], text) for lang in trees.languages] for text in texts]
    for size in (language.CHUNK, 7):
        monkeypatch.setattr(language, "CHUNK", size)
        assert trees.code_lengths([t.encode() for t in texts]) == pytest.approx(np.array(want))


def test_held_out_texts_are_recognised(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language.identify(docs.where("doc_id >= 200"), language.learn(docs.where("doc_id < 200"))).collect()
    assert len(got) == 200
    assert sum(r.lang == r.lang_pred for r in got) >= 198
    assert all(1 / 3 <= r.score <= 1 for r in got)


def test_odd_rows(spark, rows):
    """Nulls, texts without a letter, extra and clashing columns, and tables without labels or rows."""
    odd = [(1, None, "aa", 5), (None, "12 + 3!", None, None), (2, "", "aa", 1), (2, rows[0][1], None, 0), (2, rows[0][1], None, 0)]
    docs = spark.createDataFrame(odd, "doc_id long, text string, row string, score int")
    trees = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    got = language.identify(docs, trees)
    assert got.columns == ["doc_id", "text", "row", "lang_pred", "score"]
    assert [(r.lang_pred, r.score > 0) for r in got.collect()] == [("und", False)] * 3 + [(rows[0][2], True)] * 2
    assert language.identify(docs.limit(0), trees).count() == 0
    nothing = docs.selectExpr("doc_id", "text", "cast(null as string) lang")
    assert language.learn(nothing) is None
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}
