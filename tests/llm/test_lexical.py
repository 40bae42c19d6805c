"""Ranked search against a scan of all documents.  All texts are made up for the tests."""

import collections
import math
import random
import re

import numpy as np
import pytest

from postflux.llm import lexical

TERM = re.compile(lexical.TERM)


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def scan(docs, queries, k):
    """Scores of all documents, by the definition."""
    bags = [(i, collections.Counter(terms(t))) for i, t in docs]
    bags = [(i, b) for i, b in bags if b]
    total = sum(b.total() for _, b in bags)
    df = collections.Counter(t for _, b in bags for t in b)
    for item, text in queries:
        scored = []
        for i, bag in bags:
            m = 50 + 50 * bag.total() * len(bags) // total
            parts = [
                math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 20 * m))
                for t in set(terms(text)) if bag[t]
            ]
            scored.append((-sum(parts), i))
        for rank, (score, i) in enumerate(sorted(s for s in scored if s[0])[:k], 1):
            yield item, rank, i, -score


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeéß日9", k=rng.randint(1, 5))) for _ in range(900)]
    draw = lambda n: " ".join(words[min(int(rng.paretovariate(0.6)), 899)].title() for _ in range(n))
    docs = [draw(rng.randint(1, 80)) for _ in range(700)]
    return [None, "", "...", "x" * 3000, "The-END_of\x7fIt\u0085all", *docs, *docs[:30], *[docs[3]] * 90]


def test_search_matches_a_scan(spark, texts, monkeypatch):
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    queries = [(1, texts[20]), (2, texts[8] + " " + texts[9]), (3, "no such thing"), (4, None), (5, "end"), (6, texts[30] * 2)]
    asked = spark.createDataFrame(queries, "item_id int, text string")
    want = sorted(scan(rows, queries, 50))
    assert sorted(map(tuple, lexical.search(lexical.build_index(docs), asked).collect())) == want
    # Many small blocks, and queries sent in several groups.
    monkeypatch.setattr(lexical, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(lexical, "QUERY_BYTES", 200)
    assert sorted(map(tuple, lexical.search(lexical.build_index(docs), asked).collect())) == want


def test_terms_are_counted_without_a_regular_expression(spark, texts):
    """The totals equal those of the definition; a regular expression over all texts costs more than the whole index."""
    texts = [*texts, "\U0001F600 a-b", " end ", "\x00"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    found = lexical.term_totals(docs.selectExpr("cast(coalesce(text, '') as binary) data"))
    assert "regexp" not in found._jdf.queryExecution().toString()
    assert tuple(found.first()) == (sum(1 for t in texts if terms(t)), sum(len(terms(t)) for t in texts))
    assert tuple(lexical.term_totals(spark.createDataFrame([], "data binary")).first()) == (0, 0)


def test_terms_belong_to_their_text():
    for texts, want in (([b"", b"a B", b"..", b"b"], [1, 1, 3]), ([b"a", b""], [0]), ([b"", b"."], []), ([], [])):
        tokens, doc = lexical._terms(texts)
        assert doc.tolist() == want
        assert tokens.to_pylist() == ["a", "b", "b"][: len(want)]


def test_a_block_is_searched_past_its_empty_quarters():
    """Terms that only one document has, in a block with a null id's place and a text without terms."""
    texts = {9: b"one two", 4: b"three", 6: b"...", lexical._NO_ID: b"four one"}
    ids, names, _, *grid = lexical._indexed(list(texts), list(texts.values()), 3, 5)
    block, nothing = lexical.Treap(ids, *grid), (np.zeros(0, np.int64), np.zeros(0, np.int64))
    names = list(names)
    for term, want in (("two", [9]), ("three", [4]), ("four", [lexical._NO_ID]), ("one", [lexical._NO_ID, 9])):
        assert block.best(np.array([names.index(term)]), np.array([7]), 5, nothing)[1].tolist() == want


def test_odd_tables(spark):
    """Null ids, repeated rows, extra columns, and empty tables on either side."""
    docs = spark.createDataFrame([(None, "same words", 1), (7, "same words", 2), (7, "same words", 3), (8, "other", 4)], "doc_id long, text string, score int")
    asked = spark.createDataFrame([("q", "words", 0), ("q", "other", 0), (None, "same", 0)], "item_id string, text string, rank int")
    index = lexical.build_index(docs)
    found = [(r.item_id, r.rank, r.doc_id) for r in lexical.search(index, asked, 3).collect()]
    assert sorted(found, key=str) == sorted([("q", 1, 8), ("q", 2, None), ("q", 3, 7), (None, 1, None), (None, 2, 7), (None, 3, 7)], key=str)
    assert lexical.search(index, asked.limit(0)).count() == 0
    assert lexical.search(lexical.build_index(docs.limit(0)), asked).count() == 0
