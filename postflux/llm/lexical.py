"""Ranked lexical search with K2-treaps.

The words of a block of documents form a grid: a row for each term, a column for each document,
and in each filled cell the term's impact on the document's score.  A K2-treap cuts the grid into
quarters again and again, keeps only quarters that are not empty, and stores with each one the
greatest impact in it.

A search follows the rows of all its terms down together.  The stored maxima, times the
terms' weights, bound the score of every document in a range of columns; the ranges with the highest
bounds are halved first, and those that can't reach the best documents found so far are never opened.

Documents are indexed where they are read and never move.  Each task searches its blocks and
returns its best documents for each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflux.llm.common import stored, table

#: A run of digits, letters and characters beyond ASCII is a term.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The same for bytes: A-Z become lower case, what separates terms becomes a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

#: Text and documents in a block, at most; a longer document is a block of its own.
BLOCK_BYTES = 16 << 20
BLOCK_DOCS = 1 << 14
#: Maxima are stored as multiples of this, rounded up; impacts are below a million.
STEP = 4096
#: Ranges that are halved at once.
WAVE = 256
#: UTF-8 bytes of queries that are sent to the tasks at once.
QUERY_BYTES = 16 << 20
_NO_ID = np.iinfo(np.int64).min

INDEX = "ids array<long>, terms array<string>, counts array<int>, height int, quarters binary, maxima binary, impacts binary"

_SPREAD = sum((np.arange(BLOCK_DOCS, dtype=np.int64) >> b & 1) << 2 * b for b in range(BLOCK_DOCS.bit_length() - 1))
_ONES = np.array([bin(i).count("1") for i in range(16)], np.int32)
#: At 4 * s + q, for each set s of filled quarters: whether quarter q is filled, and how many before it are.
_HAS = np.array([i >> q & 1 for i in range(16) for q in range(4)], np.int32)
_BEFORE = np.array([bin(i & (1 << q) - 1).count("1") for i in range(16) for q in range(4)], np.int32)


def _terms(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of some texts, and the text of each."""
    data = np.frombuffer(b" ".join(texts).translate(_LETTERS), np.uint8)
    letter = data != 32
    edges = np.flatnonzero(np.diff(letter, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[letter])]
    tokens = pa.Array.from_buffers(pa.utf8(), len(starts), buffers)
    before = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    return tokens.dictionary_encode(), np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(before, prepend=0))


def _term_count(text: bytes) -> int:
    """How many terms a text has, without cutting them out."""
    letter = np.frombuffer(b" " + text.translate(_LETTERS), np.uint8) != 32
    return np.count_nonzero(letter[1:] > letter[:-1])


def term_totals(texts: DataFrame) -> DataFrame:
    """One row for ``texts`` (``data binary``): how many have a term, and the terms of all."""

    def totals(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            counts = [_term_count(text) for text in part.column("data").to_pylist()]
            yield pa.RecordBatch.from_pydict({"docs": [np.count_nonzero(counts)], "terms": [sum(counts)]})

    return texts.mapInArrow(totals, "docs long, terms long").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("docs", "terms")])


def _indexed(ids: list[int], texts: list[bytes], n_docs: int, n_terms: int) -> tuple:
    """The K2-treap of one block, as a row of ``INDEX``."""
    order = np.argsort(np.array(ids, np.int64), kind="stable")
    tokens, doc = _terms([texts[i] for i in order])
    height = max(1, (len(ids) - 1).bit_length())
    length = np.bincount(doc, minlength=len(ids))
    pairs, often = np.unique(tokens.indices.to_numpy().astype(np.int64) << height | doc, return_counts=True)
    term, doc = pairs >> height, pairs & (1 << height) - 1
    # Terms of like frequency are neighbours, so rare ones leave large quarters empty.
    counts = np.bincount(term, minlength=len(tokens.dictionary))
    by_count = np.argsort(-counts, kind="stable")
    row = np.empty(len(counts), np.int64)
    row[by_count] = np.arange(len(counts))
    row = row[term]
    usual = 50 + 50 * length[doc] * n_docs // max(n_terms, 1)
    impact = 1_000_000_000 * often // (1000 * often + 20 * usual)

    cell = row >> height << 2 * height | _SPREAD[row & (1 << height) - 1] << 1 | _SPREAD[doc]
    by_cell = np.argsort(cell, kind="stable")
    cell, impact = cell[by_cell], impact[by_cell].astype(np.int32)
    levels, top = [], (-(-impact // STEP)).astype(np.uint8)
    for _ in range(height):
        first = np.flatnonzero(np.diff(cell >> 2, prepend=-1))
        filled = np.left_shift(1, cell & 3).astype(np.uint8)
        if len(first):
            filled, top = np.bitwise_or.reduceat(filled, first), np.maximum.reduceat(top, first)
        levels.append((filled, top))
        cell = cell[first] >> 2
    quarters, maxima = (np.concatenate(x).tobytes() for x in zip(*reversed(levels), strict=True))
    names = tokens.dictionary.take(pa.array(by_count)).to_numpy(zero_copy_only=False)
    return np.array(ids, np.int64)[order], names, counts[by_count].astype(np.int32), height, quarters, maxima, impact.tobytes()


def build_index(docs: DataFrame) -> DataFrame:
    """Index ``docs`` (``doc_id``, ``text``) for ``search``: a stored table with a row for each block.

    Null texts and texts without a term are indexed and never found.
    """
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"),
        F.coalesce("text", F.lit("")).cast("binary").alias("data"),
    )
    n_docs, n_terms = term_totals(rows.select("data")).first()

    def blocks(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.int32()), pa.int32(), *[pa.binary()] * 3]
        names = [c.split()[0] for c in INDEX.split(", ")]

        def block() -> pa.RecordBatch:
            row = _indexed(ids, texts, n_docs, n_terms)
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names)

        ids, texts, size = [], [], 0
        for part in parts:
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("data").to_pylist(), strict=True):
                if texts and (size + len(text) > BLOCK_BYTES or len(texts) == BLOCK_DOCS):
                    yield block()
                    ids, texts, size = [], [], 0
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
        if texts:
            yield block()

    return stored(rows.mapInArrow(blocks, INDEX).withColumn("n_docs", F.lit(n_docs)), "lexical-index")


class Treap:
    """One block of the index, opened for searches."""

    def __init__(self, ids: np.ndarray, height: int, quarters: bytes, maxima: bytes, impacts: bytes):
        self.ids, self.height = ids, height
        # Node 0 stands for every empty quarter.
        self.filled = np.frombuffer(b"\0" + quarters, np.uint8)
        ones = _ONES[self.filled]
        roots = len(quarters) + len(impacts) // 4 - int(ones.sum())
        # Nodes lie level by level, so a node's children follow those of the nodes before it.
        self.child = np.cumsum(ones, dtype=np.int32) - ones + np.int32(roots + 1)
        inner = np.frombuffer(maxima, np.uint8).astype(np.int32) * STEP
        self.top = np.concatenate([np.zeros(1, np.int32), inner, np.frombuffer(impacts, np.int32)])

    def best(self, rows: np.ndarray, weights: np.ndarray, k: int, found: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The best ``k`` of ``found`` (scores and ids) and this block's documents; equal scores by id."""
        scores, ids = found
        rows = rows.astype(np.int32)
        nodes = (rows >> self.height)[None, :] + np.int32(1)
        level, first = np.array([self.height], np.int32), np.array([0], np.int32)
        bound = self.top[nodes] @ weights
        while True:
            fits = bound > 0
            if len(scores) == k:
                fits = (bound > scores[-1]) | (bound == scores[-1]) & (self.ids[first] < ids[-1])
            if not fits.all():
                nodes, level, first, bound = nodes[fits], level[fits], first[fits], bound[fits]
            if not len(bound):
                return scores, ids
            now = np.zeros(len(bound), bool)
            now[np.argpartition(-bound, WAVE)[:WAVE] if len(bound) > WAVE else slice(None)] = True
            here, down = nodes[now], level[now] - 1
            # A term's row crosses two quarters of its node, and their nodes are neighbours.
            at = self.filled.take(here) << 2 | (rows >> down[:, None] & 1) << 1
            start, left, right = self.child.take(here) + _BEFORE.take(at), _HAS.take(at), _HAS.take(at | 1)
            some = np.concatenate([start * left, (start + left) * right])
            columns = np.concatenate([first[now], first[now] + (1 << down)])
            down = np.concatenate([down, down])
            score = self.top.take(some) @ weights
            done = (down == 0) & (score > 0)
            if done.any():
                scores, ids = np.append(scores, score[done]), np.append(ids, self.ids[columns[done]])
                order = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[order], ids[order]
            open_, rest = (down > 0) & (score > 0), ~now
            nodes = np.concatenate([nodes[rest], some[open_]])
            level, first = np.append(level[rest], down[open_]), np.append(first[rest], columns[open_])
            bound = np.append(bound[rest], score[open_])


def _weights(index: DataFrame, terms: list[str]) -> dict[str, int]:
    """The weight of each term that some document has: the fewer have it, the higher."""
    wanted = index.sparkSession.sparkContext.broadcast(pa.array(terms, pa.string()))

    def counts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted.value), np.int64)
        for part in parts:
            for known, count in zip(part.column("terms"), part.column("counts"), strict=True):
                place = pc.index_in(wanted.value, value_set=known.values)
                total[place.is_valid().to_numpy(zero_copy_only=False)] += count.values.to_numpy()[place.drop_null().to_numpy()]
        has = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(has), pa.array(total[has])], ["term", "n"])

    found = index.select("terms", "counts").mapInArrow(counts, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    n_docs = index.select("n_docs").first()
    return {terms[t]: math.floor(1000 * math.log((2 * n_docs[0] + 2) / (2 * n + 1))) for t, n in found}


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query; parts of a query's rows are ranked first, so none is sorted whole."""
    order = [F.desc("score"), F.asc("doc_id")]
    part = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    some = found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= k)


def search(index: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for each of ``queries`` (``item_id``, ``text``): ``item_id, rank, doc_id, score``.

    A document's score sums, over the query's different terms, the term's weight times its impact,
    which grows with its occurrences and falls with the document's length.  Only scores above 0
    count; equal ones are ranked by ``doc_id`` (null first).  Queries that share an id are one query with the terms
    of all.  A null or empty query, and any query of an empty index, finds nothing.
    """
    spark, kind = index.sparkSession, queries.schema["item_id"].dataType
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // QUERY_BYTES + 1
    out = []
    for group in range(groups):
        some = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).select(F.col("item_id").cast("string"), "text")
        texts: dict[str | None, list[bytes]] = {}
        for item, text in some.toLocalIterator():
            texts.setdefault(item, []).append((text or "").encode())
        asked = {item: _terms(t)[0].dictionary.to_pylist() for item, t in texts.items()}
        weights = _weights(index, sorted({t for terms in asked.values() for t in terms}))
        terms = sorted(t for t, w in weights.items() if w > 0)
        place = {t: i for i, t in enumerate(terms)}
        items = [(item, np.array([place[t] for t in some if t in place], np.int64)) for item, some in asked.items()]
        shared = spark.sparkContext.broadcast((items, terms, np.array([weights[t] for t in terms], np.int64)))

        def best(parts: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items, terms, weights = shared.value
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
            for part in parts:
                for i in range(len(part)):
                    at = lambda name, i=i, part=part: part.column(name)[i]
                    known = pc.index_in(pa.array(terms, pa.string()), value_set=at("terms").values).fill_null(-1).to_numpy()
                    block = Treap(at("ids").values.to_numpy(), *(at(c).as_py() for c in ("height", "quarters", "maxima", "impacts")))
                    for q, (_, some) in enumerate(items):
                        some = some[known[some] >= 0]
                        if len(some):
                            found[q] = block.best(known[some].astype(np.int64), weights[some], k, found[q])
            for (item, _), (scores, ids) in zip(items, found, strict=True):
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.string()), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

        out.append(index.drop("counts", "n_docs").mapInArrow(best, "item_id string, doc_id long, score long"))
    found = out[0]
    for more in out[1:]:
        found = found.unionByName(more)
    doc_id = F.nullif("doc_id", F.lit(_NO_ID))
    return _ranked(found, k).select(F.col("item_id").cast(kind), F.col("rank").cast("int"), doc_id.alias("doc_id"), "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search(build_index(table(spark, folder, "documents")), table(spark, folder, "benchmark"))
