"""Benchmark decontamination with a positional inverted index.

Each task indexes its own share of the documents: for every benchmark term, the
sorted positions where the documents have it.  A phrase is looked up from its
rarest term: that term's positions, shifted by its place in the phrase, are
intersected with the shifted lists of the other terms, rarest first, and most
phrases end at an empty list.  Documents never move.  The benchmark goes to every
task, in blocks of a bounded size, and all documents meet every block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflux.llm.common import table

#: Consecutive words of a benchmark text that count as a leak; a shorter text counts whole.
PHRASE = 10
#: UTF-8 bytes of benchmark text that are sent to the tasks at once.
BLOCK_BYTES = 16 << 20

#: ASCII letters are lowered; digits, letters and all other characters beyond ASCII make up words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

MATCHES = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("spans", T.ArrayType(T.ArrayType(T.IntegerType()))),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


def words(text: str | None) -> list[bytes]:
    """The words of a text, lower-cased, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()


class Phrases:
    """The benchmark phrases of one block, as rows of term numbers."""

    def __init__(self, items: list[tuple[str, str | None]], length: int):
        self.terms: dict[bytes, int] = {}
        self.items = [str(item) for item, _ in items]
        found: dict[int, dict[tuple[int, ...], set[int]]] = {}
        for k, (_, text) in enumerate(items):
            ids = [self.terms.setdefault(w, len(self.terms)) for w in words(text)]
            for at in range(max(1, len(ids) - length + 1) if ids else 0):
                phrase = tuple(ids[at : at + length])
                found.setdefault(len(phrase), {}).setdefault(phrase, set()).add(k)
        self.groups = [(np.array(list(p), np.int64), list(p.values())) for p in found.values()]


def _occurrences(index: tuple[np.ndarray, np.ndarray], terms: np.ndarray, slack: int) -> np.ndarray:
    """Starts of a phrase: its terms one after the other, each at most ``slack`` words off its place."""
    places, firsts = index
    postings = lambda k: places[firsts[terms[k]] : firsts[terms[k] + 1]]
    order = np.argsort(firsts[terms + 1] - firsts[terms], kind="stable")
    starts = postings(order[0]) - order[0]
    for k in order[1:]:
        if not len(starts):
            break
        listed = postings(k)
        # The first listed place that is not too early must not be too late either.
        near = np.searchsorted(listed, starts + k - slack)
        fits = near < len(listed)
        fits[fits] = listed[near[fits]] <= starts[fits] + k + slack
        starts = starts[fits]
    return starts


def _matches(texts: list[str | None], phrases: Phrases, slack: int) -> list[dict]:
    parts, first, total = [], [], 0
    known = phrases.terms.get
    for text in texts:
        tokens = words(text)
        first.append(total)
        parts.append(np.fromiter((known(w, -1) for w in tokens), np.int32, len(tokens)))
        gap = 1 + 2 * slack  # phrases don't reach from one document into the next
        parts.append(np.full(gap, -1, np.int32))
        total += len(tokens) + gap
    lengths = [len(p) for p in parts[::2]]
    ids = np.concatenate(parts) if parts else np.zeros(0, np.int32)
    places = np.flatnonzero(ids >= 0)
    places = places[np.argsort(ids[places], kind="stable")]
    firsts = np.searchsorted(ids[places], np.arange(len(phrases.terms) + 1))
    counts = np.diff(firsts)

    covers: dict[int, list[tuple[int, int]]] = {}
    items: dict[int, set[int]] = {}
    starts_of = np.array(first)
    for rows, owners in phrases.groups:
        for p in np.flatnonzero(counts[rows].min(axis=1) > 0):
            found = _occurrences((places, firsts), rows[p], slack)
            for start, doc in zip(found.tolist(), (np.searchsorted(starts_of, found, "right") - 1).tolist(), strict=True):
                begin = start - first[doc]
                covers.setdefault(doc, []).append((max(begin, 0), min(begin + rows.shape[1], lengths[doc])))
                items.setdefault(doc, set()).update(owners[p])
    out = []
    for doc, n in enumerate(lengths):
        spans: list[list[int]] = []
        for a, b in sorted(covers.get(doc, [])):
            if spans and a <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], b)
            else:
                spans.append([a, b])
        names = sorted({phrases.items[k] for k in items.get(doc, ())})
        out.append({"n_words": n, "n_hit": sum(b - a for a, b in spans), "spans": spans, "items": names})
    return out


def find_phrases(docs: DataFrame, benchmark: DataFrame, phrase: int = PHRASE, slack: int = 0) -> DataFrame:
    """``docs`` with ``leaks``: words, leaked words, their spans (in words, end excluded) and the items found.

    ``benchmark`` has ``item_id`` and ``text``.  With ``slack``, phrases are also
    found whose words lie up to so many places off.  A null or empty text has no
    words; repeated rows each get their own result; an old ``leaks`` column is replaced.
    """
    docs = docs.drop("leaks")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    context = docs.sparkSession.sparkContext
    names = []
    for block in range(blocks):
        part = benchmark if blocks == 1 else benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = [tuple(r) for r in part.select(F.col("item_id").cast("string"), "text").toLocalIterator()]
        shared = context.broadcast(Phrases([(i or "", t) for i, t in rows], phrase))

        def batches(parts: Iterator[pa.RecordBatch], shared=shared, name=f"leaks_{block}") -> Iterator[pa.RecordBatch]:
            kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", pa.list_(pa.list_(pa.int32()))), ("items", pa.list_(pa.string()))])
            for part in parts:
                found = _matches(part.column("text").to_pylist(), shared.value, slack)
                yield part.append_column(name, pa.array(found, kind))

        names.append(f"leaks_{block}")
        docs = docs.mapInArrow(batches, T.StructType([*docs.schema, T.StructField(names[-1], MATCHES)]))
    if blocks == 1:
        return docs.withColumnRenamed(names[0], "leaks")
    return docs.withColumn("leaks", _merged([F.col(n) for n in names])).drop(*names)


def _merged(parts: list[Column]) -> Column:
    """The results of several blocks as one; spans that touch or overlap are joined."""
    spans = F.array_sort(F.flatten(F.array(*[p["spans"] for p in parts])))

    def join(done: Column, span: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        both = F.array(F.get(last, F.lit(0)), F.greatest(F.get(last, F.lit(1)), F.get(span, F.lit(1))))
        touches = (F.size(done) > 0) & (F.get(span, F.lit(0)) <= F.get(last, F.lit(1)))
        return F.when(touches, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(both))).otherwise(
            F.concat(done, F.array(span))
        )

    joined = F.aggregate(spans, F.lit([]).cast("array<array<int>>"), join)
    hit = lambda s: F.aggregate(s, F.lit(0).cast("long"), lambda n, x: n + F.get(x, F.lit(1)) - F.get(x, F.lit(0)))
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*[p["items"] for p in parts]))))
    return F.struct(parts[0]["n_words"].alias("n_words"), hit(joined).alias("n_hit"), joined.alias("spans"), items.alias("items"))


def clean_only(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark phrase, with their columns as they are."""
    # Names that can't clash with those of the search.
    names = {c: "text" if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns)}
    found = find_phrases(docs.withColumnsRenamed(names), benchmark).where(F.size("leaks.items") == 0)
    return found.select(*[F.col(new).alias(old) for old, new in names.items()])


def leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: leaked words and the benchmark items they come from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    leaks = find_phrases(docs, table(spark, folder, "benchmark")).select("doc_id", "leaks.*")
    return leaks.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
