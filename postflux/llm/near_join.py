"""Jaccard self-join on word n-grams, by MinHash banding and exact checks.

Equal texts are one class and are compared once.  Texts whose MinHash values agree in a
whole band meet in a bucket, and only texts of one bucket are compared, on their full
n-gram sets.  Two texts that meet in several buckets are counted in the first.  Buckets
with the same smallest text mostly hold the same texts, so one task takes them all and
receives each text once.  A large bucket is cut into blocks, and each two blocks are a
task; only link counts and one edge for each text leave a task, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from postflux.llm.common import stored, table
from postflux.llm.components import components
from postflux.llm.decontaminate import words

NGRAM = 5
SIMILARITY = 0.8
#: Share of the pairs at exactly ``SIMILARITY`` that meet in a bucket; closer pairs meet more surely.
RECALL = 0.99
#: MinHash values of a text, at most.
MAX_HASHES = 128
#: Texts and bytes of text in a block.
BLOCK_TEXTS = 1_000
BLOCK_BYTES = 16 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def bands_for(similarity: float, recall: float, most: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows: as many rows as reach the recall with ``most`` hashes, for the fewest false candidates."""
    need = lambda rows: math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
    rows = max((r for r in range(1, 20) if need(r) * r <= most), default=1)
    return need(rows), rows


def ngrams(text: str | None, n: int = NGRAM) -> np.ndarray:
    """Hashes of the distinct ``n``-grams of lower-cased words; a shorter text is one n-gram."""
    tokens = words(text)
    if not tokens:
        return np.zeros(0, np.uint64)
    one = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
    span = min(n, len(one))
    out = one[: len(one) - span + 1].copy()
    for k in range(1, span):
        out = (out ^ out >> np.uint64(29)) * _ODD + one[k : len(one) - span + 1 + k]
    return np.unique(out ^ out >> np.uint64(32))


def _text_id(text: str = "text") -> Column:
    # 64 bits: among a billion different texts, two share an id with a chance of 3 %.
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def _signatures(docs: DataFrame, similarity: float, recall: float) -> DataFrame:
    """``tid``, ``doc_id``, the text's ``bytes`` and its band hashes, for each row whose text has a word."""
    bands, rows = bands_for(similarity, recall)
    seeds = np.random.default_rng(1).integers(1, 2**63, (2, bands * rows), np.uint64)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            places, found = [], []
            for place, text in enumerate(part.column("text").to_pylist()):
                grams = ngrams(text)
                if not len(grams):
                    continue
                low = np.full(bands * rows, np.iinfo(np.uint64).max)
                for at in range(0, len(grams), 4096):
                    low = np.minimum(low, (grams[at : at + 4096, None] * (seeds[0] | np.uint64(1)) + seeds[1]).min(axis=0))
                band = np.arange(1, bands + 1, dtype=np.uint64)
                for row in low.reshape(bands, rows).T:
                    band = (band ^ band >> np.uint64(31)) * _ODD + row
                places.append(place)
                found.append(band.view(np.int64))
            ends = pa.array(np.arange(len(places) + 1, dtype=np.int32) * bands)
            values = pa.array(np.concatenate(found) if found else np.zeros(0, np.int64))
            rest = part.select(["tid", "doc_id", "bytes"]).take(pa.array(places, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.ListArray.from_arrays(ends, values)], [*rest.schema.names, "bands"])

    rows_in = docs.select("tid", "doc_id", F.octet_length("text").cast("long").alias("bytes"), "text")
    return rows_in.mapInArrow(batches, rows_in.drop("text").schema.add("bands", ArrayType(LongType())))


def _shared_counts(sets: list[np.ndarray], split: int) -> np.ndarray:
    """How many n-grams each of the first ``split`` sets shares with each of the others."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(gram, kind="stable")
    order = order[count[gram[order]] > 1]
    gram, owner, count = gram[order], owner[order], count[gram[order]]
    shared = np.zeros((split, len(sets) - split), np.float32)
    rare = count <= 8
    if len(sets) > 200:  # n-grams of few texts are counted pair by pair, not as columns
        g, o = gram[rare], owner[rare]
        for step in range(1, 8):
            a, b = o[:-step][g[:-step] == g[step:]], o[step:][g[:-step] == g[step:]]
            cross = (a < split) & (b >= split)
            np.add.at(shared, (a[cross], b[cross] - split), 1)
        gram, owner = gram[~rare], owner[~rare]
    _, column = np.unique(gram, return_inverse=True)
    for first in range(0, column.max(initial=-1) + 1, 2048):
        here = (column >= first) & (column < first + 2048)
        has = np.zeros((len(sets), 2048), np.float32)
        has[owner[here], column[here] - first] = 1
        shared += has[:split] @ has[split:].T
    return shared


def _links(
    tids: np.ndarray, sets: list[np.ndarray], blocks: np.ndarray, earlier: np.ndarray, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Per text: its number of links, and one text for all that links reach; between two blocks, or within one.

    Texts that agree in a column of ``earlier`` have met before, and are not linked here.
    """
    within = blocks.min() == blocks.max()
    order = np.argsort(blocks, kind="stable")
    split = len(tids) if within else int((blocks == blocks.min()).sum())
    some = [sets[i] for i in order]
    sizes = np.array([len(s) for s in some], np.float32)
    left, right = sizes[:split], sizes if within else sizes[split:]
    shared = _shared_counts(some + some if within else some, split)
    linked = shared >= np.float32(similarity - 1e-6) * (left[:, None] + right[None, :] - shared)
    for band in earlier[order].T:
        linked &= band[:split, None] != (band if within else band[split:])[None, :]
    if within:
        np.fill_diagonal(linked, False)
    count = np.zeros(len(some), np.int64)
    count[:split] = linked.sum(axis=1)
    if not within:
        count[split:] = linked.sum(axis=0)
    # Spread the smallest place along the links until nothing changes: it stands for the texts it reaches.
    low = np.arange(len(some), dtype=np.int32)
    none = np.int32(len(some))
    while True:
        others = low if within else low[split:]
        new = low.copy()
        new[:split] = np.minimum(low[:split], np.where(linked, others[None, :], none).min(axis=1, initial=none))
        if not within:
            new[split:] = np.minimum(others, np.where(linked, new[:split, None], none).min(axis=0, initial=none))
        if (new == low).all():
            break
        low = new
    back = np.argsort(order)
    return count[back], tids[order][low][back]


def _checked(texts: DataFrame, similarity: float) -> DataFrame:
    """Link counts and edges of ``texts``: ``task``, ``tid``, ``text``, ``bands`` and the buckets ``at`` to compare it in."""

    def check(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("tid")  # rows that repeat an id with its text
        tids, bands, texts = group["tid"].to_numpy(), np.stack(group["bands"]), group["text"].to_numpy()
        met = pd.DataFrame({name: np.concatenate(group[name].to_numpy()) for name in ("band", "place", "pair", "block")})
        met["row"] = np.repeat(np.arange(len(group)), group["band"].map(len))
        sets: dict[int, np.ndarray] = {}
        out = []
        for (_, place, pair), some in met.groupby(["band", "place", "pair"], sort=False):
            rows, blocks = some["row"].to_numpy(), some["block"].to_numpy()
            low, high = divmod(int(pair), 1 << 20)
            earlier = bands[rows, :place]
            if len(rows) < 2 or low != high and (blocks == blocks[0]).all() or (earlier == earlier[0]).all(axis=0).any():
                continue  # nothing to compare, or all have met in an earlier band
            for row in rows:
                if row not in sets:
                    sets[row] = ngrams(texts[row])
            count, to = _links(tids[rows], [sets[row] for row in rows], blocks, earlier, similarity)
            out.append(pd.DataFrame({"tid": tids[rows], "links": count, "to": to})[count > 0])
        return pd.concat(out) if out else pd.DataFrame({"tid": [], "links": [], "to": []}).astype("int64")

    names = ("band", "place", "pair", "block")
    flat = texts.select("task", "tid", "text", "bands", *[F.col("at")[name].alias(name) for name in names])
    return flat.groupBy("task").applyInPandas(check, "tid long, links long, to long")


def link_texts(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> tuple[DataFrame, DataFrame]:
    """Links between different texts: ``tid, n_links`` and the groups ``tid, root`` they form.

    ``docs`` has ``doc_id``, ``text`` and ``tid``.
    """
    # One row of each text stands for all its copies.
    signed = stored(_signatures(docs, similarity, recall).dropDuplicates(["tid"]), "near-join")
    met = signed.select("tid", "bytes", F.posexplode("bands").alias("place", "band"))
    buckets = met.groupBy("band").agg(F.min("tid").alias("low"), F.count("*").alias("n"), F.sum("bytes").alias("size")).where("n > 1")
    # A power of two, so that buckets of about the same texts are cut alike.
    blocks = F.greatest(F.col("n") / BLOCK_TEXTS, F.col("size") / BLOCK_BYTES, F.lit(1))
    buckets = buckets.select("band", "low", F.pow(F.lit(2), F.ceil(F.log2(blocks))).cast("long").alias("blocks"))
    members = stored(met.join(buckets, "band"), "near-join")
    total = members.agg(F.sum("bytes")).first()[0] or 0
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // BLOCK_BYTES + 1)

    block = F.pmod(F.xxhash64("tid"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    pair = F.least("block", "other") * (1 << 20) + F.greatest("block", "other")
    placed = members.select("*", block.alias("block")).select("*", other.alias("other")).withColumn("pair", pair)
    # Small buckets share tasks; each two blocks of large ones are a task.
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("low"), F.lit(tasks))).otherwise(F.xxhash64("low", "blocks", "pair"))
    at = F.collect_list(F.struct("band", "place", "pair", "block")).alias("at")
    wanted = placed.groupBy("tid", task.alias("task")).agg(at)
    chosen = wanted.join(signed.select("tid", "doc_id", "bands"), "tid").alias("w")
    same = (F.col("d.tid") == F.col("w.tid")) & F.col("d.doc_id").eqNullSafe(F.col("w.doc_id"))
    texts = docs.alias("d").join(chosen, same).select("w.task", "w.tid", "w.bands", "w.at", "d.text")
    found = stored(_checked(texts, similarity), "near-join")
    counts = found.groupBy("tid").agg(F.sum("links").alias("n_links"))
    groups = components(found.select(F.col("tid").alias("a"), F.col("to").alias("b")))
    return counts, groups.select(F.col("node").alias("tid"), "root")


def join_near(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Per row: ``doc_id``, ``class_id`` and ``n_links``.

    ``n_links`` counts the other texts whose n-gram sets have a Jaccard similarity of
    ``similarity`` or more.  Linked texts, and rows with equal texts, have the same
    ``class_id``: the smallest ``doc_id`` of the class (null if it has none).
    Texts without words are linked to none; null counts as empty.
    """
    rows = docs.select("doc_id", "text", _text_id().alias("tid"))
    counts, groups = link_texts(rows, similarity, recall)
    classed = rows.select("doc_id", "tid").join(groups, "tid", "left").join(counts, "tid", "left")
    classed = classed.select("doc_id", F.coalesce("root", "tid").alias("root"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    first = classed.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return classed.join(first, "root").select("doc_id", "class_id", "n_links")


def keep_one(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row of ``docs`` for each class: that with the smallest ``doc_id``, with its columns as they are."""
    rows = docs.select("doc_id", "text", _text_id().alias("tid"))
    _, groups = link_texts(rows, similarity, recall)
    ids = rows.groupBy("tid", "doc_id").agg(F.count("*").alias("n")).join(groups, "tid", "left")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "tid", "n")).alias("first")
    kept = ids.groupBy(F.coalesce("root", "tid").alias("root")).agg(first).select("first.*")
    same = (_text_id("d.text") == F.col("k.tid")) & F.col("d.doc_id").eqNullSafe(F.col("k.doc_id"))
    once = docs.alias("d").join(kept.where("n = 1").alias("k"), same, "left_semi")
    # Rows that repeat an id with its text: few, and any of them will do.
    again = docs.alias("d").join(kept.where("n > 1").alias("k"), same).select(F.struct("d.*").alias("doc"), "k.tid").dropDuplicates(["tid"])
    return once.unionByName(again.select("doc.*"))


def near_links(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of near-equal texts for every document."""
    return join_near(table(spark, folder, "documents"))
