"""A Merkle manifest of a dataset: one root hash, and a proof for every row.

The rows of each source are the leaves of a tree in which 16 consecutive nodes become
the hash of all of them; the trees' tops, in the order of the sources, are the leaves of one
more tree, whose top is the root.  Who keeps the root can check any row with its proof, the
hashes beside its path.

Trees are cut into superblocks of ``SPAN`` neighbouring nodes.  On the way up each superblock is
reduced to one node, until one is left.  On the way down the nodes of each superblock meet
the proof of its top, and one task finishes their own proofs and folds them.  A
source of any size is thus many small groups, and no task holds a tree.
"""

from __future__ import annotations

import string
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflux.llm.common import range_places, rows_before, stored, table

#: Nodes that become one, and levels that a superblock spans.
FAN = 16
LEVELS = 2
SPAN = FAN**LEVELS

PROOF = "tree string, pos long, id string, digest string, folded string, top string, root string, lefts array<string>, rights array<string>"


def row_digest(*values: Column) -> Column:
    """SHA-256 (hex) of a row's values: each as its length in UTF-8 bytes, a colon and its text; null as ``-``."""
    fields = []
    for value in values:
        text = value.cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def _hash(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def fold(digest: str, lefts: list[str], rights: list[str]) -> str:
    """The root that a row's digest and its proof lead to."""
    for left, right in zip(lefts, rights, strict=True):
        digest = _hash([left, digest, right])
    return digest


def _ranked(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with ``pos``, gapless from 0 within each ``tree``, and the tree's ``total``."""
    placed = range_places(nodes, "tree", *order)
    joined = placed.join(rows_before(placed, "tree"), ["part", "tree"])
    return joined.select(*nodes.columns, (F.col("before") + F.col("place") - F.col("first")).alias("pos"), "total")


def _reduced(nodes: DataFrame) -> DataFrame:
    """One node for each superblock of ``nodes``."""
    digests = F.transform(F.array_sort(F.collect_list(F.struct("pos", "digest"))), lambda x: x["digest"])
    blocks = nodes.groupBy("tree", F.floor(F.col("pos") / SPAN).alias("pos"), "total").agg(digests.alias("level"))
    size = F.col("total")
    for _ in range(LEVELS):
        starts = F.sequence(F.lit(1), F.size("level"), F.lit(FAN))
        runs = F.transform(starts, lambda at: F.sha2(F.array_join(F.slice("level", at, FAN), ""), 256))
        blocks = blocks.withColumn("level", F.when(size > 1, runs).otherwise(F.col("level")))
        size = F.ceil(size / FAN)
    return blocks.select("tree", "pos", F.ceil(F.col("total") / SPAN).alias("total"), F.col("level")[0].alias("digest"))


def _finished(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Proofs of a superblock's nodes: the hashes beside them in the block, then those of its top."""
    nodes = nodes.sort_values("pos")
    above, level, total = outer.iloc[0], nodes["digest"].tolist(), nodes["total"].iloc[0]
    lefts, rights = [[] for _ in level], [[] for _ in level]
    width = 1
    while width < SPAN and total > 1:
        for i, (left, right) in enumerate(zip(lefts, rights, strict=True)):
            at = i // width
            first = at - at % FAN
            left.append("".join(level[first:at]))
            right.append("".join(level[at + 1 : first + FAN]))
        level = [_hash(level[k : k + FAN]) for k in range(0, len(level), FAN)]
        width, total = width * FAN, -(-total // FAN)
    lefts, rights = [[*x, *above["lefts"]] for x in lefts], [[*x, *above["rights"]] for x in rights]
    claimed = nodes["claimed"].fillna(nodes["digest"])
    return nodes[["tree", "pos", "id", "digest"]].assign(
        folded=list(map(fold, claimed, lefts, rights)), top=above["top"], root=above["root"], lefts=lefts, rights=rights
    )


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees from the leaves up, a superblock's levels at a time; the last ones are the tops."""
    levels = [leaves, stored(_reduced(leaves), "manifest")]
    while not levels[-1].where("total > 1").isEmpty():
        levels.append(stored(_reduced(levels[-1]), "manifest"))
    return levels


def _proved(levels: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """Proofs of the lowest of ``levels``, from those of the tops."""
    for nodes in reversed(levels[:-1]):
        if "id" not in nodes.columns:
            nodes = nodes.withColumns({"id": F.lit(None).cast("string"), "claimed": F.lit(None).cast("string")})
        blocks = nodes.groupBy("tree", F.floor(F.col("pos") / SPAN))
        proofs = blocks.cogroup(proofs.groupBy("tree", "pos")).applyInPandas(_finished, PROOF)
    return proofs


def prove(leaves: DataFrame) -> DataFrame:
    """Per row of ``leaves``: its proof, and the root that the proof leads to.

    ``leaves`` has ``id``, ``source``, ``digest`` and ``claimed``: the row's hash, and the hash that
    someone claims for it now (null: the same).  Leaves are ordered by ``id``, null first;
    rows with one id by their hashes.  A null source is a source of its own, before all others.

    Returns ``id`` and ``digest``, ``top`` (of the source's tree), ``root``, the hashes to the left and
    right of the path on each level (``lefts``, ``rights``), and ``folded``: the root computed
    from the claimed hash.  It differs from ``root`` if the claim is wrong.  An empty table has no root.
    """
    # A null source sorts first; the mark keeps an empty name apart from it.
    tree = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), F.col("source").cast("string")))
    kind = leaves.schema["id"].dataType
    levels = _levels(stored(_ranked(leaves.select(tree.alias("tree"), "id", "digest", "claimed"), "id", "digest"), "manifest"))
    levels[0] = levels[0].withColumn("id", F.col("id").cast("string"))

    tops = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest", F.lit(None).cast("string").alias("claimed"))
    forest = _levels(stored(_ranked(tops, "id"), "manifest"))
    none = F.array().cast("array<string>")
    root = forest[-1].select("tree", "pos", F.col("digest").alias("top"), F.col("digest").alias("root"), none.alias("lefts"), none.alias("rights"))
    sources = _proved(forest, root).select(F.col("id").alias("tree"), F.lit(0).cast("long").alias("pos"), F.col("digest").alias("top"), "root", "lefts", "rights")
    return _proved(levels, stored(sources, "manifest")).select(F.col("id").cast(kind), "digest", "top", "root", "lefts", "rights", "folded")


def dataset_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof, and whether it holds after a fifth of the texts were lower-cased."""
    docs = table(spark, folder, "documents")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    values = lambda text: row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = docs.select(F.col("doc_id").alias("id"), "source", values(F.col("text")).alias("digest"), F.when(altered, values(lowered)).alias("claimed"))
    levels = F.zip_with("lefts", "rights", lambda left, right: F.concat(left, right))
    return prove(leaves).select(
        F.col("id").alias("doc_id"),
        F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"),
        "root",
        F.sha2(F.array_join(levels, ""), 256).alias("proof_sha256"),
        F.col("folded").alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )
