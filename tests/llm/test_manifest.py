"""The Merkle manifest against trees built in plain Python.  All rows are made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from postflux.llm import manifest


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree_top(level):
    while len(level) > 1:
        level = [digest(level[i : i + 16]) for i in range(0, len(level), 16)]
    return level[0]


def siblings(level, at):
    out = []
    while len(level) > 1:
        first = at - at % 16
        out += level[first:at] + level[at + 1 : first + 16]
        level, at = [digest(level[i : i + 16]) for i in range(0, len(level), 16)], at // 16
    return out


@pytest.fixture(scope="module")
def rows():
    """Sources of one row, of full and of broken runs, and of more than one superblock; null and empty names."""
    sizes = {None: 3, "": 1, "a": 17, "é": 16, "b": 256, "hot": 4370, **{f"s{i}": 1 for i in range(15)}}
    out, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            i += 1
            out.append((i * 7919 % 100_003, source, digest([str(i)]), digest(["x"]) if i % 5 == 0 else None))
    return out


def test_proofs_match_plain_trees(spark, rows):
    leaves = spark.createDataFrame(rows, "id long, source string, digest string, claimed string").repartition(5)
    trees = {}
    for row in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(row[1], []).append(row)
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    tops = [tree_top([r[2] for r in trees[s]]) for s in names]
    got = {r.id: r for r in manifest.prove(leaves).collect()}
    assert len(got) == len(rows)
    for k, name in enumerate(names):
        level = [r[2] for r in trees[name]]
        for at, (i, _, leaf, claimed) in enumerate(trees[name]):
            if len(level) > 300 and at % 97:
                continue
            row = got[i]
            assert (row.digest, row.top, row.root) == (leaf, tops[k], tree_top(tops))
            assert "".join(a + b for a, b in zip(row.lefts, row.rights, strict=True)) == "".join(siblings(level, at) + siblings(tops, k))
            assert (row.folded == row.root) == (claimed is None)
            assert row.folded == manifest.fold(claimed or leaf, row.lefts, row.rights)


def test_odd_rows_have_proofs(spark):
    """Repeated rows, null ids and nulls in every column each get a proof that holds."""
    rows = [(None, None, "a", None), (None, "s", "b", None), (2**60 + 1, "s", "c", None), (2**60 + 1, "s", "c", None)]
    leaves = spark.createDataFrame(rows, "id long, source string, digest string, claimed string")
    got = manifest.prove(leaves).collect()
    assert sorted((str(r.id), r.digest) for r in got) == sorted((str(r[0]), r[2]) for r in rows)
    assert all(r.folded == r.root for r in got)
    assert manifest.prove(leaves.limit(0)).count() == 0


def test_row_digest_states_lengths_and_nulls(spark):
    row = spark.createDataFrame([(12, "é\n", None)], "a long, b string, c string").select(manifest.row_digest(*map(F.col, "abc")))
    assert row.first()[0] == digest(["2:12", "3:é\n", "-"])
