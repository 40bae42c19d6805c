"""Removal of repeated 100-byte strings by a distributed merge sort of suffixes.

Sorting every suffix of a corpus would move each byte a hundred times.  Only
suffixes at anchors are sorted: an anchor is the place of the smallest hash of 32
bytes within a 100-byte window, so equal windows have their anchor at the same place
and every repeat is found.  The steps:

1. find the anchors of each text, and keep those whose 32 bytes occur elsewhere;
2. sort the suffixes there into runs, front-coded (each as the length it shares
   with the one before, and the rest), and send each run to the task of its hash range;
3. merge the runs with a loser tree that compares suffixes only beyond the length
   they are known to share, which yields all shared lengths on the way;
4. from shared lengths to the right and left of the anchors, see which windows
   occurred earlier, and cut them out.

A string repeated within a batch of texts is sent on once, so copies in any number
stay cheap.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflux.llm.common import row_key, stored, table

LENGTH = 100
GRAM = 32
#: Hashes in a window, and bytes hashed at once.
PLACES = LENGTH - GRAM + 1
CHUNK = 1 << 20
#: Suffixes that one merging task gets, about.
SUFFIXES_A_TASK = 40_000
_BYTE = np.random.default_rng(5).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_NO_ID = np.iinfo(np.int64).min


def anchors(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of texts laid end to end (``ends``: where each stops).

    Returns their hash and place, and the least and greatest distance from the start
    of a window to its anchor.
    """
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    low = _BYTE[np.frombuffer(data, np.uint8)]
    step = 1
    while step < GRAM:
        low = low[:-step] * (_ODD + np.uint64(2 * step)) + low[step:]
        step *= 2
    grams = (low ^ low >> np.uint64(29)) * _ODD
    # The leftmost smallest hash of 2, 4, ... 64 places, then of all of a window's.
    low, at, width = grams, np.arange(len(grams), dtype=np.int32), 1
    while width < PLACES:
        step = min(width, PLACES - width)
        left = low[:-step] <= low[step:]
        low, at = np.where(left, low[:-step], low[step:]), np.where(left, at[:-step], at[step:])
        width += step
    starts = np.arange(len(at))
    inside = starts + LENGTH <= ends[np.searchsorted(ends, starts, "right")]
    starts, at = starts[inside], at[inside].astype(np.int64)
    if not len(at):
        return (np.zeros(0, np.int64),) * 4
    first = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(first[1:], len(at)) - 1
    return grams[at[first]].view(np.int64), at[first], at[first] - starts[last], at[first] - starts[first]


def _anchor_rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, rid, at, near`` of all anchors; ``sent`` marks one of each key in a batch, ``sure`` keys found twice."""
    for part in parts:
        rids, texts = part.column("rid").to_numpy(), part.column("data").to_pylist()
        found, first = [], 0
        while first < len(texts):
            last, size = first, 0
            while last < len(texts) and (last == first or size + len(texts[last]) <= CHUNK):
                size += len(texts[last])
                last += 1
            ends = np.cumsum([len(t) for t in texts[first:last]])
            key, at, least, most = anchors(b"".join(texts[first:last]), ends)
            text = np.searchsorted(ends, at, "right")
            begin = np.append(0, ends)[text]
            found.append((key, rids[first + text], at - begin, least << 8 | most))
            first = last
        if found:
            key, rid, at, near = (np.concatenate(x) for x in zip(*found, strict=True))
            _, one, where, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
            sent = np.zeros(len(key), bool)
            sent[one] = True
            columns = [key, rid, at.astype(np.int32), near.astype(np.int32), sent, count[where] > 1]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "rid", "at", "near", "sent", "sure"])


def _repeated(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors whose key occurs twice, from all rows of a range of keys."""
    whole = pa.Table.from_batches(parts) if (parts := list(parts)) else None
    if whole is not None and len(whole):
        sent, sure = whole["sent"].to_numpy(), whole["sure"].to_numpy()
        _, where, count = np.unique(whole["key"].to_numpy()[sent], return_inverse=True, return_counts=True)
        keep = sure.copy()
        keep[sent] |= count[where] > 1
        yield from whole.select(["rid", "at", "near"]).filter(pa.array(keep)).combine_chunks().to_batches()


def shared_length(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes are known."""
    size = min(len(a), len(b))
    if a[known:size] == b[known:size]:
        return size
    bits = int.from_bytes(a[known:size], "big") ^ int.from_bytes(b[known:size], "big")
    return size - (bits.bit_length() + 7 >> 3)


def front_coded(sorted_strings: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Per string: the length shared with the one before and the length of the rest; and all rests."""
    shared, rests, before = bytearray(), [], b""
    for s in sorted_strings:
        shared.append(n := shared_length(before, s))
        rests.append(s[n:])
        before = s
    return bytes(shared), bytes(map(len, rests)), b"".join(rests)


def merge_runs(runs: list[tuple[bytes, bytes, bytes]]) -> Iterator[tuple[int, int]]:
    """Merge front-coded runs: yields each string's run, and the length it shares with the string before.

    ``known[r]`` is the length that run r's string shares with the string that beat
    it, or with the last one put out.  Of two strings the one that shares more comes first,
    without a look at their bytes; only a tie is compared, from there on.
    """
    size = 1
    while size < len(runs):
        size *= 2
    now: list[bytes | None] = [None] * size
    known, place, offset = [0] * size, [0] * size, [0] * size

    def step(r: int) -> None:
        shared, lengths, rests = runs[r]
        if (i := place[r]) == len(shared):
            now[r] = None
            return
        start, place[r] = offset[r], i + 1
        offset[r] = start + lengths[i]
        now[r] = (now[r] or b"")[: shared[i]] + rests[start : offset[r]]
        known[r] = shared[i]

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser."""
        x, y = now[a], now[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        n = shared_length(x, y, known[a])
        if x[n : n + 1] <= y[n : n + 1]:
            known[b] = n
            return a, b
        known[a] = n
        return b, a

    for r in range(len(runs)):
        step(r)
    losers, winners = [0] * size, [*([0] * size), *range(size)]
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    while now[best] is not None:
        yield best, known[best]
        step(best)
        node = best + size >> 1
        while node:
            best, losers[node] = play(best, losers[node])
            node >>= 1


RUN = "task int, ids array<long>, rids array<long>, ats array<int>, nears array<int>, shared binary, lengths binary, rests binary, lefts binary, spans array<int>"


def _runs(parts: Iterator[pa.RecordBatch], tasks: int) -> Iterator[pd.DataFrame]:
    """Sorted, front-coded runs for each merging task, and the spans already known to be repeats."""
    for part in parts:
        seen: dict[tuple[bytes, int], tuple[int, int, int]] = {}
        spans: dict[int, list[int]] = {}
        rows = sorted(
            zip(*(part.column(c).to_pylist() for c in ("id", "rid", "data", "hits")), strict=True), key=lambda r: r[:2]
        )
        for doc, rid, data, hits in rows:
            for hit in sorted((h["at"], h["near"]) for h in hits):
                at, (least, most) = hit[0], divmod(hit[1], 256)
                start, end = at - most, at - least + LENGTH
                here = (doc, rid, at)
                # All windows of an equal string before this one make all of these repeats.
                if seen.setdefault((data[start:end], most), here) != here:
                    spans.setdefault(rid, []).extend((start, end))
        by_task: dict[int, list[tuple[bytes, bytes, tuple[int, int, int], int]]] = {}
        for (string, most), here in seen.items():
            right = string[most:]
            near = most + LENGTH - len(string) << 8 | most
            by_task.setdefault(zlib.crc32(right[:GRAM]) % tasks, []).append((right, string[:most][::-1], here, near))
        for task, entries in by_task.items():
            entries.sort()
            ids, rids, ats = zip(*(e[2] for e in entries), strict=True)
            yield (task, ids, rids, ats, [e[3] for e in entries], *front_coded([e[0] for e in entries]), b"".join(e[1] for e in entries), None)
        for rid, found in spans.items():
            yield (rid % tasks, None, [rid], *(None,) * 6, found)


def _earlier_windows(runs: pd.DataFrame) -> pd.DataFrame:
    """Merge the runs of one task and return the repeated spans at each anchor, and those that came with the runs."""
    known = runs["spans"].notna()
    sure = pd.DataFrame({"rid": runs.loc[known, "rids"].str[0].astype("int64"), "spans": runs.loc[known, "spans"]})
    runs = runs[~known]
    if runs.empty:
        return sure
    order = list(merge_runs(list(zip(runs["shared"], runs["lengths"], runs["rests"], strict=True))))
    sizes = np.array([len(x) for x in runs["ats"]])
    first = np.append(0, np.cumsum(sizes))
    run, right_shared = (np.array(x) for x in zip(*order, strict=True))
    # The n-th string that a run puts out is its n-th entry.
    by_run = np.argsort(run, kind="stable")
    right = np.empty(len(run), np.int64)
    right[by_run] = np.arange(first[-1])
    ids, rids, ats, nears = (np.concatenate([np.asarray(x) for x in runs[c]]) for c in ("ids", "rids", "ats", "nears"))
    least, most = nears >> 8, nears & 255

    cuts = np.append(0, np.cumsum(most))
    lefts = b"".join(runs["lefts"])
    strings = [lefts[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
    left = sorted(range(len(strings)), key=strings.__getitem__)
    left_shared = np.array([0, *(shared_length(strings[a], strings[b]) for a, b in zip(left, left[1:], strict=False))])

    # From here on entries stand in text order, each place once, so the first of a class is the earliest.
    age = np.lexsort((ats, rids, ids))
    same = np.append(False, (np.diff(ats[age]) == 0) & (np.diff(rids[age]) == 0) & (np.diff(ids[age]) == 0))
    age = age[~same]
    low, high = np.full(len(age), LENGTH), np.full(len(age), -1)
    right_class, left_class = np.empty(len(run), np.int64), np.empty(len(run), np.int64)
    for back in range(PLACES):  # windows that start so many bytes before their anchor
        has = np.flatnonzero((least[age] <= back) & (back <= most[age]))
        if len(has) > 1:
            right_class[right] = np.cumsum(right_shared < LENGTH - back)
            left_class[left] = np.cumsum(left_shared < back)
            who = age[has]
            _, one = np.unique(right_class[who] * (len(run) + 1) + left_class[who], return_index=True)
            later = np.delete(has, one)
            low[later], high[later] = np.minimum(low[later], back), back
    found = np.flatnonzero(high >= 0)
    who = age[found]
    spans = np.column_stack([ats[who] - high[found], ats[who] - low[found] + LENGTH])
    # Without an explicit type, no spans at all would become a column of numbers.
    return pd.concat([sure, pd.DataFrame({"rid": rids[who], "spans": pd.Series(list(spans.astype(np.int32)), dtype=object)})])


def _cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        rows = []
        for data, lists in zip(part.column("data").to_pylist(), part.column("spans").to_pylist(), strict=True):
            spans: list[list[int]] = []
            for a, b in sorted((s[i], s[i + 1]) for s in lists or () for i in range(0, len(s), 2)):
                if spans and a <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], b)
                else:
                    spans.append([a, b])
            edges = [0, *(x for s in spans for x in s), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append((kept, spans))
        kept = pa.array([r[0] for r in rows], pa.binary())
        removed = pa.array([r[1] for r in rows], pa.list_(pa.list_(pa.int32())))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(map(len, part.column("data").to_pylist()), pa.int64()), kept, removed], ["doc_id", "n_bytes", "kept", "removed"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_bytes``, ``kept`` and ``removed``.

    ``kept`` has the bytes that no repeated 100-byte string covers, and ``removed``
    the spans cut out.  A string is repeated if it also starts earlier: in a text with a
    smaller ``doc_id`` (null is smallest; texts with one id are ordered by a hash), or
    before it in the same text.  Rows equal in id and text are one text.  Null counts as empty.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select("doc_id", row_key().alias("rid"), data.alias("data"))
    found = texts.select("rid", "data").mapInArrow(_anchor_rows, "key long, rid long, at int, near int, sent boolean, sure boolean")
    # Rows sent on for their key meet there; the others only need room.
    dealt = found.repartition(F.when(F.col("sent"), F.col("key")).otherwise(F.xxhash64("rid", "at")))
    hits = dealt.mapInArrow(_repeated, "rid long, at int, near int")
    hits = stored(hits.groupBy("rid").agg(F.collect_set(F.struct("at", "near")).alias("hits")), "substrings")

    total = hits.agg(F.sum(F.size("hits"))).first()[0] or 0
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // SUFFIXES_A_TASK + 1)
    met = texts.join(hits, "rid").select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("id"), "rid", "data", "hits")

    def runs(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int32(), *[pa.list_(pa.int64())] * 2, *[pa.list_(pa.int32())] * 2, *[pa.binary()] * 4, pa.list_(pa.int32())]
        names = [c.split()[0] for c in RUN.split(", ")]
        for part in parts:
            columns = list(zip(*_runs(iter([part]), tasks), strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    merged = met.mapInArrow(runs, RUN).groupBy("task").applyInPandas(_earlier_windows, "rid long, spans array<int>")
    spans = merged.groupBy("rid").agg(F.collect_list("spans").alias("spans"))
    # Texts are shuffled by ``rid`` once: this join and that with ``hits`` read the same exchange.
    cut = texts.join(spans, "rid", "left").select("doc_id", "data", "spans")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return cut.mapInArrow(_cut, f"doc_id {kind}, n_bytes long, kept binary, removed array<array<int>>")


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occurred before."""
    cut = remove_repeats(table(spark, folder, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
