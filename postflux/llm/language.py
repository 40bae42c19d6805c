"""Language identification by prediction by partial matching (PPM).

For each language a context tree holds which byte followed which contexts of up to ``ORDER`` bytes in
labelled texts, and how often.  A text's code length in a language is the number of bits
that its tree needs for the text: each byte is coded in the longest context that knows it, after one
escape for every longer known context that doesn't.  The language with the shortest code is the text's.

The trees are frozen after learning, so the bits of each known string (context and next byte) are worked
out once, for all languages; to score a text is to look its strings up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflux.llm.common import table

#: Bytes of the longest context.
ORDER = 4
#: Texts that each language is learned from, about.
SAMPLE = 1_000
#: Strings seen less often in a language are left out of its tree.
SEEN = 2
#: Bytes looked up at once.
CHUNK = 1 << 18
#: Strings of a language that are counted at once.
COUNTED = 1 << 22
#: What precedes every text, so that its first bytes have contexts too.
_START = bytes(ORDER)
UNKNOWN = "und"


def _strings(data: np.ndarray) -> np.ndarray:
    """The ``ORDER`` + 1 bytes that end at each place from ``ORDER`` on, as one number."""
    out = np.zeros(len(data) - ORDER, np.int64)
    for k in range(ORDER + 1):
        out = out << 8 | data[k : len(data) - ORDER + k]
    return out


def _key(strings: np.ndarray, size: int) -> np.ndarray:
    """The last ``size`` bytes of strings; a mark above them tells strings of different sizes apart."""
    return strings & (1 << 8 * size) - 1 | 1 << 8 * size


def _counts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each string of 1 to ``ORDER`` + 1 bytes occurs in the texts of each language."""
    waiting: dict[str, list[np.ndarray]] = {}

    def counted(lang: str) -> Iterator[pa.RecordBatch]:
        strings, n = np.unique(np.concatenate(waiting.pop(lang)), return_counts=True)
        for size in range(ORDER + 1, 0, -1):
            # Shorter strings are the ends of longer ones.
            strings, place = np.unique(_key(strings, size), return_inverse=True)
            n = np.bincount(place, n).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(strings), pa.array(n)], ["lang", "string", "n"])

    for part in parts:
        for lang, data in zip(part.column("lang").to_pylist(), part.column("data").to_pylist(), strict=True):
            waiting.setdefault(lang, []).append(_strings(np.frombuffer(_START + data, np.uint8)))
            if sum(map(len, waiting[lang])) > COUNTED:
                yield from counted(lang)
    for lang in list(waiting):
        yield from counted(lang)


class Trees:
    """The context trees of several languages, from a table of ``lang``, ``string`` and ``n``."""

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        wide = counts.pivot(index="string", columns="lang", values="n").fillna(0)[self.languages].sort_index()
        keys, n = wide.index.to_numpy(), wide.to_numpy()
        # Sorted keys have all strings of one size together, and those that share their context.
        context = keys >> 8
        first = np.flatnonzero(np.diff(context, prepend=0))
        total, different = np.add.reduceat(n, first), np.add.reduceat((n > 0).astype(float), first)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, np.log2(total + different) - np.log2(different), 0)
            group = np.searchsorted(context[first], context)
            known = np.log2((total + different)[group]) - np.log2(n)
        bits = np.full(n.shape, 8.0)  # a byte that no context knows
        for size in range(1, ORDER + 2):
            now = np.flatnonzero(keys >> 8 * size == 1)
            if size > 1:  # without its first byte, a known string is known too
                bits[now] = bits[np.searchsorted(keys, _key(keys[now], size - 1))]
            bits[now] = np.where(n[now] > 0, known[now], escape[group[now]] + bits[now])
        none = np.zeros((1, len(self.languages)))
        # The last row answers for strings and contexts that are not listed.
        self.strings, self.bits = pd.Index(keys), np.concatenate([bits, none])
        self.contexts, self.escapes = pd.Index(context[first]), np.concatenate([escape, none])

    def _bits(self, strings: np.ndarray) -> np.ndarray:
        """Bits of the last byte of each string, in each language."""
        place = self.strings.get_indexer(_key(strings, ORDER + 1))
        out = self.bits[place]
        new = np.flatnonzero(place < 0)
        for size in range(ORDER, -1, -1):
            if not len(new):
                break
            out[new] += self.escapes[self.contexts.get_indexer(_key(strings[new] >> 8, size))]
            if not size:
                out[new] += 8
                break
            place = self.strings.get_indexer(_key(strings[new], size))
            out[new] += self.bits[place]
            new = new[place < 0]
        return out

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits of each text in each language."""
        data = np.frombuffer(b"".join(_START + t for t in texts), np.uint8)
        ends = np.cumsum([ORDER + len(t) for t in texts])
        # Places count from the first byte that has a full context.
        starts, ends = np.append(0, ends[:-1]), ends - ORDER
        out = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(data) - ORDER, CHUNK):
            bits = self._bits(_strings(data[at : at + CHUNK + ORDER]))
            sums = np.concatenate([np.zeros((1, bits.shape[1])), np.cumsum(bits, axis=0)])
            # Only texts that lie in this stretch, in full or in part.
            some = slice(np.searchsorted(ends, at, "right"), np.searchsorted(starts, at + len(bits)))
            out[some] += sums[np.minimum(ends[some] - at, len(bits))] - sums[np.maximum(starts[some] - at, 0)]
        return out


def learn(docs: DataFrame, sample: int = SAMPLE) -> Trees | None:
    """The trees of all languages in ``docs`` (``doc_id``, ``text``, ``lang``); None if no text has a label.

    Each language is learned from about ``sample`` whole texts, drawn by a hash.
    """
    labelled = docs.where("lang is not null and octet_length(text) > 0")
    # A hash below its language's limit draws a text; the limits, one row a language, go to every task.
    sizes = labelled.groupBy(F.col("lang").alias("of")).agg(F.count("*").alias("texts"))
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) < F.lit(sample << 40) / F.col("texts")
    some = labelled.join(F.broadcast(sizes), F.col("lang") == F.col("of")).where(drawn)
    counts = some.select("lang", F.col("text").cast("binary").alias("data")).mapInArrow(_counts, "lang string, string long, n long")
    seen = counts.groupBy("lang", "string").agg(F.sum("n").alias("n")).where(F.col("n") >= SEEN).toPandas()
    return Trees(seen) if len(seen) else None


def identify(docs: DataFrame, trees: Trees | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the chance (0 to 1) that the language is right, of those learned.

    A null text, and one without any letter, is ``und`` with score 0; so are all texts if nothing was learned.
    Old columns of these names are replaced; all others stay.
    """
    docs = docs.drop("lang_pred", "score")
    if trees is None:
        return docs.select("*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            text = pc.struct_field(part.column("row"), "text").cast(pa.binary())
            written = part.column("written").to_numpy(zero_copy_only=False)
            bits = shared.value.code_lengths([t if w else b"" for t, w in zip(text.to_pylist(), written, strict=True)])
            chance = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
            names = np.where(written, np.array(shared.value.languages, object)[bits.argmin(axis=1)], UNKNOWN)
            columns = [part.column("row"), pa.array(names, pa.string()), pa.array(np.where(written, chance.round(6), 0.0))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "lang_pred", "score"])

    written = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("written")
    kind = T.StructType().add("row", docs.schema).add("lang_pred", "string").add("score", "double")
    return docs.select(F.struct("*").alias("row"), written).mapInArrow(batches, kind).select("row.*", "lang_pred", "score")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    trees = learn(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), trees).drop("text")
