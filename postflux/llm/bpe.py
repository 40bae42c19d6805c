"""Byte-pair encoding and decoding by backtracking over longest token matches.

A word's merges are found without running them one by one.  An Aho-Corasick
automaton gives the longest token at every position.  The encoder takes the
longest, and a shorter one or a step back only where two neighbours could not
both have come out of the merges; whether they could is read from the merge
table.  The work is linear in the word's length.  Each worker remembers the words
it has met, up to a fixed number of them.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflux.llm.common import table

WORD_END = "</w>"
#: Words remembered by a worker before it starts afresh; bounds memory, not results.
REMEMBERED_WORDS = 400_000
#: The tokenizer's own pieces: English contractions, letters, single digits, other signs.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordEncoder(dict):
    """Maps each word to its token ids as packed 32-bit integers, and fills itself on demand."""

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.specials = {t["content"]: np.int32(t["id"]).tobytes() for t in spec["added_tokens"]}
        self.letters = str.maketrans({i: c for i, c in enumerate(_byte_letters())})
        # A word's last letter and its end mark are one symbol, written as one character of the private area.
        symbols = [t for t in vocab if len(t.removesuffix(WORD_END)) == 1]
        rank = {self.folded(t): i for i, t in enumerate(sorted(symbols))}
        self.halves = [(i, i) for i in range(len(rank))]
        self.joined: dict[tuple[int, int], int] = {}
        for left, right in merges:
            a, b = rank[self.folded(left)], rank[self.folded(right)]
            self.joined.setdefault((a, b), new := len(self.halves))
            rank.setdefault(self.folded(left + right), new)
            self.halves.append((a, b))
        self.ids = np.zeros(len(self.halves), np.int32)
        self.lengths = [0] * len(self.halves)
        self.automaton = ahocorasick.Automaton()
        for token, i in vocab.items():
            if (text := self.folded(token)) in rank:
                self.ids[rank[text]], self.lengths[rank[text]] = i, len(text)
                self.automaton.add_word(text, rank[text])
        self.automaton.make_automaton()
        # The longest token that a token starts with, itself excepted.
        self.shorter = {r: next((rank[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in rank), None) for t, r in rank.items()}

    @staticmethod
    def folded(token: str) -> str:
        if token.endswith(WORD_END) and token != WORD_END:
            token = token.removesuffix(WORD_END)
            return token[:-1] + chr(ord(token[-1]) + 0xE000)
        return token

    def compatible(self, left: int, right: int) -> bool:
        """Whether the merges can leave ``left`` and ``right`` side by side.

        They can't if some later part of ``left`` and earlier part of ``right``
        would have been merged first.  Both are taken apart, the later merge first.
        """
        limit = len(self.halves)
        while True:
            if self.joined.get((left, right), limit) < limit:
                return False
            if left > right:
                inner = self.halves[left][1]
                if inner != left:
                    limit, left = left, inner
                    continue
                inner = self.halves[right][0]
                if inner == right:
                    return True
                limit, right = right + 1, inner
            else:
                inner = self.halves[right][0]
                if inner != right:
                    limit, right = right + 1, inner
                    continue
                inner = self.halves[left][1]
                if inner == left:
                    return True
                limit, left = left, inner

    def encode(self, word: str) -> list[int]:
        """The merge ranks of the word's tokens."""
        text = "".join(map(chr, word.encode("utf-8", "surrogatepass"))).translate(self.letters)
        text = self.folded(text + WORD_END)
        longest: list[int | None] = [None] * (len(text) + 1)
        for end, token in self.automaton.iter(text):
            longest[end + 1 - self.lengths[token]] = token
        open_at = [True] * (len(text) + 1)
        found: list[int] = []
        at, token = 0, longest[0]
        while token is not None:
            end = at + self.lengths[token]
            if open_at[end] and (not found or self.compatible(found[-1], token)):
                found.append(token)
                at, token = end, longest[end]
            elif (token := self.shorter[token]) is None:
                open_at[at] = False
                token = found.pop()
                at -= self.lengths[token]
        return found

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        packed = self[word] = self.ids[self.encode(word)].tobytes()
        return packed

    def text(self, text: str) -> bytes:
        """Packed ids of a whole text."""
        if "<|" in text:
            parts = regex.split("(" + "|".join(map(regex.escape, self.specials)) + ")", text)
            return b"".join(self.specials.get(p) or self.plain(p) for p in parts)
        return self.plain(text)

    def plain(self, text: str) -> bytes:
        # Capital sigma is lowered letter by letter, without the special form at the end of a word.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join(map(self.__getitem__, PIECES.findall(text)))


@cache
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


@cache
def _offset_table(definition: str) -> pa.Array:
    """Every token's text, one after the other, with the offset where each id starts."""
    spec = json.loads(definition)
    tokens = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    names = [""] * (max(tokens.values()) + 1)
    for token, i in tokens.items():
        names[i] = token
    return pa.array(names, pa.string())


def read_definition(path: str) -> str:
    """The tokenizer file (a few MB of JSON), read where the driver runs."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` with ``ids``, the token ids of the whole ``text``; a null or empty text has none.

    Other columns pass through, and an old ``ids`` column is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # a few MB, whatever the corpus

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for part in parts:
            packed = [encoder.text(t) if t else b"" for t in part.column("text").to_pylist()]
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int64).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield part.append_column("ids", ids)

    docs = docs.drop("ids")
    return docs.mapInArrow(batches, T.StructType([*docs.schema, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` with ``decoded``: the tokens of ``ids`` joined by spaces, as the tokenizer writes them."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _offset_table(shared.value)
        for part in parts:
            ids = part.column("ids")
            texts = []
            for start in range(0, len(ids), 64):  # bounded memory, however many texts a batch has
                some = ids.slice(start, 64)
                names = pa.ListArray.from_arrays(
                    pc.subtract(some.offsets, some.offsets[0]), tokens.take(some.flatten())
                )
                texts.append(pc.binary_join(names, " "))
            yield part.append_column("decoded", pa.concat_arrays(texts) if texts else pa.array([], pa.string()))

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(batches, T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())]))


def digests(docs: DataFrame, definition: str) -> DataFrame:
    """Per row of ``docs``: number of tokens and the digests of its ids and of its decoded text."""
    both = decode(encode(docs.select("doc_id", "text"), definition).drop("text"), definition)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests for every document, with the tokenizer in ``$TOKENIZER_DIR``."""
    definition = read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return digests(table(spark, folder, "documents"), definition)
