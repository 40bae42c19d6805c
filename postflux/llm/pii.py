"""Surrogates for personal data: each detected entity gets a keyed replacement of its own kind.

A surrogate comes from a keyed permutation of all strings of the entity's format:
digits stay digits, vowels vowels, capitals capitals, within the same script, and
separators, country codes, address ends and the last letter of a given name (its
mark of gender) stay.  A permutation never maps two entities to one surrogate and
always maps an entity to the same one, in every document and on every executor,
so distinctness and coreference hold without any exchange between tasks.
``clashes`` checks that over a corpus.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflux.llm.common import table

ENTITIES = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("value", T.StringType()), T.StructField("surrogate", T.StringType())])
)

#: For trying the operator out.  Real corpora need a secret key of their own.
SAMPLE_KEY = "surrogates"

#: Letters that may stand for each other.
ALPHABETS = (
    "0123456789",
    "aeiou", "bcdfghjklmnpqrstvwxyz",
    "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ",
    "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ",
)
_ALPHABET = {letter: alphabet for alphabet in ALPHABETS for letter in alphabet}
HEX = "0123456789abcdef"
#: Characters that are replaced together.
PART = 64
CODE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
#: What stands before a name: forms of address, and phrases people introduce themselves with.
TITLES = (
    "Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora", "Господин", "Госпожа",
    "My name is", "my name is", "Mein Name ist", "mein Name ist", "Je m'appelle", "je m'appelle", "Me llamo", "me llamo",
)
#: Small words within a surname.
PARTICLES = frozenset("da de del della der di do dos du la le ten ter van von y zu".split())
#: What access tokens of common services begin with.
TOKENS = r"gh[opsru]_|github_pat_|glpat-|xox[abprs]-|sk-|AIza"

PATTERNS: dict[str, re.Pattern] = {
    "email": re.compile(r"(?<![\w.+%-])[\w.+%-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"),
    "secret": re.compile(
        rf"\bAKIA[0-9A-Z]{{16}}\b|\b(?:{TOKENS})[\w-]{{16,}}"
        r"|(?i:\b(?:password|passwd|token|secret|api_?key)\b[\"']?\s*[=:]\s*[\"']?)(?P<value>[\w+/-]{8,})"
    ),
    "ip": re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\w|\.\d)"),
    "ipv6": re.compile(r"(?<![\w:.])[0-9A-Fa-f]{1,4}:[0-9A-Fa-f:]{2,34}(?![\w:])"),
    "iban": re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"),
    "card": re.compile(r"(?<![\w.+-])\d(?:[ -]?\d){12,18}(?![\w-])"),
    # With a country code or a leading 0 any grouping will do; without them, that of North America.
    "phone": re.compile(
        r"(?<![\w.+-])(?:\+\d(?:[ ./()-]{0,2}\d){7,14}|\(?0\d{1,4}[ )./-]{1,2}\d(?:[ ./-]?\d){4,8})(?![\w-]|[.:/]\d)"
        r"|(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?![\w-])"
    ),
    "number": re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
    "name": re.compile(rf"\b(?:{'|'.join(TITLES)})\.? (?P<value>[^\W\d_]+)"),
}
_NEXT_NAME = re.compile(r"([ '’-])([^\W\d_]+)")


def _name_end(text: str, start: int, end: int) -> int:
    """Where the name ends whose first word is given; ``start`` if the word is no name."""
    if text[start].islower():
        return start
    at = end
    # In scripts without capitals nothing tells where a name ends, so one word is taken.
    while text[start].isupper() and (more := _NEXT_NAME.match(text, at)):
        at = more.end()
        if more[2][0].isupper():
            end = at
        elif more[2] not in PARTICLES:
            break
    return end


def _is_kind(kind: str, value: str) -> bool:
    """What a pattern alone can't tell."""
    if kind == "ipv6":
        try:
            return bool(ipaddress.IPv6Address(value)) and any(c.isdigit() for c in value)
        except ValueError:
            return False
    if kind == "phone" and value.lstrip("(")[0] == "0":
        return 9 <= sum(map(str.isdigit, value)) <= 12 and not re.match(r"\d\d([./-])\d\d\1\d{4}", value)
    return True


def _mixed(number: int, size: int, key: bytes, turns: Iterable[int]) -> int:
    """A keyed permutation of 0 to ``size`` - 1: a Feistel network, walked until it lands inside."""
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask, width = (1 << half) - 1, half + 7 >> 3
    while True:
        left, right = number >> half, number & mask
        for turn in turns:
            seed = key + bytes([turn]) + size.to_bytes(size.bit_length() + 7 >> 3, "big") + right.to_bytes(width, "big")
            left, right = right, left ^ int.from_bytes(hashlib.shake_128(seed).digest(width), "big") & mask
        number = right << half | left  # with the halves swapped, the turns in reverse order undo it
        if number < size:
            return number


def permuted(number: int, size: int, key: bytes) -> int:
    """A keyed permutation of 0 to ``size`` - 1 that leaves nothing in its place: one step along a secret circle."""
    return _mixed((_mixed(number, size, key, range(6)) + 1) % size, size, key, range(5, -1, -1))


def _swapped(places: list[str], value: str, key: bytes) -> str:
    """``value`` with the letter at each place changed within the letters given for it; '' keeps it."""
    if len(value) > PART:  # long values part by part, as numbers of any length would take too long
        parts = range(0, len(value), PART)
        return "".join(_swapped(places[i : i + PART], value[i : i + PART], key + i.to_bytes(8, "big")) for i in parts)
    number, size = 0, 1
    for letter, letters in zip(value, places, strict=True):
        if letters:
            number, size = number * len(letters) + letters.index(letter), size * len(letters)
    if size == 1:
        return value
    number, out = permuted(number, size, key), []
    for letter, letters in zip(reversed(value), reversed(places), strict=True):
        if letters:
            number, at = divmod(number, len(letters))
            letter = letters[at]
        out.append(letter)
    return "".join(reversed(out))


def _email(value: str, key: bytes) -> str:
    end = value.rindex(".")
    # Mail addresses are the same in any case: the surrogate is made from the lower case and cased like the value.
    low = value[:end].lower()
    low = low if len(low) == end else value[:end]
    new = _swapped([_ALPHABET.get(c, "") for c in low], low, key)
    return "".join(n.upper() if v.isupper() and len(n.upper()) == 1 else n for n, v in zip(new, value, strict=False)) + value[end:]


def _secret(value: str, key: bytes) -> str:
    if value.startswith("AKIA"):
        return "AKIA" + _swapped([CODE] * (len(value) - 4), value[4:], key)
    if known := re.match(TOKENS, value):
        rest = value[known.end() :]
        return known[0] + _swapped([_ALPHABET.get(c, "") for c in rest], rest, key)
    if set(value) <= set(HEX):
        return _swapped([HEX] * len(value), value, key)
    return _swapped([_ALPHABET.get(c, "") for c in value], value, key)


def _ip(value: str, key: bytes) -> str:
    # Numbers of one, two and three digits stay so, and valid.
    firsts, sizes = (0, 0, 10, 100), (0, 10, 90, 156)
    parts = value.split(".")
    number, size = 0, 1
    for p in parts:
        number, size = number * sizes[len(p)] + int(p) - firsts[len(p)], size * sizes[len(p)]
    number, out = permuted(number, size, key), []
    for p in reversed(parts):
        number, at = divmod(number, sizes[len(p)])
        out.append(str(at + firsts[len(p)]))
    return ".".join(reversed(out))


def _ipv6(value: str, key: bytes) -> str:
    # A group begins with 0 if and only if it did before.
    digits = HEX if value == value.lower() else HEX.upper()
    value = value if digits == HEX else value.upper()
    first = lambda i: i == 0 or value[i - 1] == ":"
    places = ["" if c == ":" or first(i) and c == "0" else digits[first(i) :] for i, c in enumerate(value)]
    return _swapped(places, value, key)


def _checksum(digits: str) -> int:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10


def _card(value: str, key: bytes) -> str:
    # The first digit (the brand) stays, and the last makes the check digit as right or wrong as it was.
    digits = re.sub(r"\D", "", value)
    body = digits[0] + _swapped([ALPHABETS[0]] * (len(digits) - 2), digits[1:-1], key)
    new = iter(body + str((_checksum(digits) - _checksum(body + "0")) % 10))
    return "".join(next(new) if c.isdigit() else c for c in value)


def _digits(value: str, key: bytes) -> str:
    start = re.match(r"(?:\+\d{1,3}(?=\D))?", value).end()
    # A group of digits begins with 0 if and only if it did before.
    first = lambda i: not value[i - 1 : i].isdigit()
    letters = lambda i, c: ("" if c == "0" else ALPHABETS[0][1:]) if first(i) else ALPHABETS[0]
    places = [letters(i, c) if i >= start and c.isdigit() else "" for i, c in enumerate(value)]
    return _swapped(places, value, key)


def _iban(value: str, key: bytes) -> str:
    return value[:2] + _swapped([_ALPHABET.get(c, "") for c in value[2:]], value[2:], key)


@lru_cache(10_000)
def _letters(letter: str) -> str:
    """The letters that may stand for one of a name, in whatever script."""
    if letter in _ALPHABET or not letter.isalpha():
        return _ALPHABET.get(letter, "")
    kind, first = unicodedata.category(letter), ord(letter) & ~0x7F
    return "".join(c for c in map(chr, range(first, first + 128)) if unicodedata.category(c) == kind and c not in _ALPHABET)


def _name(value: str, key: bytes) -> str:
    # Each name has its own surrogate, so relatives keep a common surname; a given name keeps its last letter.
    names = re.split(r"([ '’-])", value)
    places = lambda n, given: [_letters(c) for c in n[: len(n) - given]] + [""] * given
    given = lambda i, n: i == 0 and len(names) > 1 and len(n) > 2
    return "".join(n if n in PARTICLES else _swapped(places(n, given(i, n)), n, key) for i, n in enumerate(names))


MAKERS: dict[str, Callable[[str, bytes], str]] = {
    "email": _email, "secret": _secret, "ip": _ip, "ipv6": _ipv6, "iban": _iban,
    "card": _card, "phone": _digits, "number": _digits, "name": _name,
}


@lru_cache(100_000)
def surrogate(kind: str, value: str, key: str) -> str:
    """The replacement of one entity."""
    return MAKERS[kind](value, f"{key}\0{kind}\0".encode())


def replaced(text: str, key: str) -> tuple[str, list[dict]]:
    """``text`` with surrogates, and the entities in the order of their kinds."""
    spans: list[tuple[int, int, str]] = []
    if "@" in text or re.search(r"\d", text) or any(t in text for t in TITLES) or "=" in text or ":" in text:
        taken = bytearray(len(text))
        for kind, pattern in PATTERNS.items():
            if kind == "email" and "@" not in text:
                continue
            for m in pattern.finditer(text):
                start, end = m.span("value") if pattern.groupindex and m["value"] else m.span()
                if kind == "name":
                    if taken[start]:  # within the name before
                        continue
                    end = _name_end(text, start, end)
                if end > start and not _is_kind(kind, text[start:end]):
                    continue
                if end > start and not any(taken[start:end]):
                    taken[start:end] = b"\1" * (end - start)
                    spans.append((start, end, kind))
    found, parts, at = [], [], 0
    for start, end, kind in sorted(spans):
        value = text[start:end]
        found.append({"kind": kind, "value": value, "surrogate": surrogate(kind, value, key)})
        parts += [text[at:start], found[-1]["surrogate"]]
        at = end
    return "".join([*parts, text[at:]]), found


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``entities``: what was replaced, in text order.

    Null stays null and empty stays empty; other columns pass through, and an old
    ``entities`` column is replaced.  Whoever has ``entities`` can undo the work:
    keep it apart from the text, or drop it.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string()), ("surrogate", pa.string())]))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            done = [replaced(t, key) if t else (t, []) for t in part.column("text").to_pylist()]
            at = part.schema.get_field_index("text")
            part = part.set_column(at, "text", pa.array([t for t, _ in done], pa.string()))
            yield part.append_column("entities", pa.array([e for _, e in done], kind))

    docs = docs.drop("entities")
    return docs.mapInArrow(batches, T.StructType([*docs.schema, T.StructField("entities", ENTITIES)]))


def clashes(pseudonymised: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one entity of a kind (upper and lower case aside): none should."""
    pairs = pseudonymised.select(F.explode("entities").alias("e")).select("e.kind", F.lower("e.value").alias("value"), "e.surrogate").distinct()
    return pairs.groupBy("kind", "surrogate").agg(F.count("*").alias("n_values")).where("n_values > 1")


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates for its personal data, and how many there are."""
    docs = pseudonymise(table(spark, folder, "documents").select("doc_id", "text"), SAMPLE_KEY)
    if not clashes(docs).isEmpty():
        raise ValueError("two entities have one surrogate; choose another key")
    return docs.select("doc_id", "text", F.size("entities").cast("long").alias("n_entities"))
