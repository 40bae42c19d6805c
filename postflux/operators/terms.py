"""Which of many tracked terms a text mentions.

A search for each term would read a text thousands of times.  Instead the terms are filed under their first
``PIECE`` characters.  A text is cut into all its pieces of that length once, and only the terms
filed under one of them are looked for.  The cost thus depends on the text and hardly on the number of terms.

Case is ignored by Unicode's simple case folding: letters match their upper- and lower-case forms,
one character for one, and accents count.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The search runs in executor Python workers; ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE = 4
#: UTF-8 bytes of a term list that goes to every task, at most.
MAX_TERM_BYTES = 64 << 20


def _folded(letter: str) -> str:
    """The letter that stands for all case forms of ``letter``, of those that are one character."""
    forms = (letter.casefold(), letter.lower())
    return next((form for form in forms if len(form) == 1), letter)


_FOLDS = {i: _folded(chr(i)) for i in range(sys.maxunicode + 1) if _folded(chr(i)) != chr(i)}


class TermIndex:
    """Terms filed under the first characters of their folded form."""

    def __init__(self, terms: Iterable[str]):
        self.by_piece: dict[str, dict[str, list[str]]] = {}
        for term in sorted(set(terms)):
            folded = term.translate(_FOLDS)
            self.by_piece.setdefault(folded[:PIECE], {}).setdefault(folded, []).append(term)
        self.sizes = sorted({len(piece) for piece in self.by_piece})

    def mentioned(self, text: str) -> list[str]:
        """The terms that ``text`` contains, as they were given, in code-point order."""
        text = text.translate(_FOLDS)
        found = []
        for size in self.sizes:
            pieces = {text[i : i + size] for i in range(len(text) - size + 1)}
            for piece in pieces & self.by_piece.keys():
                for folded, terms in self.by_piece[piece].items():
                    if folded in text:
                        found += terms
        return sorted(found)


def read_terms(table: DataFrame, column: str = "word") -> list[str]:
    """The distinct non-empty terms of a table's column, exactly as stored.

    Raises ``ValueError`` if they are too large to be sent to every task.
    """
    terms = table.select(F.col(column).alias("term")).where("term != ''").distinct()
    size = terms.agg(F.sum(F.octet_length("term"))).first()[0] or 0
    if size > MAX_TERM_BYTES:
        raise ValueError(f"{size} bytes of terms are more than a task can hold; split the list over several jobs")
    return [row.term for row in terms.collect()]


def mentioned_terms(text: Column | str, terms: Iterable[str]) -> Column:
    """The terms that ``text`` mentions, as a sorted array; null for null."""
    index = TermIndex(terms)

    @F.pandas_udf("array<string>")
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(index.mentioned, na_action="ignore")

    return find(text)
