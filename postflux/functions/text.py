"""Text cutting rules of the post jobs, as Spark column expressions.

* Hashtag: a piece of text between spaces, CRs and LFs (tabs do not cut) that
  contains ``#`` anywhere.  Case and punctuation are kept, so ``#a``, ``#A`` and
  ``#a,`` are three tags, and ``C#``, ``#`` and ``#a#b`` are tags too.
* Token: a piece of text between single U+0020 spaces; doubled, leading and
  trailing spaces give empty tokens.
* Line: the relay frames a post as its text plus one LF, so one final CR is
  absorbed and CRLF, CR and LF each end a line.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# One whole hashtag per match: the match must start where a piece starts (the
# character before it is a cut character or the text start), run possessively
# up to the first '#', then take the rest of the piece.  The lookbehind and the
# possessive run keep the scan linear in the text length.
HASHTAG_PATTERN = r"(?<![^ \r\n])[^ \r\n#]*+#[^ \r\n]*"
LINE_BREAK_PATTERN = r"\r\n|\r|\n"
FINAL_CR_PATTERN = r"\r\z"
_LONE_LETTERS = {0x130: 0xE000, 0x131: 0xE001}
NON_ASCII_PATTERN = r"[^\x00-\x7F]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hashtags(text: Column | str) -> Column:
    """Array of every hashtag occurrence in ``text`` (null text gives null)."""
    return F.regexp_extract_all(_col(text), F.lit(HASHTAG_PATTERN), 0)


def tokenize(text: Column | str) -> Column:
    """Split at every single space, keeping empty tokens."""
    return F.split(_col(text), " ", -1)


def split_lines(text: Column | str) -> Column:
    """Lines of ``text`` as the newline-framed relay delivers them."""
    return F.split(F.regexp_replace(_col(text), FINAL_CR_PATTERN, ""), LINE_BREAK_PATTERN, -1)


def strip_non_ascii(text: Column | str) -> Column:
    """Delete every character above U+007F; ASCII characters stay in place."""
    return F.regexp_replace(_col(text), NON_ASCII_PATTERN, "")


def sentiment_tokens(text: Column | str) -> Column:
    """Tokens the sentiment scorer looks up: non-ASCII deleted, then split at spaces."""
    return tokenize(strip_non_ascii(text))


def contains_any(text: Column | str, terms: list[str]) -> Column:
    """True when ``text`` contains one of ``terms``, ignoring case (Unicode simple case folding).

    Terms without upper/lower case forms (such as ``#``) are matched directly,
    which can be pushed into the scan.  Null text gives null (no match in a filter).
    """
    text = _col(text)
    if not terms:
        return F.lit(False)
    tests = []
    for term in terms:
        if term.lower() == term.upper():
            tests.append(text.contains(term))
        else:
            # The Turkish dotted capital and dotless small i fold to no other letter; the pattern matcher would take them for i.
            pattern = "(?iu)" + re.escape(term.translate(_LONE_LETTERS))
            tests.append(F.translate(text, "\u0130\u0131", "\ue000\ue001").rlike(pattern))
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out
