"""Quality rules: word and repetition counts, and distance from the usual text of a language.

A document is compared with its language's reference, the mean histograms of all
documents of that language, by Jensen-Shannon distance: once over character
classes and once over common words.  Text of another make-up (symbol noise, all
capitals, tables of words or codes, word lists without function words) lies far off.
How far is too far follows for each language from how its documents' distances are spread.
Everything runs as Spark SQL expressions over whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflux.llm.common import SPACE, let, stored, table

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"

#: Shorter documents are not judged by their histograms: too few characters or words to compare.
MIN_CHARS_COMPARED = 200
MIN_WORDS_COMPARED = 50
#: A distance is far out when it lies so many interquartile ranges above the upper quartile of its language.
FAR_OUT = 3
#: What a language's limits start from, and how many different distances it takes to outweigh that.
WIDEST_CHAR_DISTANCE = 0.35
WIDEST_WORD_DISTANCE = 0.75
START_WEIGHT = 20

#: Character classes of the first histogram, counted in this order; the last slot has what is in none of them.
CLASSES = (r"\p{Ll}", SPACE, r"\p{Lu}", r"[.,;:!?'\"()\-]", r"[0-9]")
#: Function words of English, French, German and Spanish for the second histogram.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for",
    "de", "la", "le", "les", "et", "des", "que", "en",
    "der", "die", "und", "den", "das", "von",
    "el", "los", "y", "un",
)


def words_of(text: Column) -> Column:
    """The maximal runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, f"{SPACE}+"), "")


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a window of ``window`` words that occurs twice or more in the array."""
    starts = F.sequence(F.lit(1), F.size(words) - window + 1)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, window)))

    def covered(positions: Column) -> Column:
        steps = F.transform(
            positions, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(positions, i + 1) - p, F.lit(window)))
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def shared(pairs: Column) -> Column:
        same = lambda pair, other: F.coalesce(pair["h"] == other["h"], F.lit(False))
        twice = F.filter(pairs, lambda x, i: same(x, F.get(pairs, i + 1)) | ((i > 0) & same(x, F.get(pairs, i - 1))))
        return let(F.sort_array(F.transform(twice, lambda x: x["i"])), covered)

    def count(h: Column) -> Column:
        pairs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(let(pairs, shared))

    return F.when(F.size(words) < window, 0).otherwise(let(hashes, count)).cast("long")


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def char_histogram(text: Column) -> Column:
    """Characters by class, as an array of counts."""
    # Each class is cut from what the earlier ones left, so only the first reads the whole text.
    def steps(rest: Column, lengths: list[Column]) -> Column:
        lengths = [*lengths, F.length(rest)]
        if len(lengths) > len(CLASSES):
            return F.array(*[a - b for a, b in zip(lengths, [*lengths[1:], F.lit(0)], strict=True)])
        return let(F.regexp_replace(rest, f"{CLASSES[len(lengths) - 1]}+", ""), lambda x: steps(x, lengths))

    return let(text, lambda x: steps(x, [])).cast("array<double>")


def word_histogram(text: Column) -> Column:
    """Occurrences of each common word in lower-cased text, then those of all other words."""
    words = F.split(F.lower(text), r"[^\p{L}]+")

    def counts(found: Column) -> Column:
        # Each common word stands between two spaces of its own, so removing it shortens the string by a known length.
        hits = F.concat(F.lit(" "), F.array_join(F.filter(found, lambda w: w.isin(*COMMON_WORDS)), "  "), F.lit(" "))

        def each(s: Column) -> Column:
            return F.array(
                *[(F.octet_length(s) - F.octet_length(F.replace(s, F.lit(f" {w} "), F.lit("")))) / (len(w) + 2) for w in COMMON_WORDS]
            )

        return let(let(hits, each), lambda x: F.concat(x, F.array(F.size(found) - _total(x))))

    return let(F.array_remove(words, ""), counts)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("double"), lambda a, b: a + b)


def _shares(values: Column) -> Column:
    return let(values, lambda x: let(_total(x), lambda n: F.transform(x, lambda v: F.when(n > 0, v / n).otherwise(0.0))))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares: the root of the divergence in bits, 0 to 1."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    return F.sqrt(F.greatest(_total(F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2)), F.lit(0.0)))


def histograms(text: Column) -> Column:
    """Both histograms as shares, one after the other: the slots that references are means of."""
    return F.concat(_shares(char_histogram(text)), _shares(word_histogram(text)))


def distances(shares: Column, reference: Column) -> Column:
    """A struct of the distances over character classes and over common words."""
    n = len(CLASSES) + 1
    between = lambda x, start, length: js_distance(F.slice(x, start, length), F.slice(reference, start, length))
    return let(
        shares, lambda x: F.struct(between(x, 1, n).alias("char_distance"), between(x, n + 1, 99).alias("word_distance"))
    )


def _limit(distance: str, start: float) -> Column:
    """The largest distance that is still usual in a group: the more distances it has, the more their spread decides."""
    quartiles, n = F.percentile_approx(distance, [0.25, 0.75]), F.count(distance)
    far = F.coalesce(quartiles[1] + FAR_OUT * (quartiles[1] - quartiles[0]), F.lit(0.0))
    return (n * far + START_WEIGHT * start) / (n + START_WEIGHT)


def references(docs: DataFrame) -> DataFrame:
    """One row for each language (null is one too): the mean ``shares`` of its documents, and its limits.

    ``docs`` has ``lang``, ``n_chars``, ``n_words`` and ``shares``.  Every document with
    enough characters to compare counts once in the mean, whatever its length.
    """
    # One row a slot, so that the means are partial sums and each histogram is computed once.
    slots = docs.where(F.col("n_chars") >= MIN_CHARS_COMPARED).select(
        F.col("lang").alias("ref_lang"), F.posexplode("shares")
    )
    means = slots.groupBy("ref_lang", "pos").agg(F.avg("col").alias("share"))
    ordered = F.sort_array(F.collect_list(F.struct("pos", "share")))["share"]
    # Written down, so that Spark knows how small they are and broadcasts them instead of shuffling documents by language.
    refs = stored(means.groupBy("ref_lang").agg(ordered.alias("reference")), "references")
    d = distances(F.col("shares"), F.col("reference"))
    spread = with_reference(docs, refs).select("lang", "n_chars", "n_words", d.alias("d")).select(
        "lang",
        F.when(F.col("n_chars") >= MIN_CHARS_COMPARED, F.col("d.char_distance")).alias("char_distance"),
        F.when(F.col("n_words") >= MIN_WORDS_COMPARED, F.col("d.word_distance")).alias("word_distance"),
    )
    # Copies of one text count once, so that they don't make every other text unusual.
    limits = spread.distinct().groupBy(F.col("lang").alias("limit_lang")).agg(
        _limit("char_distance", WIDEST_CHAR_DISTANCE).alias("max_char"),
        _limit("word_distance", WIDEST_WORD_DISTANCE).alias("max_word"),
    )
    known = refs.join(limits, F.col("ref_lang").eqNullSafe(F.col("limit_lang"))).drop("limit_lang")
    return stored(known, "references")


def counts(text: Column) -> Column:
    """A struct of the base counts of a text without nulls."""

    def of(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            repeated_lines(text).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
        )

    return let(words_of(text), of)


def verdict(c: Column, n_chars: Column, shares: Column) -> Column:
    """A struct of ``base_failed``, ``kept`` and the two distances, for rows that ``with_reference`` returns.

    Where there is no reference (all texts of the language are short), the counts alone decide.
    """

    def decide(c: Column, d: Column) -> Column:
        failed = (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEAT_PERCENT * c["n_words"])
        odd_chars = (n_chars >= MIN_CHARS_COMPARED) & (d["char_distance"] > F.col("max_char"))
        odd_words = (c["n_words"] >= MIN_WORDS_COMPARED) & (d["word_distance"] > F.col("max_word"))
        usual = ~F.coalesce(odd_chars, F.lit(False)) & ~F.coalesce(odd_words, F.lit(False))
        return F.struct(failed.alias("base_failed"), (~failed & usual).alias("kept"), d["char_distance"], d["word_distance"])

    return let(c, lambda x: let(distances(shares, F.col("reference")), lambda d: decide(x, d)))


def with_reference(docs: DataFrame, refs: DataFrame) -> DataFrame:
    """``docs`` with the ``reference`` of each row's language, and its limits if ``refs`` has them."""
    # One small row a language: Spark broadcasts them when their measured size allows it.
    return docs.join(refs, F.col("lang").eqNullSafe(F.col("ref_lang")), "left").drop("ref_lang")


def judge(docs: DataFrame) -> DataFrame:
    """Counts, distances and verdict for each row of ``docs`` (``doc_id``, ``text``, ``lang``).

    A null text has no words and fails.  Repeated rows and ids each get a row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    measured = stored(
        docs.select("doc_id", "lang", F.length(text).alias("n_chars"), counts(text).alias("c"), histograms(text).alias("shares")),
        "quality",
    )
    refs = references(measured.select("lang", "n_chars", "c.n_words", "shares"))
    result = verdict(F.col("c"), F.col("n_chars"), F.col("shares"))
    judged = with_reference(measured, refs).select("doc_id", "c", result.alias("v"))
    return judged.select("doc_id", "c.*", "v.*")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with all their columns as they are."""
    text = F.coalesce(F.col("text"), F.lit(""))
    measures = F.struct(F.length(text).alias("n_chars"), counts(text).alias("c"), histograms(text).alias("shares"))
    # Each row is stored beside its measures, so texts are measured once and never shuffled.
    measured = stored(docs.select(F.struct("*").alias("doc"), measures.alias("m")), "quality")
    refs = references(measured.select("doc.lang", "m.n_chars", "m.c.n_words", "m.shares"))
    kept = verdict(F.col("m.c"), F.col("m.n_chars"), F.col("m.shares"))
    rows = measured.join(refs, F.col("doc.lang").eqNullSafe(F.col("ref_lang")), "left")
    return rows.where(kept["kept"]).select("doc.*")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge(table(spark, folder, "documents"))
