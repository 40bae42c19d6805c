"""Toxicity scores from a weighted finite-state grammar of clauses.

Small transducers read the word classes of a clause one after the other: reported
speech and negation take weight from the insults and threats that follow them, and
a person addressed nearby makes them count in full.  They are composed into one machine;
another reads its output backwards, for persons named after the word ("kill you").  The
lexicon starts from a short list and learns further words and word stems from
labelled texts, and a logistic curve turns clause weights into a score.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflux.llm.common import stored, table

#: Labelled rows that the lexicon and the curve are fitted on, at most.
TRAINING_ROWS = 12_000
#: Different neighbours that a term must have in toxic texts, so that copies of one text teach nothing.
MIN_CONTEXTS = 6
#: How much likelier a learned term must be in toxic texts, as a natural logarithm.
MIN_LOG_ODDS = 4.0
STEM_LENGTHS = (4, 5, 6, 7)
TOXIC_FROM = 0.7

# Word classes, in the languages of the corpus.
INSULTS = "idiot moron stupid scum loser pathetic worthless imbecile dumbass bastard idiota estúpido imbécil dummkopf vollidiot arschloch connard crétin".split()
THREATS = "kill destroy hurt töten umbringen tuer matar".split()
TARGETS = "you your he she they him her them du ihr dich sie tu vous toi tú usted".split()
#: Forms that are never a subject, so that a threat after them is meant for them.
OBJECTS = "dich euch ihn te".split()
NEGATIONS = "not no never isn't aren't nicht kein keine nie pas jamais nunca".split()
REPORTS = "said says wrote called quoted sagte schrieb nannte écrit dijo llamó escribió".split()
INSULT, THREAT, AIMED, TARGET, OBJECT, NEGATION, REPORT, OTHER = SYMBOLS = "ITAPBNRO"
#: What a term counts by its last symbol: a threat to nobody ("kill the process") is hardly one.
FACTORS = {INSULT: 0.7, THREAT: 0.1, AIMED: 1.3}

#: A transducer: for each state and symbol the next state, the symbol passed on and the factor on a term's weight.
Machine = dict[tuple[int, str], tuple[int, str, float]]


def _after(triggers: str, reach: int, symbols: str, factor: float = 1.0, mark: str = "") -> Machine:
    """For ``reach`` words after one of ``triggers``, each of ``symbols`` counts ``factor`` times and is passed on as ``mark``."""
    machine: Machine = {}
    for left in range(reach + 1):
        for symbol in SYMBOLS:
            then = reach if symbol in triggers else max(0, left - 1)
            met = left and symbol in symbols
            machine[left, symbol] = (then, mark if met and mark else symbol, factor if met else 1.0)
    return machine


def compose(first: Machine, second: Machine) -> Machine:
    """One machine that does what ``second`` does to the output of ``first``."""
    width = 1 + max(state for state, _ in second)
    return {
        (a * width + b, symbol): (to_a * width + second[b, out][0], second[b, out][1], factor * second[b, out][2])
        for (a, symbol), (to_a, out, factor) in first.items()
        for b in range(width)
    }


#: Reported speech reaches far, a negation three words, a person addressed five.
GRAMMAR = compose(
    compose(_after(REPORT, 12, INSULT + THREAT, 0.6), _after(NEGATION, 3, INSULT + THREAT, 0.6)),
    compose(_after(TARGET + OBJECT, 5, INSULT, mark=AIMED), _after(OBJECT, 3, THREAT, mark=AIMED)),
)
#: Read from the end of a clause: insults and threats up to three words before a person.
BACKWARDS = _after(TARGET + OBJECT, 3, INSULT + THREAT, mark=AIMED)
_CLASSES = {w: c for ws, c in ((TARGETS, TARGET), (OBJECTS, OBJECT), (NEGATIONS, NEGATION), (REPORTS, REPORT)) for w in ws}
_CLAUSE_END = re.compile(r"[.!?;:\n]")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


class Scorer:
    """Finds the lexicon's terms in a text and weighs the clauses around them."""

    def __init__(self, lexicon: list[tuple[str, bool, float]]):
        self.terms = ahocorasick.Automaton()
        known = {w: (w, False, 3.0, INSULT) for w in INSULTS} | {w: (w, False, 3.0, THREAT) for w in THREATS}
        for term, stem, weight in lexicon:
            threat = any(w == term or stem and w.startswith(term) for w in THREATS)
            known[term + "*" * stem] = (term, stem, weight, THREAT if threat else INSULT)
        by_term: dict[str, list[tuple[str, bool, float, str]]] = {}
        for entry in known.values():
            by_term.setdefault(entry[0], []).append(entry)
        for term, entries in by_term.items():
            self.terms.add_word(term, entries)
        self.terms.make_automaton()

    def __call__(self, text: str | None) -> tuple[float, float]:
        """The weight of all matched clauses, and of the heaviest."""
        text = (text or "").lower()
        hits: dict[int, tuple[float, str]] = {}
        for end, entries in self.terms.iter(text):
            for term, stem, weight, symbol in entries:
                start = end + 1 - len(term)
                whole = start == 0 or not text[start - 1].isalpha()
                whole &= stem or end + 1 == len(text) or not text[end + 1].isalpha()
                if whole and weight > hits.get(start, (0.0, ""))[0]:
                    hits[start] = (weight, symbol)
        total = most = 0.0
        # Where clauses begin; the last one ends with the text.
        ends = [0, *(m.end() for m in _CLAUSE_END.finditer(text)), len(text) + 1] if hits else []
        done = -1
        for at in sorted(hits):
            if at < done:
                continue
            clause_no = bisect_right(ends, at)
            begin, done = ends[clause_no - 1], ends[clause_no] - 1
            state, clause, read = 0, 0.0, []
            for m in _WORD.finditer(text, begin, done):
                weight, symbol = hits.get(m.start(), (0.0, _CLASSES.get(m[0], OTHER)))
                state, symbol, factor = GRAMMAR[state, symbol]
                read.append((weight * factor, symbol))
            state = 0
            for weight, symbol in reversed(read):
                state, symbol, _ = BACKWARDS[state, symbol]
                clause += weight * FACTORS.get(symbol, 1.0)
            total, most = total + clause, max(most, clause)
        return total, most


def learn_lexicon(labelled: DataFrame) -> list[tuple[str, bool, float]]:
    """Terms (word, or stem with True) that mark toxic texts, with their log-odds.

    ``labelled`` has ``text`` and ``toxic`` and a bounded number of rows.
    """
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: F.length(w) > 2)
    # A word's neighbour tells apart uses in different places from copies of the same place.
    uses = labelled.select("toxic", F.explode(F.arrays_zip(words.alias("w"), F.concat(F.array(F.lit("")), words).alias("before"))).alias("u"))
    term = lambda text, stem: F.struct(text.alias("term"), F.lit(stem).alias("stem"))
    stems = [F.when(F.length("u.w") > n, term(F.left("u.w", F.lit(n)), True)) for n in STEM_LENGTHS]
    terms = F.array_compact(F.array(term(F.col("u.w"), False), *stems))
    rows = uses.where("u.w is not null").select("toxic", F.hash("u.before").alias("before"), F.explode(terms).alias("t"))
    counts = rows.groupBy("t").agg(
        F.count_distinct(F.when(F.col("toxic") == 1, F.col("before"))).alias("p"), F.count(F.when(F.col("toxic") == 0, 1)).alias("n")
    )
    shares = labelled.agg(F.sum(F.col("toxic") * F.length("text")), F.sum((1 - F.col("toxic")) * F.length("text"))).first()
    base = math.log((shares[0] or 1) / (shares[1] or 1))
    odds = F.log((F.col("p") + 0.5) / (F.col("n") + 0.5)) - base
    strong = counts.select("t", "p", odds.alias("odds")).where((F.col("p") >= MIN_CONTEXTS) & (F.col("odds") >= MIN_LOG_ODDS))
    # The sample is bounded, and so are its terms.
    return [(r["t"][0], r["t"][1], float(r["odds"])) for r in strong.orderBy(F.desc("odds"), "t").collect()]


def weigh(docs: DataFrame, lexicon: list[tuple[str, bool, float]]) -> DataFrame:
    """``docs`` with ``clauses`` (total weight) and ``clause`` (the heaviest); null and empty texts have none."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(lexicon)
        for part in parts:
            found = np.array([scorer(t) for t in part.column("text").to_pylist()], float).reshape(-1, 2)
            yield part.append_column("clauses", pa.array(found[:, 0])).append_column("clause", pa.array(found[:, 1]))

    docs = docs.drop("clauses", "clause")
    kinds = [T.StructField("clauses", T.DoubleType()), T.StructField("clause", T.DoubleType())]
    return docs.mapInArrow(batches, T.StructType([*docs.schema, *kinds]))


def fit_curve(weights: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic coefficients for (1, log of the total weight, log of the heaviest clause), by Newton's steps."""
    x, beta = _features(weights), np.array([-4.0, 1.0, 1.0])
    prior = beta.copy()  # a few labels alone can't move the curve far
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (toxic - p) - 0.5 * (beta - prior)
        beta = beta + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(3), slope)
    return beta


def _features(weights: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(weights)), np.log1p(weights)])


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of at most ``TRAINING_ROWS`` labelled rows, picked by a hash of ``doc_id``.

    Only the ids of ``labels`` are sorted; rows without a label, id or text are left out.
    """
    chosen = labels.where("toxic in (0, 1)").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    texts = docs.where("text is not null").select("doc_id", "text")
    return texts.join(chosen, "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))


def score(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) from their texts alone, fitted on ``labelled``.

    ``labelled`` has ``text`` and ``toxic`` and a bounded number of rows
    (``training_rows``).  Without any, the built-in lexicon and curve decide.
    """
    sample = stored(labelled, "toxicity").withColumn("part", F.pmod(F.xxhash64("text"), F.lit(4)))
    # Three quarters of the sample teach the words, the rest how much their weights mean.
    lexicon = learn_lexicon(sample.where("part > 0"))
    rows = weigh(sample.where("part = 0"), lexicon).select("clauses", "clause", "toxic").toPandas()
    beta = fit_curve(rows[["clauses", "clause"]].to_numpy(float), rows["toxic"].to_numpy(float))
    z = F.lit(float(beta[0])) + float(beta[1]) * F.log1p("clauses") + float(beta[2]) * F.log1p("clause")
    return weigh(docs, lexicon).withColumn("score", 1 / (1 + F.exp(-z))).drop("clauses", "clause")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A score for every document; a third of the ids is held out and teaches nothing."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = score(docs, training_rows(docs, table(spark, folder, "labels").where(~held_out)))
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
