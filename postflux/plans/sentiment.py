"""Jobs over the word lists and the stored post log: lexicon profile, flags, scores, series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflux.functions.text import NON_ASCII_PATTERN
from postflux.functions.time import floor_time
from postflux.operators import sentiment as S
from postflux.sources import lexicon as L
from postflux.sources.tables import read_table


def _lookup(spark: SparkSession, folder: str, keep_empty: bool = False) -> L.WordLookup:
    return L.word_lookup(L.load_lexicon(read_table(spark, folder, "lexicon_words"), keep_empty))


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "post_log")


def load_lexicon(spark: SparkSession, folder: str, keep_empty: bool = False) -> DataFrame:
    """Both word lists as one table of distinct ``(label, word)``."""
    return L.load_lexicon(read_table(spark, folder, "lexicon_words"), keep_empty)


def validate_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of each list: repeats, blanks, overlap, stray white space, non-ASCII words."""
    words = read_table(spark, folder, "lexicon_words")
    per_word = words.groupBy("label", "word").agg(F.count(F.lit(1)).alias("n"))
    per_word = per_word.withColumn(
        "lists",
        F.count(F.lit(1)).over(Window.partitionBy("word")),
    )
    non_empty = F.col("word") != ""
    profile = per_word.groupBy("label").agg(
        F.sum("n").alias("lines"),
        F.count(F.when(non_empty, 1)).alias("distinct_words"),
        F.coalesce(F.sum(F.when(~non_empty, F.col("n"))), F.lit(0)).alias("empty_lines"),
        F.count(F.when(non_empty & (F.col("lists") > 1), 1)).alias("shared_words"),
        F.count(F.when(F.col("word").rlike(r"\A[ \t\r\n]|[ \t\r\n]\z"), 1)).alias("untrimmed_words"),
        F.count(F.when(F.col("word").rlike(NON_ASCII_PATTERN), 1)).alias("non_ascii_words"),
    )
    return profile.select(
        "label",
        F.col("lines").cast("bigint"),
        F.col("distinct_words").cast("bigint"),
        F.col("empty_lines").cast("bigint"),
        (F.col("lines") - F.col("empty_lines") - F.col("distinct_words")).cast("bigint").alias("duplicate_lines"),
        F.col("shared_words").cast("bigint"),
        F.col("untrimmed_words").cast("bigint"),
        F.col("non_ascii_words").cast("bigint"),
    )


def lexicon_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every post with its positive and negative flag."""
    flags = S.lexicon_flags(_posts(spark, folder), _lookup(spark, folder), keep=["post_id"])
    return flags.select("post_id", "pos", "token", "positive", "negative")


def sentiment_flag_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Two labelled flag rows per token (the union of the positive and negative streams)."""
    flags = S.lexicon_flags(_posts(spark, folder), _lookup(spark, folder), keep=["post_id"])
    return S.flag_rows(flags, keep=["post_id", "pos"])


def sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Positive and negative word counts per second of creation time, one row per label."""
    return S.label_rows(S.bucket_hits(_posts(spark, folder), _lookup(spark, folder), "ts", 1))


def sentiment_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per-second positive and negative counts numbered as a series (empty seconds skipped)."""
    return S.sentiment_series(S.bucket_hits(_posts(spark, folder), _lookup(spark, folder), "ts", 1))


def post_sentiment_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Positive and negative hits of each stored post (one row per stored row)."""
    return S.post_scores(_posts(spark, folder), _lookup(spark, folder))


def sentiment_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and positive/negative hits per minute of creation time."""
    hits = S.bucket_hits(_posts(spark, folder), _lookup(spark, folder), "ts", 60)
    return hits.select(F.col("bucket").alias("minute"), "posts", "positive", "negative")


def sentiment_by_hashtag(spark: SparkSession, folder: str) -> DataFrame:
    """Per hashtag: posts carrying it and the sentiment hits of those posts."""
    return S.hashtag_sentiment(_posts(spark, folder), _lookup(spark, folder)).select(
        "tag", "posts", "positive", "negative"
    )


def suggest_lexicon_words(spark: SparkSession, folder: str) -> DataFrame:
    """Unlisted words that keep company with positive or negative ones, to extend the word lists."""
    return S.telling_words(_posts(spark, folder), _lookup(spark, folder))


LOAD_LEXICON_SQL = "SELECT DISTINCT label, word FROM lexicon_words WHERE word <> ''"
VALIDATE_LEXICON_SQL = """
WITH w AS (SELECT label, word, count(*) AS n FROM lexicon_words GROUP BY label, word),
s AS (SELECT w.*, count(*) OVER (PARTITION BY word) AS lists FROM w)
SELECT label,
       sum(n)::BIGINT AS lines,
       count(*) FILTER (WHERE word <> '')::BIGINT AS distinct_words,
       coalesce(sum(n) FILTER (WHERE word = ''), 0)::BIGINT AS empty_lines,
       (sum(n) - coalesce(sum(n) FILTER (WHERE word = ''), 0) - count(*) FILTER (WHERE word <> ''))::BIGINT
         AS duplicate_lines,
       count(*) FILTER (WHERE word <> '' AND lists > 1)::BIGINT AS shared_words,
       count(*) FILTER (WHERE regexp_matches(word, '^[ \\t\\r\\n]|[ \\t\\r\\n]$'))::BIGINT AS untrimmed_words,
       count(*) FILTER (WHERE regexp_matches(word, '[^\\x00-\\x7F]'))::BIGINT AS non_ascii_words
FROM s GROUP BY label
"""

# Token flags of the post log: non-ASCII deleted, split at single spaces, looked up exactly.
_FLAGS_CTE = """
lex AS (
  SELECT word, max(CASE WHEN label = 'pfeelings' THEN 1 ELSE 0 END) AS p,
               max(CASE WHEN label = 'nfeelings' THEN 1 ELSE 0 END) AS n
  FROM lexicon_words WHERE word <> '' GROUP BY word),
src AS (SELECT row_number() OVER () AS rid, post_id, ts, lang, text FROM post_log WHERE text IS NOT NULL),
toks AS (
  SELECT rid, post_id, ts, lang, text, CAST(generate_subscripts(t, 1) AS INTEGER) AS pos, unnest(t) AS token
  FROM (SELECT rid, post_id, ts, lang, text,
               string_split(regexp_replace(text, '[^\\x00-\\x7F]', '', 'g'), ' ') AS t FROM src)),
flags AS (
  SELECT toks.*, CAST(coalesce(lex.p, 0) AS INTEGER) AS positive, CAST(coalesce(lex.n, 0) AS INTEGER) AS negative
  FROM toks LEFT JOIN lex ON toks.token = lex.word)
"""
_SECOND = "to_timestamp(epoch_us(ts) // 1000000)"
_MINUTE = "to_timestamp((epoch_us(ts) // 60000000) * 60)"

LEXICON_FLAGS_SQL = f"WITH {_FLAGS_CTE} SELECT post_id, pos, token, positive, negative FROM flags"
SENTIMENT_FLAG_ROWS_SQL = f"""
WITH {_FLAGS_CTE}
SELECT post_id, pos, 'pfeelings' AS label, positive AS flag FROM flags
UNION ALL
SELECT post_id, pos, 'nfeelings' AS label, negative AS flag FROM flags
"""
_BUCKETS = f"""
b AS (SELECT {_SECOND} AS bucket, sum(positive)::BIGINT AS positive, sum(negative)::BIGINT AS negative
      FROM flags GROUP BY 1)
"""
SENTIMENT_COUNTS_SQL = f"""
WITH {_FLAGS_CTE}, {_BUCKETS}
SELECT bucket, 'pfeelings' AS label, positive AS counts FROM b
UNION ALL
SELECT bucket, 'nfeelings' AS label, negative AS counts FROM b
"""
SENTIMENT_SERIES_SQL = f"""
WITH {_FLAGS_CTE}, {_BUCKETS}
SELECT (row_number() OVER (ORDER BY bucket) - 1)::BIGINT AS tick, bucket, positive, negative FROM b
"""
POST_SENTIMENT_SCORES_SQL = f"""
WITH {_FLAGS_CTE}
SELECT post_id, sum(positive)::BIGINT AS positive, sum(negative)::BIGINT AS negative FROM flags GROUP BY rid, post_id
"""
SENTIMENT_PER_MINUTE_SQL = f"""
WITH {_FLAGS_CTE}
SELECT {_MINUTE} AS minute, count(DISTINCT rid)::BIGINT AS posts,
       sum(positive)::BIGINT AS positive, sum(negative)::BIGINT AS negative
FROM flags GROUP BY 1
"""
SENTIMENT_BY_HASHTAG_SQL = f"""
WITH {_FLAGS_CTE},
per_row AS (SELECT rid, any_value(text) AS text, sum(positive) AS positive, sum(negative) AS negative
            FROM flags GROUP BY rid),
row_tags AS (
  SELECT DISTINCT rid, tag FROM (
    SELECT rid, unnest(string_split_regex(text, '[ \\r\\n]')) AS tag FROM per_row)
  WHERE contains(tag, '#'))
SELECT tag, count(*)::BIGINT AS posts, sum(positive)::BIGINT AS positive, sum(negative)::BIGINT AS negative
FROM row_tags JOIN per_row USING (rid) GROUP BY tag
"""


def sentiment_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and positive/negative hits per post language (null language is its own group)."""
    hits = S.hits_by(_posts(spark, folder).where(F.col("text").isNotNull()), _lookup(spark, folder), by=["lang"])
    return hits.select("lang", "posts", "positive", "negative")


SENTIMENT_BY_LANGUAGE_SQL = """
WITH lex AS (
  SELECT word, max(CASE WHEN label = 'pfeelings' THEN 1 ELSE 0 END) AS p,
               max(CASE WHEN label = 'nfeelings' THEN 1 ELSE 0 END) AS n
  FROM lexicon_words WHERE word <> '' GROUP BY word),
src AS (SELECT row_number() OVER () AS rid, lang, text FROM post_log WHERE text IS NOT NULL),
toks AS (SELECT rid, lang, unnest(string_split(regexp_replace(text, '[^\\x00-\\x7F]', '', 'g'), ' ')) AS token FROM src)
SELECT lang, count(DISTINCT rid)::BIGINT AS posts,
       sum(coalesce(lex.p, 0))::BIGINT AS positive, sum(coalesce(lex.n, 0))::BIGINT AS negative
FROM toks LEFT JOIN lex ON toks.token = lex.word GROUP BY lang
"""


def sentiment_series_per_language(spark: SparkSession, folder: str) -> DataFrame:
    """The per-second series of each post language, numbered within the language (null is one too)."""
    posts = _posts(spark, folder).where(F.col("text").isNotNull()).select("lang", floor_time("ts", 1).alias("bucket"), "text")
    hits = S.hits_by(posts, _lookup(spark, folder), by=["lang", "bucket"]).drop("posts")
    return S.number_by_time(hits, by=["lang"]).select("lang", "tick", "bucket", "positive", "negative")


def lexicon_word_usage(spark: SparkSession, folder: str) -> DataFrame:
    """How often each listed word occurs in the posts, to find the words that carry the scores and those never used."""
    return S.word_usage(_posts(spark, folder), _lookup(spark, folder))


SENTIMENT_SERIES_PER_LANGUAGE_SQL = f"""
WITH {_FLAGS_CTE},
b AS (SELECT lang, {_SECOND} AS bucket, sum(positive)::BIGINT AS positive, sum(negative)::BIGINT AS negative
      FROM flags GROUP BY ALL)
SELECT lang, (row_number() OVER (PARTITION BY lang ORDER BY bucket) - 1)::BIGINT AS tick, bucket, positive, negative FROM b
"""
LEXICON_WORD_USAGE_SQL = f"""
WITH {_FLAGS_CTE}
SELECT word, p::INTEGER AS positive, n::INTEGER AS negative, coalesce(uses, 0)::BIGINT AS occurrences
FROM lex LEFT JOIN (SELECT token, count(*) AS uses FROM flags GROUP BY token) ON token = word
"""
SUGGEST_LEXICON_WORDS_SQL = f"""
WITH {_FLAGS_CTE},
sides AS (SELECT rid, sign(sum(positive) - sum(negative)) AS side FROM flags GROUP BY rid HAVING side <> 0),
texts AS (SELECT count(*) FILTER (side > 0) AS p, count(*) FILTER (side < 0) AS n FROM sides),
words AS (SELECT DISTINCT rid, token AS word FROM flags WHERE token <> '' AND positive + negative = 0),
c AS (SELECT word, count(*) FILTER (side > 0) AS p, count(*) FILTER (side < 0) AS n FROM words JOIN sides USING (rid) GROUP BY word)
SELECT word, c.p, c.n,
       (ln((c.p + 0.5) / (texts.p - c.p + 0.5)) - ln((c.n + 0.5) / (texts.n - c.n + 0.5))) / sqrt(1 / (c.p + 0.5) + 1 / (c.n + 0.5)) AS score
FROM c, texts
"""
