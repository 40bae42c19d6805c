"""Jobs over the stored post log: filters, text cutting, hashtag counts and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflux.functions.text import split_lines, strip_non_ascii as strip_text, tokenize
from postflux.functions.time import floor_time
from postflux.operators import filters, hashtags as tags
from postflux.operators.events import tag_events
from postflux.sources.tables import read_table


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "post_log")


# ---------------------------------------------------------------- filters

def filter_language(spark: SparkSession, folder: str) -> DataFrame:
    """Posts written in English (``lang`` exactly ``en``)."""
    return filters.filter_language(_posts(spark, folder))


def filter_bbox(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose point lies in the box (-74, 40, -73, 41), edges included."""
    return filters.filter_bbox(_posts(spark, folder))


def filter_track(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose text mentions ``#``."""
    return filters.filter_track(_posts(spark, folder))


def filter_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The subscription filter: English and (inside the box or mentioning ``#``)."""
    return filters.filter_posts(_posts(spark, folder))


def filter_posts_all(spark: SparkSession, folder: str) -> DataFrame:
    """The strict subscription filter: English, inside the box and mentioning ``#``."""
    return filters.filter_posts(_posts(spark, folder), combine="all")


_POSTS_COLUMNS = "post_id, user_id, ts, received_at, lang, lon, lat, text"
FILTER_LANGUAGE_SQL = f"SELECT {_POSTS_COLUMNS} FROM post_log WHERE lang = 'en'"
FILTER_BBOX_SQL = (
    f"SELECT {_POSTS_COLUMNS} FROM post_log "
    "WHERE lon BETWEEN -74 AND -73 AND lat BETWEEN 40 AND 41"
)
FILTER_TRACK_SQL = f"SELECT {_POSTS_COLUMNS} FROM post_log WHERE contains(text, '#')"
FILTER_POSTS_SQL = (
    f"SELECT {_POSTS_COLUMNS} FROM post_log WHERE lang = 'en' AND "
    "(coalesce(lon BETWEEN -74 AND -73 AND lat BETWEEN 40 AND 41, false) OR coalesce(contains(text, '#'), false))"
)
FILTER_POSTS_ALL_SQL = (
    f"SELECT {_POSTS_COLUMNS} FROM post_log WHERE lang = 'en' AND "
    "lon BETWEEN -74 AND -73 AND lat BETWEEN 40 AND 41 AND contains(text, '#')"
)


# ---------------------------------------------------------------- text cutting

def split_post_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's text cut into the lines the text relay frames."""
    posts = _posts(spark, folder).where(F.col("text").isNotNull())
    return posts.select("post_id", F.posexplode(split_lines("text")).alias("pos0", "line")).select(
        "post_id", (F.col("pos0") + 1).cast("int").alias("line_no"), "line"
    )


def tokenize_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's text split into tokens at single spaces, empty tokens kept."""
    posts = _posts(spark, folder).where(F.col("text").isNotNull())
    return posts.select("post_id", F.posexplode(tokenize("text")).alias("pos0", "token")).select(
        "post_id", (F.col("pos0") + 1).cast("int").alias("pos"), "token"
    )


def strip_non_ascii(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's text with every non-ASCII character deleted."""
    return _posts(spark, folder).select("post_id", strip_text("text").alias("text"))


TOKENIZE_POSTS_SQL = """
SELECT post_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token
FROM (SELECT post_id, string_split(text, ' ') AS toks FROM post_log WHERE text IS NOT NULL)
"""
STRIP_NON_ASCII_SQL = (
    "SELECT post_id, regexp_replace(text, '[^\\x00-\\x7F]', '', 'g') AS text FROM post_log"
)


# ---------------------------------------------------------------- hashtags

def hashtag_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every hashtag occurrence with the post id of its row."""
    return tags.hashtag_occurrences(_posts(spark, folder), keep=["post_id"])


def hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every hashtag across the stored posts."""
    return tags.hashtag_counts(_posts(spark, folder))


def top_hashtags(spark: SparkSession, folder: str, k: int = tags.TOP_K) -> DataFrame:
    """The ``k`` most frequent hashtags with their rank."""
    return tags.top_k(tags.hashtag_counts(_posts(spark, folder)), k)


def top_hashtag_payload(spark: SparkSession, folder: str) -> DataFrame:
    """The top 8 packed as aligned ``words``/``counts`` lists and their JSON ``payload``."""
    return tags.snapshot_payload(top_hashtags(spark, folder))


def hashtag_counts_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtag occurrences per one-minute window of creation time."""
    posts = _posts(spark, folder).select(floor_time("ts", 60).alias("minute"), "text")
    return tags.hashtag_counts(posts, by=["minute"])


def top_hashtags_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """The top 8 hashtags of each one-minute window of creation time."""
    return tags.top_k_per_group(hashtag_counts_per_minute(spark, folder), ["minute"])


def top_hashtags_per_language(spark: SparkSession, folder: str) -> DataFrame:
    """The top 8 hashtags within each post language (null language is its own group)."""
    counts = tags.hashtag_counts(_posts(spark, folder), by=["lang"])
    return tags.top_k_per_group(counts, ["lang"])


def filtered_top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Batch form of the trending job: top 8 among posts passing the subscription filter."""
    kept = filters.filter_posts(_posts(spark, folder))
    return tags.top_k(tags.hashtag_counts(kept))


def bucket_post_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per one-second bucket of creation time."""
    posts = _posts(spark, folder)
    return posts.groupBy(floor_time("ts", 1).alias("bucket")).agg(F.count(F.lit(1)).alias("posts"))


# Hashtag occurrences of the post log (pieces between spaces, CRs and LFs that contain '#').
_TAGS_CTE = """
tags AS (
  SELECT * FROM (
    SELECT post_id, lang, ts, unnest(string_split_regex(text, '[ \\r\\n]')) AS tag
    FROM post_log WHERE text IS NOT NULL)
  WHERE contains(tag, '#'))
"""
_MINUTE = "to_timestamp((epoch_us(ts) // 60000000) * 60)"

HASHTAG_TOKENS_SQL = f"WITH {_TAGS_CTE} SELECT post_id, tag FROM tags"
HASHTAG_COUNTS_SQL = f"WITH {_TAGS_CTE} SELECT tag, count(*)::BIGINT AS counts FROM tags GROUP BY tag"
TOP_HASHTAGS_SQL = f"""
WITH {_TAGS_CTE}, c AS (SELECT tag, count(*)::BIGINT AS counts FROM tags GROUP BY tag)
SELECT CAST(row_number() OVER (ORDER BY counts DESC, tag) AS INTEGER) AS rank, tag, counts
FROM c ORDER BY counts DESC, tag LIMIT 8
"""
TOP_HASHTAG_PAYLOAD_SQL = f"""
WITH {_TAGS_CTE}, c AS (SELECT tag, count(*)::BIGINT AS counts FROM tags GROUP BY tag),
t AS (SELECT tag, counts FROM c ORDER BY counts DESC, tag LIMIT 8),
p AS (SELECT coalesce(list(tag ORDER BY counts DESC, tag), []) AS words,
             coalesce(list(counts ORDER BY counts DESC, tag), [])::BIGINT[] AS counts FROM t)
SELECT words, counts, to_json({{'sWords': words, 'sCounts': counts}})::VARCHAR AS payload FROM p
"""
HASHTAG_COUNTS_PER_MINUTE_SQL = f"""
WITH {_TAGS_CTE}
SELECT {_MINUTE} AS minute, tag, count(*)::BIGINT AS counts FROM tags GROUP BY 1, 2
"""
TOP_HASHTAGS_PER_MINUTE_SQL = f"""
WITH {_TAGS_CTE}, c AS (SELECT {_MINUTE} AS minute, tag, count(*)::BIGINT AS counts FROM tags GROUP BY 1, 2),
r AS (SELECT minute, CAST(row_number() OVER (PARTITION BY minute ORDER BY counts DESC, tag) AS INTEGER) AS rank,
             tag, counts FROM c)
SELECT * FROM r WHERE rank <= 8
"""
TOP_HASHTAGS_PER_LANGUAGE_SQL = f"""
WITH {_TAGS_CTE}, c AS (SELECT lang, tag, count(*)::BIGINT AS counts FROM tags GROUP BY 1, 2),
r AS (SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY counts DESC, tag) AS INTEGER) AS rank,
             tag, counts FROM c)
SELECT * FROM r WHERE rank <= 8
"""
FILTERED_TOP_HASHTAGS_SQL = f"""
WITH kept AS ({FILTER_POSTS_SQL}),
tags AS (
  SELECT * FROM (SELECT unnest(string_split_regex(text, '[ \\r\\n]')) AS tag FROM kept WHERE text IS NOT NULL)
  WHERE contains(tag, '#')),
c AS (SELECT tag, count(*)::BIGINT AS counts FROM tags GROUP BY tag)
SELECT CAST(row_number() OVER (ORDER BY counts DESC, tag) AS INTEGER) AS rank, tag, counts
FROM c ORDER BY counts DESC, tag LIMIT 8
"""
BUCKET_POST_COUNTS_SQL = (
    "SELECT to_timestamp(epoch_us(ts) // 1000000) AS bucket, count(*)::BIGINT AS posts FROM post_log GROUP BY 1"
)
SPLIT_POST_LINES_SQL = """
SELECT post_id, CAST(generate_subscripts(ls, 1) AS INTEGER) AS line_no, unnest(ls) AS line
FROM (SELECT post_id,
             string_split_regex(regexp_replace(text, '\\r$', ''), '\\r\\n|\\r|\\n') AS ls
      FROM post_log WHERE text IS NOT NULL)
"""


# A delivery stored more than this many seconds after the post was created counts as late.
LATE_AFTER_SECONDS = 60


def arrival_delay_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute of creation time: deliveries, late deliveries and the longest delay in seconds.

    Shows how far behind creation time posts arrive, which bounds how long an
    event-time bucket keeps changing.
    """
    posts = _posts(spark, folder)
    delay = F.unix_micros("received_at") - F.unix_micros("ts")
    return posts.groupBy(floor_time("ts", 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(delay > LATE_AFTER_SECONDS * 1_000_000, 1)).alias("late_posts"),
        (F.max(delay) / 1_000_000).cast("double").alias("max_delay_seconds"),
    )


ARRIVAL_DELAY_PER_MINUTE_SQL = f"""
SELECT {_MINUTE} AS minute, count(*)::BIGINT AS posts,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 60000000)::BIGINT AS late_posts,
       (max(epoch_us(received_at) - epoch_us(ts)) / 1000000.0)::DOUBLE AS max_delay_seconds
FROM post_log GROUP BY 1
"""


def related_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """For each hashtag, the 8 others used most often in the same posts, to see which belong to one event."""
    return tags.related_tags(_posts(spark, folder))


def hashtag_events(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtags that belong to one event, and how many tags and posts the event has."""
    return tag_events(_posts(spark, folder))


def hashtag_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Posts, authors and busiest author of each hashtag, to tell trends from one account's flood."""
    return tags.tag_authors(_posts(spark, folder))


_POST_TAGS_CTE = """
held AS (
  SELECT DISTINCT post_id, user_id, r, tag
  FROM (SELECT post_id, user_id, r, unnest(string_split_regex(text, '[ \\r\\n]')) AS tag
        FROM (SELECT *, row_number() OVER () AS r FROM post_log))
  WHERE contains(tag, '#'))
"""
RELATED_HASHTAGS_SQL = f"""
WITH {_POST_TAGS_CTE},
pairs AS (SELECT a.tag, b.tag AS related, count(DISTINCT a.post_id)::BIGINT AS posts
          FROM held a JOIN held b ON a.r = b.r AND a.tag <> b.tag GROUP BY 1, 2),
ranked AS (SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY posts DESC, related)::INTEGER AS rank, related, posts
           FROM pairs)
SELECT * FROM ranked WHERE rank <= 8
"""
HASHTAG_AUTHORS_SQL = f"""
WITH {_POST_TAGS_CTE},
per_author AS (SELECT tag, user_id, count(DISTINCT post_id) AS n FROM held GROUP BY 1, 2),
best AS (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY n DESC, user_id) AS place FROM per_author),
totals AS (SELECT tag, count(DISTINCT post_id)::BIGINT AS posts, count(DISTINCT user_id)::BIGINT AS authors FROM held GROUP BY 1)
SELECT tag, posts, authors, user_id AS top_author, n::BIGINT AS top_author_posts
FROM totals JOIN best USING (tag) WHERE place = 1
"""
HASHTAG_EVENTS_SQL = """
WITH RECURSIVE held AS (
  SELECT DISTINCT rid, post_id, tag FROM (
    SELECT rid, post_id, unnest(string_split_regex(text, '[ \\r\\n]')) AS tag
    FROM (SELECT row_number() OVER () AS rid, post_id, text FROM post_log))
  WHERE contains(tag, '#')),
sizes AS (SELECT tag, count(DISTINCT post_id) AS posts FROM held GROUP BY tag),
shared AS (SELECT x.tag AS a, y.tag AS b, count(DISTINCT x.post_id) AS n
           FROM held x JOIN held y ON x.rid = y.rid AND x.tag <> y.tag GROUP BY ALL),
links AS (SELECT a, b FROM shared JOIN sizes s ON s.tag = a JOIN sizes t ON t.tag = b
          WHERE n >= 0.5 * greatest(s.posts, t.posts)),
reach AS (SELECT a AS tag, a AS other FROM links UNION SELECT reach.tag, b FROM reach JOIN links ON a = other),
roots AS (SELECT tag, min(other) AS root FROM reach GROUP BY tag),
events AS (SELECT root, arg_min(tag, {'n': -posts, 'tag': tag}) AS event, count(*) AS event_tags
           FROM roots JOIN sizes USING (tag) GROUP BY root),
spread AS (SELECT root, count(DISTINCT post_id) AS event_posts FROM roots JOIN held USING (tag) GROUP BY root)
SELECT event, tag, posts, event_tags, event_posts
FROM roots JOIN sizes USING (tag) JOIN events USING (root) JOIN spread USING (root)
"""
