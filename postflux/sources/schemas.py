"""Fixed schemas of every input, so no job ever infers a schema from data."""

from pyspark.sql import types as T

# A parsed post as stored after ingest, one row per delivery.
POST_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("lang", T.StringType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("text", T.StringType()),
    ]
)

# One message of the filtered post feed as received.
FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("raw", T.StringType()),
    ]
)

# The record schema a message-topic consumer returns.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Topic records as an archive keeps them, with the time each one reached the broker.
LANDED_RECORD_SCHEMA = T.StructType([*TOPIC_RECORD_SCHEMA, T.StructField("arrived_at", T.TimestampType())])

# One line of the newline-framed text relay.
RELAY_LINE_SCHEMA = T.StructType(
    [
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# The two word lists, one row per line of their files.
LEXICON_SCHEMA = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("word", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "post_log": POST_SCHEMA,
    "feed_lines": FEED_LINE_SCHEMA,
    "topic_records": TOPIC_RECORD_SCHEMA,
    "landed_records": LANDED_RECORD_SCHEMA,
    "relay_lines": RELAY_LINE_SCHEMA,
    "lexicon_words": LEXICON_SCHEMA,
}
