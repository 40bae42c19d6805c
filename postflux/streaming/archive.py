"""A lasting archive of a topic's messages, each kept once.

A broker keeps records only for a while, and producers send some of them again.  Records with
the same partition, key, value and timestamp are one message.  Each batch folds its own copies; copies in
different batches meet when stored folders are merged, and at the latest when the archive is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflux.streaming.sinks import HistoryTable

ARCHIVE_SCHEMA = "partition int, offset bigint, timestamp timestamp, arrived_at timestamp, key binary, value binary, copies bigint"


def _messages(records: DataFrame) -> DataFrame:
    """One row per message: that of its lowest offset, with the number of its ``copies``."""
    first = F.min(F.struct("offset", "arrived_at")).alias("first")
    rest = [F.max("batch_id").alias("batch_id")] if "batch_id" in records.columns else []
    same = records.groupBy("partition", "key", "value", "timestamp").agg(first, F.sum("copies").alias("copies"), *rest)
    return same.select("partition", "first.offset", "timestamp", "first.arrived_at", "key", "value", "copies", *["batch_id"][: len(rest)])


def archive_writer(records: DataFrame, checkpoint: str, archive: str):
    """Writer that adds the messages of ``records`` (with ``arrived_at``) to the table ``archive``."""
    table = HistoryTable(archive, combine=_messages)

    def append(batch: DataFrame, batch_id: int) -> None:
        table.append(_messages(batch.withColumn("copies", F.lit(1))), batch_id)

    return records.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archived messages, each once, also while the archive is written or merged."""
    return _messages(HistoryTable(archive).read(spark, ARCHIVE_SCHEMA)).drop("batch_id")
