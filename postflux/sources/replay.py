"""Replay stored rows as a stream of arriving files.

A backfill runs a streaming job over history: the stored rows are laid out as
several files in arrival order, and a file stream picks them up a few at a
time (``maxFilesPerTrigger``), exactly as if they had arrived one after
another.  Rows are neither changed nor dropped; only their file layout is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stage_arrivals(rows: DataFrame, folder: str, files: int, order: str, fmt: str = "parquet") -> str:
    """Write ``rows`` under ``folder`` as ``files`` files, each holding a range of ``order``.

    Returns ``folder``.  The range split is sampled by Spark, so each file holds
    a contiguous stretch of arrivals without any row passing through the driver.
    """
    (
        rows.repartitionByRange(files, F.col(order))
        .sortWithinPartitions(order)
        .write.mode("errorifexists")
        .format(fmt)
        .save(folder)
    )
    return folder
