"""Run a SQL query on every micro-batch of a stream and pass the result on.

The batch is exposed as a temporary view of the batch's own session, the
user's SQL runs on it, and the result goes to a sink function together with
the batch id.  The batch is cached and counted first, so a stateful upstream
aggregation is always consumed in full even if the SQL reads only part of it.
With ``on_error="report"`` a failing batch is logged and recorded under the
error folder, and the stream carries on; with ``"raise"`` it stops the query.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

Sink = Callable[[DataFrame, int], None]


def reported(handle: Sink, on_error: str = "raise", error_sink: Sink | None = None) -> Sink:
    """``handle`` with its errors raised, or (``"report"``) logged and given to ``error_sink`` as a row."""
    if on_error not in ("raise", "report"):
        raise ValueError("on_error must be 'raise' or 'report'")

    def guarded(batch: DataFrame, batch_id: int) -> None:
        try:
            handle(batch, batch_id)
        except Exception as error:
            if on_error == "raise":
                raise
            log.error("batch %s failed: %s", batch_id, error)
            if error_sink is not None:
                report = batch.sparkSession.createDataFrame([(batch_id, str(error))], "batch_id bigint, error string")
                error_sink(report, batch_id)

    return guarded


def batch_sql(
    sql: str,
    sink: Sink,
    view: str = "batch",
    on_error: str = "raise",
    error_sink: Sink | None = None,
    consume: bool = True,
) -> Sink:
    """A ``foreachBatch`` function that runs ``sql`` over each batch (as ``view``).

    ``consume=False`` skips caching and counting the batch first, for callers
    whose query reads every row anyway (an aggregate over the whole batch).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist(StorageLevel.MEMORY_AND_DISK) if consume else batch
        try:
            if consume:
                cached.count()
            cached.createOrReplaceTempView(view)
            sink(cached.sparkSession.sql(sql), batch_id)
        finally:
            if consume:
                cached.unpersist()

    return reported(handle, on_error, error_sink)
