"""Starting, draining, bounding and stopping streaming queries."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

log = logging.getLogger(__name__)


def _raise_if_failed(query: StreamingQuery) -> StreamingQuery:
    error = query.exception()
    if error is not None:
        raise error
    return query


def run_available(writer: DataStreamWriter, timeout: float | None = None) -> StreamingQuery:
    """Process everything available now, in as many batches as the source limits allow, then stop."""
    query = writer.trigger(availableNow=True).start()
    if timeout is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout):
        stop_gracefully(query)
    return _raise_if_failed(query)


def stop_gracefully(query: StreamingQuery, poll: float = 0.05) -> None:
    """Stop between batches: wait until no trigger is running, then stop.

    Whatever a stop interrupts is replayed from the checkpoint on restart.
    """
    while query.isActive and query.status.get("isTriggerActive"):
        time.sleep(poll)
    query.stop()


def run_for(writer: DataStreamWriter, seconds: float, trigger: str = "1 second") -> StreamingQuery:
    """Run with a processing-time trigger for ``seconds``, then process all input that has arrived, and stop."""
    query = writer.trigger(processingTime=trigger).start()
    query.awaitTermination(seconds)
    if query.isActive:
        stop_gracefully(query)
    _raise_if_failed(query)
    return run_available(writer)


def run_live(
    writers: Sequence[DataStreamWriter],
    stopped: Callable[[list[StreamingQuery]], bool] = lambda queries: False,
    trigger: str = "1 second",
    poll: float = 0.2,
) -> None:
    """Run queries side by side until ``stopped`` says so or the process is interrupted (Ctrl-C), then drain them.

    ``writers`` stand in the order of the data: what one writes, the next may read.
    After the stop each query reads all input that had arrived by then, the first one first.
    A query that fails ends the others and raises its error.
    """
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(processingTime=trigger).start())
        while not stopped(queries) and all(q.isActive for q in queries):
            time.sleep(poll)
    except KeyboardInterrupt:
        log.info("interrupted: reading what has arrived, then stopping")
    finally:
        for query in queries:
            stop_gracefully(query)
    for query in queries:
        _raise_if_failed(query)
    for writer in writers:
        run_available(writer)


def run_until_batches(writer: DataStreamWriter, batches: int, timeout: float | None = None, poll: float = 0.05) -> StreamingQuery:
    """Run until ``batches`` micro-batches have completed (or the input is drained), then stop.

    Used to interrupt a job part-way; the stop may land in the middle of the
    next batch, which the checkpoint replays on restart.  With ``timeout``
    (seconds), a job that has not come that far by then is stopped with an error.
    """
    query = writer.trigger(availableNow=True).start()
    deadline = time.monotonic() + timeout if timeout is not None else float("inf")
    while query.isActive:
        progress = query.lastProgress
        if progress is not None and progress.get("batchId", -1) + 1 >= batches:
            break
        if time.monotonic() > deadline:
            query.stop()
            raise TimeoutError(f"fewer than {batches} batches within {timeout} seconds")
        time.sleep(poll)
    if query.isActive:
        query.stop()
    return _raise_if_failed(query)
