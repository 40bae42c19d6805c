"""Time bucketing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-long tumbling bucket holding ``ts`` (epoch aligned, UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    unit = int(seconds) * 1_000_000
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit)))
