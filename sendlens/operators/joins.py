"""Joins with dimensions that are broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a dimension (campaign windows, flow windows) that may be broadcast.
# At a few hundred bytes per row this stays within a few hundred MB.
BROADCAST_ROW_LIMIT = 1_000_000
# Rows of a small rule or catalog table (metric rules, metric names, pull times).
CATALOG_ROW_LIMIT = 100_000
# Tasks over which the events of one key are spread when a dimension is not broadcast.
SPREAD = 64


def sized_broadcast(dim: DataFrame, limit: int = CATALOG_ROW_LIMIT) -> DataFrame:
    """Return ``dim`` with a broadcast hint when it holds at most ``limit`` rows, else as it is."""
    return F.broadcast(dim) if dim.count() <= limit else dim


def join_dimension(events: DataFrame, dim: DataFrame, keys: list[str], limit: int | None = None,
                   spread: int = SPREAD) -> DataFrame:
    """Inner join of events (with ``event_id``) and a dimension, safe for keys with very many events.

    A dimension of at most ``limit`` rows is broadcast. A larger one is shuffled: every row
    is repeated ``spread`` times, and the events of a key go to one of the copies by a hash
    of their id, so no task gets all events of a key.
    """
    if dim.count() <= (BROADCAST_ROW_LIMIT if limit is None else limit):
        return events.join(F.broadcast(dim), keys)
    copies = dim.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long"))))
    dealt = events.withColumn("_copy", F.pmod(F.xxhash64("event_id"), F.lit(spread)).cast("long"))
    return dealt.join(copies, [*keys, "_copy"]).drop("_copy")
