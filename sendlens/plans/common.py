"""Inputs and defaults shared by the jobs."""

from __future__ import annotations

import datetime as dt

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlens.sources.landed import latest_landing, read_landed
from sendlens.sources.warehouse import Warehouse
from sendlens.session import fresh_location

# The half-year report range the standard jobs run over.
REPORT_START = dt.date(2025, 1, 1)
REPORT_END = dt.date(2025, 6, 30)


def landed(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_landed(spark, base, name)


# Gives a landed table by its name; jobs that look at the past get one that hides later rows.
Tables = Callable[[str], DataFrame]
# When the rows of a landed table landed. Tables not listed are rules, valid at any time.
LANDED_AT = {"marketing_events": "received_at", "campaign_records": "landed_at", "flow_records": "landed_at",
             "metric_records": "landed_at"}


def tables_as_of(spark: SparkSession, base: str, end: dt.date | None = None) -> Tables:
    """The landed tables under ``base`` as they stood when the day ``end`` began; whole without ``end``."""
    def table(name: str) -> DataFrame:
        df = read_landed(spark, base, name)
        if end is None or name not in LANDED_AT:
            return df
        return df.where(F.col(LANDED_AT[name]) < F.lit(dt.datetime.combine(end, dt.time())))
    return table


def latest(spark: SparkSession, base: str, name: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Latest-landed record per id of a landed record table, as :func:`latest_records` gives it."""
    return latest_records(read_landed(spark, base, name), columns)


def latest_records(df: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Latest-landed record per id of a landed record table.

    ``columns`` limits the record to what the caller reads, so the scan and
    the aggregation carry no unused fields (the aggregation keeps whole rows,
    which the optimizer cannot prune by itself).
    """
    if columns is not None:
        df = df.select("id", "landed_at", *[c for c in columns if c not in ("id", "landed_at")])
    return latest_landing(df)


def fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """An empty warehouse in a new folder under the shared root."""
    return Warehouse(spark, fresh_location(spark, label))
