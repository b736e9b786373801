"""Replay landed campaign batches in landing-day order, resumably.

Each landing day is one batch: reduced to its latest row per id, flattened and
upserted on id. All batches are prepared in one pass over the records. After each day
its date is stored, so a stopped replay resumes with the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendlens.operators.records import campaign_rows
from sendlens.plans.campaign_store import merge_campaign_series
from sendlens.sources import fs
from sendlens.sources.landed import latest_landing
from sendlens.sources.warehouse import Warehouse


def _marker(wh: Warehouse, name: str) -> str:
    return f"{wh.location}/_progress/{name}"


def replay_by_day(wh: Warehouse, records: DataFrame, name: str = "replay_campaigns",
                  stop_after_days: int | None = None) -> int:
    """Apply landing days after the stored marker; return the number of days applied.

    ``stop_after_days`` ends the run early, as a stop would.
    """
    spark = wh.spark
    done = fs.read_text(spark, _marker(wh, name))
    day = F.to_date("landed_at")
    todo = records if done is None else records.where(day > F.lit(dt.date.fromisoformat(done.strip())))
    newest = latest_landing(todo.withColumn("landing_day", day.cast("string")), within=("landing_day",))
    number = 0
    for number, landing_day in enumerate(merge_campaign_series(wh, campaign_rows(newest, keep=("landing_day",)), "landing_day"), 1):
        fs.write_text(spark, _marker(wh, name), landing_day)
        if number == stop_after_days:
            break
    return number
