"""Flatten landed campaign, audience, flow and metric records into stored-table rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendlens.functions.times import utc_timestamp
from sendlens.sources.catalog import AUDIENCE

AUDIENCE_FIELDS = AUDIENCE.fieldNames()
# Array column of a campaign record for each audience kind.
AUDIENCE_KINDS = {"include": "lists", "exclude": "excluded_lists"}


def campaign_rows(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The twelve campaign columns: text as landed, null recipients as 0,
    ``is_segmented`` as 1, 0 or null, and send times as UTC timestamps.
    Columns named by ``keep`` follow them."""
    seg = F.lower(F.trim(F.col("is_segmented")))
    return records.select(
        "id", "name", "subject", "status", "status_label",
        F.col("status_id").cast("int").alias("status_id"),
        F.coalesce(F.col("num_recipients"), F.lit(0)).cast("long").alias("num_recipients"),
        F.when(seg == "true", 1).when(seg == "false", 0).cast("smallint").alias("is_segmented"),
        "message_type", "template_id",
        utc_timestamp("sent_at").alias("sent_at"),
        utc_timestamp("send_time").alias("send_time"),
        *keep,
    )


def audience_rows(records: DataFrame, kind: str, with_position: bool = False) -> DataFrame:
    """One row per element of a campaign's included or excluded audiences.

    A null or empty array gives no rows; an element listed twice gives two.
    ``position`` (1-based) is kept when asked for, to order repeats.
    """
    col = AUDIENCE_KINDS[kind]
    extra = [c for c in ("landed_at",) if c in records.columns] if with_position else []
    exploded = records.select(
        F.col("id").alias("campaign_id"),
        utc_timestamp("sent_at").alias("campaign_sent_at"),
        *extra,
        F.posexplode(col).alias("position", "a"),
    )
    return exploded.select(
        "campaign_id", *[F.col(f"a.{f}").alias(f) for f in AUDIENCE_FIELDS], "campaign_sent_at",
        *(extra + [(F.col("position") + 1).alias("position")] if with_position else []),
    )


def flow_rows(records: DataFrame) -> DataFrame:
    """The seven flow columns with creation and update times parsed as UTC."""
    return records.select(
        "id", "name", "object", "status", "archived",
        utc_timestamp("created").alias("created"),
        utc_timestamp("updated").alias("updated"),
    )


def metric_rows(records: DataFrame) -> DataFrame:
    return records.select("id", "name")


def conflicting_audiences(latest_records: DataFrame) -> DataFrame:
    """Audiences a campaign both includes and excludes, with each side's first name."""
    inc = audience_rows(latest_records, "include", with_position=True).where(F.col("id").isNotNull())
    exc = audience_rows(latest_records, "exclude", with_position=True).where(F.col("id").isNotNull())

    def first_name(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("campaign_id", "id").agg(F.min_by("name", "position").alias(alias))

    return first_name(inc, "included_name").join(first_name(exc, "excluded_name"), ["campaign_id", "id"]).select(
        "campaign_id", F.col("id").alias("audience_id"), "included_name", "excluded_name"
    )
