"""Apply landed metric exports and campaign pages as files arrive.

Both streams upsert with a landing-order guard: a row only replaces a stored
one that landed earlier, so files arriving out of landing order, or landing
again, never roll a table back. The guard keeps ``(key, landed_at,
export_id)`` versions in a side table next to the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sendlens.operators import exports as ex
from sendlens.operators import records as rec
from sendlens.plans.campaign_store import AUDIENCE_TABLES, audience_batch, merge_campaign_rows
from sendlens.sources import fs
from sendlens.sources.catalog import TABLES, TableSpec
from sendlens.sources.landed import latest_landing
from sendlens.sources.warehouse import Warehouse, month_key

FACT_KEY = ["entity_kind", "entity_id", "date", "metric_id", "measure"]
EXPORT_VERSIONS = TableSpec(
    "export_fact_versions",
    T.StructType([
        T.StructField("entity_kind", T.StringType()), T.StructField("entity_id", T.StringType()),
        T.StructField("date", T.DateType()), T.StructField("metric_id", T.StringType()),
        T.StructField("measure", T.StringType()), T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("export_id", T.LongType()), T.StructField("values", T.DoubleType()),
    ]),
    tuple(FACT_KEY),
    month_of="date",
)
CAMPAIGN_VERSIONS = TableSpec(
    "campaign_versions",
    T.StructType([T.StructField("id", T.StringType()), T.StructField("landed_at", T.TimestampNTZType())]),
    ("id",),
)
AUDIENCE_VERSIONS = {
    kind: TableSpec(
        f"{table}_versions",
        T.StructType([T.StructField("campaign_id", T.StringType()), T.StructField("id", T.StringType()),
                      T.StructField("landed_at", T.TimestampNTZType())]),
        ("campaign_id", "id"),
    ) for kind, table in AUDIENCE_TABLES.items()
}


def _newer(batch: DataFrame, stored: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Rows of ``batch`` whose version beats the stored one for the same key, or that are new."""
    old = stored.select(*keys, F.struct(*order).alias("_old"))
    return batch.join(old, keys, "left").where(
        F.col("_old").isNull() | (F.struct(*order) > F.col("_old"))).drop("_old")


def apply_export_batch(wh: Warehouse, exports: DataFrame) -> None:
    """Apply one batch of landed exports: report rejects, then upsert newer facts."""
    wh.merge(ex.export_rejects(exports), TABLES["export_rejects"])
    pts = ex.export_points(exports)
    best = pts.groupBy(*FACT_KEY).agg(
        F.max_by(F.struct("landed_at", "export_id", "figure"), F.struct("landed_at", "export_id")).alias("v")
    ).select(*FACT_KEY, "v.landed_at", "v.export_id", F.col("v.figure").alias("values"))
    # One value per calendar month: only the versions of the months in the batch are read.
    months = [r[0] for r in best.select(month_key("date")).distinct().collect()]
    wins = _newer(best, wh.read(EXPORT_VERSIONS, months), FACT_KEY, ["landed_at", "export_id"])
    staged, path = wh.stage(wins, EXPORT_VERSIONS)
    try:
        for kind in ("campaign", "flow"):
            facts = staged.where(F.col("entity_kind") == kind).select(
                F.col("entity_id").alias(f"{kind}_id"), "date", "metric_id", "measure", "values")
            wh.merge(facts, TABLES[f"{kind}_metrics"])
        wh.merge(staged, EXPORT_VERSIONS)
    finally:
        fs.remove_tree(wh.spark, path)


def apply_campaign_batch(wh: Warehouse, records: DataFrame) -> None:
    """Upsert one batch of campaign records where they are newer than what is stored.

    Every record's audiences are stored, each as the newest record listing it has it, so the
    tables don't depend on which records arrive together.
    """
    newest, newest_path = wh.materialize(latest_landing(records), "campaign_batch")
    wins = _newer(newest, wh.read(CAMPAIGN_VERSIONS), ["id"], ["landed_at"])
    staged, path = wh.stage(wins.select("id", "landed_at"), CAMPAIGN_VERSIONS)
    try:
        winners = newest.join(staged.select("id"), "id", "left_semi")
        merge_campaign_rows(wh, rec.campaign_rows(winners))
        for kind in AUDIENCE_TABLES:
            _apply_audiences(wh, records, kind)
        wh.merge(staged, CAMPAIGN_VERSIONS)
    finally:
        fs.remove_tree(wh.spark, path)
        wh.discard(newest_path)


def _apply_audiences(wh: Warehouse, records: DataFrame, kind: str) -> None:
    keyed, bad = audience_batch(records, kind, versions=True)
    wh.quarantine(bad, AUDIENCE_TABLES[kind])
    key, versions = ["campaign_id", "id"], AUDIENCE_VERSIONS[kind]
    wins, path = wh.materialize(_newer(keyed, wh.read(versions), key, ["landed_at"]), "audience_batch")
    wh.merge(wins, TABLES[AUDIENCE_TABLES[kind]])
    wh.merge(wins, versions)
    wh.discard(path)


def run_stream(stream: DataFrame, apply, checkpoint: str, once: bool = True):
    """Feed each micro-batch of ``stream`` to ``apply(warehouse_batch)``; stop when caught up if ``once``."""
    w = stream.writeStream.foreachBatch(lambda df, _id: apply(df)).option("checkpointLocation", checkpoint)
    q = (w.trigger(availableNow=True) if once else w).start()
    if once:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q
