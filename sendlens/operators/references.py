"""Find stored ids that point at nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column of a stored table -> the table whose ``id`` it must name.
REFERENCES = {
    "campaign_metrics.campaign_id": "campaigns",
    "campaign_includes.campaign_id": "campaigns",
    "campaign_excludes.campaign_id": "campaigns",
    "flow_metrics.flow_id": "flows",
    "campaign_metrics.metric_id": "metrics",
    "flow_metrics.metric_id": "metrics",
    "campaigns.template_id": "templates",
}


def dangling_references(tables: dict[str, DataFrame], references: dict[str, str] = REFERENCES) -> DataFrame:
    """``reference, missing_id, rows``: values that the table they refer to lacks, and how many rows hold them.

    Every table is read once. Each row names the ids it refers to and the id it defines; these
    meet in one aggregation by table and id. They are counted per value first, so an id that
    very many rows refer to travels as a few partial counts. Null values refer to nothing.
    """
    stacked = None
    for name, rows in tables.items():
        uses = {ref: target for ref, target in references.items() if ref.split(".")[0] == name}
        mentions = [F.struct(F.lit(target).alias("target"), F.col(ref.split(".")[1]).alias("id"), F.lit(ref).alias("reference"))
                    for ref, target in uses.items()]
        if name in references.values():
            mentions.append(F.struct(F.lit(name).alias("target"), F.col("id"), F.lit(None).cast("string").alias("reference")))
        part = rows.select(F.inline(F.array(*mentions))).where("id IS NOT NULL")
        stacked = part if stacked is None else stacked.unionByName(part)
    counted = stacked.groupBy("target", "id", "reference").agg(F.count(F.lit(1)).alias("rows"))
    # At most one entry per declared reference is collected for an id.
    met = counted.groupBy("target", "id").agg(
        F.max(F.col("reference").isNull()).alias("defined"), F.collect_list(F.struct("reference", "rows")).alias("uses"))
    return met.where(~F.col("defined")).select("id", F.inline("uses")).select(
        "reference", F.col("id").alias("missing_id"), "rows")
