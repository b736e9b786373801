"""Versions of records over time: which name and status held from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ID = ["entity_kind", "entity_id"]
STATE = ["name", "status"]


def versions(landings: DataFrame) -> DataFrame:
    """One row per version of each record: its state, with ``valid_from`` and ``valid_to`` (null while it holds).

    ``landings`` holds ``entity_kind, entity_id, landed_at, name, status``. A version starts with the first landing
    and wherever name or status differ from the landing before. Repeated rows change nothing.
    """
    in_order = Window.partitionBy(*ID).orderBy("landed_at")
    state = F.struct(*STATE)
    before = F.lag(state).over(in_order)
    return landings.select(*ID, "landed_at", *STATE).distinct().withColumn("changed", before.isNull() | ~before.eqNullSafe(state)) \
        .where("changed").select(*ID, F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(in_order).alias("valid_to"), *STATE)


def continued(current: DataFrame, landings: DataFrame) -> DataFrame:
    """Versions to upsert when later ``landings`` arrive: the ``current`` ones, closed where they end, and new ones.

    A current version counts as a landing at its start. Landings from before that start were applied already, so a
    batch that is applied again changes nothing.
    """
    touched = current.join(landings.select(*ID).distinct(), ID, "left_semi")
    later = landings.join(touched.select(*ID, "valid_from"), ID, "left").where("valid_from is null or landed_at > valid_from")
    return versions(touched.withColumnRenamed("valid_from", "landed_at").drop("valid_to").unionByName(later.drop("valid_from")))
