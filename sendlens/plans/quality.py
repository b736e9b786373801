"""Rule-break reports of the batches the loads would store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlens.functions.times import utc_timestamp
from sendlens.operators import records as rec
from sendlens.operators.constraints import REPORT_COLUMNS, violations
from sendlens.plans import sqlparts as q
from sendlens.plans.common import landed, latest
from sendlens.sources.catalog import TABLES

CAMPAIGN_TEXT = ("id", "name", "subject", "status", "status_label", "message_type", "template_id")


def campaign_constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    """Null keys and over-long text in the campaign batch a load would store."""
    batch = rec.campaign_rows(latest(spark, base, "campaign_records"))
    return violations(batch, ("id",), (), {c: 255 for c in CAMPAIGN_TEXT})


def audience_constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    """Null and repeated keys and over-long text in the include and exclude batches."""
    records = latest(spark, base, "campaign_records")
    out = None
    for kind, table in (("include", "campaign_includes"), ("exclude", "campaign_excludes")):
        spec = TABLES[table]
        v = violations(rec.audience_rows(records, kind), spec.keys, spec.required, spec.text_limits())
        v = v.withColumn("column_name", F.concat(F.lit(f"{table}."), F.col("column_name")))
        out = v if out is None else out.unionByName(v)
    return out.select(*REPORT_COLUMNS)


def flow_constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    """Missing names or creation times and over-long text in the flow batch."""
    spec = TABLES["flows"]
    batch = rec.flow_rows(latest(spark, base, "flow_records"))
    return violations(batch, spec.keys, spec.required, spec.text_limits())


def template_constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    """Repeated ids, missing values and over-long text in the incoming template batch."""
    batch = landed(spark, base, "template_records").select(
        "id", "name", "html",
        utc_timestamp("updated").alias("updated"), utc_timestamp("created").alias("created"),
    )
    return violations(batch, ("id",), ("name", "updated", "created", "html"), {"id": 20, "name": 255})


# ---- the same results in SQL ---------------------------------------------

def violations_sql(batch: str, keys: tuple[str, ...], required: tuple[str, ...],
                   limits: dict[str, int], prefix: str = "") -> str:
    """Rule-break report of a batch query, in SQL."""
    kv = "concat_ws('|', " + ", ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in keys) + ")"
    nulls = ", ".join(f"CASE WHEN {c} IS NULL THEN '{prefix}{c}' END"
                      for c in list(keys) + [c for c in required if c not in keys])
    longs = ", ".join(f"CASE WHEN length({c}) > {n} THEN '{prefix}{c}' END" for c, n in limits.items())
    return (
        f"WITH b AS (SELECT *, {kv} AS kv FROM ({batch})) "
        f"SELECT 'duplicate_key' AS rule, '{prefix}{','.join(keys)}' AS column_name, kv AS key_value, "
        f"count(*) AS \"rows\" FROM b GROUP BY {', '.join(keys)}, kv HAVING count(*) > 1 "
        f"UNION ALL SELECT 'null_required', c, kv, count(*) FROM (SELECT kv, unnest([{nulls}]) AS c FROM b) "
        f"WHERE c IS NOT NULL GROUP BY ALL "
        f"UNION ALL SELECT 'too_long', c, kv, count(*) FROM (SELECT kv, unnest([{longs}]) AS c FROM b) "
        f"WHERE c IS NOT NULL GROUP BY ALL"
    )


CAMPAIGN_CONSTRAINT_VIOLATIONS_SQL = violations_sql(
    f"SELECT * FROM {q.latest('campaign_records')}", ("id",), (), {c: 255 for c in CAMPAIGN_TEXT})

_AUDIENCE_TEXT = {c: 255 for c in ("campaign_id", "object", "id", "name", "list_type", "folder")}
AUDIENCE_CONSTRAINT_VIOLATIONS_SQL = " UNION ALL ".join(
    "SELECT * FROM (" + violations_sql(
        f"SELECT r.id AS campaign_id, a.object, a.id, a.name, a.list_type, a.folder FROM "
        f"(SELECT id, unnest({col}) AS a FROM {q.latest('campaign_records')}) r",
        ("campaign_id", "id"), ("object",), _AUDIENCE_TEXT, prefix=f"{table}.") + ")"
    for col, table in (("lists", "campaign_includes"), ("excluded_lists", "campaign_excludes"))
)

FLOW_CONSTRAINT_VIOLATIONS_SQL = violations_sql(
    f"SELECT id, name, object, status, {q.utc('created')} AS created FROM {q.latest('flow_records')}",
    ("id",), ("name", "created"), {c: 255 for c in ("id", "name", "object", "status")})

TEMPLATE_CONSTRAINT_VIOLATIONS_SQL = violations_sql(
    f"SELECT id, name, html, {q.utc('updated')} AS updated, {q.utc('created')} AS created FROM template_records",
    ("id",), ("name", "updated", "created", "html"), {"id": 20, "name": 255})
