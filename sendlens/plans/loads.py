"""Loads of campaign, audience, flow and metric records into the warehouse, and merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from sendlens.operators import merge as mg
from sendlens.operators import records as rec
from sendlens.operators.joins import CATALOG_ROW_LIMIT, sized_broadcast
from sendlens.plans import sqlparts as q
from sendlens.plans.campaign_store import AUDIENCE_TABLES, CAMPAIGN_SPEC, merge_campaign_rows, store_audiences
from sendlens.plans.common import fresh_warehouse, landed, latest
from sendlens.sources.catalog import TABLES
from sendlens.sources.landed import latest_landing
from sendlens.sources.warehouse import Warehouse
from sendlens.streaming.replay import replay_by_day



# ---- audiences -------------------------------------------------------------

def campaign_includes(spark: SparkSession, base: str) -> DataFrame:
    """One row per included audience element of each campaign's latest record."""
    return rec.audience_rows(latest(spark, base, "campaign_records"), "include")


def campaign_excludes(spark: SparkSession, base: str) -> DataFrame:
    """One row per excluded audience element of each campaign's latest record."""
    return rec.audience_rows(latest(spark, base, "campaign_records"), "exclude")


def upsert_campaign_audiences(spark: SparkSession, base: str) -> DataFrame:
    """Stored include and exclude tables after upserting every campaign landing in order.

    Returned as one frame with a ``kind`` column (include or exclude).
    """
    wh = fresh_warehouse(spark, "campaign_audiences")
    store_audiences(wh, landed(spark, base, "campaign_records"))
    out = [wh.read(TABLES[t]).withColumn("kind", F.lit(k)) for k, t in AUDIENCE_TABLES.items()]
    cols = ["kind"] + TABLES["campaign_includes"].columns
    return out[0].select(*cols).unionByName(out[1].select(*cols))


# ---- campaigns -------------------------------------------------------------

def campaign_batch(records: DataFrame) -> DataFrame:
    """Latest record per id, flattened into the stored campaign columns."""
    return rec.campaign_rows(latest_landing(records))


def load_campaign_records(wh: Warehouse, records: DataFrame) -> None:
    """Upsert campaigns and their audiences; rows breaking key or length rules are quarantined.

    The audiences of a quarantined campaign are stored: they are valid rows of their own tables.
    """
    latest_records, path = wh.materialize(latest_landing(records), "latest_campaign_records")
    merge_campaign_rows(wh, rec.campaign_rows(latest_records))
    store_audiences(wh, latest_records)
    wh.discard(path)


def load_campaigns(spark: SparkSession, base: str) -> DataFrame:
    """Flatten landed campaign records and upsert campaigns with their audience tables."""
    wh = fresh_warehouse(spark, "load_campaigns")
    load_campaign_records(wh, landed(spark, base, "campaign_records"))
    return wh.read(CAMPAIGN_SPEC)


def _split_at(spark: SparkSession, base: str, cut: dt.date) -> tuple[DataFrame, DataFrame]:
    records = landed(spark, base, "campaign_records")
    at = F.lit(dt.datetime.combine(cut, dt.time()))
    return (campaign_batch(records.where(F.col("landed_at") < at)),
            campaign_batch(records.where(F.col("landed_at") >= at)))


def upsert_campaign_landings(spark: SparkSession, base: str, cut=dt.date(2025, 4, 1)) -> DataFrame:
    """Older landings as target, newer as source: matched rows take every source value."""
    target, source = _split_at(spark, base, cut)
    return mg.upsert(target, source, ["id"])


def insert_missing_campaigns(spark: SparkSession, base: str, cut=dt.date(2025, 4, 1)) -> DataFrame:
    """Older landings as target, newer as source: only ids the target lacks are added."""
    target, source = _split_at(spark, base, cut)
    return mg.insert_missing(target, source, ["id"])


def upsert_changed_campaigns(spark: SparkSession, base: str, cut=dt.date(2025, 4, 1),
                             compare=("status", "status_id")) -> DataFrame:
    """Conditional merge: update only when every compared column differs."""
    target, source = _split_at(spark, base, cut)
    return mg.upsert_changed(target, source, ["id"], list(compare))


def replay_campaign_landings(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the campaign table by upserting each landing day's batch in date order.

    Progress is the stored table itself plus a marker of the last applied
    day, so a stopped replay resumes after it. The batches of all days are
    written in one pass; applying a day then costs a small file, not a Spark job.
    """
    wh = fresh_warehouse(spark, "replay_campaigns")
    replay_by_day(wh, landed(spark, base, "campaign_records"))
    return wh.read(CAMPAIGN_SPEC)


# ---- flows and metric catalog --------------------------------------------

def load_flow_records(wh: Warehouse, records: DataFrame) -> int:
    """Replace the flows table; empty input is an error and leaves the table as it was."""
    return wh.replace(rec.flow_rows(latest_landing(records)), TABLES["flows"], allow_empty=False)


def load_flows(spark: SparkSession, base: str) -> DataFrame:
    """Turn landed flow records into the flows table, replacing it as a whole."""
    wh = fresh_warehouse(spark, "load_flows")
    load_flow_records(wh, landed(spark, base, "flow_records"))
    return wh.read(TABLES["flows"])


def load_metric_records(wh: Warehouse, records: DataFrame) -> int:
    """Replace the metrics table by the id and latest name of each metric."""
    return wh.replace(rec.metric_rows(latest_landing(records)), TABLES["metrics"])


def load_metric_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Keep metric id and latest name, replacing the stored metrics table."""
    wh = fresh_warehouse(spark, "metric_catalog")
    load_metric_records(wh, landed(spark, base, "metric_records"))
    return wh.read(TABLES["metrics"])


def metric_catalog_changes(spark: SparkSession, base: str) -> DataFrame:
    """Metrics added, removed or renamed between consecutive catalog pulls.

    Pull times are few, so numbering them is a small window; each pull's rows
    are then paired with the previous pull's by a full outer join on
    (pull, id), which shuffles the catalog rows once.
    """
    recs = landed(spark, base, "metric_records").select("id", "name", "landed_at").dropDuplicates(["id", "landed_at"])
    pulls = recs.select("landed_at").distinct().withColumn(
        "next_pull", F.lead("landed_at").over(Window.orderBy("landed_at"))
    )
    pulls = sized_broadcast(pulls, CATALOG_ROW_LIMIT)
    later = recs.join(pulls, "landed_at").select(
        F.col("landed_at").alias("pull"), "id", F.col("name").alias("new_name"))
    later = later.join(pulls.where(F.col("next_pull").isNotNull()).select(F.col("next_pull").alias("pull")),
                       "pull", "left_semi")
    earlier = recs.join(pulls, "landed_at").where(F.col("next_pull").isNotNull()).select(
        F.col("next_pull").alias("pull"), "id", F.col("name").alias("old_name"))
    j = later.join(earlier, ["pull", "id"], "full_outer")
    change = (F.when(F.col("old_name").isNull(), "added")
              .when(F.col("new_name").isNull(), "removed")
              .when(F.col("old_name") != F.col("new_name"), "renamed"))
    return j.select(
        F.col("pull").alias("landed_at"), "id", change.alias("change"), "old_name", "new_name"
    ).where(F.col("change").isNotNull())


def conflicting_audiences(spark: SparkSession, base: str) -> DataFrame:
    """Audiences a campaign's latest record both includes and excludes."""
    return rec.conflicting_audiences(latest(spark, base, "campaign_records"))


# ---- the same results in SQL ---------------------------------------------

_CAMPAIGN_COLUMNS_SQL = (
    "id, name, subject, status, status_label, status_id, coalesce(num_recipients, 0) AS num_recipients, "
    "CAST(CASE lower(trim(is_segmented)) WHEN 'true' THEN 1 WHEN 'false' THEN 0 END AS SMALLINT) AS is_segmented, "
    f"message_type, template_id, {q.utc('sent_at')} AS sent_at, {q.utc('send_time')} AS send_time"
)


def _audience_sql(col: str) -> str:
    return (
        f"SELECT id AS campaign_id, a.object, a.id, a.name, a.list_type, a.folder, a.person_count, "
        f"{q.utc('sent_at')} AS campaign_sent_at FROM (SELECT id, sent_at, unnest({col}) AS a "
        f"FROM {q.latest('campaign_records')})"
    )


CAMPAIGN_INCLUDES_SQL = _audience_sql("lists")
CAMPAIGN_EXCLUDES_SQL = _audience_sql("excluded_lists")

LOADED_CAMPAIGNS_SQL = (
    f"SELECT {_CAMPAIGN_COLUMNS_SQL} FROM {q.latest('campaign_records')} "
    "WHERE greatest(length(id), length(coalesce(name, '')), length(coalesce(subject, '')), "
    "length(coalesce(status, '')), length(coalesce(status_label, '')), "
    "length(coalesce(message_type, '')), length(coalesce(template_id, ''))) <= 255"
)

LOADED_FLOWS_SQL = (
    f"SELECT id, name, object, status, archived, {q.utc('created')} AS created, "
    f"{q.utc('updated')} AS updated FROM {q.latest('flow_records')}"
)

METRIC_CATALOG_SQL = f"SELECT id, name FROM {q.latest('metric_records')}"


def _side_sql(cond: str) -> str:
    return (f"(SELECT {_CAMPAIGN_COLUMNS_SQL} FROM (SELECT * FROM campaign_records WHERE {cond} "
            "QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1))")


_T = _side_sql("landed_at < TIMESTAMP '2025-04-01'")
_S = _side_sql("landed_at >= TIMESTAMP '2025-04-01'")

UPSERTED_CAMPAIGNS_SQL = (
    f"SELECT * FROM {_T} t WHERE id NOT IN (SELECT id FROM {_S}) UNION ALL SELECT * FROM {_S}"
)
INSERTED_MISSING_CAMPAIGNS_SQL = (
    f"SELECT * FROM {_T} UNION ALL SELECT * FROM {_S} s WHERE id NOT IN (SELECT id FROM {_T})"
)
CONFLICTING_AUDIENCES_SQL = (
    "WITH r AS " + q.latest("campaign_records") + ", "
    "i AS (SELECT id AS cid, a.id AS aid, a.name, p FROM (SELECT id, unnest(lists) AS a, "
    "unnest(range(1, len(lists) + 1)) AS p FROM r) WHERE a.id IS NOT NULL), "
    "e AS (SELECT id AS cid, a.id AS aid, a.name, p FROM (SELECT id, unnest(excluded_lists) AS a, "
    "unnest(range(1, len(excluded_lists) + 1)) AS p FROM r) WHERE a.id IS NOT NULL), "
    "fi AS (SELECT cid, aid, arg_min(name, p) AS n FROM i GROUP BY ALL), "
    "fe AS (SELECT cid, aid, arg_min(name, p) AS n FROM e GROUP BY ALL) "
    "SELECT fi.cid AS campaign_id, fi.aid AS audience_id, fi.n AS included_name, fe.n AS excluded_name "
    "FROM fi JOIN fe USING (cid, aid)"
)

METRIC_CATALOG_CHANGES_SQL = (
    "WITH r AS (SELECT DISTINCT id, name, landed_at FROM metric_records), "
    "p AS (SELECT landed_at, lead(landed_at) OVER (ORDER BY landed_at) AS nxt FROM (SELECT DISTINCT landed_at FROM r)), "
    "cur AS (SELECT r.landed_at AS pull, r.id, r.name FROM r WHERE r.landed_at IN (SELECT nxt FROM p)), "
    "prev AS (SELECT p.nxt AS pull, r.id, r.name FROM r JOIN p USING (landed_at) WHERE p.nxt IS NOT NULL), "
    "j AS (SELECT coalesce(cur.pull, prev.pull) AS landed_at, coalesce(cur.id, prev.id) AS id, "
    "prev.name AS old_name, cur.name AS new_name, cur.id IS NULL AS gone, prev.id IS NULL AS fresh "
    "FROM cur FULL OUTER JOIN prev ON cur.pull = prev.pull AND cur.id = prev.id) "
    "SELECT landed_at, id, CASE WHEN fresh THEN 'added' WHEN gone THEN 'removed' ELSE 'renamed' END AS change, "
    "old_name, new_name FROM j WHERE fresh OR gone OR old_name IS DISTINCT FROM new_name"
)

_DIFFERS = "coalesce(t.status <> s.status, false) AND coalesce(t.status_id <> s.status_id, false)"


def _changed_column_sql(c: str) -> str:
    if c == "id":
        return "coalesce(t.id, s.id) AS id"
    if c in ("status", "status_id"):
        return f"CASE WHEN t.id IS NULL THEN s.{c} ELSE t.{c} END AS {c}"
    return f"CASE WHEN t.id IS NULL OR (s.id IS NOT NULL AND {_DIFFERS}) THEN s.{c} ELSE t.{c} END AS {c}"


UPSERTED_CHANGED_CAMPAIGNS_SQL = (
    "SELECT " + ", ".join(_changed_column_sql(c) for c in CAMPAIGN_SPEC.columns)
    + f" FROM {_T} t FULL OUTER JOIN {_S} s ON t.id = s.id"
)


def _audience_versions_sql(col: str, kind: str) -> str:
    return (
        f"SELECT '{kind}' AS kind, id AS campaign_id, a.object, a.id, a.name, a.list_type, a.folder, a.person_count, "
        f"{q.utc('sent_at')} AS campaign_sent_at, landed_at, p FROM (SELECT id, sent_at, landed_at, "
        f"unnest({col}) AS a, unnest(range(1, len({col}) + 1)) AS p FROM campaign_records)"
    )


UPSERTED_AUDIENCES_SQL = (
    f"WITH v AS ({_audience_versions_sql('lists', 'include')} UNION ALL "
    f"{_audience_versions_sql('excluded_lists', 'exclude')}) "
    "SELECT kind, campaign_id, object, id, name, list_type, folder, person_count, campaign_sent_at FROM v "
    "WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY kind, campaign_id, id "
    "ORDER BY landed_at DESC, p DESC) = 1"
)
