"""Pieces of plain SQL (DuckDB dialect) that restate the job rules declaratively.

The jobs' SQL restatement is assembled from these pieces; the tests run it over
the same landed tables and compare its rows with the Spark jobs' rows.
"""

from __future__ import annotations


def utc(expr: str) -> str:
    """Landed time text as a UTC timestamp; text with an offset is converted."""
    t = f"trim({expr})"
    return (
        f"(CASE WHEN regexp_matches({t}, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$') "
        f"THEN make_timestamp(epoch_us(TRY_CAST({t} AS TIMESTAMPTZ))) "
        f"ELSE TRY_CAST({t} AS TIMESTAMP) END)"
    )


def latest(table: str, key: str = "id") -> str:
    """Latest-landed row per key."""
    return (
        f"(SELECT * FROM {table} "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY landed_at DESC) = 1)"
    )


TRACKED = (
    "(SELECT metric_id, attributed, list_contains(measures, 'count') AS has_count, "
    "list_contains(measures, 'value') AS has_value FROM metric_spec WHERE tracked)"
)

DISTINCT_EVENTS = "(SELECT DISTINCT ON (event_id) * FROM marketing_events)"


def attributed(entity: str) -> str:
    """Distinct tracked events with their campaign or flow, null ids dropped."""
    direct, attr, out = {
        "campaign": ("message", "attributed_message", "campaign_id"),
        "flow": ("flow", "attributed_flow", "flow_id"),
    }[entity]
    return (
        f"(SELECT e.event_id, e.ts, CAST(e.ts AS DATE) AS d, e.metric_id, e.amount, e.profile_id, "
        f"CASE WHEN s.attributed THEN e.{attr} ELSE e.{direct} END AS {out}, s.has_count, s.has_value "
        f"FROM {DISTINCT_EVENTS} e JOIN {TRACKED} s USING (metric_id) "
        f"WHERE (CASE WHEN s.attributed THEN e.{attr} ELSE e.{direct} END) IS NOT NULL)"
    )


def campaign_windows(start: str, end: str) -> str:
    """Eligible campaigns for a range, with their windows."""
    sent = utc("sent_at")
    return (
        f"(SELECT id AS campaign_id, CAST({sent} AS DATE) - 2 AS ws, CAST({sent} AS DATE) + 28 AS we "
        f"FROM {latest('campaign_records')} WHERE {sent} IS NOT NULL AND CAST({sent} AS DATE) "
        f"BETWEEN DATE '{start}' - 2 AND DATE '{end}' + 7)"
    )


def campaign_window_events(start: str, end: str) -> str:
    return (
        f"(SELECT a.* FROM {attributed('campaign')} a JOIN {campaign_windows(start, end)} w "
        f"USING (campaign_id) WHERE a.d BETWEEN w.ws AND w.we)"
    )


def flow_windows(start: str, end: str, include_partial: bool = False) -> str:
    created, updated = utc("created"), utc("updated")
    too_new = (f"{created} >= CAST(least(w.s + 30, DATE '{end}') + 1 AS TIMESTAMP)" if include_partial
               else f"{created} > CAST(w.s AS TIMESTAMP)")
    return (
        f"(SELECT f.id AS flow_id, w.s AS window_start, least(w.s + 30, DATE '{end}') AS window_end "
        f"FROM {latest('flow_records')} f, "
        f"(SELECT CAST(unnest(generate_series(DATE '{start}', DATE '{end}', INTERVAL 31 DAY)) AS DATE) AS s) w "
        f"WHERE NOT coalesce({too_new}, false) "
        f"AND NOT coalesce(lower(f.status) IN ('draft', 'archived') AND {updated} <= CAST(w.s AS TIMESTAMP), false))"
    )


def flow_window_events(start: str, end: str) -> str:
    return (
        f"(SELECT a.*, w.window_start FROM {attributed('flow')} a JOIN {flow_windows(start, end)} w "
        f"ON a.flow_id = w.flow_id AND a.d BETWEEN w.window_start AND w.window_end)"
    )


def facts(events: str, id_col: str) -> str:
    """Long positive facts from windowed events."""
    return (
        f"(WITH t AS (SELECT {id_col}, d, metric_id, any_value(has_count) AS hc, any_value(has_value) AS hv, "
        f"count(*) AS n, sum(amount) AS v FROM {events} GROUP BY {id_col}, d, metric_id) "
        f"SELECT {id_col}, d AS \"date\", metric_id, 'count' AS measure, CAST(n AS DOUBLE) AS \"values\" "
        f"FROM t WHERE hc AND n > 0 "
        f"UNION ALL SELECT {id_col}, d, metric_id, 'value', CAST(v AS DOUBLE) FROM t WHERE hv AND v > 0)"
    )


def campaign_facts(start: str, end: str) -> str:
    return facts(campaign_window_events(start, end), "campaign_id")


def flow_facts(start: str, end: str) -> str:
    return facts(flow_window_events(start, end), "flow_id")
