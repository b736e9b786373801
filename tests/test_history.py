"""Versions of records: hand-worked changes, and equal results however the landings are split. The records are made up."""

import datetime as dt

from sendlens.plans.common import fresh_warehouse
from sendlens.plans.history import HISTORY, add_landings

SCHEMA = "entity_kind string, entity_id string, landed_at timestamp_ntz, name string, status string"


def day(n):
    return dt.datetime(2025, 1, n)


LANDINGS = [
    ("campaign", "a", day(1), "Spring", "draft"), ("campaign", "a", day(1), "Spring", "draft"), ("campaign", "a", day(2), "Spring", "draft"),
    ("campaign", "a", day(3), "Spring", "sent"), ("campaign", "a", day(4), "Spring", "draft"), ("campaign", "a", day(5), "spring", "draft"),
    ("flow", "a", day(2), "Welcome", None), ("flow", "a", day(3), "Welcome", None), ("flow", "a", day(4), None, None),
    ("campaign", "A", day(4), "Other", "sent"),
]
VERSIONS = {
    ("campaign", "a", day(1), day(3), "Spring", "draft"), ("campaign", "a", day(3), day(4), "Spring", "sent"),
    ("campaign", "a", day(4), day(5), "Spring", "draft"), ("campaign", "a", day(5), None, "spring", "draft"),
    ("flow", "a", day(2), day(4), "Welcome", None), ("flow", "a", day(4), None, None, None),
    ("campaign", "A", day(4), None, "Other", "sent"),
}


def stored(spark, *batches):
    wh = fresh_warehouse(spark, "history_test")
    for rows in batches:
        add_landings(wh, spark.createDataFrame(rows, SCHEMA))
    found = [tuple(r) for r in wh.read(HISTORY).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_versions_do_not_depend_on_the_split(spark):
    by_day = [[r for r in LANDINGS if r[2] == day(n)] for n in range(1, 6)]
    assert stored(spark, LANDINGS) == VERSIONS
    assert stored(spark, *by_day) == VERSIONS


def test_a_batch_applied_again_changes_nothing(spark):
    early = [r for r in LANDINGS if r[2] <= day(4)]
    assert stored(spark, early, early, LANDINGS, LANDINGS) == VERSIONS
