"""The whole sync leaves every table unchanged when run again over the same landings."""

from sendlens.plans.calendar import DATE_DIMENSION, build_calendar
from sendlens.plans.common import fresh_warehouse, landed
from sendlens.plans.refresh import refresh, stored_facts
from sendlens.sources.catalog import TABLES
from support import rows_of_spark, same_rows

SYNCED = ["flows", "flow_metrics", "campaigns", "campaign_includes", "campaign_excludes", "campaign_metrics"]


def snapshot(wh):
    return {t: rows_of_spark(wh.read(TABLES[t])) for t in SYNCED}


def test_refresh_is_idempotent(spark, small):
    wh = fresh_warehouse(spark, "refresh_test")
    refresh(spark, small, wh)
    first = snapshot(wh)
    assert all(first[t] for t in ("flows", "campaigns", "campaign_metrics"))
    refresh(spark, small, wh)
    second = snapshot(wh)
    for t in SYNCED:
        assert same_rows(first[t], second[t]), t
    facts = stored_facts(wh)
    assert facts.count() == len(first["flow_metrics"]) + len(first["campaign_metrics"])


def test_calendar_is_built_once(spark, small):
    wh = fresh_warehouse(spark, "calendar_test")
    events = landed(spark, small, "marketing_events")
    build_calendar(wh, events)
    files = sorted(wh.read(DATE_DIMENSION).inputFiles())
    build_calendar(wh, events)
    assert sorted(wh.read(DATE_DIMENSION).inputFiles()) == files
    assert wh.read(DATE_DIMENSION).count() == 10958


def test_command_line_builds_the_calendar(spark, small):
    from sendlens.__main__ import main
    from sendlens.session import fresh_location
    from sendlens.sources.warehouse import Warehouse

    location = fresh_location(spark, "command_line")
    main(["calendar", small, location])
    assert Warehouse(spark, location).read(DATE_DIMENSION).count() == 10958
