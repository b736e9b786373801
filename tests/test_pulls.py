"""Flows are replaced from complete pulls only."""

from sendlens.plans.common import fresh_warehouse
from sendlens.plans.pulls import replace_flows
from sendlens.sources.catalog import LANDED, TABLES

PAGE = "page int, total int, data array<" + LANDED["flow_records"].simpleString() + ">"


def flow(ident):
    return {"id": ident, "name": f"Flow {ident}", "object": "flow", "status": "live", "created": "2025-01-01 00:00:00"}


def test_a_lost_page_leaves_the_table_and_is_reported(spark):
    wh = fresh_warehouse(spark, "pulls")
    pages = lambda *rows: spark.createDataFrame(list(rows), PAGE)
    first, second = (0, 3, [flow("a"), flow("b")]), (1, 3, [flow("c")])
    stored = lambda: sorted(r.id for r in wh.read(TABLES["flows"]).collect())
    assert replace_flows(wh, pages(first, second, second), "one", 2) and stored() == ["a", "b", "c"]
    assert not replace_flows(wh, pages(first), "two", 2) and stored() == ["a", "b", "c"]
    assert not replace_flows(wh, pages(first, (1, 3, None)), "three", 2)
    assert not replace_flows(wh, pages(), "four", 2) and not replace_flows(wh, pages((5, 11, [flow("z")])), "five", 2)
    assert replace_flows(wh, pages((0, 1, [flow("d")])), "six", 2) and stored() == ["d"]
    refused = {(r.pull, r.missing_page) for r in wh.read(TABLES["refused_pulls"]).collect()}
    assert refused == {("two", 1), ("three", 1), ("four", 0)} | {("five", n) for n in range(5)}
