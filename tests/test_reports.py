"""Reports without SQL restatement, checked against plain pandas computations of the same rules."""

import datetime as dt

import pandas as pd
import pytest

from sendlens.functions.kpis import KPIS
from sendlens.plans import metrics, reports
from sendlens.plans.common import landed

START, END = dt.date(2025, 1, 1), dt.date(2025, 6, 30)


def pdf(df) -> pd.DataFrame:
    return df.toPandas()


def kpi_frame(facts: pd.DataFrame, spec: pd.DataFrame, by: list[str]) -> pd.DataFrame:
    named = facts.merge(spec[["metric_id", "name"]], on="metric_id", how="left")
    out = named[by].drop_duplicates().set_index(by)
    for kpi, metric, measure, _ in KPIS:
        hit = named[(named["name"] == metric) & (named["measure"] == measure)]
        out[kpi] = hit.groupby(by)["values"].sum()
    return out.fillna(0.0).reset_index()


def compare(got: pd.DataFrame, want: pd.DataFrame, key: list[str]) -> None:
    got = got.sort_values(key).reset_index(drop=True)
    want = want[got.columns].sort_values(key).reset_index(drop=True)
    assert len(got) == len(want)
    for c in got.columns:
        if c in key or got[c].dtype == object:
            assert list(got[c]) == list(want[c]), c
        else:
            assert got[c].astype(float).tolist() == pytest.approx(want[c].astype(float).tolist()), c


def test_campaign_kpis(spark, base):
    facts = pdf(metrics.campaign_facts(spark, base, START, END))
    spec = pdf(landed(spark, base, "metric_spec"))
    compare(pdf(reports.campaign_kpis(spark, base)), kpi_frame(facts, spec, ["campaign_id", "date"]),
            ["campaign_id", "date"])


def test_monthly_kpis(spark, base):
    spec = pdf(landed(spark, base, "metric_spec"))
    c = pdf(metrics.campaign_facts(spark, base, START, END)).assign(entity_kind="campaign")
    f = pdf(metrics.flow_facts(spark, base, START, END)).assign(entity_kind="flow")
    facts = pd.concat([c, f])
    facts["the_year"] = [d.year for d in facts["date"]]
    facts["the_month"] = [d.month for d in facts["date"]]
    key = ["entity_kind", "the_year", "the_month"]
    compare(pdf(reports.monthly_kpis(spark, base)), kpi_frame(facts, spec, key), key)


def test_weekly_engagement(spark, base):
    facts = pdf(metrics.campaign_facts(spark, base, START, END))
    spec = pdf(landed(spark, base, "metric_spec"))
    k = kpi_frame(facts, spec, ["campaign_id", "date"])
    iso = [d.isocalendar() for d in k["date"]]
    k["iso_year"] = [i[0] for i in iso]
    k["iso_week"] = [i[1] for i in iso]
    g = k.groupby(["iso_year", "iso_week"])
    want = pd.DataFrame({
        "campaigns": g["campaign_id"].nunique(), "recipients": g["recipients"].sum(), "opens": g["opens"].sum(),
        "clicks": g["clicks"].sum(), "orders": g["count"].sum(), "revenue": g["value"].sum(),
    }).reset_index()
    compare(pdf(reports.weekly_engagement(spark, base)), want, ["iso_year", "iso_week"])


def test_late_event_days(spark, base):
    ev = pdf(landed(spark, base, "marketing_events")).drop_duplicates("event_id")
    delay = (ev["received_at"] - ev["ts"]).dt.total_seconds()
    ev = ev.assign(date=ev["ts"].dt.date, delay=delay)
    g = ev.groupby("date")
    want = pd.DataFrame({
        "events": g.size(), "late": g["delay"].apply(lambda s: (s > 86400).sum()),
        "too_late": g["delay"].apply(lambda s: (s > 30 * 86400).sum()),
        "max_delay_seconds": g["delay"].max().apply(lambda s: int(s // 1)),
    }).reset_index()
    compare(pdf(reports.late_event_days(spark, base)), want, ["date"])


def test_event_metric_audit(spark, base):
    ev = pdf(landed(spark, base, "marketing_events")).drop_duplicates("event_id")
    spec = pdf(landed(spark, base, "metric_spec")).set_index("metric_id")
    recs = pdf(landed(spark, base, "metric_records")).sort_values("landed_at").drop_duplicates("id", keep="last")
    names = recs.set_index("id")["name"]
    g = ev.groupby("metric_id")
    want = pd.DataFrame({"events": g.size(), "first_ts": g["ts"].min(), "last_ts": g["ts"].max()}).reset_index()
    want["in_spec"] = want["metric_id"].isin(spec.index)
    want["tracked"] = [bool(spec["tracked"].get(m, False)) for m in want["metric_id"]]
    want["name"] = [names.get(m) for m in want["metric_id"]]
    got = pdf(reports.event_metric_audit(spark, base)).sort_values("metric_id").reset_index(drop=True)
    want = want.sort_values("metric_id").reset_index(drop=True)
    assert got["metric_id"].tolist() == want["metric_id"].tolist()
    assert got["events"].tolist() == want["events"].tolist()
    assert got["in_spec"].tolist() == want["in_spec"].tolist()
    assert got["tracked"].tolist() == want["tracked"].tolist()
    assert [None if pd.isna(x) else x for x in got["name"]] == [None if pd.isna(x) else x for x in want["name"]]
    assert (got["first_ts"] == want["first_ts"]).all() and (got["last_ts"] == want["last_ts"]).all()


def test_approx_reach_within_five_percent(spark, base):
    ev = metrics.campaign_window_events(
        landed(spark, base, "marketing_events"), metrics.latest(spark, base, "campaign_records"),
        landed(spark, base, "metric_spec"), START, END, extra=("profile_id",))
    exact = pdf(ev.select("campaign_id", "metric_id", "profile_id")).groupby(
        ["campaign_id", "metric_id"])["profile_id"].nunique()
    got = pdf(reports.approx_campaign_reach(spark, base)).set_index(["campaign_id", "metric_id"])["people"]
    assert set(got.index) == set(exact.index)
    rel = (got - exact.reindex(got.index)).abs() / exact.reindex(got.index)
    assert rel.max() <= 0.05


def test_list_performance(spark, base):
    facts = pdf(metrics.campaign_facts(spark, base, START, END))
    spec = pdf(landed(spark, base, "metric_spec"))
    totals = kpi_frame(facts, spec, ["campaign_id"]).set_index("campaign_id")
    eligible = set(pdf(metrics.eligible_campaigns(spark, base, START, END))["campaign_id"])
    inc = pdf(metrics.latest(spark, base, "campaign_records").selectExpr("id AS campaign_id", "explode(lists) AS a")
              .selectExpr("campaign_id", "a.id AS list_id"))
    inc = inc[inc["list_id"].notna() & inc["campaign_id"].isin(eligible)].drop_duplicates()
    j = inc.join(totals, on="campaign_id", how="left").fillna(0.0)
    g = j.groupby("list_id")
    want = g[[k[0] for k in KPIS]].sum()
    want["campaigns"] = g.size()
    compare(pdf(reports.list_performance(spark, base)), want.reset_index(), ["list_id"])


def test_campaign_performance_report_has_every_eligible_campaign(spark, base):
    got = pdf(reports.campaign_performance_report(spark, base))
    eligible = pdf(metrics.eligible_campaigns(spark, base, START, END))
    assert sorted(got["campaign_id"]) == sorted(eligible["campaign_id"])
    facts = pdf(metrics.campaign_facts(spark, base, START, END))
    spec = pdf(landed(spark, base, "metric_spec"))
    totals = kpi_frame(facts, spec, ["campaign_id"]).set_index("campaign_id")
    for _, r in got.iterrows():
        if r["campaign_id"] in totals.index:
            assert r["recipients"] == totals.loc[r["campaign_id"], "recipients"]
            assert r["value"] == pytest.approx(totals.loc[r["campaign_id"], "value"])
        else:
            assert r["recipients"] == 0 and r["value"] == 0.0
