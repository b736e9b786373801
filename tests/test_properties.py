"""Properties of the window rules, checked on generated ranges."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sendlens.operators import windows as win

DAYS = st.integers(min_value=0, max_value=400)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(DAYS, DAYS), min_size=1, max_size=20))
def test_windows_cover_each_range_without_gap_or_overlap(spark, pairs):
    origin = dt.date(2024, 1, 1)
    ranges = [(origin + dt.timedelta(days=a), origin + dt.timedelta(days=b)) for a, b in pairs]
    df = spark.createDataFrame(ranges, "range_start date, range_end date")
    got = {}
    for r in win.split_ranges(df).collect():
        got.setdefault((r.range_start, r.range_end), []).append((r.window_start, r.window_end))
    for a, b in ranges:
        lo, hi = min(a, b), max(a, b)
        # Equal input ranges each give the same windows; one copy is checked.
        windows = sorted(set(got[(lo, hi)]))
        assert windows[0][0] == lo and windows[-1][1] == hi
        for (s1, e1), (s2, _) in zip(windows, windows[1:]):
            assert e1 + dt.timedelta(days=1) == s2
        for s, e in windows:
            assert (s - lo).days % 31 == 0 and 0 <= (e - s).days <= 30


@settings(max_examples=10, deadline=None)
@given(DAYS, DAYS)
def test_window_of_a_day_is_the_window_holding_it(spark, start_offset, length):
    start = dt.date(2024, 1, 1) + dt.timedelta(days=start_offset)
    end = start + dt.timedelta(days=length)
    days = spark.range(length + 1).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    windows = win.split_ranges(spark.createDataFrame([(start, end)], "range_start date, range_end date"))
    held = days.join(windows, F.col("d").between(F.col("window_start"), F.col("window_end")))
    mismatched = held.where(win.window_of_day(F.col("d"), start) != F.col("window_start")).count()
    assert held.count() == length + 1 and mismatched == 0
