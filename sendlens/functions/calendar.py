"""Calendar attributes of a date, as built-in column expressions.

Sunday is day 1 of the week. ``the_week`` puts 1 January in week 1 and starts
weeks on Sunday; the ISO columns follow ISO 8601. With ``week_rule=
"sunday_count"`` the week and 53-week flag follow the other convention, in
which a year starting on Sunday opens with week 2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_DIMENSION_COLUMNS: list[tuple[str, T.DataType]] = [
    ("the_date", T.DateType()), ("the_day", T.IntegerType()), ("the_day_suffix", T.StringType()),
    ("the_day_name", T.StringType()), ("the_day_of_week", T.IntegerType()),
    ("the_day_of_week_in_month", T.ByteType()), ("the_day_of_year", T.IntegerType()),
    ("is_weekend", T.IntegerType()), ("the_week", T.IntegerType()), ("the_iso_week", T.IntegerType()),
    ("the_first_of_week", T.DateType()), ("the_last_of_week", T.DateType()),
    ("the_week_of_month", T.ByteType()), ("the_month", T.IntegerType()),
    ("the_month_name", T.StringType()), ("the_first_of_month", T.DateType()),
    ("the_last_of_month", T.DateType()), ("the_first_of_next_month", T.DateType()),
    ("the_last_of_next_month", T.DateType()), ("the_quarter", T.IntegerType()),
    ("the_first_of_quarter", T.DateType()), ("the_last_of_quarter", T.DateType()),
    ("the_year", T.IntegerType()), ("the_iso_year", T.IntegerType()),
    ("the_first_of_year", T.DateType()), ("the_last_of_year", T.DateType()),
    ("is_leap_year", T.BooleanType()), ("has53_weeks", T.IntegerType()),
    ("has53_iso_weeks", T.IntegerType()), ("mmyyyy", T.StringType()), ("style101", T.StringType()),
    ("style103", T.StringType()), ("style112", T.StringType()), ("style120", T.StringType()),
]


def _div(a: Column, b: int) -> Column:
    return F.floor(a / F.lit(b)).cast("int")


def _int(c: Column) -> Column:
    return c.cast("int")


def week_columns(d: Column, week_rule: str = "january_first") -> dict[str, Column]:
    """``the_week`` and ``has53_weeks`` under either week rule."""
    first = F.trunc(d, "year")
    eoy = F.make_date(F.year(d), F.lit(12), F.lit(31))
    if week_rule == "sunday_count":
        week = _div(F.dayofyear(d) + 7 - F.dayofweek(d), 7) + 1
        has53 = _int((F.dayofweek(first) == 1) | (F.dayofweek(eoy) == 1))
    elif week_rule == "january_first":
        week = _div(F.dayofyear(d) + F.dayofweek(first) - 2, 7) + 1
        has53 = _int(~((F.dayofyear(eoy) == 366) & (F.dayofweek(first) == 7)))
    else:
        raise ValueError(f"unknown week rule {week_rule!r}")
    return {"the_week": week, "has53_weeks": has53}


def calendar_columns(d: Column, week_rule: str = "january_first") -> dict[str, Column]:
    """The 34 calendar columns of date ``d``, keyed by name, in table order."""
    day = F.dayofmonth(d)
    dow = F.dayofweek(d)
    first_of_month = F.trunc(d, "month")
    first_of_quarter = F.trunc(d, "quarter")
    first_of_year = F.trunc(d, "year")
    eoy = F.make_date(F.year(d), F.lit(12), F.lit(31))
    suffix = (F.when(day.isin(1, 21, 31), "st").when(day.isin(2, 22), "nd")
              .when(day.isin(3, 23), "rd").otherwise("th"))
    weeks = week_columns(d, week_rule)
    cols = {
        "the_date": d,
        "the_day": day,
        "the_day_suffix": suffix,
        "the_day_name": F.date_format(d, "EEEE"),
        "the_day_of_week": dow,
        "the_day_of_week_in_month": _div(day - 1, 7) + 1,
        "the_day_of_year": F.dayofyear(d),
        "is_weekend": _int(dow.isin(1, 7)),
        "the_week": weeks["the_week"],
        "the_iso_week": F.weekofyear(d),
        "the_first_of_week": F.date_sub(d, dow - 1),
        "the_last_of_week": F.date_add(d, 7 - dow),
        "the_week_of_month": _div(day + F.dayofweek(first_of_month) - 2, 7) + 1,
        "the_month": F.month(d),
        "the_month_name": F.date_format(d, "MMMM"),
        "the_first_of_month": first_of_month,
        "the_last_of_month": F.last_day(d),
        "the_first_of_next_month": F.date_add(F.last_day(d), 1),
        "the_last_of_next_month": F.last_day(F.add_months(d, 1)),
        "the_quarter": F.quarter(d),
        "the_first_of_quarter": first_of_quarter,
        "the_last_of_quarter": F.last_day(F.add_months(first_of_quarter, 2)),
        "the_year": F.year(d),
        "the_iso_year": F.extract(F.lit("YEAROFWEEK"), d),
        "the_first_of_year": first_of_year,
        "the_last_of_year": eoy,
        "is_leap_year": F.dayofyear(eoy) == 366,
        "has53_weeks": weeks["has53_weeks"],
        "has53_iso_weeks": _int(F.weekofyear(eoy) == 53),
        "mmyyyy": F.date_format(d, "MMyyyy"),
        "style101": F.date_format(d, "MM/dd/yyyy"),
        "style103": F.date_format(d, "dd/MM/yyyy"),
        "style112": F.date_format(d, "yyyyMMdd"),
        "style120": F.date_format(d, "yyyy-MM-dd"),
    }
    return {name: cols[name].cast(t).alias(name) for name, t in DATE_DIMENSION_COLUMNS}
