"""Command line for scheduled runs, e.g. ``python -m sendlens refresh <landed> <warehouse>``.

Commands:

- ``refresh BASE LOCATION [--start D --end D | --as-of D --days N]``: the whole sync of flows,
  campaigns with audiences, and both fact tables into the warehouse at LOCATION.
- ``calendar BASE LOCATION [--start D]``: build the calendar table once.
- ``templates BASE LOCATION``: clear dead image paths and apply incoming templates.
"""

from __future__ import annotations

import argparse

from sendlens.functions.times import report_range
from sendlens.plans import calendar, creatives, refresh
from sendlens.plans.common import landed
from sendlens.session import build_session
from sendlens.sources.warehouse import Warehouse


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sendlens")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh")
    c = sub.add_parser("calendar")
    t = sub.add_parser("templates")
    for p in (r, c, t):
        p.add_argument("base", help="folder of landed <name>.parquet tables")
        p.add_argument("location", help="warehouse folder")
    r.add_argument("--start")
    r.add_argument("--end")
    r.add_argument("--as-of")
    r.add_argument("--days", type=int, default=30)
    c.add_argument("--start", default=calendar.CALENDAR_START.isoformat())
    args = parser.parse_args(argv)

    spark = build_session()
    wh = Warehouse(spark, args.location)
    if args.command == "refresh":
        start, end = report_range(as_of=args.as_of, days=args.days, start=args.start, end=args.end)
        refresh.refresh(spark, args.base, wh, start, end)
    elif args.command == "calendar":
        calendar.build_calendar(wh, landed(spark, args.base, "marketing_events"), args.start)
    else:
        creatives.sync_template_store(wh, landed(spark, args.base, "stored_templates"),
                                      landed(spark, args.base, "template_records"),
                                      landed(spark, args.base, "image_files"))


if __name__ == "__main__":
    main()
