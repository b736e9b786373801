"""Replace stored flows only from pulls whose pages have all landed.

A pull lists all flows in numbered pages. Replacing the table from a pull that lost a page
would delete the flows on it, so such a pull is refused and its missing pages are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendlens.operators import records as rec
from sendlens.sources.catalog import TABLES
from sendlens.sources.warehouse import Warehouse

PAGE_SIZE = 100


def missing_pages(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Numbers of the pages a pull lacks, as ``missing_page``.

    ``pages`` holds ``page`` (from 0), ``total`` (records in the whole pull) and ``data``, one
    row per landed page; a page may have landed twice. A pull without pages lacks page 0, and a
    page without data counts as missing.
    """
    # One number per page of one pull is gathered, not the pages.
    known = pages.agg(F.coalesce(F.max("total"), F.lit(1)).alias("total"), F.collect_set(F.when(F.col("data").isNotNull(), F.col("page"))).alias("landed"))
    last = F.greatest(F.ceil(F.col("total") / page_size), F.lit(1)).cast("int") - 1
    return known.select(F.explode(F.array_except(F.sequence(F.lit(0), last), "landed")).alias("missing_page"))


def replace_flows(wh: Warehouse, pages: DataFrame, pull: str, page_size: int = PAGE_SIZE) -> bool:
    """Replace the flows table from a complete pull as one change; refuse and report an incomplete one.

    The pages missing from refused pulls are kept in the ``refused_pulls`` table under the
    name of the pull. Returns whether the table was replaced.
    """
    lost = missing_pages(pages, page_size).select(F.lit("flow").alias("kind"), F.lit(pull).alias("pull"), "missing_page")
    if wh.merge(lost, TABLES["refused_pulls"]):
        return False
    records = pages.dropDuplicates(["page"]).select(F.inline("data"))
    wh.replace(rec.flow_rows(records), TABLES["flows"])
    return True
