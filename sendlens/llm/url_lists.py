"""Filtering captured pages by URL lists as they stood when each page was fetched.

List entries carry a date: an entry is added, and may be removed and added again
later. Each stretch from an addition to the next removal is a validity interval, and a
capture is judged by the intervals that hold its fetch time.

An entry is a host (which covers its subdomains) or a host with a path prefix. A
capture's URL yields the few keys that could match it, so the match is an equality
join with a range condition. Captures of one URL at one time are judged once. A host
with a large share of all captures is a skewed join key; both join sides are plain
tables, which Spark splits at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sendlens.llm.tables import staged


def address(url: Column) -> Column:
    """Host and path of a URL in small letters, without scheme, user, port and closing slashes."""
    bare = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://([^/?#@]*@)?", "")
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(bare, r"^([^/:]*):[0-9]*", "$1"), "/+", "/"), "/$", "")


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries into intervals: ``list``, ``pattern``, ``valid_from`` and ``valid_to`` (exclusive, or null).

    ``entries`` has ``list``, ``pattern``, ``action`` ("add" or "remove") and ``effective_at``. Entries
    with a null in any of them are left out. Repeated entries count once; of an addition and a removal
    at the same moment, the removal holds. A second addition without a removal between changes nothing.
    Entries may be written as full URLs; one with a query covers nothing, as captures are judged without theirs.
    """
    steps = entries.where("list is not null and pattern is not null and effective_at is not null and action in ('add', 'remove')") \
        .withColumn("pattern", address(F.col("pattern"))) \
        .groupBy("list", "pattern", "effective_at").agg(F.min(F.col("action") == "add").alias("on"))
    order = Window.partitionBy("list", "pattern").orderBy("effective_at")
    changes = steps.withColumn("before", F.lag("on", 1, False).over(order)).where("`on` <> before")
    return changes.withColumn("valid_to", F.lead("effective_at").over(order)).where("`on`").select(
        "list", "pattern", F.col("effective_at").alias("valid_from"), "valid_to")


def match_keys(url: Column, depth: int) -> Column:
    """Every entry of up to ``depth`` path parts that could cover a URL: its host, the host's parent domains, and the host with each path prefix."""
    parts = F.split(address(F.regexp_replace(url, r"[?#].*$", "")), "/")
    labels = F.split(parts[0], r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    deepest = F.least(F.size(parts), F.lit(depth + 1))
    paths = F.transform(F.sequence(F.lit(1), deepest), lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/"))
    return F.filter(F.array_union(domains, paths), lambda k: k != "")


def judge_captures(captures: DataFrame, intervals: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """Add ``blocked``, ``lists`` and ``patterns``: the entries in force at fetch time that cover each capture.

    All captures stay, repeated ones too. One without a URL or fetch time is not blocked. Columns of the
    added names are replaced.
    """
    captures = captures.drop("blocked", "lists", "patterns")
    active = staged(intervals, "url-intervals")
    depth = active.agg(F.max(F.size(F.split("pattern", "/")))).first()[0] or 1
    keys = captures.select(F.col(url).alias("__url"), F.col(fetched_at).alias("__time")).where("__url is not null and __time is not null").distinct() \
        .select("__url", "__time", F.explode(match_keys(F.col("__url"), depth - 1)).alias("key"))
    hits = keys.join(active, (F.col("key") == F.col("pattern")) & (F.col("__time") >= F.col("valid_from"))
                     & (F.col("valid_to").isNull() | (F.col("__time") < F.col("valid_to"))))
    found = staged(hits.groupBy("__url", "__time").agg(F.array_sort(F.collect_set("list")).alias("__lists"),
                                                       F.array_sort(F.collect_set("pattern")).alias("__patterns")), "url-matches")
    none = F.array().cast("array<string>")
    return captures.join(found, (F.col(url) == F.col("__url")) & (F.col(fetched_at) == F.col("__time")), "left").select(
        *captures.columns, F.col("__url").isNotNull().alias("blocked"), F.coalesce("__lists", none).alias("lists"),
        F.coalesce("__patterns", none).alias("patterns"))
