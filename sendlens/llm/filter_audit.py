"""How filters interact: who removes what in every order, and each filter's fair share.

Filters are applied one after another, so what one removes depends on those before it. All
orders together walk a lattice whose states are the sets of filters applied so far. Whatever
the order, the step from a state to the next removes the same documents. So every step is
counted once per state, from a histogram of the filters that documents fail, and serves all
orders that pass it. The number of orders that reach a state and the number that leave it
behind give the weight of the step in a filter's Shapley total.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlens.llm.expressions import words
from sendlens.llm.tables import documents, staged

TEXT_FILTERS = "ABCD"
COPIES = "E"


def text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions that look at one text: few words, few distinct words, many capitals, odd symbols."""
    found = words(text)
    text = F.coalesce(text, F.lit(""))
    return {
        "A": F.size(found) < 50,
        "B": 100 * F.size(F.array_distinct(found)) < 65 * F.size(found),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def lattice_steps(filters: str) -> list[tuple[str, int, int, int, int]]:
    """``filter_order, step, before, filter, weight`` of every step of every order.

    ``before`` has the bits of the filters applied earlier, ``filter`` the bit of this one.
    ``weight`` is the number of orders that take this step: the ways to reach the state
    before it times the ways to go on after it.
    """
    bit = {f: 1 << i for i, f in enumerate(filters)}
    out = []
    for order in permutations(filters):
        before = 0
        for step, f in enumerate(order, 1):
            weight = factorial(step - 1) * factorial(len(filters) - step)
            out.append(("".join(order), step, before, bit[f], weight))
            before |= bit[f]
    return out


def audit_orders(histogram: DataFrame, filters: str) -> DataFrame:
    """The effect of every step of every filter order, per part.

    ``histogram`` holds ``part``, ``failed`` (a bit per filter), ``documents``, ``good`` and
    ``toxic`` (counts). Its size depends on the number of parts and filters alone.
    """
    steps = lattice_steps(filters)
    edges = sorted({(before, f, weight) for _, _, before, f, weight in steps})
    states = F.explode(F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("before", "filter", "weight"), e)]) for e in edges]))
    passed = F.col("failed").bitwiseAND(F.col("before")) == 0
    fails = F.col("failed").bitwiseAND(F.col("filter")) != 0

    def total(condition: Column, count: str = "documents") -> Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(0))

    counted = histogram.select("*", states.alias("e")).select("*", "e.*").groupBy("part", "before", "filter", "weight").agg(
        total(passed & ~fails).alias("kept"), total(passed & fails).alias("removed"), total(~passed & fails).alias("redundant"),
        total(F.col("failed") == F.col("filter")).alias("unique_fails"),
        total(passed & fails, "good").alias("good_lost"), total(passed & fails, "toxic").alias("toxic_lost"))
    shares = counted.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("weight")).alias("shapley"))
    # A few hundred fixed rows: the orders of the filters.
    orders = histogram.sparkSession.createDataFrame([s[:4] for s in steps], "filter_order string, step int, before int, filter int")
    return counted.join(shares, ["part", "filter"]).join(F.broadcast(orders), ["before", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failure_histogram(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and set of failed filters, with those labelled good and toxic.

    A document fails as a copy if an earlier id has the same text. Only the first document of
    each text passes, so the first ones are found by one aggregation per text, whatever the
    number of copies, and taken off the count of all. Null texts are empty; a null source is
    the part ''. Of rows that share the smallest id of a text one counts as the first.
    """
    failures = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(text_failures(F.col("text")).values())), F.lit(0))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    measured = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), failures.cast("int").alias("failed"),
                           F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
    rows = staged(measured.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]), "failed-filters")
    first = rows.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "failed", "good", "toxic")).alias("f")).select("f.*")
    copy = 1 << len(TEXT_FILTERS)

    def counts(df: DataFrame, failed: Column, sign: int) -> DataFrame:
        return df.groupBy("part", failed.alias("failed")).agg(
            (sign * F.count("*")).alias("documents"), (sign * F.sum("good")).alias("good"), (sign * F.sum("toxic")).alias("toxic"))

    as_copy = F.col("failed").bitwiseOR(F.lit(copy))
    return counts(rows, as_copy, 1).unionByName(counts(first, as_copy, -1)).unionByName(counts(first, F.col("failed"), 1)) \
        .groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("documents", "good", "toxic")])


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What each filter removes at each step of all 120 orders, per source of the documents."""
    docs = documents(spark, folder).select("doc_id", "text", "source")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality", "toxic")
    return audit_orders(failure_histogram(docs, labels), TEXT_FILTERS + COPIES)
