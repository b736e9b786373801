"""Connected components of a link table, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendlens.llm.tables import staged


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``smallest``, the smallest node it reaches, for every node that reaches a smaller one.

    ``links`` holds (``u``, ``v``) with u > v. Each round first ties every node's larger
    neighbours to its smallest neighbour, then the node and its smaller neighbours; the
    number of rounds grows with the logarithm of the longest chain. Links stay in the
    shared folder between rounds and are never gathered.
    """
    links = staged(links, "links")
    mark = _mark(links)
    while mark[0]:
        both = links.union(links.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("x"), F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, F.col("u") == F.col("x")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = staged(large.where("u > v").distinct(), "links")
        low = large.groupBy("u").agg(F.min("v").alias("m")).withColumnRenamed("u", "x")
        small = large.join(low, F.col("u") == F.col("x")).select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("l"))
        links = staged(small.select("l.*").where("u > v").distinct(), "links")
        before, mark = mark, _mark(links)
        if mark == before:
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("smallest"))
