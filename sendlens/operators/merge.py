"""Keyed merges of a source batch into a target table, as set operations.

All three keep every target row whose key the source lacks; none deletes.
Keys are compared exactly (case-sensitive text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, source: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Matched rows take every non-key source value, nulls included; new keys are inserted."""
    keys = list(keys)
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def insert_missing(target: DataFrame, source: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Insert source rows whose key the target lacks; matched rows stay as they were."""
    keys = list(keys)
    new = source.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new.select(*target.columns))


def upsert_changed(target: DataFrame, source: DataFrame, keys: list[str] | tuple[str, ...],
                   compare: list[str] | tuple[str, ...]) -> DataFrame:
    """Update a matched row only when every ``compare`` column differs.

    An updated row takes the source values of the other non-key columns and
    keeps its own ``compare`` values. A null on either side counts as not
    differing. New keys are inserted; target-only rows stay.
    """
    keys, compare = list(keys), list(compare)
    cols = target.columns
    t = target.select(*keys, *[F.col(c).alias(f"t__{c}") for c in cols if c not in keys],
                      F.lit(True).alias("t__present"))
    s = source.select(*keys, *[F.col(c).alias(f"s__{c}") for c in cols if c not in keys],
                      F.lit(True).alias("s__present"))
    j = t.join(s, keys, "full_outer")
    differs = F.lit(True)
    for c in compare:
        differs = differs & F.coalesce(F.col(f"t__{c}") != F.col(f"s__{c}"), F.lit(False))
    in_t = F.col("t__present").isNotNull()
    in_s = F.col("s__present").isNotNull()
    take_source = (~in_t) | (in_s & differs)
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
        elif c in compare:
            out.append(F.when(in_t, F.col(f"t__{c}")).otherwise(F.col(f"s__{c}")).alias(c))
        else:
            out.append(F.when(take_source, F.col(f"s__{c}")).otherwise(F.col(f"t__{c}")).alias(c))
    return j.select(*out)


def union_batches(*frames: DataFrame) -> DataFrame:
    """Append batches by column name, keeping duplicates; columns missing from a batch are null."""
    if not frames:
        raise ValueError("no batches to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
