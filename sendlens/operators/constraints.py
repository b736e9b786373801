"""Rule checks a batch must pass before it is stored.

Parquet does not enforce keys, NOT NULL or text lengths, so sinks run these
checks first and refuse a batch that breaks any rule. The same report serves
as an audit of landed data.

Report columns: ``rule`` (null_required, duplicate_key, too_long),
``column_name``, ``key_value`` (key values joined by ``|``, null as empty) and
``rows`` (batch rows concerned).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendlens.sources.catalog import TableSpec

REPORT_COLUMNS = ["rule", "column_name", "key_value", "rows"]


def key_text(keys: tuple[str, ...] | list[str]) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def violations(df: DataFrame, keys: tuple[str, ...], required: tuple[str, ...] = (),
               limits: dict[str, int] | None = None) -> DataFrame:
    """Report null keys or required values, repeated keys and over-long text.

    Row rules are evaluated in one pass that emits one entry per broken rule;
    repeated keys need one aggregation on the key.
    """
    limits = limits or {}
    kv = key_text(keys)
    checks = []
    for c in list(keys) + [c for c in required if c not in keys]:
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit("null_required").alias("rule"),
                                                         F.lit(c).alias("column_name"))))
    for c, n in limits.items():
        checks.append(F.when(F.char_length(F.col(c)) > n, F.struct(F.lit("too_long").alias("rule"),
                                                                   F.lit(c).alias("column_name"))))
    row_rules = (
        df.select(kv.alias("key_value"), F.explode(F.array(*checks)).alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy(F.col("v.rule").alias("rule"), F.col("v.column_name").alias("column_name"), "key_value")
        .agg(F.count(F.lit(1)).alias("rows"))
    ) if checks else None
    dupes = (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit("duplicate_key").alias("rule"), F.lit(",".join(keys)).alias("column_name"),
                kv.alias("key_value"), "rows")
    )
    out = dupes if row_rules is None else row_rules.select(*REPORT_COLUMNS).unionByName(dupes)
    return out.select(*REPORT_COLUMNS)


def table_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    return violations(df, spec.keys, spec.required, spec.text_limits())


def breaks_rules(spec: TableSpec) -> Column:
    """Row-level test for a null key or required value, or over-long text."""
    cond = F.lit(False)
    for c in list(spec.keys) + list(spec.required):
        cond = cond | F.col(c).isNull()
    for c, n in spec.text_limits().items():
        cond = cond | F.coalesce(F.char_length(F.col(c)) > n, F.lit(False))
    return cond


class ConstraintError(ValueError):
    """A batch broke its table's rules and was not stored."""
