"""Scans of landed data with declared schemas.

Landed tables live as Parquet under one folder, one ``<name>.parquet`` each.
Landed API pages (JSON envelopes of ``page, end, total, data``) can be read
too; they give the same rows as the Parquet form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sendlens.sources.catalog import LANDED

# Record kind of a landed page and the landed table its records belong to.
PAGE_KINDS = {
    "metric": "metric_records",
    "campaign": "campaign_records",
    "flow": "flow_records",
    "template": "template_records",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan landed table ``name`` under folder ``base`` with its declared schema."""
    return spark.read.schema(LANDED[name]).parquet(table_path(base, name))


def read_pages(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read landed JSON pages as one row per record.

    ``kind`` is metric, campaign, flow or template. A page whose ``data`` array
    is missing is an error, raised when the rows are computed.
    """
    record = LANDED[PAGE_KINDS[kind]]
    if kind == "campaign":
        # JSON booleans must survive as text; the flattening step converts them.
        record = T.StructType([
            f if f.name != "is_segmented" else T.StructField(f.name, T.StringType()) for f in record
        ])
    page = T.StructType([
        T.StructField("page", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("total", T.IntegerType()),
        T.StructField("data", T.ArrayType(record)),
    ])
    raw = spark.read.schema(page).option("mode", "FAILFAST").json(path)
    checked = raw.withColumn(
        "data",
        F.when(F.col("data").isNotNull(), F.col("data")).otherwise(
            F.raise_error(F.lit("landed page without a data array"))
        ),
    )
    return checked.select(F.inline("data")).select(*record.fieldNames())


def latest_landing(df: DataFrame, key: str = "id", order: str = "landed_at", within: tuple[str, ...] = ()) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``order``; of each batch, if ``within`` names columns that tell batches apart.

    One aggregation: partial max-by on each task, then one shuffle of the
    surviving rows. Rows equal in key and order are copies, so ties are free.
    """
    keys = [*within, key]
    rest = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*rest), F.col(order)).alias("_latest"))
        .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in rest])
    )
