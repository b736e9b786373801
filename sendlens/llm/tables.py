"""Reading landed tables and staging intermediate ones in the shared folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sendlens.session import fresh_location
from sendlens.sources.fs import remove_tree

WORD_BREAKS = r"[\x20\x09-\x0D]+"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_passing: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # folders of passing tables, until they are dropped


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and the planner sees the real size of the table.
    """
    spark = df.sparkSession
    path = fresh_location(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def passing(df: DataFrame, label: str) -> DataFrame:
    """Like :func:`staged`, for large tables that only a few steps read: :func:`dropped` removes them.

    The shuffle files of the write go as soon as it ends, so the disk holds those of one step at a time.
    """
    spark = df.sparkSession
    path, before = fresh_location(spark, label), spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    out = spark.read.schema(df.schema).parquet(path)
    _passing[out] = path
    return out


def dropped(*tables: DataFrame) -> None:
    """Remove tables written by :func:`passing` that no later step reads."""
    for table in tables:
        remove_tree(table.sparkSession, _passing.pop(table))


def extended(df: DataFrame, columns: str) -> StructType:
    """The schema of ``df`` followed by the columns of a DDL string."""
    return StructType([*df.schema.fields, *StructType.fromDDL(columns).fields])


def set_aside(df: DataFrame, *names: str) -> tuple[DataFrame, dict[str, Column]]:
    """Rename the columns of these names, so that a step can add its own; also returns all columns under their first names."""
    taken = {name.lower() for name in names}
    renamed = [f"__aside_{i}" if c.lower() in taken else c for i, c in enumerate(df.columns)]
    return df.toDF(*renamed), {c: F.col(f"`{r}`").alias(c) for r, c in zip(renamed, df.columns)}


def stored_place() -> Column:
    """Place of a row in a table written in order: the number of its file above 33 bits for its row there."""
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    return F.shiftleft(part, 33) + F.col("_metadata.row_index")


def id_bucket(doc_id: str, buckets: int):
    """crc32 of the id's text, modulo ``buckets``: a split that depends on the id alone."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % buckets


def bounded_sample(df: DataFrame, key: str, stratum: str, per_stratum: int) -> DataFrame:
    """About ``per_stratum`` rows of each stratum, chosen by a hash of ``key``.

    One pass over the two small columns counts the strata; strata below the
    bound are kept whole. Rows with a null stratum are left out.
    """
    df = df.where(F.col(stratum).isNotNull())
    sizes = df.groupBy(stratum).count().collect()
    if not sizes:
        return df
    share = F.lit(0.0)
    for row in sizes:
        share = F.when(F.col(stratum) == F.lit(row[0]), min(1.0, per_stratum / row[1])).otherwise(share)
    unit = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return df.where(unit < share)
