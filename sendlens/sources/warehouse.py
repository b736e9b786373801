"""Parquet warehouse: scan, replace, upsert and append stored tables.

Plain Parquet has no MERGE, so a table is a set of data folders and a series of
small version files. Each version file names the folders that hold the table, by day
or month for tables laid out that way. A write puts its rows into a new folder and then
adds the next version file, which appears complete or not at all. Until then, and if
the write fails at any point, readers and reruns see the old version untouched. A
table exists if it has a version file; whether Spark writes success markers does not
matter.

Every incoming batch is written once, in its final layout, and then refused if it breaks a
rule of the table (:mod:`sendlens.operators.constraints`). One writer per table is assumed; a second
one fails instead of overwriting the first. Folders that an object wrote itself are
removed once neither the current nor the previous version names them.

A series of batches for a table without days or months is written at once; each version
then names the last batch that counts, and readers merge up to it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sendlens.operators.constraints import ConstraintError, table_violations
from sendlens.operators.merge import upsert
from sendlens.sources import fs
from sendlens.sources.catalog import TABLES, TableSpec

NO_DATE = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of rows without a date
TASK_ROWS = 250_000  # rows that one task sorts when new rows meet stored keys
STEP, GONE = "_step", "_gone"  # columns of a series: the batch of a row, and whether it takes the stored row away
UP_TO = "<="  # marks the part of a version that holds a series, followed by the last step that counts
CROWDED = 8  # data folders of one day or month from which the next insert writes it anew as one


def month_key(col: str) -> Column:
    return F.date_format(F.col(col), "yyyy-MM")


def period_key(spec: TableSpec) -> Column:
    """The day (``yyyy-MM-dd``) or month (``yyyy-MM``) whose folder a row belongs to."""
    return F.date_format(F.col(spec.day_of), "yyyy-MM-dd") if spec.day_of else month_key(spec.month_of)


def period_column(spec: TableSpec) -> list[str]:
    """Name of the partition column of a table laid out by day or month; none for other tables."""
    return ["day"] if spec.day_of else ["month"] if spec.month_of else []


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Align a frame to the table's column names, order and types; missing columns become null."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in spec.schema.fields
    ])


def series_of(spec: TableSpec) -> TableSpec:
    """The table's rows with the batch each belongs to: one row per key and batch."""
    added = [T.StructField(STEP, T.StringType()), T.StructField(GONE, T.BooleanType())]
    return replace(spec, schema=T.StructType([*spec.schema.fields, *added]), keys=(*spec.keys, STEP))


def clustered(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Lay rows out by day or month and key so key lookups read few row groups.

    Range partitioning on (period, key) keeps each task's output to a sorted,
    narrow key range and spreads a large period over many tasks.
    """
    order = period_column(spec) + list(spec.keys)
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


class Warehouse:
    """Stored tables under one folder, one sub-folder per table."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._written: list[tuple[str, str]] = []  # data folders this object made, by table

    def path(self, table: str) -> str:
        return f"{self.location}/{table}"

    def exists(self, table: str) -> bool:
        return bool(self._versions(table))

    def _versions(self, table: str) -> list[str]:
        return [n for n in fs.child_names(self.spark, f"{self.path(table)}/_versions") if n.endswith(".json")]

    def _parts(self, table: str, back: int = 0) -> dict[str, list[str]]:
        """Data folders of the current version, or one ``back`` versions ago, by month ("" without months)."""
        names = self._versions(table)
        if len(names) <= back:
            return {}
        return json.loads(fs.read_text(self.spark, f"{self.path(table)}/_versions/{names[-1 - back]}"))

    def _next_version(self, table: str) -> int:
        names = self._versions(table)
        return int(names[-1].split(".")[0]) + 1 if names else 0

    def _publish(self, table: str, number: int, parts: dict[str, list[str]]) -> None:
        fs.publish_text(self.spark, f"{self.path(table)}/_versions/{number:012d}.json", json.dumps(parts, sort_keys=True))

    def _switch(self, table: str, parts: dict[str, list[str]]) -> None:
        """Make ``parts`` the current version, then remove own folders that no recent version needs."""
        self._publish(table, self._next_version(table), parts)
        needed = {f.split("/")[0] for v in (parts, self._parts(table, 1)) for folders in v.values() for f in folders}
        for folder in [f for t, f in self._written if t == table and f not in needed]:
            fs.remove_tree(self.spark, f"{self.path(table)}/{folder}")
            self._written.remove((table, folder))

    def _scan(self, spec: TableSpec, parts: dict[str, list[str]]) -> DataFrame:
        for part in parts:
            if part.startswith(UP_TO):
                base = self._scan(spec, {p: f for p, f in parts.items() if p != part})
                batches = self._scan(series_of(spec), {"": parts[part]}).where(F.col(STEP) <= part.removeprefix(UP_TO))
                rest = [c for c in spec.columns if c not in spec.keys] + [GONE]
                newest = batches.groupBy(*spec.keys).agg(F.max_by(F.struct(*rest), STEP).alias("r")).select(*spec.keys, "r.*")
                return upsert(base.withColumn(GONE, F.lit(False)), newest, spec.keys).where(~F.col(GONE)).select(*spec.columns)
        folders = [f"{self.path(spec.name)}/{f}" for p in sorted(parts) for f in parts[p]]
        if not folders:
            return self.spark.createDataFrame([], spec.schema)
        return self.spark.read.schema(spec.schema).parquet(*folders)

    def read(self, spec: TableSpec, periods: list[str] | None = None) -> DataFrame:
        """Scan a stored table with its declared schema; a table never written is empty.

        ``periods`` (``yyyy-MM`` or ``yyyy-MM-dd`` values) limits the scan to the folders of
        those months or days.
        """
        parts = self._parts(spec.name)
        if periods is not None and spec.dated_by:
            wanted = {NO_DATE if p is None else p for p in periods}
            parts = {p: f for p, f in parts.items() if p in wanted or p[:7] in wanted}
        return self._scan(spec, parts)

    # ---- progress of jobs that take several steps ---------------------------

    def finished(self, job: str) -> list[str]:
        """Names of the finished steps of a job, in order."""
        return [n for n in fs.child_names(self.spark, f"{self.location}/_progress/{job}") if not n.endswith(".draft")]

    def finish(self, job: str, step: str) -> None:
        """Note that a step is done; the note appears at once or not at all."""
        if step not in self.finished(job):
            fs.publish_text(self.spark, f"{self.location}/_progress/{job}/{step}", "")

    # ---- staging -----------------------------------------------------------

    def _staging(self, table: str) -> str:
        return f"{self.location}/_staging/{table}-{uuid.uuid4().hex[:12]}"

    def stage(self, df: DataFrame, spec: TableSpec) -> tuple[DataFrame, str]:
        path = self._staging(spec.name)
        conform(df, spec).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(spec.schema).parquet(path), path

    def materialize(self, df: DataFrame, label: str) -> tuple[DataFrame, str]:
        """Write ``df`` once to a staging folder and return it read back, with the folder.

        Several writes that start from the same derived frame then read it
        instead of recomputing it; the caller removes the folder when done.
        """
        path = self._staging(label)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), path

    def discard(self, path: str) -> None:
        """Remove a staging folder made by :meth:`materialize`."""
        fs.remove_tree(self.spark, path)

    def check(self, staged: DataFrame, spec: TableSpec, unique: bool = False) -> None:
        """Refuse rows that break a rule; keys that are ``unique`` by construction are not compared."""
        report = table_violations(staged, spec)
        bad = (report.where("rule <> 'duplicate_key'") if unique else report).limit(20).collect()
        if bad:
            raise ConstraintError(f"{spec.name}: batch breaks table rules: {[tuple(r) for r in bad]}")

    def _write(self, df: DataFrame, spec: TableSpec, label: str | None = None,
               arranged: bool = False) -> dict[str, list[str]]:
        """Write rows to a new data folder of the table and return its parts; no version names them yet.

        ``arranged`` rows have their period column and lie as :func:`clustered` would put them.
        """
        folder = label or f"data-{uuid.uuid4().hex[:12]}"
        path = f"{self.path(spec.name)}/{folder}"
        self._written.append((spec.name, folder))
        period = period_column(spec)
        if not arranged:
            df = clustered(df.withColumns({p: period_key(spec) for p in period}), spec)
        if not period:
            df.write.mode("overwrite").parquet(path)
            return {"": [folder]}
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*period).parquet(path)
        prefix = f"{period[0]}="
        return {n.removeprefix(prefix): [f"{folder}/{n}"] for n in fs.child_names(self.spark, path) if n.startswith(prefix)}

    def _remove(self, table: str, parts: dict[str, list[str]]) -> None:
        """Remove folders this object has just written and no version names."""
        for folder in {f.split("/")[0] for folders in parts.values() for f in folders}:
            fs.remove_tree(self.spark, f"{self.path(table)}/{folder}")
            self._written.remove((table, folder))

    def _accept(self, spec: TableSpec, parts: dict[str, list[str]], unique: bool = False) -> int:
        """Count the rows just written and check them; rows that break a rule are removed and refused."""
        batch = self._scan(spec, parts)
        n = batch.count()
        try:
            if n:
                self.check(batch, spec, unique)
        except ConstraintError:
            self._remove(spec.name, parts)
            raise
        return n

    def _as_stored(self, spec: TableSpec, parts: dict[str, list[str]]) -> TableSpec:
        """``spec`` with the layout the stored table has; a table keeps the one it began with."""
        periods = [p for p in parts if p and p != NO_DATE]
        if not periods:
            return spec
        return spec.by_day() if len(periods[0]) == len("yyyy-MM-dd") else spec.by_month()

    def _settled(self, spec: TableSpec) -> dict[str, list[str]]:
        """Parts of the current version; a table that holds a series of batches is first written anew as one."""
        parts = self._parts(spec.name)
        if any(p.startswith(UP_TO) for p in parts):
            parts = self._write(self._scan(spec, parts), spec)
            self._switch(spec.name, parts)
        return parts

    # ---- writes ------------------------------------------------------------

    def replace(self, df: DataFrame, spec: TableSpec, allow_empty: bool = True) -> int:
        """Replace all rows of the table with ``df`` as one change."""
        parts = self._write(conform(df, spec), spec)
        n = self._accept(spec, parts)
        if n == 0 and not allow_empty:
            self._remove(spec.name, parts)
            raise ValueError(f"{spec.name}: empty batch; the stored table is left as it was")
        self._switch(spec.name, parts)
        return n

    def merge(self, df: DataFrame, spec: TableSpec, drop: DataFrame | None = None) -> int:
        """Upsert ``df`` on the table's key; an empty batch writes nothing.

        The batch is written once, in the table's layout. Days or months that held no rows
        take it as it is; only the others are read, merged and rewritten. ``drop`` holds
        values of one or more columns; stored rows with these values that the batch does
        not restate are removed (only for tables without days or months). Returns the number
        of batch rows.
        """
        stored = self._settled(spec)
        spec = self._as_stored(spec, stored)
        # A table without days or months is written anew with the batch in it, so the batch itself needs no order.
        batch = self._write(conform(df, spec), spec, arranged=bool(stored) and not spec.dated_by)
        n = self._accept(spec, batch)
        if not n and (drop is None or not stored or drop.isEmpty()):
            self._remove(spec.name, batch)
            return n
        shared = {p: folders for p, folders in stored.items() if p in batch}
        merged = {}
        if shared:
            target = self._scan(spec, shared)
            if drop is not None:
                target = target.join(drop.distinct(), drop.columns, "left_anti").select(*spec.columns)
            source = self._scan(spec, {p: batch[p] for p in shared})
            merged = self._write(upsert(target, source, spec.keys), spec)
        self._switch(spec.name, stored | batch | merged)
        return n

    def merge_series(self, df: DataFrame, spec: TableSpec, step: str, gone: Column) -> Iterator[str]:
        """Upsert a series of batches in the order of the text column ``step``, which tells them apart.

        Yields each step once the table holds it; a caller that stops there leaves the table as
        of that step. The rows of all batches are written and checked at once, and each step is a new
        version of the table. Rows marked by ``gone`` take the stored row of their key away.
        For tables without days or months.
        """
        stored, series = self._settled(spec), series_of(spec)
        values = [c if c in spec.keys else F.when(~gone, F.col(c)).alias(c) for c in spec.columns]
        written = self._write(conform(df.select(*values, F.col(step).alias(STEP), gone.alias(GONE)), series), series, arranged=True)
        batches = self._scan(series, written)
        try:
            self.check(batches.where(~F.col(GONE)), series)
        except ConstraintError:
            self._remove(spec.name, written)
            raise
        steps = sorted(r[0] for r in batches.select(STEP).distinct().collect())
        if not steps:
            self._remove(spec.name, written)
            return
        for number, name in enumerate(steps, self._next_version(spec.name)):
            self._publish(spec.name, number, stored | {UP_TO + name: written[""]})
            yield name
        self._settled(spec)

    def append(self, df: DataFrame, spec: TableSpec, batch: str | None = None) -> int:
        """Bulk-insert rows after checking them on their own; stored files stay as they are.

        A ``batch`` that is named is stored once: appending it again changes nothing.
        """
        parts = self._settled(spec)
        label = f"batch-{batch}" if batch else None
        if label and any(f.split("/")[0] == label for folders in parts.values() for f in folders):
            return 0
        spec = self._as_stored(spec, parts)
        added = self._write(conform(df, spec), spec, label)
        n = self._accept(spec, added)
        if n:
            self._switch(spec.name, {p: parts.get(p, []) + added.get(p, []) for p in {*parts, *added}})
        else:
            self._remove(spec.name, added)
        return n

    def insert_missing(self, df: DataFrame, spec: TableSpec) -> int:
        """Add the rows whose key the table lacks, each key once, to a table laid out by day or month.

        A key belongs to one day or month, so only the keys of the periods in ``df`` are read.
        New rows go to files of their own and stored files stay, unless a period has gathered
        ``CROWDED`` folders: it is then written anew as one. Full rows are shuffled once, into
        the table's layout, where rows with the same key meet. The number of tasks follows the
        number of rows, since keys in order shrink so far that their size in bytes says little
        about the memory to sort them. Returns the number of new rows.
        """
        parts = self._parts(spec.name)
        spec = self._as_stored(spec, parts)
        period = period_column(spec)[0]
        # One value per calendar day or month: a bounded list, used to read only those folders.
        touched = {r[0] or NO_DATE: r[1] for r in df.groupBy(period_key(spec)).count().collect()}
        known = {p: parts[p] for p in touched if p in parts}
        crowded = {p: folders for p, folders in known.items() if len(folders) >= CROWDED}

        def marked(rows: DataFrame, origin: str) -> DataFrame:
            return rows.withColumns({period: period_key(spec), "_origin": F.lit(origin)})

        rows = marked(conform(df, spec), "new")
        keys = self._scan(spec, {p: f for p, f in known.items() if p not in crowded}).select(*{*spec.keys, spec.dated_by})
        rows = rows.unionByName(marked(keys, "known"), allowMissingColumns=True)
        if crowded:
            rows = rows.unionByName(marked(self._scan(spec, crowded), "kept"))
        order = [period, *spec.keys]
        tasks = 1 + (sum(touched.values()) + self._scan(spec, known).count()) // TASK_ROWS
        first = F.row_number().over(Window.partitionBy(*order).orderBy("_origin"))  # kept, known, new
        placed = rows.repartitionByRange(tasks, *order).withColumn("_first", first) \
            .where((F.col("_first") == 1) & (F.col("_origin") != "known"))
        added = self._write(placed.select(*spec.columns, period), spec, arranged=True)
        n = self._accept(spec, added, unique=True) - (self._scan(spec, crowded).count() if crowded else 0)
        if n:
            joined = {p: f if p in crowded else parts.get(p, []) + f for p, f in added.items()}
            self._switch(spec.name, parts | joined)
        else:
            self._remove(spec.name, added)
        return n

    def quarantine(self, df: DataFrame, table: str) -> None:
        """Keep rows refused by a load beside the warehouse for inspection; a rerun adds none twice."""
        path = f"{self.location}/_quarantine/{table}"
        row = F.xxhash64(*df.columns).alias("_row")
        if fs.child_names(self.spark, path):
            known = self.spark.read.schema(df.schema).parquet(path).select(row).distinct()
            df = df.withColumn("_row", row).join(known, "_row", "left_anti").drop("_row")
        df.write.mode("append").parquet(path)


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Scan stored ``table`` of the warehouse at ``location`` with its declared schema."""
    return Warehouse(spark, location).read(TABLES[table])


def replace_table(df: DataFrame, location: str, table: str) -> int:
    """Replace all rows of stored ``table`` with ``df`` after checking them."""
    return Warehouse(df.sparkSession, location).replace(df, TABLES[table])


def merge_table(df: DataFrame, location: str, table: str) -> int:
    """Upsert ``df`` into stored ``table`` on its key; an empty batch changes nothing."""
    return Warehouse(df.sparkSession, location).merge(df, TABLES[table])


def append_table(df: DataFrame, location: str, table: str) -> int:
    """Bulk-insert ``df`` into stored ``table`` after checking it."""
    return Warehouse(df.sparkSession, location).append(df, TABLES[table])
