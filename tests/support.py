"""Row comparison of Spark results with DuckDB SQL over the same landed tables."""

from __future__ import annotations

import math

import duckdb

TABLES = [
    "metric_spec", "metric_records", "campaign_records", "flow_records", "marketing_events",
    "metric_exports", "template_records", "stored_templates", "image_files", "rendered_images",
    "render_jobs",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def _order_key(row: tuple) -> str:
    # Floats enter the sort order coarsely, so last-bit differences cannot reorder rows.
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def _sorted(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_order_key)


def rows_of_spark(df) -> list[tuple]:
    return _sorted(df.collect())


def rows_of_sql(base: str, sql: str) -> list[tuple]:
    return _sorted(duck(base).sql(sql).fetchall())


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(got: list[tuple], want: list[tuple]) -> bool:
    return len(got) == len(want) and all(
        len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b)) for a, b in zip(got, want))


# DuckDB type names and the Spark types they correspond to.
SPARK_TYPE_OF = {
    "INTEGER": "int", "BIGINT": "bigint", "DOUBLE": "double", "VARCHAR": "string", "DATE": "date",
    "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean", "SMALLINT": "smallint", "TINYINT": "tinyint",
    "BLOB": "binary", "DECIMAL(18,2)": "decimal(18,2)", "DECIMAL(28,2)": "decimal(28,2)",
}


def assert_same_columns(df, base: str, sql: str) -> None:
    rel = duck(base).sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in df.columns]
    want = [SPARK_TYPE_OF.get(str(t), str(t)) for t in rel.types]
    assert want == [f.dataType.simpleString() for f in df.schema.fields]


def assert_same_rows(df, base: str, sql: str) -> None:
    assert_same_columns(df, base, sql)
    got, want = rows_of_spark(df), rows_of_sql(base, sql)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(a, b) for a, b in zip(got, want) if not same_rows([a], [b])]
    assert not diff, diff[:5]
