"""Declared schemas of landed inputs and stored tables.

Nothing is inferred: every reader applies one of these schemas, and every sink
checks its batch against the table's key, required columns and text limits
before writing.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

S, L, I, D, TS, DT = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.TimestampNTZType(),
    T.DateType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AUDIENCE = _schema(
    ("object", S), ("id", S), ("name", S), ("list_type", S), ("folder", S), ("person_count", L)
)

# ---- landed inputs ---------------------------------------------------------

LANDED: dict[str, T.StructType] = {
    "metric_spec": _schema(
        ("metric_id", S),
        ("name", S),
        ("tracked", T.BooleanType()),
        ("attributed", T.BooleanType()),
        ("measures", T.ArrayType(S)),
    ),
    "metric_records": _schema(("id", S), ("name", S), ("landed_at", TS)),
    "campaign_records": _schema(
        ("id", S), ("landed_at", TS), ("name", S), ("subject", S), ("status", S),
        ("status_label", S), ("status_id", I), ("num_recipients", L), ("is_segmented", S),
        ("message_type", S), ("template_id", S), ("sent_at", S), ("send_time", S),
        ("lists", T.ArrayType(AUDIENCE)), ("excluded_lists", T.ArrayType(AUDIENCE)),
    ),
    "flow_records": _schema(
        ("id", S), ("landed_at", TS), ("name", S), ("object", S), ("status", S),
        ("archived", T.BooleanType()), ("created", S), ("updated", S),
    ),
    "marketing_events": _schema(
        ("event_id", L), ("ts", TS), ("received_at", TS), ("profile_id", L), ("metric_id", S),
        ("amount", T.DecimalType(18, 2)), ("message", S), ("attributed_message", S),
        ("flow", S), ("attributed_flow", S), ("props", S),
    ),
    "metric_exports": _schema(
        ("export_id", L), ("landed_at", TS), ("entity_kind", S), ("entity_id", S),
        ("metric_id", S), ("measure", S), ("start_date", S), ("end_date", S),
        ("results", T.ArrayType(_schema(
            ("data", T.ArrayType(_schema(("date", S), ("values", T.ArrayType(D))))),
        ))),
    ),
    "template_records": _schema(
        ("id", S), ("landed_at", TS), ("name", S), ("updated", S), ("created", S), ("html", S)
    ),
    "stored_templates": _schema(
        ("file_id", S), ("id", S), ("updated", TS), ("created", TS), ("name", S),
        ("image_path", S), ("html", S), ("image_blob", T.BinaryType()),
    ),
    "image_files": _schema(("path", S), ("size_bytes", L), ("modified", TS)),
    "rendered_images": _schema(
        ("template_id", S), ("rendered_at", TS), ("selector", S), ("image_blob", T.BinaryType())
    ),
    "render_jobs": _schema(
        ("job_id", L), ("requested_at", TS), ("template_ids", S), ("selector", S), ("full_screen", S)
    ),
}

# ---- stored tables ---------------------------------------------------------


@dataclass(frozen=True)
class TableSpec:
    """A stored table: schema, key, required columns, text limits and layout.

    ``limits`` maps a text column to its maximum length in characters; text
    columns not listed default to 255 unless ``unbounded`` names them.
    ``day_of`` or ``month_of`` names the date or time column whose day or month
    partitions the files.
    """

    name: str
    schema: T.StructType
    keys: tuple[str, ...]
    required: tuple[str, ...] = ()
    limits: dict[str, int] = field(default_factory=dict)
    unbounded: tuple[str, ...] = ()
    month_of: str | None = None
    day_of: str | None = None

    @property
    def dated_by(self) -> str | None:
        return self.day_of or self.month_of

    def by_day(self) -> TableSpec:
        """The same table with its files laid out by day, for jobs that restate single days."""
        return replace(self, month_of=None, day_of=self.dated_by)

    def by_month(self) -> TableSpec:
        return replace(self, month_of=self.dated_by, day_of=None)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def text_limits(self) -> dict[str, int]:
        out = {}
        for f in self.schema.fields:
            if isinstance(f.dataType, T.StringType) and f.name not in self.unbounded:
                out[f.name] = self.limits.get(f.name, 255)
        return out


CAMPAIGN_COLUMNS = _schema(
    ("id", S), ("name", S), ("subject", S), ("status", S), ("status_label", S),
    ("status_id", I), ("num_recipients", L), ("is_segmented", T.ShortType()),
    ("message_type", S), ("template_id", S), ("sent_at", TS), ("send_time", TS),
)

AUDIENCE_COLUMNS = _schema(
    ("campaign_id", S), ("object", S), ("id", S), ("name", S), ("list_type", S),
    ("folder", S), ("person_count", L), ("campaign_sent_at", TS),
)


def _facts(entity: str) -> T.StructType:
    return _schema((entity, S), ("date", DT), ("metric_id", S), ("measure", S), ("values", D))


TABLES: dict[str, TableSpec] = {
    "metrics": TableSpec("metrics", _schema(("id", S), ("name", S)), ("id",)),
    "campaigns": TableSpec("campaigns", CAMPAIGN_COLUMNS, ("id",)),
    "campaign_includes": TableSpec(
        "campaign_includes", AUDIENCE_COLUMNS, ("campaign_id", "id"), required=("object",)
    ),
    "campaign_excludes": TableSpec(
        "campaign_excludes", AUDIENCE_COLUMNS, ("campaign_id", "id"), required=("object",)
    ),
    "flows": TableSpec(
        "flows",
        _schema(("id", S), ("name", S), ("object", S), ("status", S),
                ("archived", T.BooleanType()), ("created", TS), ("updated", TS)),
        ("id",),
        required=("name", "created"),
    ),
    "campaign_metrics": TableSpec(
        "campaign_metrics", _facts("campaign_id"), ("campaign_id", "date", "metric_id", "measure"),
        limits={"metric_id": 50, "measure": 50}, month_of="date",
    ),
    "flow_metrics": TableSpec(
        "flow_metrics", _facts("flow_id"), ("flow_id", "date", "metric_id", "measure"),
        required=("values",), limits={"metric_id": 50, "measure": 50}, month_of="date",
    ),
    "templates": TableSpec(
        "templates",
        _schema(("file_id", S), ("id", S), ("updated", TS), ("created", TS), ("name", S),
                ("image_path", S), ("html", S), ("image_blob", T.BinaryType())),
        ("id",),
        required=("file_id", "updated", "created", "name", "html"),
        limits={"file_id": 36, "id": 20},
        unbounded=("html", "image_path"),
    ),
    "matched_events": TableSpec(
        "matched_events",
        _schema(("event_id", L), ("campaign_id", S), ("date", DT), ("metric_id", S), ("amount", T.DecimalType(18, 2)),
                ("has_count", T.BooleanType()), ("has_value", T.BooleanType())),
        ("event_id",),
        day_of="date",
    ),
    "refused_pulls": TableSpec(
        "refused_pulls", _schema(("kind", S), ("pull", S), ("missing_page", I)), ("kind", "pull", "missing_page"),
    ),
    "render_requests": TableSpec(
        "render_requests", _schema(("template_id", S), ("option", S), ("value", S)), ("template_id", "option"),
        limits={"template_id": 20}, unbounded=("value",),
    ),
    "export_rejects": TableSpec(
        "export_rejects",
        _schema(("export_id", L), ("entity_kind", S), ("entity_id", S), ("metric_id", S),
                ("measure", S), ("reason", S)),
        ("export_id",),
    ),
    "failed_requests": TableSpec(
        "failed_requests",
        _schema(("entity_kind", S), ("entity_id", S), ("metric_id", S), ("measure", S), ("start_date", S), ("end_date", S),
                ("exports", L)),
        ("entity_kind", "entity_id", "metric_id", "measure", "start_date", "end_date"),
    ),
    "record_history": TableSpec(
        "record_history",
        _schema(("entity_kind", S), ("entity_id", S), ("valid_from", TS), ("valid_to", TS), ("name", S), ("status", S)),
        ("entity_kind", "entity_id", "valid_from"),
        unbounded=("entity_id", "name", "status"),
    ),
    "restated_days": TableSpec(
        "restated_days", _schema(("campaign_id", S), ("date", DT)), ("campaign_id", "date"), month_of="date",
    ),
    "stream_runs": TableSpec(
        "stream_runs",
        _schema(("run_id", S), ("query", S), ("batches", L), ("input_rows", L), ("dropped_late_rows", L)),
        ("run_id", "query"),
    ),
    "late_events": TableSpec(
        "late_events",
        _schema(("event_id", L), ("ts", TS), ("received_at", TS), ("metric_id", S)),
        ("event_id",),
        month_of="ts",
    ),
    "event_log": TableSpec(
        "event_log",
        _schema(("event_id", L), ("ts", TS), ("received_at", TS), ("profile_id", L), ("metric_id", S),
                ("amount", T.DecimalType(18, 2)), ("message", S), ("flow", S), ("attributed_message", S),
                ("attributed_flow", S), ("props", S), ("date", DT)),
        ("event_id",),
        required=("ts", "received_at"),
        unbounded=("metric_id", "message", "flow", "attributed_message", "attributed_flow", "props"),
        day_of="date",
    ),
}
