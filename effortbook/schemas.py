"""Explicit schemas for the input tables and for the outputs that are persisted and read back."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()
STRING_ARRAY = ArrayType(STRING)

# For totals accumulated across batches. Stays exact beyond 64 bits, so a correction can bring a total back in range.
WIDE_DECIMAL = DecimalType(38, 0)

# Composite key: `project_id` identifies a tracker and `iid` an issue within it.
ISSUE_KEY = ["project_id", "iid"]

# Tombstone column: marks a row in a change batch as a delete for its key.
REMOVED = "_removed"


def struct_type(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of `base_schemas`, followed by `fields` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


TRACKERS = struct_type(
    project_id=LONG,
    name=STRING,
    path_with_namespace=STRING,
    created_at=TIMESTAMP,
    archived=BOOLEAN,
)

ISSUES = struct_type(
    issue_id=LONG,
    project_id=LONG,
    iid=LONG,
    title=STRING,
    state=STRING,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    due_date=DATE,
    time_stats=struct_type(time_estimate=LONG, total_time_spent=LONG),
    assignees=ArrayType(struct_type(username=STRING)),
    labels=STRING_ARRAY,
    description=STRING,
)

NOTES = struct_type(
    note_id=LONG,
    project_id=LONG,
    iid=LONG,
    created_at=TIMESTAMP,
    author=struct_type(name=STRING, username=STRING),
    body=STRING,
)

ISSUE_UPDATES = struct_type(ISSUES, event_id=LONG, is_deleted=BOOLEAN)
NOTE_UPDATES = struct_type(
    NOTES, updated_at=TIMESTAMP, event_id=LONG, is_deleted=BOOLEAN
)
ISSUE_VERSIONS = struct_type(
    version_id=LONG,
    project_id=LONG,
    iid=LONG,
    updated_at=TIMESTAMP,
    state=STRING,
    labels=STRING_ARRAY,
)
EXPORT_LINES = struct_type(line_id=LONG, file_name=STRING, payload=STRING)
LEDGER_FILES = struct_type(project_id=LONG, file_name=STRING, content=STRING)

INPUT_TABLES = {
    "trackers": TRACKERS,
    "issues": ISSUES,
    "notes": NOTES,
    "issue_updates": ISSUE_UPDATES,
    "note_updates": NOTE_UPDATES,
    "issue_export": EXPORT_LINES,
    "note_export": EXPORT_LINES,
    "ledger_files": LEDGER_FILES,
    "issue_versions": ISSUE_VERSIONS,
    "estimate_notes": NOTES,
}

KPIS = struct_type(
    timesaved=LONG,
    projects=LONG,
    publications=LONG,
    software=LONG,
    datasets=LONG,
    outputs=LONG,
)

_LEDGER_FACTS = struct_type(
    project_id=LONG,
    iid=LONG,
    note_id=LONG,
    project=STRING,
    unit=STRING,
    funding=STRING,
    state=STRING,
    status=STRING,
    time=TIMESTAMP,
    time_created=TIMESTAMP,
    assignee=STRING,
    time_estimate=LONG,
    total_time_spent=LONG,
    author=STRING,
    time_spent=LONG,
    is_closed=BOOLEAN,
)


def ledger_schema(kpi_names: Iterable[str]) -> StructType:
    """Return the ledger schema with one column for each of the given KPIs."""
    return struct_type(_LEDGER_FACTS, **dict.fromkeys(kpi_names, LONG))


LEDGER = ledger_schema(KPIS.names)

TIME_ITEM = struct_type(
    note_id=LONG,
    time_spentat=TIMESTAMP,
    spender=STRING,
    yearmonth=STRING,
    timespent_s=LONG,
)
KPI_ITEM = struct_type(
    note_id=LONG, line_no=INT, kpi_name=STRING, kpi_value=LONG, time_kpi=TIMESTAMP
)
METADATA_ITEM = struct_type(
    note_id=LONG,
    line_no=INT,
    item_no=INT,
    metadata_name=STRING,
    metadata_value=STRING,
    time_metadata=TIMESTAMP,
)

PROJECT_HEADER = struct_type(
    project_id=LONG,
    iid=LONG,
    title=STRING,
    state=STRING,
    assignee=STRING,
    unit=STRING,
    funding=STRING,
    size=STRING,
    status=STRING,
    imp=STRING,
    unit1=STRING,
    time_created=TIMESTAMP,
    time_updated=TIMESTAMP,
    time_due=TIMESTAMP,
    year=INT,
    year1=INT,
    timeestimate_s=LONG,
    timespent_s=LONG,
)

PROJECTS = struct_type(
    PROJECT_HEADER,
    struct_type(size_d=DOUBLE, duration_inferred_s=LONG, duration_inferred_d=DOUBLE),
    struct_type(contact=STRING, supervisor=STRING, summary=STRING),
    KPIS,
    timesaved_s=LONG,
    timesaved_multiplier=DOUBLE,
    task=STRING,
)

SNAPSHOT = struct_type(
    PROJECT_HEADER,
    page_offset=LONG,
    unit_list=STRING_ARRAY,
    size_list=STRING_ARRAY,
    funding_list=STRING_ARRAY,
    status_list=STRING_ARRAY,
    task_list=STRING_ARRAY,
    importance_list=STRING_ARRAY,
    label_list=STRING_ARRAY,
    time_list=ArrayType(TIME_ITEM),
    kpi_list=ArrayType(KPI_ITEM),
    metadata_list=ArrayType(METADATA_ITEM),
)
