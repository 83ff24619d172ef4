"""JSON Lines exports from a tracker, validated field by field against the declared schemas."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from effortbook.functions.sql import literal
from effortbook.functions.times import parse_date, parse_instant
from effortbook.operators.joins import get_latest_records
from effortbook.schemas import DATE, ISSUE_KEY, ISSUES, NOTES, STRING, TIMESTAMP

_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_OBJECT_START = literal(r"\A\s*+\{")


@dataclass(frozen=True)
class ExportSpec:
    """The schema, required fields, deduplication key and version ordering of an export type."""

    schema: StructType
    required: Sequence[str]
    key: Sequence[str]
    version_order: Sequence[str]


ISSUE_EXPORT = ExportSpec(
    ISSUES,
    required=["issue_id", *ISSUE_KEY, "created_at", "updated_at"],
    key=ISSUE_KEY,
    version_order=["updated_at", "line_id"],
)
NOTE_EXPORT = ExportSpec(
    NOTES,
    required=["note_id", *ISSUE_KEY, "created_at"],
    key=["note_id"],
    version_order=["line_id"],
)


def _cast_variant_strict(variant: str, data_type: DataType) -> str:
    """Return SQL that casts a variant to `data_type`, or null on a JSON type mismatch. Spark's own casts would coerce."""
    if isinstance(data_type, StructType):
        field_exprs = (
            _cast_variant_strict(
                f"try_variant_get({variant}, '$.{field.name}')", field.dataType
            )
            + f" AS {field.name}"
            for field in data_type
        )
        return f"struct({', '.join(field_exprs)})"
    if isinstance(data_type, ArrayType):
        return f"transform(try_cast({variant} AS ARRAY<VARIANT>), element -> {_cast_variant_strict('element', data_type.elementType)})"
    if data_type == DATE:
        return parse_date(_cast_variant_strict(variant, STRING))
    if data_type == TIMESTAMP:
        return parse_instant(_cast_variant_strict(variant, STRING), separator="T")
    type_name = data_type.simpleString().upper()
    return f"IF(schema_of_variant({variant}) = '{type_name}', CAST({variant} AS {type_name}), NULL)"


def _reparse_json(json_text: str, data_type: DataType) -> str:
    """Return SQL that parses a JSON object or array of objects as `data_type`, using variants only for leaf fields."""
    if isinstance(data_type, ArrayType):
        return f"transform(from_json({json_text}, 'ARRAY<STRING>'), member -> {_reparse_json('member', data_type.elementType)})"
    parsed_expr = f"from_json({json_text}, '{', '.join(f'{name} VARIANT' for name in data_type.names)}')"
    field_exprs = (
        f"{_cast_variant_strict(f'{parsed_expr}.{field.name}', field.dataType)} AS {field.name}"
        for field in data_type
    )
    return f"struct({', '.join(field_exprs)})"


def _extract_field(name: str, data_type: DataType) -> str:
    """Return SQL that extracts a field of `line`. Variants cannot hold duplicate keys, so such objects are reparsed."""
    typed_expr = _cast_variant_strict(f"line.{name}", data_type)
    if isinstance(
        data_type.elementType if isinstance(data_type, ArrayType) else data_type,
        StructType,
    ):
        json_text = f"get_json_object(payload, '$.{name}')"
        typed_expr = f"IF(line.{name} IS NULL, {_reparse_json(json_text, data_type)}, {typed_expr})"
    return f"{typed_expr} AS {name}"


def parse_export(lines_df: DataFrame, spec: ExportSpec) -> DataFrame:
    """Parse each line into typed fields, with a `reason` for invalid lines.

    The JSON parser stops after the first value, so each line is wrapped as the first element of an array. It is
    a single complete value only if the second element holds the line's own digest, which it cannot forge.
    """
    fields_ddl = ", ".join(f"{name}: VARIANT" for name in spec.schema.names)
    wrapped_json = """concat('[', payload, ',{"seal":"', digest, '"}]')"""
    parsed_expr = f"from_json({wrapped_json}, 'ARRAY<STRUCT<{fields_ddl}, seal: STRING>>', {_STRICT_JSON})"
    field_exprs = (_extract_field(field.name, field.dataType) for field in spec.schema)
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN 'missing or bad {name}'" for name in spec.required
    )
    return (
        lines_df.selectExpr("*", "md5(payload) AS digest")
        .selectExpr("*", f"explode(array({parsed_expr})) AS frame")
        .selectExpr("*", "get(frame, 0) AS line")
        .selectExpr("*", *field_exprs)
        .selectExpr(
            "* EXCEPT (digest, frame, line)",
            f"""CASE WHEN payload IS NULL OR trim(payload) = '' THEN 'empty line'
                WHEN payload NOT RLIKE {_OBJECT_START} THEN 'not a JSON object'
                WHEN get(frame, 1).seal IS DISTINCT FROM digest THEN 'not complete JSON' {null_checks} END AS reason""",
        )
    )


def invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their file name, payload and rejection reason."""
    return parsed_df.where("reason IS NOT NULL").selectExpr(
        "line_id", "file_name", "payload", "reason"
    )


def get_latest_valid_lines(
    parsed_df: DataFrame, spec: ExportSpec, columns: Sequence[str]
) -> DataFrame:
    """Return the given `columns` of the latest valid line for each key."""
    required_cols = dict.fromkeys([*spec.key, *spec.version_order, *columns])
    valid_df = parsed_df.where("reason IS NULL").selectExpr(*required_cols)
    return get_latest_records(valid_df, spec.key, spec.version_order).selectExpr(
        *columns
    )


def get_latest_valid_records(parsed_df: DataFrame, spec: ExportSpec) -> DataFrame:
    """Return the typed records, deduplicated to the latest valid version for each key."""
    return get_latest_valid_lines(parsed_df, spec, spec.schema.names)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of export files. `line_id` orders them by file name, then by position in the file."""
    line_id_expr = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id() AS line)"
    lines_df = spark.read.text(path)
    return lines_df.selectExpr(
        f"{line_id_expr} AS line_id",
        "_metadata.file_path AS file_name",
        "value AS payload",
    )


def read_issues(spark: SparkSession, path: str) -> DataFrame:
    """Read issues from the JSON Lines files at `path`."""
    return get_latest_valid_records(
        parse_export(read_export_lines(spark, path), ISSUE_EXPORT), ISSUE_EXPORT
    )


def read_notes(spark: SparkSession, path: str) -> DataFrame:
    """Read notes from the JSON Lines files at `path`."""
    return get_latest_valid_records(
        parse_export(read_export_lines(spark, path), NOTE_EXPORT), NOTE_EXPORT
    )
