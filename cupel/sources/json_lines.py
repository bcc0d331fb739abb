"""Parse JSON lines into typed rows, always producing exactly one row per line.

Spark's JSON reader turns a top-level array into several rows, accepts trailing text after the
object and reads ``"12,50"`` as the decimal 1250. Lines are therefore parsed as variants instead,
which also preserve numeric precision, and each field is cast independently.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from cupel.events import AS_TEXT, UNPARSED_LINE
from cupel.functions.columns import any_of, prevent_pushdown, quoted
from cupel.functions.conversion import parse_text
from cupel.sources.naming import RESERVED_COLUMNS, resolve_column_names

_END_OF_LINE_SENTINEL = "end-of-line-5f0c9a7e"

# Captures the text before the next number outside a string literal, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
_SERIALIZED_NUMBER_PATTERN = r"^-?(?:\d++(?:\.\d++)?(?:E[+-]?\d++)?|Infinity)$"


def with_parsed_record(lines_df: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into a ``record`` variant, null unless it is exactly one JSON object.

    The parser stops at the end of the first value. Wrapping the line in a two-element array with
    a sentinel forces it to consume the whole line and reject trailing content.
    """
    wrapped_line = F.concat(
        F.lit("["), F.col("raw_line"), F.lit(f',"{_END_OF_LINE_SENTINEL}"]')
    )
    parsed_pair = F.try_parse_json(
        F.when(F.col("raw_line").rlike(r"^\s*\{"), wrapped_line)
    )
    is_complete = F.try_variant_get("_pair", "$[1]", "string") == _END_OF_LINE_SENTINEL
    record = F.when(is_complete, F.try_variant_get("_pair", "$[0]", "variant"))
    return (
        lines_df.withColumn("_pair", parsed_pair)
        .withColumn("record", prevent_pushdown(record))
        .drop("_pair")
    )


def infer_fields(
    records_df: DataFrame,
    stored_schema: StructType | None = None,
    as_text: Collection[str] = (),
) -> StructType:
    """Infer the schema of the ``record`` column from all rows, without sampling.

    Mixed-type fields and those named in ``as_text`` become strings. However, a mixed-type top-level
    field that contains objects and is not already stored as a string keeps its struct type, and
    only its non-object values go to ``<name>_as_text``.

    A field that never has a value takes its type from ``stored_schema``. If it is missing there,
    guessing a type could make the table reject its first real value. The field is therefore
    omitted for now if it is always null, or goes to ``<name>_as_text`` if it holds objects that
    have no values.
    """
    inferred_fields = {
        field.name: field
        for field in _infer_object_schemas(records_df, [F.col("record")])[0]
    }
    for name in inferred_fields.keys() & set(as_text):
        inferred_fields[name] = StructField(name, StringType())
    known_fields = [StructField("event_time", StringType()), *(stored_schema or [])]
    variant_type = VariantType()
    stored_string_names = {
        field.name.lower() for field in known_fields if field.dataType == StringType()
    }
    mixed_type_names = [
        name
        for name, field in inferred_fields.items()
        if field.dataType == variant_type
    ]
    if mixed_type_names := [
        name for name in mixed_type_names if name.lower() not in stored_string_names
    ]:
        variant_columns = [
            _get_variant_field(F.col("record"), name, variant_type)
            for name in mixed_type_names
        ]
        object_columns = [
            F.when(F.schema_of_variant(v).startswith("OBJECT"), v)
            for v in variant_columns
        ]
        for name, object_schema in zip(
            mixed_type_names,
            _infer_object_schemas(records_df, object_columns),
            strict=True,
        ):
            if _resolve_field_types(object_schema, []):
                inferred_fields[name] = StructField(name, object_schema)

    schema = _resolve_field_types(inferred_fields.values(), known_fields)
    for name in mixed_type_names:
        schema[name].metadata["has_strays"] = isinstance(
            schema[name].dataType, StructType
        )
    return schema


def parse_lines(
    lines_df: DataFrame, schema: StructType, pinned_types: Mapping[str, DataType]
) -> DataFrame:
    """Replace ``raw_line`` with the fields in ``schema`` and ``pinned_types``.

    Other columns are preserved. A malformed line has null in every field and keeps its raw text in
    ``_unparsed_line``. A value that fails to cast does not affect other values.
    """
    return extract_record_columns(_parse_records(lines_df), schema, pinned_types)


def parse_with_schema(
    lines_df: DataFrame, declared_types: Mapping[str, DataType]
) -> DataFrame:
    """Replace ``raw_line`` with the declared fields and an ``other_fields`` string map of the rest.

    No schema inference is needed, so this also works on streaming DataFrames.
    """
    record_map = F.col("record").try_cast("map<string, string>")
    other_fields = F.map_filter(record_map, lambda name, _: ~name.isin(*declared_types))
    records_df = _parse_records(lines_df).withColumn("other_fields", other_fields)
    return extract_record_columns(records_df, StructType(), declared_types)


def extract_record_columns(
    records_df: DataFrame, schema: StructType, pinned_types: Mapping[str, DataType]
) -> DataFrame:
    """Replace ``raw_line`` and ``record`` with the fields in ``schema`` and ``pinned_types``."""
    pinned_string_fields = [StructField(name, StringType()) for name in pinned_types]
    read_schema = StructType(
        [
            *pinned_string_fields,
            *(field for field in schema if field.name not in pinned_types),
        ]
    )
    # Raw names may differ only in case, making lookups by name ambiguous, so cast by position.
    storage_schema = _normalize_field_names(read_schema, pinned_types, RESERVED_COLUMNS)
    values_df = records_df.withColumn(
        "_values", F.col("record").try_cast(read_schema).cast(storage_schema)
    )
    fields_by_column = dict(zip(storage_schema.names, read_schema, strict=True))

    # Variants lose a number's original formatting, so the few lines that have a number in a string
    # field are reparsed with their numbers quoted.
    string_columns = [
        n
        for n, f in fields_by_column.items()
        if pinned_types.get(f.name, f.dataType) == StringType()
    ]
    is_number = {
        name: F.col("_values")[name].rlike(_SERIALIZED_NUMBER_PATTERN)
        for name in string_columns
    }
    reparsed_record = F.try_parse_json(
        F.regexp_replace("raw_line", _NEXT_NUMBER_PATTERN, '$1"$2"')
    )
    values_df = values_df.withColumn(
        "_spelled", F.when(any_of(is_number.values()), reparsed_record)
    )

    columns = []
    for name, field in fields_by_column.items():
        value = F.col("_values")[name]
        if name in string_columns:
            original_text = _get_variant_field(
                F.col("_spelled"), field.name, StringType()
            )
            value = F.when(is_number[name], original_text).otherwise(value)
        elif field.name in pinned_types:
            value = parse_text(value, pinned_types[field.name])
        columns.append(value.alias(name))
        if field.metadata.get("has_strays"):
            fallback_text = F.when(
                value.isNull(),
                _get_variant_field(F.col("record"), field.name, StringType()),
            )
            columns.append(fallback_text.alias(name + AS_TEXT))
    passthrough_columns = [
        quoted(name)
        for name in records_df.columns
        if name not in ("raw_line", "record")
    ]
    return values_df.select(*columns, *passthrough_columns)


def _parse_records(lines_df: DataFrame) -> DataFrame:
    malformed_line = F.when(F.col("record").isNull(), F.col("raw_line"))
    return with_parsed_record(lines_df).withColumn(UNPARSED_LINE, malformed_line)


def _get_variant_field(record: Column, name: str, data_type: DataType) -> Column:
    """Extract a variant field with a struct cast, since a path cannot express every field name."""
    return record.try_cast(StructType().add(name, data_type))[name]


def _infer_object_schemas(
    records_df: DataFrame, object_columns: list[Column]
) -> list[StructType]:
    """Infer the merged schema of each column of variant objects in a single pass."""
    schemas = []
    for variant_schema in records_df.agg(
        *map(F.schema_of_variant_agg, object_columns)
    ).first():
        ddl = re.sub(
            r"(`(?:[^`]|``)*`)|OBJECT<",
            lambda match: match[1] or "STRUCT<",
            variant_schema,
        )
        schemas.append(StructType(getattr(DataType.fromDDL(ddl), "fields", [])))
    return schemas


def _resolve_column_type(
    inferred_type: DataType, stored_type: DataType | None
) -> DataType | None:
    """Return the type to read a column's values as.

    Without a stored type, all-null values yield ``None`` and empty objects yield an empty struct.
    """
    if isinstance(inferred_type, NullType):
        return stored_type
    if isinstance(inferred_type, StructType):
        stored_schema = (
            stored_type if isinstance(stored_type, StructType) else StructType()
        )
        return _resolve_field_types(inferred_type, stored_schema) or stored_schema
    if isinstance(inferred_type, ArrayType):
        element_type = _resolve_column_type(
            inferred_type.elementType, getattr(stored_type, "elementType", None)
        )
        return ArrayType(element_type or StringType())
    if isinstance(inferred_type, DecimalType):
        return DoubleType()
    return StringType() if isinstance(inferred_type, VariantType) else inferred_type


def _resolve_field_types(
    inferred_fields: Iterable[StructField], stored_fields: Iterable[StructField]
) -> StructType:
    stored_types = {field.name.lower(): field.dataType for field in stored_fields}
    schema = StructType()
    for field in inferred_fields:
        resolved_type = _resolve_column_type(
            field.dataType, stored_types.get(field.name.lower())
        )
        if resolved_type == StructType():
            schema.add(field.name, StringType(), metadata={"suffix": AS_TEXT})
        elif resolved_type:
            schema.add(field.name, resolved_type)
    return schema


def _normalize_field_names(
    data_type: DataType, preferred: Collection[str] = (), reserved: Collection[str] = ()
) -> DataType:
    """Return the type with its fields recursively renamed to their storage names."""
    if isinstance(data_type, StructType):
        name_mapping = resolve_column_names(data_type.names, preferred, reserved)
        names = [
            name_mapping[field.name] + field.metadata.get("suffix", "")
            for field in data_type
        ]
        return StructType(
            list(
                map(
                    StructField,
                    names,
                    (_normalize_field_names(f.dataType) for f in data_type),
                )
            )
        )
    return (
        ArrayType(_normalize_field_names(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else data_type
    )
