"""Schema inference and drift detection for an archive of raw JSON lines.

Lines are first counted by ``shape``, Spark's variant schema string for the record, such as
``OBJECT<app: OBJECT<locale: STRING>, user_id: BIGINT>``. A feed has few distinct schemas regardless
of its size, so only those strings are parsed, and a single scan handles any nesting depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.scratch import materialize
from cupel.sources.json_lines import with_parsed_record

# Matches one schema token: a type with an optional field name, or the end of a nested type.
_SCHEMA_TOKEN_PATTERN = r"(?:(`(?:[^`]++|``)*+`|\w+): )?([A-Z]+)(?:\(\d+,\d+\))?|>"

# Matches integers long enough to overflow 64 bits, which would be classified as fractional.
_LONG_INTEGER = r'("\s*:\s*)-?[1-9]\d{18,}(?=\s*[,}])'

_VALUE_KINDS = {"BIGINT": "integer", "DECIMAL": "fraction", "DOUBLE": "fraction"}


def inferred_schema(lines: DataFrame) -> DataFrame:
    """Infer the type of each field path, and count the lines where it is present and where null.

    Paths descend into objects but not arrays. Fields with incompatible types or only nulls fall
    back to string.
    """
    fields_df = _count_record_schemas(lines).withColumn(
        "fields", _parse_schema_fields(F.col("shape"))
    )
    # A key containing a dot can have the same path as a nested field; count the line only once.
    paths_df = fields_df.withColumn(
        "field_path", F.explode(F.array_distinct("fields.path"))
    )
    path_types = F.filter(
        "fields", lambda field: field.path == F.col("field_path")
    ).getField("kind")
    observed_types = F.array_except(F.flatten(F.collect_set("kinds")), F.lit(["VOID"]))

    def has_only_types(*allowed: str) -> Column:
        return (F.size(observed_types) > 0) & (
            F.size(F.array_except(observed_types, F.lit(list(allowed)))) == 0
        )

    inferred_type = (
        F.when(has_only_types("BIGINT"), "bigint")
        .when(has_only_types("BIGINT", "DECIMAL", "DOUBLE"), "double")
        .when(has_only_types("BOOLEAN"), "boolean")
        .when(has_only_types("OBJECT"), "struct")
        .when(has_only_types("ARRAY"), "array")
        .otherwise("string")
    )
    null_count = F.when(F.array_contains("kinds", "VOID"), F.col("count")).otherwise(0)
    return (
        paths_df.withColumn("kinds", F.sort_array(F.array_distinct(path_types)))
        .groupBy("field_path")
        .agg(
            inferred_type.alias("inferred_type"),
            F.sum("count").alias("present_count"),
            F.sum(null_count).alias("null_count"),
        )
    )


def schema_drift(lines: DataFrame) -> DataFrame:
    """Find top-level fields and value types added or removed between consecutive delivery dates."""
    dated_lines_df = lines.select(
        F.to_date("delivered_at").alias("delivery_date"),
        F.regexp_replace("raw_line", _LONG_INTEGER, "$1 0").alias("raw_line"),
    )
    schemas_df = materialize(_count_record_schemas(dated_lines_df, "delivery_date"))
    current_df = (
        schemas_df.select(
            "delivery_date", "count", F.inline(_parse_schema_fields(F.col("shape")))
        )
        .filter("depth = 1 AND kind != 'VOID'")
        .replace(_VALUE_KINDS, subset=["kind"])
        .groupBy(
            "delivery_date",
            F.col("path").alias("field_name"),
            F.lower("kind").alias("kind"),
        )
        .agg(F.sum("count").alias("lines"))
        .withColumnRenamed("kind", "value_kind")
    )
    previous_df = current_df.join(
        _pair_consecutive_days(schemas_df), "delivery_date"
    ).selectExpr(
        "next_date AS delivery_date",
        "field_name",
        "value_kind",
        "lines AS lines_before",
    )
    join_keys = ["delivery_date", "field_name", "value_kind"]
    change_type = F.when(F.col("lines").isNull(), "vanished").otherwise("appeared")
    return (
        current_df.join(previous_df, join_keys, "full")
        .filter("lines IS NULL OR lines_before IS NULL")
        .select(
            *join_keys,
            change_type.alias("change_type"),
            F.coalesce("lines", "lines_before").alias("line_count"),
        )
    )


def _pair_consecutive_days(schemas_df: DataFrame) -> DataFrame:
    """Pair each delivery date with the next. Dates have low cardinality, so they fit in one array."""
    dates_df = schemas_df.agg(
        F.sort_array(F.collect_set("delivery_date")).alias("delivery_date")
    )
    shifted_df = dates_df.withColumn(
        "next_date", F.slice("delivery_date", 2, F.size("delivery_date"))
    )
    return shifted_df.select(
        F.inline(F.arrays_zip("delivery_date", "next_date"))
    ).dropna()


def _count_record_schemas(lines: DataFrame, *group_cols: str) -> DataFrame:
    records_df = with_parsed_record(lines).filter(F.col("record").isNotNull())
    return records_df.groupBy(
        *group_cols, F.schema_of_variant("record").alias("shape")
    ).count()


def _parse_schema_fields(schema_string: Column) -> Column:
    """Extract each field's ``path``, ``depth`` and ``kind``, skipping fields nested in arrays."""
    field_names = F.regexp_extract_all(schema_string, F.lit(_SCHEMA_TOKEN_PATTERN), 1)
    field_types = F.regexp_extract_all(schema_string, F.lit(_SCHEMA_TOKEN_PATTERN), 2)
    tokens = F.arrays_zip(field_names.alias("key"), field_types.alias("kind"))

    def consume_token(state: Column, token: Column) -> Column:
        # The stack holds the path prefix of each enclosing type; the prefix is null within an array.
        stack, depth = state.inside, F.size(state.inside)
        path = F.concat(
            F.element_at(stack, -1), F.regexp_replace(token.key, "^`|`$|`(`)", "$1")
        )
        next_stack = (
            F.when(token.kind == "", F.slice(stack, 1, depth - 1))
            .when(
                token.kind == "OBJECT",
                F.array_append(stack, F.concat(path, F.lit("."))),
            )
            .when(
                token.kind == "ARRAY", F.array_append(stack, F.lit(None).cast("string"))
            )
            .otherwise(stack)
        )
        field = F.struct(
            path.alias("path"), depth.alias("depth"), token.kind.alias("kind")
        )
        fields = F.array_append(
            state.found, F.when(path.isNotNull() & (token.kind != ""), field)
        )
        return F.struct(next_stack.alias("inside"), fields.alias("found"))

    initial_state = F.struct(F.lit([""]), F.array()).cast(
        "struct<inside: array<string>, found: array<struct<path string, depth int, kind string>>>"
    )
    return F.aggregate(
        F.slice(tokens, 2, F.size(tokens)),
        initial_state,
        consume_token,
        lambda state: F.array_compact(state.found),
    )
