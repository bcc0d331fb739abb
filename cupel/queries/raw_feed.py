"""Audit queries for the archive of raw JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.audits import raw_lines, raw_schema
from cupel.plans import quarantine
from cupel.queries import sql_parts as sql
from cupel.queries.workspace import create_lakehouse
from cupel.sources.tables import read_export


def raw_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field in the feed with its inferred type and occurrence count."""
    return raw_schema.inferred_schema(read_export(spark, data_dir, "raw_json_lines"))


FIELD_TYPES_SQL = f"""
    WITH fields AS (
        SELECT node.fullkey[3:] AS field_path, nullif(node.type, 'NULL') AS kind
        FROM {sql.JSON_RECORDS}, json_tree(record) AS node
        WHERE node.fullkey <> '$' AND NOT contains(node.fullkey, '[')
    )
    SELECT field_path,
        CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            WHEN bool_and(kind = 'ARRAY') THEN 'array' ELSE 'string' END AS inferred_type,
        count(*) AS present_count, count(*) - count(kind) AS null_count
    FROM fields GROUP BY field_path
"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dates on which fields are added, are removed or change type."""
    return raw_schema.schema_drift(read_export(spark, data_dir, "raw_json_lines"))


SCHEMA_DRIFT_SQL = f"""
    WITH records AS (
        SELECT {sql.utc_date("delivered_at")} AS delivery_date, record,
            dense_rank() OVER (ORDER BY delivery_date) AS day
        FROM {sql.JSON_RECORDS} WHERE record IS NOT NULL
    ),
    today AS (
        SELECT day, node.key AS field_name,
            CASE node.type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'fraction'
                WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                ELSE lower(node.type) END AS value_kind,
            count(*) AS line_count
        FROM records, json_each(record) AS node WHERE node.type <> 'NULL' GROUP BY ALL
    ),
    before AS (SELECT * REPLACE (day + 1 AS day) FROM today),
    changes AS (
        SELECT *, 'appeared' AS change_type
        FROM today ANTI JOIN before USING (day, field_name, value_kind)
        UNION ALL
        SELECT *, 'vanished' FROM before ANTI JOIN today USING (day, field_name, value_kind)
    )
    SELECT delivery_date, field_name, value_kind, change_type, line_count
    FROM changes JOIN (SELECT DISTINCT day, delivery_date FROM records) USING (day)
"""


def corrupt_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw lines into well-formed events and corrupt lines, and return the quarantined lines."""
    lines_df = read_export(spark, data_dir, "raw_json_lines")
    split = quarantine.split_raw_lines(create_lakehouse(spark), lines_df)
    return split.quarantine.read().select(
        "source_file", "line_no", "reason", "raw_line"
    )


FAULTY_LINES_SQL = f"""
    SELECT source_file, line_no,
        CASE WHEN record IS NULL THEN 'not_an_object'
            WHEN moment IS NOT NULL AND {sql.try_cast_timestamp("moment")} IS NULL THEN 'bad_event_time'
            WHEN user_id IS NOT NULL AND {sql.try_cast_bigint("user_id")} IS NULL THEN 'bad_user_id'
            WHEN amount IS NOT NULL AND {sql.try_cast_number("amount")} IS NULL THEN 'bad_amount'
        END AS reason,
        raw_line
    FROM (
        SELECT *, record->>'event_time' AS moment, record->>'user_id' AS user_id,
            record->>'amount' AS amount
        FROM {sql.JSON_RECORDS}
    ) WHERE reason IS NOT NULL
"""


def resent_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw file to the earliest file with the same content."""
    return raw_lines.resent_files(read_export(spark, data_dir, "raw_json_lines"))


RESENT_FILES_SQL = f"""
    WITH files AS (
        SELECT source_file, min(delivered_at) AS delivered_at,
            list(raw_line ORDER BY raw_line) FILTER ({sql.IS_NOT_BLANK}) AS content
        FROM raw_json_lines GROUP BY source_file HAVING len(content) > 0
    )
    SELECT source_file,
        first(source_file) OVER (PARTITION BY content ORDER BY delivered_at, source_file)
            AS original_file,
        source_file <> original_file AS is_resent, len(content) AS line_count,
        count(*) OVER (PARTITION BY content) AS copies
    FROM files
"""
