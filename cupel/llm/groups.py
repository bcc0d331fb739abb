"""Skew-tolerant helpers for group aggregation, joins and row selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum number of tasks that one group's rows are spread across.
_NUM_SALTS = 1024


def aggregate_with_salts(
    df: DataFrame, key: str, salt_by: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by ``key`` and collect each group's distinct ``salts``, hashed from ``salt_by``."""
    return df.groupBy(key).agg(
        *aggregates, F.collect_set(_salt(salt_by)).alias("salts")
    )


def salted_join(
    df: DataFrame, aggregated_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Join rows to their ``aggregate_with_salts`` output on key and salt to mitigate skew.

    Each aggregate row is replicated only for the salts in its group, so a single-row group costs
    one row and hot keys do not need to be known in advance.
    """
    replicated_df = aggregated_df.withColumn("salt", F.explode("salts")).drop("salts")
    return (
        df.withColumn("salt", _salt(salt_by))
        .join(replicated_df, [key, "salt"])
        .drop("salt")
    )


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window but without shuffling a group to one task."""
    return salted_join(
        df, aggregate_with_salts(df, key, salt_by, *aggregates), key, salt_by
    )


def document_key() -> Column:
    """Build a compact, non-null key from a row's id and text hash. It sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key. Each task drops its duplicates before the shuffle."""
    row_number_col = unique_column_name(df, "place")
    numbered_df = df.withColumn(
        row_number_col, F.row_number().over(Window.partitionBy(key).orderBy(key))
    )
    return numbered_df.filter(F.col(row_number_col) == 1).drop(row_number_col)


def select_documents(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full row of ``docs_df`` for each ``document_key`` in ``keys_df.document``.

    Any other columns of ``keys_df`` are appended. Texts are shuffled only once: the join reuses
    the deduplication shuffle, which requires both join keys to have exactly the same type.
    """
    key = unique_column_name(docs_df, "key")
    key_type = keys_df.schema["document"].dataType
    deduplicated_df = deduplicate_by_key(
        docs_df.withColumn(key, document_key().cast(key_type)), key
    )
    how = "inner" if len(keys_df.columns) > 1 else "left_semi"
    return deduplicated_df.join(
        keys_df.withColumnRenamed("document", key), key, how
    ).drop(key)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _salt(salt_by: str) -> Column:
    return F.pmod(F.hash(salt_by), F.lit(_NUM_SALTS))
