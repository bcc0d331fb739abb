"""Lookup joins that handle data skew by salting hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import quoted, row_hash
from cupel.scratch import materialize_with_metrics

# Session config key and default for the row count above which a join key is considered hot.
HOT_KEY_THRESHOLD_SETTING = "spark.cupel.hotKeyRows"
_DEFAULT_HOT_KEY_THRESHOLD = 50_000
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Maximum number of hot key hashes (eight bytes each) to broadcast. Larger sets use a shuffle join,
# which adaptive query execution (AQE) can split because they are read directly from storage.
_MAX_BROADCAST_KEYS = 1_000_000


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    row_count: int | None = None,
) -> DataFrame:
    """Perform ``df.join(lookup_df, keys, how)``, salting hot keys to spread them over all tasks.

    ``lookup_df`` must have one row per key, and ``how`` must drop unmatched lookup rows.
    AQE cannot split a skewed join whose lookup was just aggregated by the join key, so hot keys
    are detected first, unless a known ``row_count`` is too small for any to exist. Only lookup
    rows for hot keys are replicated per salt. Salts derive from row values and the input partition
    id, which spreads even exact duplicates and is deterministic across task retries.
    """
    conf = df.sparkSession.conf
    threshold = int(
        conf.get(HOT_KEY_THRESHOLD_SETTING, str(_DEFAULT_HOT_KEY_THRESHOLD))
    )
    key_hash = F.xxhash64(*map(quoted, keys))
    hot_keys_df = (
        _find_hot_key_hashes(df, key_hash, threshold)
        if row_count is None or row_count > threshold
        else None
    )
    if hot_keys_df is None:
        return df.join(lookup_df, list(keys), how)

    def with_salt_count(side_df: DataFrame) -> DataFrame:
        num_salts = F.when(F.isnull("_hot"), 1).otherwise(
            int(conf.get(_SHUFFLE_PARTITIONS_SETTING))
        )
        flagged_df = side_df.join(hot_keys_df, key_hash == F.col("_hot"), "left")
        return flagged_df.withColumn("_salt", num_salts).drop("_hot")

    hashed_df = with_salt_count(
        df.withColumn("_mix", F.hash(F.spark_partition_id(), row_hash(df)))
    )
    salted_df = hashed_df.withColumn("_salt", F.pmod("_mix", "_salt")).drop("_mix")
    # Equal values of different types hash differently, so cast the lookup keys to matching types.
    schema = df.schema.toNullable()
    key_casts = {
        name: F.col(quoted(name)).try_cast(schema[name].dataType) for name in keys
    }
    exploded_salts = F.explode(F.sequence(F.lit(0), F.col("_salt") - 1))
    replicated_df = with_salt_count(lookup_df.withColumns(key_casts)).withColumn(
        "_salt", exploded_salts
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _find_hot_key_hashes(
    df: DataFrame, key_hash: Column, threshold: int
) -> DataFrame | None:
    """Return key hashes with over ``threshold`` rows as ``_hot``, or None if there are none."""
    counts_df = (
        df.groupBy(key_hash.alias("_hot")).count().filter(F.col("count") > threshold)
    )
    hot_keys_df, metrics = materialize_with_metrics(
        counts_df.select("_hot"), keys=F.count("*")
    )
    if not metrics["keys"]:
        return None
    return (
        F.broadcast(hot_keys_df)
        if metrics["keys"] <= _MAX_BROADCAST_KEYS
        else hot_keys_df
    )
