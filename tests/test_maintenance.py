"""Tests for file layout: partition pruning, compaction, clustering and migration."""

from collections import Counter, defaultdict
from statistics import mean

import pytest

from cupel.audits.storage import estimate_lookup_cost, compute_partition_sizes
from cupel.errors import RowCountError
from cupel.events import DELIVERY_COLUMNS
from cupel.plans import maintenance
from cupel.plans.imports import overwrite_partitioned_by_date
from cupel.queries.maintenance import (
    file_skipping_report,
    partition_storage_report,
    zorder_cluster,
)
from cupel.sources.tables import between, read_export
from tests.support import (
    parse_utc,
    make_event,
    events,
    files_of,
    get_table_path,
    frame,
    collect_sorted_rows,
    write_file,
)


def compute_file_scan_ratio(df, column):
    """Return the mean fraction of files whose min/max range contains each non-null value."""
    values_by_file = defaultdict(list)
    for file, value in collect_sorted_rows(
        df.dropna(subset=[column]), "data_file", column
    ):
        values_by_file[file].append(value)
    ranges = [(min(values), max(values)) for values in values_by_file.values()]
    values = [value for values in values_by_file.values() for value in values]
    return mean(
        sum(low <= value <= high for low, high in ranges) for value in values
    ) / len(ranges)


def test_time_range_filter_prunes_date_partitions(spark, lake):
    timestamps = [
        "2024-01-01",
        "2024-01-02 11:59:59.999999",
        "2024-01-02 12:00",
        "2024-01-03",
    ]
    overwrite_partitioned_by_date(
        events(spark, *[make_event(ts, ts) for ts in [*timestamps, None]]), lake.bronze
    )
    for name in files_of(lake.bronze):
        if "2024-01-02" not in name:
            # Corrupt the file so that the scan fails unless its partition is pruned.
            (get_table_path(lake.bronze) / name).write_text("no Parquet")
    filtered_df = between(
        lake.bronze.read(), parse_utc("2024-01-02 12:00"), parse_utc("2024-01-03")
    )
    assert collect_sorted_rows(filtered_df, "event_id") == [("2024-01-02 12:00",)]


def test_compaction_writes_one_file_per_group(lake, landing):
    for i in range(40):
        write_file(landing, f"{i % 3}/{i}.json", "x" * 98, "")
    for group_bytes, expected_file_count in ((10**8, 1), (1050, 4)):
        assert (
            maintenance.compact_raw_files(str(landing), lake.bronze, group_bytes) == 40
        )
        assert len(files_of(lake.bronze)) == expected_file_count
    assert len(list(landing.rglob("*.json"))) == 40


def test_z_order_preserves_rows_and_enables_data_skipping_on_both_columns(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.01"
    clustered_df = zorder_cluster(spark, data_dir)
    bronze_df = read_export(spark, data_dir, "bronze_events")
    assert collect_sorted_rows(clustered_df, *DELIVERY_COLUMNS) == collect_sorted_rows(
        bronze_df, *DELIVERY_COLUMNS
    )
    row_counts = Counter(collect_sorted_rows(clustered_df, "data_file"))
    assert len(row_counts) >= 16 and max(row_counts.values()) <= row_counts.total() / 4
    assert all(
        compute_file_scan_ratio(clustered_df, column) < 0.4
        for column in ("user_id", "event_time")
    )


def test_z_order_handles_string_columns_and_skew(spark, lake):
    df = spark.range(3000).selectExpr(
        "id",
        'if(id < 1000, "it\'s hot", md5(string(id))) AS name',
        "greatest(id, 999) AS size",
    )
    maintenance.cluster_table(df, lake.bronze, ["name", "size"], files=32)
    clustered_df = lake.bronze.read().selectExpr(
        "*", "_metadata.file_name AS data_file"
    )
    assert max(Counter(collect_sorted_rows(clustered_df, "data_file")).values()) < 200
    assert compute_file_scan_ratio(clustered_df, "name") < 0.4


@pytest.mark.parametrize("column", ["user_id", "event_id"])
def test_lookup_cost_estimate_matches_brute_force(spark, lake, odd_dir, column):
    overwrite_partitioned_by_date(
        read_export(spark, odd_dir, "bronze_events"), lake.bronze
    )
    bronze_df = lake.bronze.read()
    with_path_df = bronze_df.selectExpr("*", "_metadata.file_path AS data_file")
    expected = compute_file_scan_ratio(with_path_df, column)
    assert collect_sorted_rows(
        estimate_lookup_cost(bronze_df, column), "share_opened"
    ) == [(pytest.approx(expected),)]


def test_z_order_reduces_user_lookup_cost(spark, data_root):
    costs_df = file_skipping_report(spark, f"{data_root}/sf0.01").filter(
        "column_name = 'user_id'"
    )
    scan_ratios = dict(collect_sorted_rows(costs_df, "layout", "share_opened"))
    assert scan_ratios["z_order"] < scan_ratios["by_date"] / 2


def test_partition_sizes_match_files_on_disk(spark, lake, odd_dir):
    overwrite_partitioned_by_date(
        events(spark, make_event("a"), make_event("b"), make_event("c", None)),
        lake.bronze,
    )
    paths = [
        get_table_path(lake.bronze) / name for name in sorted(files_of(lake.bronze))
    ]
    dated_bytes, null_date_bytes = (path.stat().st_size for path in paths)
    sizes_df = compute_partition_sizes(
        lake.bronze.read(), "date", small=dated_bytes
    ).drop("date")
    assert collect_sorted_rows(sizes_df) == [
        (1, 1, null_date_bytes, 1),
        (2, 1, dated_bytes, 0),
    ]
    total_rows = read_export(spark, odd_dir, "bronze_events").count()
    assert collect_sorted_rows(
        partition_storage_report(spark, odd_dir), "sum(row_count)"
    ) == [(total_rows,)]


def test_migration_is_idempotent(spark, lake, odd_dir):
    legacy_df = read_export(spark, odd_dir, "legacy_events")
    for _ in range(2):
        maintenance.migrate_text_table(legacy_df, lake.bronze, "load_day")
    assert lake.bronze.read().count() == legacy_df.count()


def test_row_in_wrong_partition_fails_row_count_validation(spark):
    source_df, target_df = (
        frame(spark, "day string", ("a",), (day,)) for day in (None, "a")
    )
    with pytest.raises(RowCountError):
        maintenance.validate_row_counts(source_df, target_df, "day")
