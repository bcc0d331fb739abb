"""Read Parquet files whose column types have drifted over time."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from cupel.errors import IncompatibleSchemaError
from cupel.functions.conversion import convert
from cupel.sinks.evolution import find_common_type, conform_to_schema
from cupel.sources.listing import group_files_by, escape_glob_paths
from cupel.sources.naming import resolve_column_names, source_file

log = logging.getLogger(__name__)


def scan_parquet(
    spark: SparkSession, landing: str, paths: Sequence[str]
) -> list[DataFrame]:
    """Read a ``record`` struct and ``_source_file``, with one scan per schema-compatible group."""

    def read_files(files: Sequence[str], merge_schema: bool) -> DataFrame:
        reader = spark.read.options(mergeSchema=merge_schema, recursiveFileLookup=True)
        source_col = source_file(spark, landing).alias("_source_file")
        return reader.parquet(*escape_glob_paths(files)).select(
            F.struct("*").alias("record"), source_col
        )

    def read_footer_schema(filesystem: FileSystem, path: str) -> str:
        with filesystem.open_input_file(path) as file:
            return repr(
                [(field.name, str(field.type)) for field in pq.read_schema(file)]
            )

    try:
        return [read_files(paths, merge_schema=True)]
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    log.info(
        "Spark cannot merge the types of the files, so they are read in groups that agree"
    )
    return [
        read_files(files, merge_schema=False)
        for files in group_files_by(spark, paths, read_footer_schema).values()
    ]


def unify_parquet_scans(
    scans: Sequence[DataFrame],
    pinned_types: Mapping[str, DataType],
    tolerant: bool = False,
) -> DataFrame:
    """Flatten each scan's ``record`` struct and union the results under a common schema.

    Fields in ``pinned_types`` are converted to the pinned type. Other fields are widened to their
    common type across scans, falling back to string if there is none and ``tolerant`` is set.

    Raises:
        IncompatibleSchemaError: if a field has incompatible types and ``tolerant`` is not set.
    """
    record_schemas = [scan.schema["record"].dataType for scan in scans]
    fields = [field for record_schema in record_schemas for field in record_schema]
    canonical_names = {
        name.lower(): name for name in [*sorted(f.name for f in fields), *pinned_types]
    }
    observed_types = defaultdict(list)
    for field in fields:
        observed_types[canonical_names[field.name.lower()]].append(field.dataType)

    forced_types = dict(pinned_types)
    resolved_types = dict(pinned_types)
    for name in sorted(observed_types.keys() - pinned_types.keys()):
        try:
            resolved_types[name] = find_common_type(observed_types[name], name)
        except IncompatibleSchemaError:
            if not tolerant:
                raise
            resolved_types[name] = forced_types[name] = StringType()
    column_names = resolve_column_names(resolved_types, pinned_types)
    schema = StructType(
        [StructField(column_names[raw], dtype) for raw, dtype in resolved_types.items()]
    )
    schema = schema.add("_source_file", StringType()).toNullable()

    def flatten_records(scan: DataFrame, record_schema: StructType) -> DataFrame:
        columns = []
        for field in record_schema:
            name = canonical_names[field.name.lower()]
            value = F.col("record")[field.name]
            target_type = forced_types.get(name, field.dataType)
            columns.append(
                convert(value, field.dataType, target_type).alias(column_names[name])
            )
        return conform_to_schema(scan.select(*columns, "_source_file"), schema)

    return reduce(DataFrame.union, map(flatten_records, scans, record_schemas))
