"""Read CSV files whose headers may differ.

Spark's CSV reader maps the columns of all files to a single header by position. To avoid that,
files are grouped by header line and each group is scanned with its own schema.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from cupel.functions.columns import prevent_pushdown, quoted
from cupel.functions.conversion import parse_text
from cupel.sources.listing import group_files_by, escape_glob_paths
from cupel.sources.naming import resolve_column_names, source_file

# Candidate types for inference, narrowest first.
_CANDIDATE_TYPES = (LongType(), DoubleType(), BooleanType(), TimestampType())


def scan_csv(
    spark: SparkSession, landing: str, paths: Sequence[str]
) -> list[DataFrame]:
    """Return one DataFrame per distinct header, with string columns and ``_source_file``.

    Header names can be arbitrary, so columns are named by position and keep their original names
    in the field metadata.
    """

    def read_header(fs: FileSystem, path: str) -> str:
        with io.TextIOWrapper(
            fs.open_input_stream(path), "utf-8-sig", "replace"
        ) as lines:
            return next((line.removesuffix("\n") for line in lines if line.strip()), "")

    scans = []
    for header_line, files in group_files_by(spark, paths, read_header).items():
        schema = StructType()
        for index, name in enumerate(next(csv.reader([header_line])) or [""]):
            schema.add(f"_{index}", StringType(), metadata={"header": name})
        options = {"header": True, "escape": '"', "recursiveFileLookup": True}
        raw_df = spark.read.csv(escape_glob_paths(files), schema, **options)
        scans.append(raw_df.withColumn("_source_file", source_file(spark, landing)))
    return scans


def parse_csv_scans(
    scans: Sequence[DataFrame],
    pinned_types: Mapping[str, DataType],
    table_schema: StructType | None = None,
    text_fields: Collection[str] = (),
) -> DataFrame:
    """Union the scans into one typed row per non-blank data line, with the columns of all headers.

    Empty and missing fields become null, and extra fields are ignored. A column in neither
    ``pinned_types`` nor ``text_fields`` gets the first type that all its values can be cast to,
    starting with its type in ``table_schema``.
    """
    # If a header has duplicate column names, use the first occurrence.
    headers = [
        {f.metadata["header"]: f.name for f in scan.schema.fields[-2::-1]}
        for scan in scans
    ]
    raw_names = sorted({name for header in headers for name in header if name})
    names = resolve_column_names(
        dict.fromkeys([*pinned_types, *raw_names]), pinned_types
    )

    def align_columns(scan: DataFrame, header: dict[str, str]) -> DataFrame:
        cells = F.array(*[header.get(raw, F.lit(None).cast("string")) for raw in names])
        return scan.select(cells.alias("cells"), "_source_file")

    # Keep the casts above the union in the plan, so that they are not compiled once per header.
    union_df = reduce(DataFrame.union, map(align_columns, scans, headers))
    text_df = union_df.withColumn("cells", prevent_pushdown(F.col("cells"))).select(
        *[
            F.col("cells")[index].alias(name)
            for index, name in enumerate(names.values())
        ],
        "_source_file",
    )
    types = {names[raw]: dtype for raw, dtype in pinned_types.items()}
    types |= {
        names[raw]: StringType()
        for raw in raw_names
        if raw in text_fields and raw not in pinned_types
    }
    types |= infer_types(
        text_df, [name for name in names.values() if name not in types], table_schema
    )
    typed_cols = [
        parse_text(F.col(quoted(name)), dtype).alias(name)
        for name, dtype in types.items()
    ]
    return text_df.select(*typed_cols, "_source_file")


def infer_types(
    df: DataFrame, columns: Sequence[str], table_schema: StructType | None = None
) -> dict[str, DataType]:
    """Infer each string column's type in one pass, using the first candidate valid for all rows."""
    if not columns:
        return {}
    table_types = {field.name.lower(): [field.dataType] for field in table_schema or ()}
    candidates = {
        name: [*table_types.get(name.lower(), []), *_CANDIDATE_TYPES]
        for name in columns
    }
    checks = [
        F.array(
            *[F.bool_and(_is_castable(F.col(quoted(name)), dtype)) for dtype in dtypes]
        )
        for name, dtypes in candidates.items()
    ]
    types = {}
    for name, results in zip(columns, df.agg(*checks).first(), strict=True):
        valid_types = [
            dtype for dtype, ok in zip(candidates[name], results, strict=True) if ok
        ]
        if results[0] is None:
            valid_types = table_types.get(name.lower(), [])
        types[name] = valid_types[0] if valid_types else StringType()
    return types


def _is_castable(column: Column, dtype: DataType) -> Column:
    """Check whether a string casts to ``dtype``. Null is valid for any type and yields null."""
    if isinstance(dtype, BooleanType):
        return column.rlike(r"(?i)^(?:true|false)\z")
    return F.when(column.isNotNull(), parse_text(column, dtype).isNotNull())
