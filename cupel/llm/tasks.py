"""Helpers for running NumPy code on Arrow batches of text in Spark tasks with bounded memory."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.folders import Folder
from cupel.scratch import get_scratch_root

# Arrow batch size limit. Keeps a task's arrays to a small multiple of this size or of one text.
BATCH_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]

_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def make_batch_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each batch of its input columns.

    The UDF is marked nondeterministic only to stop Spark from re-evaluating it for a later filter.
    """

    def apply_batch(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    _prepare_executors(spark)
    return F.arrow_udf(apply_batch, return_type).asNondeterministic()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition. It may return any number of rows."""
    _prepare_executors(df.sparkSession)
    return df.mapInArrow(func, schema)


def make_struct_array(**fields: object) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_vector_row(key: object, vector: np.ndarray) -> pa.RecordBatch:
    """Build a single-row batch holding a task's partial sum for ``sum_vectors_by_key``."""
    values = pa.ListArray.from_arrays(
        [0, vector.size], vector.ravel().astype(np.float64)
    )
    return pa.record_batch({"key": [key], "vector": values})


def sum_vectors_by_key(
    partial_sums: DataFrame, vector_size: int
) -> dict[object, np.ndarray]:
    """Sum ``vector`` element-wise for each ``key``. The number of keys must be bounded.

    The aggregation runs in Spark, so only the totals are collected to the driver, regardless of
    the number of tasks.
    """
    elements = partial_sums.select("key", F.posexplode("vector")).filter("col != 0")
    totals = elements.groupBy("key", "pos").agg(F.sum("col").alias("total")).toArrow()
    keys = totals["key"].combine_chunks().dictionary_encode()
    vectors = np.zeros((len(keys.dictionary), vector_size))
    vectors[keys.indices.to_numpy(), totals["pos"].to_numpy()] = totals[
        "total"
    ].to_numpy()
    return dict(sorted(zip(keys.dictionary.to_pylist(), vectors, strict=True)))


def _prepare_executors(spark: SparkSession) -> None:
    """Limit the Arrow batch size, and ship the package to executors unless it is already zipped."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    context = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if context in _initialized_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    folder = Folder(spark, get_scratch_root(spark))
    zip_name = f"code-{uuid4().hex}.zip"
    folder.write(zip_name, buffer.getvalue())
    context.addPyFile(f"{folder.location()}/{zip_name}")
    _initialized_contexts.add(context)
