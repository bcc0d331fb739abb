"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cupel.errors import CupelError
from cupel.folders import Folder
from cupel.session import WRITE_SETTINGS, is_single_machine, with_settings

_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; on a single machine it may be left unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_single_machine(spark):
        raise CupelError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cupel-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique scratch path on shared storage."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory on shared storage and delete it on exit."""
    root = get_scratch_root(spark)
    with Folder(spark, root).temporary("scratch") as name:
        yield f"{root}/{name}"


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit; publish results before exiting."""
    with scratch_folder(spark) as folder:
        token = _job_folder.set(folder)
        try:
            yield
        finally:
            _job_folder.reset(token)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Evaluate ``rows`` once, write the result as Parquet under ``folder`` and read it back.

    This truncates the lineage, gives all downstream readers the same values, and provides the
    planner with an accurate size, so that it broadcasts only small results. Without ``folder``,
    the files last until the enclosing ``job_scratch`` exits. If there is none, they remain in the
    shared checkpoint directory, where lazily evaluated DataFrames can still read them.
    """
    return materialize_with_metrics(rows, folder)[0]


def materialize_with_metrics(
    rows: DataFrame, folder: str | None = None, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return aggregate metrics observed during the write."""
    spark = rows.sparkSession
    observation = Observation()
    path = (
        f"{folder or _job_folder.get() or get_scratch_root(spark)}/rows-{uuid4().hex}"
    )
    output_df = with_settings(rows, WRITE_SETTINGS)
    if aggregates:
        output_df = output_df.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    output_df.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path), (
        observation.get if aggregates else {}
    )
