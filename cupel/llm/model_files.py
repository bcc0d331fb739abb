"""Save and load a fitted model's arrays so that later jobs can reuse it without retraining.

Arrays are stored in a NumPy archive without pickled objects, so loading never executes code.
"""

from __future__ import annotations

import io

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from cupel.folders import Folder


def save_arrays(
    spark: SparkSession, folder: str, kind: str, **arrays: ArrayLike
) -> None:
    """Save model arrays to ``<folder>/<kind>.npz``, which must not already exist."""
    model_dir = Folder(spark, folder)
    filename = f"{kind}.npz"
    buffer = io.BytesIO()
    if model_dir.has(filename):
        raise FileExistsError(f"{folder} already has a {kind} model")
    np.savez_compressed(buffer, **arrays)
    model_dir.write(filename, buffer.getvalue())


def load_arrays(spark: SparkSession, folder: str, kind: str) -> dict[str, np.ndarray]:
    """Load the arrays written by ``save_arrays``, keyed by name."""
    return dict(np.load(io.BytesIO(Folder(spark, folder).read_bytes(f"{kind}.npz"))))
