"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count document key leak node place prediction row salt score token x".split()
)


def generate_text(seed: object, num_words: int) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("aeioubdgklmnrst", k=5)) for _ in range(num_words)
    )


LONG_TEXT = generate_text("long", 60_000)

EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One two"),
    (5, "one two Ünïcode 漢字 😀\x00"),
    (6, LONG_TEXT),
    (7, "a repeated row"),
    (7, "a repeated row"),
    (7, "another text under the same id"),
    (None, "a text without an id"),
    (None, None),
]


def make_documents_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with extra columns to test name collisions."""
    df = frame(spark, "doc_id bigint, text string", *rows)
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def load_sample_documents(data_root: str, scale: str = "sf0.001") -> list[tuple]:
    """Load the sample documents as ``(doc_id, text)`` tuples."""
    table = pq.read_table(f"{data_root}/{scale}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def tokenize_text(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def sort_rows(rows) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted_rows``."""

    def sort_key(row: tuple) -> list:
        return [
            (v is not None, repr(v) if isinstance(v, dict | list) else v) for v in row
        ]

    return sorted(rows, key=sort_key)


def assert_preserves_columns(result_df: DataFrame, input_df: DataFrame) -> None:
    """Assert that the result has the input's columns and the conflicting ones keep their values."""
    assert result_df.columns == input_df.columns
    assert set(result_df.select(CONFLICTING_COLUMNS).collect()) <= {
        ("mine",) * len(CONFLICTING_COLUMNS)
    }
