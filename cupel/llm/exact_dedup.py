"""Exact deduplication against a persistent digest index, using only built-in Spark functions.

Two texts are duplicates if they are identical after removing ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.folders import Folder
from cupel.functions.columns import sql_text
from cupel.llm.groups import (
    salted_join,
    document_key,
    select_documents,
    aggregate_with_salts,
)
from cupel.scratch import materialize

_BUCKET_COUNT_FILE = "_buckets"


class DigestIndex:
    """An index from the digest of every text accepted so far to its canonical document.

    The index is a directory of Parquet files, bucketed and sorted by digest, so a sort-merge join
    with a batch does not shuffle the index. The bucket count is fixed on first use; aim for ten
    million texts per bucket. Batches must be added one at a time. Each adds a file to every
    bucket, so periodically switch to a ``compacted`` copy.
    """

    def __init__(
        self, spark: SparkSession, location: str, buckets: int | None = None
    ) -> None:
        self._spark = spark
        folder = Folder(spark, location)
        if not folder.has(_BUCKET_COUNT_FILE):
            num_buckets = buckets or spark.conf.get("spark.sql.shuffle.partitions")
            folder.write(_BUCKET_COUNT_FILE, str(num_buckets))
        self.location = folder.location()
        self.buckets = int(folder.read(_BUCKET_COUNT_FILE))

    def add(self, docs_df: DataFrame) -> DataFrame:
        """Append a batch's new digests to the index and report whether each row is kept.

        An already indexed text keeps its canonical document. For a new text, the row with the most
        code points is kept, with ties broken by smallest ``doc_id``, nulls last. Adding a batch is
        idempotent: a rerun, even after a failure, gives the same results and no duplicate entries.

        Returns one row per input row: ``doc_id``, the canonical document's ``keep_id``, the
        ``group_size`` within the batch, ``kept`` and ``text_sha256``. Null, empty and blank texts
        are duplicates of each other. Rows with the same id and text get the same result, and each
        counts towards ``group_size``.
        """
        return self._judged(docs_df).select(
            "document.doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("document") == F.col("keeper")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def keep_new(self, docs_df: DataFrame) -> DataFrame:
        """Add a batch as ``add`` does, and return the rows that stay; a repeated row only once."""
        canonical_df = self._judged(docs_df).filter("document = keeper")
        return select_documents(docs_df, canonical_df.select("document"))

    def compacted(self, location: str, buckets: int | None = None) -> DigestIndex:
        """Write and return a copy with one sorted file per bucket, optionally with more buckets.

        This index is not modified. Retrying a failed copy appends only the missing entries.
        """
        new_index = DigestIndex(self._spark, location, buckets or self.buckets)
        with self.declared() as source, new_index.declared() as target:
            new_index.unseen(self._spark.table(source), target).write.insertInto(target)
        return new_index

    @contextmanager
    def declared(self) -> Iterator[str]:
        """Temporarily register the index as a table and yield its name.

        Spark reads bucketing metadata only from the catalog.
        """
        table_name = f"digest_index_{uuid4().hex}"
        self._spark.sql(f"""
            CREATE TABLE {table_name} (
                digest binary, keeper struct<lacks_id: boolean, doc_id: bigint, text_hash: bigint>)
            USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION {sql_text(self.location)}
        """)
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")

    def unseen(self, digests_df: DataFrame, table_name: str) -> DataFrame:
        """Return rows whose ``digest`` is not in the index table, with one partition per bucket."""
        return self._merged(digests_df, table_name, "left_anti")

    def _merged(self, digests_df: DataFrame, table_name: str, how: str) -> DataFrame:
        index_df = self._spark.table(table_name).hint("merge")
        return digests_df.repartition(self.buckets, "digest").join(
            index_df, "digest", how
        )

    def _judged(self, docs_df: DataFrame) -> DataFrame:
        """Index the batch's new digests and resolve each row's canonical document.

        Returns each row's ``document`` key and ``digest``, with its ``keeper`` and ``group_size``.
        """
        fingerprints_df = materialize(_compute_fingerprints(docs_df))
        best_document = F.min_by(
            "document", F.struct(-F.col("length"), "document")
        ).alias("best")
        group_size = F.count("*").alias("group_size")
        digests_df = materialize(
            aggregate_with_salts(
                fingerprints_df, "digest", "document", best_document, group_size
            )
        )
        with self.declared() as table_name:
            self.unseen(
                digests_df.select("digest", "best"), table_name
            ).write.insertInto(table_name)
            canonical_df = materialize(
                self._merged(digests_df.drop("best"), table_name, "inner")
            )
        return salted_join(fingerprints_df, canonical_df, "digest", "document")


def _compute_fingerprints(docs_df: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""), 256))
    return docs_df.select(
        document_key().alias("document"),
        F.length(text).alias("length"),
        digest.alias("digest"),
    )
