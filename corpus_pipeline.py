"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last preserve their input columns, regardless of name. Every stage processes the full
text, passes null ids through, and returns an empty result for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.decontamination import remove_leaks
from cupel.llm.exact_dedup import DigestIndex
from cupel.llm.groups import unique_column_name
from cupel.llm.language_id import LanguageIdentifier
from cupel.llm.near_dedup import drop_near_duplicates
from cupel.llm.queries import tokenize_documents
from cupel.scratch import new_scratch_path, job_scratch, materialize, scratch_folder
from cupel.session import configure, start_session
from cupel.sources.tables import read_export


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the labelled documents and drop unidentified documents.

    Texts that are null or contain no letters are dropped. A null ``lang`` only excludes the row
    from training. Duplicate rows get the same result.
    """
    configure(spark)
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences.

    Keeps the longest text, breaking ties by smallest id (nulls last). Null and blank texts are
    treated as equal, and identical rows are kept once.
    """
    return DigestIndex(configure(spark), new_scratch_path(spark, "digests")).keep_new(
        docs
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each near-duplicate cluster.

    Texts that are null or contain no words never match and are kept. Identical rows are kept once.
    """
    configure(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and recompute ``n_chars`` for the modified texts.

    Documents that are mostly benchmark content are dropped. Null, empty and uncontaminated texts
    are unchanged. Duplicate rows get the same result.
    """
    benchmark = read_export(spark, sf_dir, "benchmark")
    if "n_chars" not in docs.columns:
        return remove_leaks(docs, benchmark)
    original_bytes_col = unique_column_name(docs, "length_before")
    length = F.length("text")
    cleaned = remove_leaks(
        docs.withColumn(original_bytes_col, F.octet_length("text")), benchmark
    )
    is_modified = F.octet_length("text") != F.col(original_bytes_col)
    new_length = F.when(is_modified, length.cast(docs.schema["n_chars"].dataType))
    return cleaned.withColumn("n_chars", F.coalesce(new_length, "n_chars")).drop(
        original_bytes_col
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and decoded text.

    Returns one row per input row. Null or empty texts produce no tokens.
    """
    configure(spark)
    return tokenize_documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_passages),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_export(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_folder(spark) as scratch:
        for _, stage in filter_stages:
            with job_scratch(spark):
                docs = materialize(stage(spark, docs, sf_dir), scratch)
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line and write the tokens as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    args = parser.parse_args()
    spark = start_session("corpus pipeline")
    with job_scratch(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
