"""Entry points that run each operator on a directory of Parquet tables, with SQL where possible.

The tables are ``documents``, ``benchmark``, ``labels`` and ``pages``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.decontamination import find_leaks
from cupel.llm.exact_dedup import DigestIndex
from cupel.llm.language_id import LanguageIdentifier
from cupel.llm.language_model import LanguageModel
from cupel.llm.near_dedup import find_near_duplicates
from cupel.llm.pseudonyms import pseudonymize
from cupel.llm.quality import QualityClassifier
from cupel.llm.text_statistics import compute_text_statistics
from cupel.llm.tokenization import CorpusTokenizer
from cupel.llm.warc import Archive
from cupel.scratch import new_scratch_path, materialize
from cupel.sources.tables import read_export

# Session config that holds the pseudonymization key. The default is public and only for testing.
KEY_SETTING = "spark.cupel.pseudonymSecret"
_TRIAL_KEY = "public trial key"


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-probability under a model trained on 6/7 of the documents."""
    docs_df = read_export(spark, data_dir, "documents")
    held_out = _is_held_out(folds=7)
    return _with_held_out_flag(
        LanguageModel.fit(docs_df.filter(~held_out)).score(docs_df), held_out
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matching items."""
    docs_df, benchmark_df = (
        read_export(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs_df, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
numbered AS (
    SELECT is_item, id, least(len(words), 10) AS width, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place
                               ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next
    FROM numbered),
windows AS (SELECT DISTINCT id, width, next FROM ahead WHERE is_item AND len(next) = width),
stretches AS (
    SELECT id, place, next[1:widths.width] AS next
    FROM ahead, (SELECT DISTINCT width FROM windows) widths WHERE NOT is_item),
hits AS (
    SELECT stretches.id, coalesce(windows.id::VARCHAR, 'null') AS item,
           unnest(range(place, place + width)) AS hit
    FROM stretches JOIN windows USING (next)),
leaks AS (
    SELECT id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM texts LEFT JOIN leaks USING (id) WHERE NOT is_item
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication against a new index."""
    docs_df = read_export(spark, data_dir, "documents")
    return DigestIndex(spark, new_scratch_path(spark, "digests")).add(docs_df)


EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id,
       first(doc_id) OVER (PARTITION BY text_sha256 ORDER BY size DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = keep_id AS kept, text_sha256
FROM digests
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new WARC archive and read back each page's record."""
    archive = Archive(spark, new_scratch_path(spark, "archive"))
    archive.write(read_export(spark, data_dir, "pages"))
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    return archive.read().select(*columns)


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
           payload_bytes >= 100 AND page_id > first_id AS is_revisit
    FROM pages)
SELECT page_id, payload_bytes, payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, first_id, NULL) AS refers_to
FROM payloads
"""


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return tokenize_documents(read_export(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def tokenize_documents(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each row's ``token_ids``, with a token count and checksums for verification.

    Loads the 50,000-token vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    spark = docs_df.sparkSession
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer = CorpusTokenizer(spark, os.path.join(vocab_dir, "byte_bpe_50k.json"))
    return tokenizer.round_trip(docs_df).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
        "token_ids",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text with the count and kinds of PII replaced."""
    docs_df = read_export(spark, data_dir, "documents")
    return pseudonymize(docs_df, spark.conf.get(KEY_SETTING, _TRIAL_KEY)).select(
        "doc_id",
        "text",
        F.size("replaced").cast("bigint").alias("n_replaced"),
        F.array_join(F.array_sort(F.array_distinct("replaced")), ",").alias("kinds"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is retained."""
    return find_near_duplicates(read_export(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 3/4 of the documents."""
    docs_df = read_export(spark, data_dir, "documents")
    held_out = _is_held_out(folds=4)
    predictions_df = LanguageIdentifier.fit(docs_df.filter(~held_out)).predict(docs_df)
    return _with_held_out_flag(
        predictions_df.withColumn("n_spans", F.size("spans")).drop("spans"), held_out
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 3/4 of the labels."""
    statistics_df = materialize(
        compute_text_statistics(read_export(spark, data_dir, "documents"))
    )
    labels_df = read_export(spark, data_dir, "labels")
    held_out = _is_held_out(folds=4)
    model = QualityClassifier.fit(statistics_df, labels_df.filter(~held_out))
    return _with_held_out_flag(model.score(statistics_df), held_out)


def _is_held_out(folds: int) -> Column:
    """Return whether a document is in the held-out test set. Null ids are never held out."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % folds).eqNullSafe(2)


def _with_held_out_flag(results_df: DataFrame, held_out: Column) -> DataFrame:
    return results_df.select(
        "doc_id", held_out.alias("held_out"), *results_df.columns[1:]
    )
