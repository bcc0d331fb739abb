"""Tests that saving and loading a model preserves its predictions. All data is synthetic."""

import pytest
from pyspark.sql import functions as F

from cupel.llm.language_id import LanguageIdentifier
from cupel.llm.language_model import LanguageModel, ModelConfig
from cupel.llm.quality import KernelRidgeConfig, QualityClassifier
from cupel.llm.text_statistics import compute_text_statistics
from cupel.scratch import job_scratch
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import collect_sorted_rows


@pytest.fixture
def docs(spark):
    texts = [
        None,
        "",
        "Ünïcode 漢字 end\x00",
        *(generate_text(n % 4, 5 + 9 * n) for n in range(12)),
    ]
    return make_documents_df(spark, *enumerate(texts))


@pytest.mark.parametrize("lang", ["if(doc_id % 2 = 0, 'even', 'odd')", "string(NULL)"])
def test_language_identifier_round_trips_and_rejects_overwrite(
    spark, docs, tmp_path, lang
):
    fitted = LanguageIdentifier.fit(docs.withColumn("lang", F.expr(lang)))
    fitted.save(spark, str(tmp_path))
    loaded = LanguageIdentifier.load(spark, str(tmp_path))
    assert collect_sorted_rows(loaded.predict(docs)) == collect_sorted_rows(
        fitted.predict(docs)
    )
    with pytest.raises(FileExistsError):
        fitted.save(spark, str(tmp_path))


def test_quality_classifier_round_trips(spark, docs, tmp_path):
    statistics = compute_text_statistics(docs)
    labels = docs.selectExpr("doc_id", "int(doc_id > 7) AS quality")
    fitted = QualityClassifier.fit(statistics, labels, KernelRidgeConfig(features=16))
    fitted.save(spark, str(tmp_path))
    loaded = QualityClassifier.load(spark, str(tmp_path))
    assert collect_sorted_rows(loaded.score(statistics)) == collect_sorted_rows(
        fitted.score(statistics)
    )


def test_saved_language_model_loads_after_scratch_cleanup(spark, docs, tmp_path):
    with job_scratch(spark):
        fitted = LanguageModel.fit(docs, ModelConfig(8, 8, common_words=40, passes=1))
        expected = collect_sorted_rows(fitted.score(docs))
        fitted.save(spark, str(tmp_path))
    actual = collect_sorted_rows(LanguageModel.load(spark, str(tmp_path)).score(docs))
    assert actual == [pytest.approx(row) for row in expected]
