"""Tests for language identification, using synthetic sentences."""

from itertools import product

import numpy as np
import pytest

from cupel.errors import ConfigError
from cupel.llm.language_id import LanguageIdentifier
from cupel.llm.viterbi import decode_spans
from cupel.llm.words import prefix_sums
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_preserves_columns,
    make_documents_df,
)
from tests.support import frame, collect_sorted_rows

ENGLISH = "the weather was rather nice when they walked through the other town with their friends"
GERMAN = "das wetter war schön als sie mit ihren freunden durch die andere stadt gegangen sind"
RUSSIAN = "погода была хорошей когда они гуляли по городу со своими друзьями"


def make_labelled_df(spark, *rows):
    return frame(spark, "lang string, text string", *rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = (
        ("en", ENGLISH),
        ("de", GERMAN),
        ("ru", RUSSIAN),
        (None, "x"),
        ("xx", None),
        ("yy", "12"),
    )
    return LanguageIdentifier.fit(make_labelled_df(spark, *rows))


@pytest.mark.parametrize("penalty", [0, 1, 3, 100])
def test_decode_spans_finds_highest_scoring_path(penalty):
    rng = np.random.default_rng(penalty)
    offsets = prefix_sums(rng.integers(0, 7, 40))
    scores = rng.integers(-4, 1, (offsets[-1], 3)).astype(np.float32)
    scores[::5, 0] = -np.inf
    starts, labels = decode_spans(scores, offsets, penalty)
    decoded = np.repeat(labels, np.diff(starts, append=len(scores)))
    for doc_scores, path in zip(
        *(np.split(a, offsets[1:-1]) for a in (scores, decoded)), strict=True
    ):
        paths = np.array([path, *product(range(3), repeat=len(doc_scores))], int)
        totals = doc_scores[np.arange(len(doc_scores)), paths].sum(axis=1)
        totals -= penalty * np.count_nonzero(np.diff(paths), axis=1)
        assert totals[0] == totals.max()


def test_splits_multilingual_text_into_spans(spark, model):
    text = f"😀 {ENGLISH}. {ENGLISH.upper()}! {GERMAN}, 1999: {RUSSIAN}."
    (row,) = model.predict(make_documents_df(spark, (1, text))).collect()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == [
        ("en", f"{ENGLISH}. {ENGLISH.upper()}"),
        ("de", GERMAN),
        ("ru", RUSSIAN),
    ]
    assert row.lang_pred == "en" and 0.5 < row.score < 0.6


def test_single_word_switches_language_only_if_script_differs(spark, model):
    docs = make_documents_df(
        spark, (1, f"{ENGLISH} stadt {ENGLISH}"), (2, f"{ENGLISH} щ {ENGLISH}")
    )
    spans = collect_sorted_rows(model.predict(docs), "doc_id", "spans.lang")
    assert spans == [(1, ["en"]), (2, ["en", "ru", "en"])]


def test_handles_edge_case_rows(spark, model):
    docs = make_documents_df(spark, *EDGE_CASE_DOCUMENTS, (8, "12 + 3 €"), (9, "漢字"))
    predictions = collect_sorted_rows(
        model.predict(docs), "doc_id", "lang_pred", "score"
    )
    assert (
        model.languages == ["de", "en", "ru"]
        and len(predictions) == len(EDGE_CASE_DOCUMENTS) + 2
    )
    assert [doc_id for doc_id, lang, _ in predictions if lang == "und"] == [
        None,
        1,
        2,
        3,
        8,
    ]
    assert predictions[-1] == (9, "de", 0) and all(
        0 <= score <= 1 for *_, score in predictions
    )


def test_keeps_only_documents_in_known_languages(spark, model):
    docs = make_documents_df(
        spark,
        (1, ENGLISH),
        (2, None),
        (3, "..."),
        (4, "漢字漢字漢字 the"),
        (5, RUSSIAN),
    )
    filtered_df = model.keep_identified(docs)
    assert collect_sorted_rows(filtered_df, "doc_id") == [(1,), (5,)]
    assert_preserves_columns(filtered_df, docs)


def test_handles_empty_input(spark, model):
    assert model.predict(make_documents_df(spark)).isEmpty()
    empty_model = LanguageIdentifier.fit(make_labelled_df(spark))
    assert collect_sorted_rows(
        empty_model.predict(make_documents_df(spark, (1, ENGLISH)))
    ) == [(1, "und", 0, [])]
    filtered_df = empty_model.keep_identified(
        make_documents_df(spark, (1, ENGLISH), (2, "42"), (3, None))
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [(1,)]


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ConfigError):
        LanguageIdentifier.fit(
            make_labelled_df(spark, ("en", ENGLISH), ("de", GERMAN)), max_languages=1
        )
