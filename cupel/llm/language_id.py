"""Language identification for whole texts and for the spans of mixed-language texts.

A word is a run of letters in a single script. The script determines the word's candidate
languages, and its character n-grams score each candidate. Viterbi decoding then finds the best
label sequence for the text, applying a penalty to every language switch.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.errors import ConfigError
from cupel.llm.groups import unique_column_name
from cupel.llm.model_files import load_arrays, save_arrays
from cupel.llm.tasks import (
    BATCH_BYTES,
    Batches,
    make_batch_udf,
    map_batches,
    make_struct_array,
    sum_vectors_by_key,
    make_vector_row,
)
from cupel.llm.viterbi import decode_spans
from cupel.llm.words import (
    TokenizedBatch,
    as_bytes,
    concat_text_bytes,
    prefix_sums,
    segment_sums,
    tokenize_by_char_class,
)

UNDETERMINED = "und"

# The main Unicode blocks of each script, as inclusive code point ranges. All other letters are
# grouped into a single catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Script IDs: 0 for non-letters, 1 for unlisted scripts, then the listed scripts in order.
_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
# A language is a candidate for any script that makes up at least this fraction of its letters.
_MIN_SCRIPT_SHARE = 0.01
_LONGEST_GRAM, _GRAM_BITS = 4, 16
_NGRAM_BUCKETS = 1 << _GRAM_BITS
# Fraction of each language's probability mass that is spread uniformly over all n-grams.
_SMOOTHING = 0.01

_PREDICTION_SCHEMA = """lang_pred string, score double,
    spans array<struct<start: int, end: int, lang: string>>"""


@dataclass(frozen=True)
class LanguageIdentifier:
    """A character n-gram language classifier that takes about 256 KB per language.

    Attributes:
        languages: sorted language labels seen in training.
        weights: log-probability of each hashed n-gram per language, plus a final row of zeros.
        candidates: boolean mask of the candidate languages for each script.
        switch_penalty: log-probability penalty for switching language between words.
    """

    languages: list[str]
    weights: np.ndarray
    candidates: np.ndarray
    switch_penalty: float

    @classmethod
    def fit(
        cls, docs: DataFrame, switch_penalty: float = 20.0, max_languages: int = 256
    ) -> LanguageIdentifier:
        """Train on all rows with a non-null ``lang`` and at least one letter in ``text``.

        The model is broadcast, so more than ``max_languages`` labels raise a ``ConfigError``.
        """
        labelled_df = docs.select(F.col("lang").cast("string"), "text").filter(
            "lang IS NOT NULL"
        )
        if labelled_df.select("lang").distinct().count() > max_languages:
            raise ConfigError(f"lang has more than {max_languages} values")
        partial_counts_df = map_batches(
            labelled_df, _count_batches, "key string, vector array<double>"
        )
        totals = sum_vectors_by_key(partial_counts_df, _NGRAM_BUCKETS + _NUM_SCRIPTS)
        counts = np.reshape(
            list(totals.values()), (len(totals), _NGRAM_BUCKETS + _NUM_SCRIPTS)
        ).T
        ngram_freqs, script_freqs = (
            part / part.sum(axis=0) for part in np.split(counts, [_NGRAM_BUCKETS])
        )

        # Scale down the weights because each letter appears in several overlapping n-grams.
        weights = (
            np.log((1 - _SMOOTHING) * ngram_freqs + _SMOOTHING / _NGRAM_BUCKETS)
            / _LONGEST_GRAM
        )
        weights = np.vstack([weights, np.zeros(len(totals))]).astype(
            np.float32, order="C"
        )
        return cls(
            list(totals), weights, script_freqs >= _MIN_SCRIPT_SHARE, switch_penalty
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageIdentifier:
        """Load a saved model from ``folder``."""
        arrays = load_arrays(spark, folder, "language_id")
        languages = arrays["languages"].tolist()
        penalty = arrays["switch_penalty"].item()
        return cls(languages, arrays["weights"], arrays["candidates"], penalty)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``, which must not already contain a language identifier."""
        save_arrays(spark, folder, "language_id", **vars(self))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Predict each row's language from its text alone; IDs are passed through unchanged.

        Returns ``doc_id``, ``lang_pred``, ``score`` and ``spans`` (half-open code point ranges,
        each with a language). The prediction is the language covering the most letters, with ties
        broken by sort order. The score is the fraction of letters it covers, with each span
        weighted by its posterior probability. Letters in scripts not learned in training get zero
        weight. Null texts and texts without letters get ``und``, a score of 0 and no spans, as do
        all texts if the model has no languages.
        """
        prediction = self._prediction(docs.sparkSession).alias("prediction")
        return docs.select("doc_id", prediction).select("doc_id", "prediction.*")

    def keep_identified(self, docs: DataFrame, min_score: float = 0.4) -> DataFrame:
        """Drop rows that match no known language or score below ``min_score``.

        A model with no languages cannot score rows, so it only drops those without letters.
        """
        if not self.languages:
            return docs.filter(F.col("text").rlike(r"\p{L}"))
        prediction_col = unique_column_name(docs, "prediction")
        score = F.col(prediction_col)["score"]
        scored_df = docs.withColumn(prediction_col, self._prediction(docs.sparkSession))
        return scored_df.filter((score > 0) & (score >= min_score)).drop(prediction_col)

    def label(self, texts: pa.Array) -> pa.Array:
        """Return a struct array of predictions for a batch of texts."""
        words, scripts = _extract_words(texts)
        scores = self._word_scores(words.vocabulary, scripts).take(words.ids, axis=0)
        span_starts, labels = decode_spans(scores, words.offsets, self.switch_penalty)
        span_bounds = np.append(span_starts, len(scores))
        rows = np.searchsorted(words.offsets, span_starts, side="right") - 1

        span_scores = segment_sums(scores, span_bounds)
        posteriors = 1 / np.exp(
            span_scores - span_scores.max(axis=1, keepdims=True)
        ).sum(axis=1)
        word_lengths = words.ends - words.starts
        known_lengths = word_lengths * self.candidates.any(axis=1)[scripts][words.ids]
        span_letters = segment_sums(known_lengths, span_bounds)
        letter_counts, weighted_counts = np.zeros((2, len(texts), len(self.languages)))
        np.add.at(letter_counts, (rows, labels), span_letters)
        np.add.at(weighted_counts, (rows, labels), span_letters * posteriors)

        best_labels = letter_counts.argmax(axis=1)
        total_letters = segment_sums(word_lengths, words.offsets)
        label_names = pa.array([*self.languages, UNDETERMINED])
        spans = make_struct_array(
            start=(words.starts[span_starts] - words.bounds[rows]).astype(np.int32),
            end=(words.ends[span_bounds[1:] - 1] - words.bounds[rows]).astype(np.int32),
            lang=label_names.take(labels),
        )
        return make_struct_array(
            lang_pred=label_names.take(
                np.where(total_letters > 0, best_labels, len(self.languages))
            ),
            score=weighted_counts[np.arange(len(texts)), best_labels]
            / np.maximum(total_letters, 1),
            spans=pa.ListArray.from_arrays(
                np.searchsorted(span_starts, words.offsets), spans
            ),
        )

    def _word_scores(self, vocabulary: pa.Array, scripts: np.ndarray) -> np.ndarray:
        """Score each word per language, using ``-inf`` for languages its script rules out."""
        padded, bounds = _pad_words(vocabulary)
        position_scores = sum(
            self.weights.take(ngrams, axis=0) for ngrams in _hash_ngrams(padded, bounds)
        )
        scores = segment_sums(position_scores, bounds, np.float32)
        allowed = self.candidates[scripts]
        return np.where(
            allowed.any(axis=1, keepdims=True), np.where(allowed, scores, -np.inf), 0
        )

    def _prediction(self, spark: SparkSession) -> Column:
        if not self.languages:
            unknown = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array())
            return unknown.cast(f"struct<{_PREDICTION_SCHEMA}>")
        predict_fn = partial(_predict_batch, spark.sparkContext.broadcast(self))
        return make_batch_udf(spark, predict_fn, _PREDICTION_SCHEMA)("text")


def _predict_batch(model: Broadcast[LanguageIdentifier], texts: pa.Array) -> pa.Array:
    """Predict a batch in slices. More languages mean more scores per word, so smaller slices."""
    slice_ids = (
        concat_text_bytes(texts)[1][:-1]
        * len(model.value.languages)
        // (16 * BATCH_BYTES)
    )
    slice_bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    return pa.concat_arrays(
        [model.value.label(texts[start:end]) for start, end in pairwise(slice_bounds)]
    )


def _count_batches(batches: Batches) -> Batches:
    """Yield one vector per language in a partition: n-gram counts, then letter counts by script."""
    counts = defaultdict(lambda: np.zeros(_NGRAM_BUCKETS + _NUM_SCRIPTS))
    for batch in batches:
        for language in batch["lang"].unique():
            words, scripts = _extract_words(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            padded, bounds = _pad_words(words.vocabulary)
            lang_counts = counts[language.as_py()]
            weights = np.repeat(
                np.bincount(words.ids).astype(np.float64), np.diff(bounds)
            )
            for ngrams in _hash_ngrams(padded, bounds):
                lang_counts[:_NGRAM_BUCKETS] += np.bincount(
                    ngrams, weights, _NGRAM_BUCKETS + 1
                )[:_NGRAM_BUCKETS]
            lang_counts[_NGRAM_BUCKETS:] += np.bincount(
                scripts[words.ids], words.ends - words.starts, _NUM_SCRIPTS
            )
    for language, lang_counts in counts.items():
        yield make_vector_row(language, lang_counts)


def _extract_words(texts: pa.Array) -> tuple[TokenizedBatch, np.ndarray]:
    """Return the words as lowercase code points, and the script ID of each distinct word."""
    decoded = [text.decode(errors="replace") for text in as_bytes(texts)]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    script_table, lowercase_table = _letter_tables()
    scripts = script_table[code_points]
    words = tokenize_by_char_class(
        lowercase_table[code_points],
        scripts,
        prefix_sums([len(text) for text in decoded]),
    )
    word_scripts = np.empty(len(words.vocabulary), np.uint8)
    word_scripts[words.ids] = scripts[words.starts]
    return words, word_scripts


@cache
def _letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables that map each code point to its script ID and lowercase form."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    scripts = np.ones(len(code_points), np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=2):
        for first, last in ranges:
            scripts[first : last + 1] = script_id
    scripts *= np.strings.isalpha(characters)
    is_upper = np.strings.isupper(characters)
    characters[is_upper] = [char.lower()[0] for char in characters[is_upper].tolist()]
    return scripts, code_points


def _pad_words(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides and return the code points and word bounds."""
    data, bounds = concat_text_bytes(vocabulary)
    code_points = data.view(np.uint32)
    bounds = bounds // 4
    pad_positions = np.repeat(bounds, 2)[1:-1]
    return np.insert(code_points, pad_positions, ord(" ")), bounds + 2 * np.arange(
        len(bounds)
    )


def _hash_ngrams(padded: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each position's n-gram hash for each n, or ``_NGRAM_BUCKETS`` past a word's end."""
    remaining = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(padded))
    hashes = np.zeros(len(padded), np.uint32)
    for shift in range(_LONGEST_GRAM):
        hashes = (hashes ^ (hashes >> 15) ^ np.roll(padded, -shift)) * np.uint32(
            0x9E3779B1
        )
        yield np.where(remaining > shift, hashes >> (32 - _GRAM_BITS), _NGRAM_BUCKETS)
