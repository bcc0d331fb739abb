"""Text scoring with a log-bilinear language model trained on the full corpus.

Texts are split on ASCII whitespace, lowercased (A-Z only) and terminated with an end token. The
most frequent words each get a dedicated symbol in the neural model. All other words share a symbol
per suffix class, whose probability is divided among them with add-one smoothing, including one
unknown word per class. Probabilities therefore sum to one in every context, and the model size is
independent of the corpus size.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.log_bilinear import BOUNDARY, LogBilinear, Predictor, build_contexts
from cupel.llm.model_files import load_arrays, save_arrays
from cupel.llm.ranking import select_top_within_budget
from cupel.llm.tasks import (
    Batches,
    make_batch_udf,
    map_batches,
    make_struct_array,
    sum_vectors_by_key,
    make_vector_row,
)
from cupel.llm.words import (
    TokenizedBatch,
    concat_text_bytes,
    prefix_sums,
    segment_sums,
    split_words,
)
from cupel.scratch import materialize, scratch_folder

# Words are never empty, so the empty token is safe to use as the end-of-text marker.
_END_TOKEN = b""
_MAX_COMMON_WORD_LENGTH = 48
_SUFFIX_BYTES = 3

_PARTIAL_SCORES_SCHEMA = """n_tokens bigint, n_known bigint, log_counts double, log_shares double,
    rare_words array<binary>"""


@dataclass(frozen=True)
class ModelConfig:
    """Model size and training hyperparameters.

    Attributes:
        own_words: number of most frequent tokens that get a dedicated symbol.
        endings: number of suffix classes (shared symbols) for the remaining words. The broadcast
            normaliser table takes four bytes per pair of symbols.
        width: embedding dimension.
        common_words: maximum number of token counts to broadcast; rarer words use a join.
        passes: number of parameter averaging rounds. Each reads a disjoint subset of the texts.
        shard_tokens: approximate number of tokens a task trains on before averaging.
        rate: learning rate for the first pass.
        seed: random seed for the initial embeddings, example order and noise samples.
    """

    own_words: int = 1024
    endings: int = 1024
    width: int = 16
    common_words: int = 1 << 18
    passes: int = 4
    shard_tokens: int = 1 << 20
    rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class Lexicon:
    """The subset of the vocabulary that is broadcast to every task.

    Attributes:
        tokens: the end token, followed by the most common words in descending frequency.
        counts: frequency of each token in the training corpus.
        masses: sum of the add-one token counts for each symbol.
        shape: model config, which determines the tokens that get a dedicated symbol.
    """

    tokens: pa.Array
    counts: np.ndarray
    masses: np.ndarray
    shape: ModelConfig

    def places(self, words: TokenizedBatch) -> np.ndarray:
        """Return the index of each distinct word in ``tokens``, or -1 if it is missing."""
        return pc.index_in(words.vocabulary, self.tokens).fill_null(-1).to_numpy()

    def symbols(self, words: TokenizedBatch, token_indices: np.ndarray) -> np.ndarray:
        """Map every token in the batch to its symbol, including each text's end token."""
        num_dedicated = len(self.masses) - self.shape.endings
        suffix_symbols = num_dedicated + _compute_suffix_classes(
            words.vocabulary, self.shape.endings
        )
        word_symbols = np.where(
            (token_indices >= 0) & (token_indices < num_dedicated),
            token_indices,
            suffix_symbols,
        ).astype(np.uint16)
        return np.insert(word_symbols[words.ids], words.offsets[1:], BOUNDARY)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: a materialized token count table plus a broadcast lexicon and predictor."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Broadcast[Lexicon]
    network: LogBilinear
    predictor: Broadcast[Predictor]

    @classmethod
    def fit(cls, docs: DataFrame, config: ModelConfig = ModelConfig()) -> LanguageModel:
        """Count and train on all tokens in ``docs``. The result is independent of partitioning."""
        broadcast = docs.sparkSession.sparkContext.broadcast
        vocabulary = materialize(_count_tokens(docs, config))
        lexicon, num_tokens, num_distinct = _build_lexicon(vocabulary, config)
        shared_lexicon = broadcast(lexicon)
        network = _train_model(docs, shared_lexicon, num_tokens)
        return cls(
            vocabulary,
            num_tokens,
            num_distinct,
            shared_lexicon,
            network,
            broadcast(Predictor(network)),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load a saved model. Token counts are read lazily, so ``folder`` must remain available."""
        arrays = load_arrays(spark, folder, "log_bilinear")
        broadcast = spark.sparkContext.broadcast
        config = ModelConfig(**json.loads(arrays["shape"].item()))
        raw_tokens = map(
            bytes, np.split(arrays["token_bytes"], arrays["token_bounds"][1:-1])
        )
        tokens = pa.array(raw_tokens, pa.large_binary())
        lexicon = Lexicon(tokens, arrays["counts"], arrays["masses"], config)
        network = LogBilinear(arrays["prior"], config.width, arrays["vector"])
        num_tokens, num_distinct = arrays["totals"].tolist()
        vocabulary = spark.read.parquet(f"{folder}/vocabulary")
        return cls(
            vocabulary,
            num_tokens,
            num_distinct,
            broadcast(lexicon),
            network,
            broadcast(Predictor(network)),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save to a folder with no existing language model. Executors write the count table."""
        self.vocabulary.write.parquet(f"{folder}/vocabulary")
        lexicon = self.lexicon.value
        token_bytes, token_bounds = concat_text_bytes(lexicon.tokens)
        save_arrays(
            spark,
            folder,
            "log_bilinear",
            shape=json.dumps(asdict(lexicon.shape)),
            totals=[self.train_tokens, self.distinct_tokens],
            token_bytes=token_bytes,
            token_bounds=token_bounds,
            counts=lexicon.counts,
            masses=lexicon.masses,
            prior=self.network.prior,
            vector=self.network.vector,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row's full text. IDs are passed through and may be duplicated or null.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), the model's
        ``train_tokens``, the text's log10 probability under an add-one unigram baseline
        (``base_score``) and under the model (``score``), and the model's ``perplexity``. A null or
        empty text consists of the end token only. A model fitted on no rows assigns a uniform
        probability to all symbols.
        """
        score_fn = partial(_score_batch, self.lexicon, self.predictor)
        scores = make_batch_udf(docs.sparkSession, score_fn, _PARTIAL_SCORES_SCHEMA)(
            "text"
        ).alias("scores")
        indexed_df = docs.select(
            "doc_id", scores, F.monotonically_increasing_id().alias("row")
        )
        partial_scores_df = materialize(indexed_df.select("row", "doc_id", "scores.*"))

        # Common words are already scored from the broadcast lexicon, which avoids join skew.
        rare_tokens_df = partial_scores_df.select(
            "row", F.explode("rare_words").alias("token")
        )
        rare_counts_df = (
            rare_tokens_df.join(self.vocabulary, "token")
            .groupBy("row")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
            )
        )
        log_counts = F.col("log_counts") + F.zeroifnull("rare_log_counts")
        log_total = math.log10(self.train_tokens + self.distinct_tokens + 1)
        score = log_counts + F.col("log_shares")
        return (
            partial_scores_df.drop("rare_words")
            .join(rare_counts_df, "row", "left")
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
                F.lit(self.train_tokens).cast("bigint").alias("train_tokens"),
                (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
                score.alias("score"),
                F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
            )
        )


def _count_tokens(docs: DataFrame, config: ModelConfig) -> DataFrame:
    """Return each distinct ``token`` with its suffix class (``ending``) and ``count``."""

    def count_batches(batches: Batches) -> Batches:
        for batch in batches:
            words = split_words(batch["text"])
            tokens = pa.concat_arrays(
                [words.vocabulary, pa.array([_END_TOKEN], pa.large_binary())]
            )
            yield pa.record_batch(
                {
                    "token": tokens.cast(pa.binary()),
                    "ending": _compute_suffix_classes(tokens, config.endings),
                    "count": np.append(np.bincount(words.ids), len(batch)),
                }
            )

    counts_df = map_batches(
        docs.select("text"), count_batches, "token binary, ending int, count long"
    )
    return counts_df.groupBy("token", "ending").agg(F.sum("count").alias("count"))


def _compute_suffix_classes(tokens: pa.Array, num_classes: int) -> np.ndarray:
    """Hash each token's last bytes to a class. They reflect language, word form and punctuation."""
    data, bounds = concat_text_bytes(tokens)
    suffixes = np.zeros(len(tokens), np.uint64)
    for offset in range(1, _SUFFIX_BYTES + 1):
        valid_indices = np.flatnonzero(np.diff(bounds) >= offset)
        suffixes[valid_indices] = (
            suffixes[valid_indices] << 8 | data[bounds[valid_indices + 1] - offset]
        )
    return ((suffixes * 0x9E3779B97F4A7C15 >> 40) % num_classes).astype(np.int32)


def _build_lexicon(
    vocabulary: DataFrame, config: ModelConfig
) -> tuple[Lexicon, int, int]:
    """Build the lexicon and return it with the total and distinct token counts."""
    short_tokens_df = vocabulary.filter(F.length("token") <= _MAX_COMMON_WORD_LENGTH)
    weight = F.when(F.col("token") == _END_TOKEN, 1 << 62).otherwise(F.col("count"))
    weighted_df = short_tokens_df.withColumn("weight", weight)
    common_tokens = select_top_within_budget(
        weighted_df, F.col("weight"), F.lit(1), config.common_words
    ).toArrow()
    common_tokens = common_tokens.sort_by(
        [("weight", "descending"), ("token", "ascending")]
    )
    suffix_stats = (
        vocabulary.groupBy("ending").agg(F.sum("count"), F.count("*")).toArrow()
    )
    suffix_classes, total_counts, distinct_counts = (
        column.to_numpy() for column in suffix_stats.columns
    )

    suffix_masses = np.ones(config.endings)
    suffix_masses[suffix_classes] += total_counts + distinct_counts
    top_tokens = common_tokens.slice(0, config.own_words)
    np.subtract.at(
        suffix_masses,
        top_tokens["ending"].to_numpy(),
        top_tokens["count"].to_numpy() + 1,
    )
    if not len(common_tokens):
        common_tokens = pa.table({"token": [_END_TOKEN], "count": [0]})
    tokens = common_tokens["token"].cast(pa.large_binary())
    counts = common_tokens["count"].to_numpy()
    masses = np.concatenate([counts[: config.own_words] + 1, suffix_masses])
    lexicon = Lexicon(tokens.combine_chunks(), counts, masses, config)
    return lexicon, int(total_counts.sum()), int(distinct_counts.sum())


def _train_model(
    docs: DataFrame, lexicon: Broadcast[Lexicon], num_tokens: int
) -> LogBilinear:
    """Train by iterative parameter averaging: each shard updates a replica, and Spark sums them."""
    spark = docs.sparkSession
    config = lexicon.value.shape
    masses = lexicon.value.masses
    model = LogBilinear.untrained(masses / masses.sum(), config.width, config.seed)
    num_shards = config.passes * math.ceil(
        (num_tokens or 1) / (config.passes * config.shard_tokens)
    )
    encode_udf = make_batch_udf(spark, partial(_encode_batch, lexicon), "binary")
    sort_key = F.xxhash64("doc_id", "text")
    shard = F.pmod(sort_key, F.lit(num_shards)).alias("shard")
    with scratch_folder(spark) as scratch:
        encoded_df = docs.select(
            shard, sort_key.alias("order"), encode_udf("text").alias("symbols")
        )
        encoded_df = materialize(encoded_df, scratch)
        for pass_index in range(config.passes):
            pass_df = encoded_df.filter(F.col("shard") % config.passes == pass_index)
            model = _train_epoch(
                model, pass_df, config.rate / math.sqrt(1 + pass_index), config.seed
            )
    return model


def _train_epoch(
    model: LogBilinear, encoded_df: DataFrame, learning_rate: float, seed: int
) -> LogBilinear:
    """Train one replica per shard and return their average, weighted by token count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        packed, _ = concat_text_bytes(
            shard.sort_by("order")["symbols"].combine_chunks()
        )
        symbols = packed.view(np.uint16)
        rng = np.random.default_rng([seed, shard["shard"][0].as_py()])
        updated_params = model.trained(symbols, learning_rate, rng).vector.astype(
            np.float64
        )
        return pa.table(make_vector_row(0, np.append(updated_params, 1) * len(symbols)))

    replicas_df = encoded_df.groupBy("shard").applyInArrow(
        train_shard, "key bigint, vector array<double>"
    )
    total = sum_vectors_by_key(replicas_df, model.vector.size + 1).get(0)
    return (
        model
        if total is None
        else LogBilinear(model.prior, model.width, total[:-1] / total[-1])
    )


def _encode_batch(lexicon: Broadcast[Lexicon], texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    symbols = lexicon.value.symbols(words, lexicon.value.places(words))
    sequences = np.split(symbols, prefix_sums(words.counts + 1)[1:-1])
    return pa.array([sequence.tobytes() for sequence in sequences], pa.binary())


def _score_batch(
    shared_lexicon: Broadcast[Lexicon], predictor: Broadcast[Predictor], texts: pa.Array
) -> pa.Array:
    """Return each text's partial score and the rare words whose counts still need to be joined."""
    lexicon = shared_lexicon.value
    words = split_words(texts)
    token_indices = lexicon.places(words)
    symbols = lexicon.symbols(words, token_indices)
    log_shares = predictor.value.log_probabilities(
        *build_contexts(symbols), symbols
    ).astype(np.float64)
    log_shares = (log_shares - np.log(lexicon.masses)[symbols]) / math.log(10)

    counts = np.where(token_indices >= 0, lexicon.counts[token_indices], 0)
    end_count = lexicon.counts[BOUNDARY]
    log_counts = segment_sums(np.log10(counts + 1)[words.ids], words.offsets)
    rare_positions = np.flatnonzero(token_indices[words.ids] < 0)
    rare_offsets = np.searchsorted(rare_positions, words.offsets)
    rare_words = words.vocabulary.take(words.ids[rare_positions]).cast(pa.binary())
    return make_struct_array(
        n_tokens=words.counts + 1,
        n_known=words.counts - np.diff(rare_offsets) + (end_count > 0),
        log_counts=log_counts + math.log10(end_count + 1),
        log_shares=segment_sums(log_shares, prefix_sums(words.counts + 1)),
        rare_words=pa.ListArray.from_arrays(rare_offsets, rare_words),
    )
