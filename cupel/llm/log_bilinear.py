"""A log-bilinear model that predicts the next symbol from the previous two.

Following Mnih and Hinton (2007), the model predicts an embedding as a linear map of the context
embeddings and scores each symbol by its dot product with that prediction. Training uses
noise-contrastive estimation (NCE), as in Mnih and Teh, "A Fast and Simple Algorithm for Training
Neural Probabilistic Language Models" (2012).
"""

from __future__ import annotations

import numpy as np

# End-of-text symbol, also used to pad the context at the start of a text.
BOUNDARY = 0

# Groups per minibatch, target symbols per group and noise samples per group. Noise samples are
# shared within a group so that they can be scored with a single matrix multiplication.
_GROUPS, _GROUP_SIZE, _NOISE = 64, 32, 16


def build_contexts(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbols one and two positions back, given a concatenation of complete texts."""
    prev1 = np.roll(symbols, 1)
    return prev1, np.where(prev1 == BOUNDARY, BOUNDARY, np.roll(symbols, 2))


class LogBilinear:
    """Model parameters, stored as views into one flat vector so that Spark can average them.

    Scores are relative to ``prior``, the symbol frequencies, which is also the noise distribution.
    """

    def __init__(
        self, prior: np.ndarray, width: int, vector: np.ndarray | None = None
    ) -> None:
        self.prior, self.width = prior, width
        table_size = len(prior) * width
        projection_size = width * width
        ends = np.cumsum(
            [table_size, table_size, projection_size, projection_size, len(prior)]
        )
        self.vector = np.array(
            np.zeros(ends[-1]) if vector is None else vector, np.float32
        )
        *matrices, self.biases = np.split(self.vector, ends[:-1])
        self.inputs, self.outputs, self.near, self.far = (
            m.reshape(-1, width) for m in matrices
        )

    def __reduce__(self) -> tuple:
        return LogBilinear, (self.prior, self.width, self.vector)

    @classmethod
    def untrained(cls, prior: np.ndarray, width: int, seed: int) -> LogBilinear:
        """Create an initial model that predicts the prior in every context."""
        model = cls(prior, width)
        model.inputs[:] = np.random.default_rng(seed).normal(0, 0.1, model.inputs.shape)
        model.near[:], model.far[:] = np.eye(width), np.eye(width) / 2
        return model

    def trained(
        self, symbols: np.ndarray, learning_rate: float, rng: np.random.Generator
    ) -> LogBilinear:
        """Return a copy trained for one shuffled Adagrad pass over concatenated complete texts."""
        model = LogBilinear(self.prior, self.width, self.vector)
        squared_grad_sum = np.ones_like(model.vector)
        num_groups = -(-len(symbols) // _GROUP_SIZE)
        order = np.resize(rng.permutation(len(symbols)), (num_groups, _GROUP_SIZE))
        noise_counts = rng.multinomial(num_groups * _NOISE, self.prior)
        noise = np.repeat(np.arange(len(noise_counts)), noise_counts)
        examples = [column[order] for column in (*build_contexts(symbols), symbols)]
        examples.append(rng.permutation(noise).reshape(num_groups, _NOISE))
        for start in range(0, num_groups, _GROUPS):
            grad = model.slope(*(part[start : start + _GROUPS] for part in examples))
            squared_grad_sum += grad * grad
            model.vector += learning_rate * grad / np.sqrt(squared_grad_sum)
        return model

    def slope(
        self,
        prev1: np.ndarray,
        prev2: np.ndarray,
        targets: np.ndarray,
        noise: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of the NCE log-likelihood of classifying targets versus noise."""
        prev1_emb = self.inputs.take(prev1, axis=0)
        prev2_emb = self.inputs.take(prev2, axis=0)
        target_emb = self.outputs.take(targets, axis=0)
        noise_emb = self.outputs.take(noise, axis=0)
        predicted = prev1_emb @ self.near + prev2_emb @ self.far
        offsets = self.biases - np.float32(np.log(noise.shape[1]))
        target_grad = _sigmoid(
            -np.einsum("gtw,gtw->gt", predicted, target_emb) - offsets[targets]
        )
        noise_grad = -_sigmoid(predicted @ noise_emb.mT + offsets[noise][:, None])
        predicted_grad = target_grad[..., None] * target_emb + noise_grad @ noise_emb

        grad = LogBilinear(self.prior, self.width)
        _scatter_add(grad.outputs, targets, target_grad[..., None] * predicted)
        _scatter_add(grad.outputs, noise, noise_grad.mT @ predicted)
        _scatter_add(grad.biases[:, None], targets, target_grad)
        _scatter_add(grad.biases[:, None], noise, noise_grad.sum(axis=1))
        _scatter_add(grad.inputs, prev1, predicted_grad @ self.near.T)
        _scatter_add(grad.inputs, prev2, predicted_grad @ self.far.T)
        grad.near[:] = (prev1_emb.mT @ predicted_grad).sum(axis=0)
        grad.far[:] = (prev2_emb.mT @ predicted_grad).sum(axis=0)
        return grad.vector


class Predictor:
    """A trained model with the exact softmax normaliser precomputed for every context.

    A score is a sum of one term per context symbol, so its exponential factors into a product.
    The normalisers for all pairs of context symbols therefore take a single matrix multiplication.
    """

    def __init__(self, model: LogBilinear) -> None:
        self._near = model.inputs @ model.near
        self._far = model.inputs @ model.far
        self._outputs = model.outputs
        self._biases = (model.biases + np.log(model.prior)).astype(np.float32)
        prev1_exp, prev1_max = _scaled_exp(self._near @ self._outputs.T + self._biases)
        prev2_exp, prev2_max = _scaled_exp(self._far @ self._outputs.T)
        self._log_totals = np.log(prev1_exp @ prev2_exp.T) + prev1_max + prev2_max.T

    def log_probabilities(
        self, prev1: np.ndarray, prev2: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each symbol given its context."""
        predicted = self._near.take(prev1, axis=0) + self._far.take(prev2, axis=0)
        scores = np.einsum("tw,tw->t", predicted, self._outputs.take(symbols, axis=0))
        return scores + self._biases[symbols] - self._log_totals[prev1, prev2]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scaled_exp(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    row_max = scores.max(axis=1, keepdims=True)
    return np.exp(scores - row_max), row_max


def _scatter_add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add values in place to possibly repeated rows. ``np.add.at`` is far faster on flat arrays."""
    width = table.shape[1]
    flat_indices = rows.astype(np.intp)[..., None] * width + np.arange(width)
    np.add.at(table.reshape(-1), flat_indices.ravel(), values.ravel())
