"""A second-order factorization machine (Rendle, 2010) over sparse binary features."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from barmart.llm.batches import lengths_to_offsets, segment_sum

_BATCH_SIZE = 2048
_WEIGHT_LEARNING_RATE = 0.2
_FACTOR_LEARNING_RATE = 0.05

# Added to each feature's L2 penalty on factors, so interactions fit only what linear terms cannot.
_FACTOR_PENALTY = 3.0


class FactorizationMachine(NamedTuple):
    """A weight and a column of latent factors per feature; interactions are factor dot products."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, examples: pa.ListArray) -> np.ndarray:
        """Return the probability of label 1 for each list of distinct feature indices."""
        return _forward(self, *_flatten(examples))[0]


class Prior(NamedTuple):
    """Per-feature prior means (`weights`) and L2 regularization strengths (`penalties`)."""

    weights: np.ndarray
    penalties: np.ndarray


def fit_factorization_machine(
    examples: pa.ListArray,
    labels: np.ndarray,
    prior: Prior,
    n_factors: int,
    n_steps: int,
) -> FactorizationMachine:
    """Fit with Adam, minimizing the summed logistic loss plus an L2 penalty toward the prior.

    Factors have a prior mean of zero. With no examples, every predicted probability is 0.5.
    """
    rng = np.random.default_rng(0)
    n_features = len(prior.weights)
    # Row 0 holds the weights and the other rows the factors. The last column holds only the bias.
    prior_mean = np.zeros((1 + n_factors, n_features + 1))
    odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
    prior_mean[0] = np.append(prior.weights, np.log(odds))
    penalties = np.append(prior.penalties, 0) + _expand_to_param_rows(
        0, _FACTOR_PENALTY, n_factors
    )
    learning_rates = _expand_to_param_rows(
        _WEIGHT_LEARNING_RATE, _FACTOR_LEARNING_RATE, n_factors
    )
    params = prior_mean.copy()
    params[1:, :-1] = rng.normal(0, 0.05, (n_factors, n_features))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, n_steps + 1 if n_features else 0):
        batch_idx = rng.permutation(len(labels))[:_BATCH_SIZE]
        gradient = _gradient(
            _unpack_params(params), examples.take(batch_idx), labels[batch_idx]
        )
        gradient = gradient * len(labels) / len(batch_idx) + penalties * (
            params - prior_mean
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.02 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.98**step)) + 1e-8
        params -= learning_rates * min(1, 2 - 2 * step / n_steps) * first_moment / scale
    return _unpack_params(params)


def _expand_to_param_rows(
    weight_value: float, factor_value: float, n_factors: int
) -> np.ndarray:
    return np.array([weight_value] + [factor_value] * n_factors)[:, None]


def _unpack_params(params: np.ndarray) -> FactorizationMachine:
    return FactorizationMachine(params[0, -1], params[0, :-1], params[1:, :-1])


def _flatten(examples: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return examples.flatten().to_numpy(), lengths_to_offsets(
        examples.value_lengths().to_numpy()
    )


def _forward(
    model: FactorizationMachine, features: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the predicted probabilities and each factor's sum per example.

    Pairwise interactions are computed in linear time as (squared sum - sum of squares) / 2.
    """
    sums = [segment_sum(factor[features], offsets) for factor in model.factors]
    unary_terms = model.weights - (model.factors**2).sum(axis=0) / 2
    logits = (
        model.bias
        + segment_sum(unary_terms[features], offsets)
        + sum(s**2 for s in sums) / 2
    )
    return (1 + np.tanh(logits / 2)) / 2, sums


def _gradient(
    model: FactorizationMachine, examples: pa.ListArray, labels: np.ndarray
) -> np.ndarray:
    features, offsets = _flatten(examples)
    probabilities, sums = _forward(model, features, offsets)
    errors = probabilities - labels

    def sum_by_feature(per_example: np.ndarray) -> np.ndarray:
        return np.bincount(
            features, np.repeat(per_example, np.diff(offsets)), len(model.weights)
        )

    gradient = np.zeros((1 + len(sums), len(model.weights) + 1))
    gradient[0] = np.append(sum_by_feature(errors), errors.sum())
    for row, (factor, factor_sum) in enumerate(zip(model.factors, sums), start=1):
        gradient[row, :-1] = (
            sum_by_feature(errors * factor_sum) - factor * gradient[0, :-1]
        )
    return gradient
