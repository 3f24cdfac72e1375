"""A linear-chain conditional random field with two tags (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated into a single chain, and message passing uses a parallel scan. The cost
therefore depends on the total number of words, not on the length of the longest sequence.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa

_START_STATE = 2
_MAX_LOG_ODDS = 30.0


def word_features(word: str) -> tuple[str, ...]:
    """Return the word identity, plus prefix and suffix features shared across its inflections."""
    return (
        f"={word}",
        f"<{word[:4]}",
        f"[{word[:6]}",
        f">{word[-3:]}",
        f"{len(word)}:{word[:5]}",
    )


@dataclass(frozen=True)
class Chain:
    """Concatenated word sequences: `bounds` holds their offsets and `codes` index `vocabulary`."""

    vocabulary: list[str]
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, sequences: Sequence[Sequence[str]]) -> "Chain":
        list_array = pa.array(sequences, pa.large_list(pa.large_string()))
        encoded = list_array.flatten().dictionary_encode()
        return cls(
            encoded.dictionary.to_pylist(),
            encoded.indices.to_numpy(),
            list_array.offsets.to_numpy(),
        )

    @property
    def starts(self) -> np.ndarray:
        return self.bounds[:-1][np.diff(self.bounds) > 0]


@dataclass(frozen=True)
class Crf:
    """A CRF with emission `weights` for tag 1 and `transitions` from tag 0, tag 1 or the start.

    The default model predicts tag 0 for every word.
    """

    weights: dict[str, float] = field(default_factory=dict, repr=False)
    transitions: np.ndarray = field(
        default_factory=lambda: np.tile([0, -_MAX_LOG_ODDS], (3, 1))
    )

    def marginals(self, words: Chain) -> np.ndarray:
        """Return each word's marginal probability of tag 1, given its full sequence."""
        if not len(words.codes):
            return np.empty(0)
        get_weight = self.weights.get
        emissions = [
            sum([get_weight(name, 0.0) for name in word_features(word)])
            for word in words.vocabulary
        ]
        factors = _factors(
            np.array(emissions)[words.codes], self.transitions, words.starts
        )
        return _forward_backward(factors)[0][:, 1].sum(0)


def fit_crf(words: Chain, tags: np.ndarray, penalty: float, max_steps: int) -> Crf:
    """Maximise the conditional log likelihood minus an L2 term, `penalty` / 2 * ||params||^2."""
    if not tags.any():
        return Crf()
    feature_names = pa.array(
        chain.from_iterable(map(word_features, words.vocabulary))
    ).dictionary_encode()
    feature_ids = feature_names.indices.to_numpy().reshape(len(words.vocabulary), -1)
    starts, prev_tags = words.starts, np.roll(tags, 1)
    prev_tags[starts] = _START_STATE
    observed_counts = np.bincount(prev_tags * 2 + tags, minlength=6).reshape(3, 2)

    def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        transitions = params[:6].reshape(3, 2)
        weights = params[6:]
        factors = _factors(
            weights[feature_ids].sum(1)[words.codes], transitions, starts
        )
        pair_marginals, log_partition = _forward_backward(factors)
        start_counts = pair_marginals[:, :, starts].sum(2)
        expected_counts = np.vstack(
            [pair_marginals.sum(2) - start_counts, start_counts.sum(0)]
        )
        word_grad = np.bincount(words.codes, pair_marginals[:, 1].sum(0) - tags)
        feature_grad = np.bincount(
            feature_ids.ravel(), np.repeat(word_grad, feature_ids.shape[1])
        )
        gold_score = np.log(
            factors[prev_tags % _START_STATE, tags, np.arange(len(tags))]
        ).sum()
        grad = (
            np.append(expected_counts - observed_counts, feature_grad)
            + penalty * params
        )
        return log_partition - gold_score + penalty / 2 * params @ params, grad

    best_params = minimise(
        compute_loss_and_grad, np.zeros(6 + len(feature_names.dictionary)), max_steps
    )
    weights = dict(
        zip(feature_names.dictionary.to_pylist(), best_params[6:].tolist(), strict=True)
    )
    return Crf(weights, best_params[:6].reshape(3, 2))


def _factors(
    log_odds: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Build factors indexed [previous tag, tag, word]. Sequence starts ignore the previous tag."""
    factors = np.repeat(np.exp(transitions[:_START_STATE, :, None]), len(log_odds), 2)
    factors[:, :, starts] = np.exp(transitions[_START_STATE, :, None])
    factors[:, 1] *= np.exp(log_odds.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    return factors


def _forward_backward(factors: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the pairwise marginals [previous tag, tag, word] and the log partition function."""
    backward_messages = _forward_messages(factors.transpose(1, 0, 2)[:, :, ::-1])[
        :, ::-1
    ]
    pair_marginals = _forward_messages(factors)[:, None] * factors
    log_partition = np.log(pair_marginals.sum((0, 1))).sum()
    pair_marginals *= backward_messages
    pair_marginals /= pair_marginals.sum((0, 1))
    return pair_marginals, log_partition


def _forward_messages(factors: np.ndarray) -> np.ndarray:
    """Compute the incoming tag distribution for each factor, given the preceding factors.

    Multiplying adjacent factors halves the chain. Recursing on the result gives the messages at
    even positions, and one more step gives those at odd positions.
    """
    n = factors.shape[2]
    messages = np.full((2, n), 0.5)
    if n > 1:
        even = factors[:, :, 0 : n - 1 : 2]
        odd = factors[:, :, 1::2]
        merged_factors = np.ones((2, 2, n - n // 2))
        merged_factors[:, :, : n // 2] = even[:, :1] * odd[0] + even[:, 1:] * odd[1]
        messages[:, ::2] = _forward_messages(
            merged_factors / merged_factors.sum((0, 1))
        )
        odd_messages = (
            messages[0, : n - 1 : 2] * even[0] + messages[1, : n - 1 : 2] * even[1]
        )
        messages[:, 1::2] = odd_messages / odd_messages.sum(0)
    return messages


def minimise(loss_fn: Callable, params: np.ndarray, max_steps: int) -> np.ndarray:
    """Minimise a strictly convex `loss_fn` using L-BFGS with a backtracking line search."""
    (loss, grad), history = loss_fn(params), deque(maxlen=8)
    for _ in range(max_steps):
        if np.abs(grad).max() < 1e-3:
            break
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (grad / np.linalg.norm(grad), grad)
        )
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )
        for _ in range(30):
            new_loss, new_grad = loss_fn(params + direction)
            if new_loss < loss + 1e-4 * grad @ direction:
                break
            direction = direction / 2
        else:
            break
        history.append((direction, new_grad - grad))
        params = params + direction
        loss = new_loss
        grad = new_grad
    return params
