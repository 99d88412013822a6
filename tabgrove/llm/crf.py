"""A linear-chain conditional random field (CRF) for binary word tagging.

The score of a tag sequence is the sum of the emission scores of the words tagged 1, plus a transition
weight (`stickiness`) for each pair of adjacent 1s. With two tags, this is as expressive as a full
transition matrix.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PREFIX_LENGTHS = range(3, 9)
_MAX_SCORE = 30.0
_PRIOR_BIAS = -9.0


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text i are `words[numbers[offsets[i]:offsets[i + 1]]]`."""

    words: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray


def extract_word_features(words: pa.Array) -> list[pa.Array]:
    """Return feature columns: the lowercased word with an end marker, and its prefixes (null if it is too short)."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.cast(pa.string())), r"^[^\pL\pN]+|[^\pL\pN\pM]+$", ""
    )
    lengths = pc.utf8_length(normalized)
    prefixes = [
        pc.if_else(
            pc.greater_equal(lengths, n),
            pc.utf8_slice_codeunits(normalized, 0, n),
            None,
        )
        for n in _PREFIX_LENGTHS
    ]
    return [pc.binary_join_element_wise(normalized, "$", ""), *prefixes]


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transition_weight: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return P(tag 1) and P(tag 1 on both this and the previous word) for each word of the concatenated texts."""
    odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    # Use a transition factor of 1 at text boundaries, which makes the adjacent words independent.
    has_previous = np.ones(len(scores) + 1, np.bool_)
    has_previous[offsets] = False
    factors = np.where(has_previous, np.exp(transition_weight), 1.0)
    forward = odds * _forward_messages(odds, factors[:-1])
    posterior_odds = forward * _forward_messages(odds[::-1], factors[:0:-1])[::-1]
    marginals = posterior_odds / (1 + posterior_odds)
    previous_odds = np.roll(forward, 1) * factors[:-1] * has_previous[:-1]
    return marginals, marginals * previous_odds / (1 + previous_odds)


@dataclass(frozen=True)
class CrfTagger:
    """A trained CRF. A word's emission score is `bias` plus the `weights` of its features found in `features`."""

    features: pa.Array
    weights: np.ndarray
    bias: float
    stickiness: float

    def marginals(self, texts: TokenizedTexts) -> np.ndarray:
        """Return P(tag 1) for each word, conditioned on its entire text."""
        scores = self.bias + np.append(self.weights, 0.0)[
            _slots(texts.words, self.features)
        ].sum(axis=0)
        return forward_backward(scores[texts.numbers], texts.offsets, self.stickiness)[
            0
        ]


def fit_tagger(
    batches: Sequence[tuple[TokenizedTexts, np.ndarray]],
    steps: int = 60,
    learning_rate: float = 1.0,
) -> CrfTagger:
    """Train a tagger by maximizing the conditional likelihood with AdaGrad, cycling through the batches.

    To keep the model small, only features that occur on a word tagged 1 get a weight.
    """
    positive_words = [
        texts.words.take(np.unique(texts.numbers[tags])) for texts, tags in batches
    ]
    columns = [
        column for words in positive_words for column in extract_word_features(words)
    ]
    features = pa.chunked_array(columns, pa.string()).unique().drop_null()
    # Layout: the feature weights, a placeholder for unknown features, the bias and the transition weight.
    parameters = np.append(np.zeros(len(features) + 1), [_PRIOR_BIAS, 0.0])
    squared_gradient_sum = np.ones(len(parameters))
    indexed_batches = [
        (texts, tags, _slots(texts.words, features)) for texts, tags in batches
    ]
    for texts, tags, feature_indices in islice(
        cycle(indexed_batches), max(steps, len(indexed_batches))
    ):
        scores = parameters[-2] + parameters[feature_indices].sum(axis=0)
        marginals, pair_marginals = forward_backward(
            scores[texts.numbers], texts.offsets, parameters[-1]
        )
        residuals = np.bincount(texts.numbers, tags - marginals, len(texts.words))
        gradient = np.bincount(
            feature_indices.ravel(),
            np.tile(residuals, len(feature_indices)),
            len(parameters),
        ).astype(np.float64)
        gradient[-3:] = (
            0.0,
            residuals.sum(),
            is_span_continuation(tags, texts.offsets).sum() - pair_marginals.sum(),
        )
        squared_gradient_sum += gradient**2
        parameters += learning_rate * gradient / np.sqrt(squared_gradient_sum)
    return CrfTagger(
        features, parameters[:-3], float(parameters[-2]), float(parameters[-1])
    )


def is_span_continuation(tags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words tagged 1 whose previous word in the same text is also tagged 1."""
    is_continuation = np.append(tags & np.roll(tags, 1), False)
    is_continuation[offsets] = False
    return is_continuation[:-1]


def _slots(words: pa.Array, features: pa.Array) -> np.ndarray:
    """Return the index into `features` for each feature column and word, or `len(features)` if not found."""
    indices = [
        pc.index_in(column, features).fill_null(len(features))
        for column in extract_word_features(words)
    ]
    return np.stack([column.to_numpy() for column in indices])


def _forward_messages(odds: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Return the multiplier that all preceding words contribute to each word's odds of tag 1.

    `factors` holds the transition factor between each word and the previous one. To vectorize the
    recursion, the words are reshaped into a square matrix whose columns are processed in parallel.
    A first pass reduces each column to a map x -> (a + b x) / (c + d x), which gives the initial
    value of the next column.
    """
    block_size = isqrt(len(odds)) + 1
    padding = (0, block_size * block_size - len(odds))
    steps = list(
        zip(
            *(
                np.pad(v, padding, constant_values=1)
                .reshape(block_size, block_size)
                .T.copy()
                for v in (odds, factors)
            )
        )
    )
    numerator = np.repeat([[0.0], [1.0]], block_size, axis=1)
    denominator = np.repeat([[1.0], [0.0]], block_size, axis=1)
    for step_odds, factor in steps:
        numerator, denominator = (
            step_odds * (denominator + factor * numerator),
            denominator + numerator,
        )
        scale = 1 / (denominator[0] + denominator[1])
        numerator = numerator * scale
        denominator = denominator * scale
    initial_odds = [0.0]
    for a, b, c, d in zip(*numerator.tolist(), *denominator.tolist(), strict=True):
        initial_odds.append((a + b * initial_odds[-1]) / (c + d * initial_odds[-1]))
    forward = np.array(initial_odds[:-1])
    messages = []
    for step_odds, factor in steps:
        messages.append((1 + factor * forward) / (1 + forward))
        forward = step_odds * messages[-1]
    return np.stack(messages, axis=1).ravel()[: len(odds)]
