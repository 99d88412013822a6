"""Deterministic sampling of rows and feature slots, based only on a seed and each item's key.

Learners deduplicate identical rows into one *pattern* with a count, and sampling decides how many of its
copies each tree gets. The result comes from a hash rather than from generator state, so it is the same in
any block, on any cluster and after any task retry, and a tree's sample never needs to be stored.
"""

from collections.abc import Sequence
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np

# Random stream IDs, included in the seed to keep each kind of sampling independent.
ROW_DRAW, TREE_DRAW, LEVEL_DRAW, NODE_DRAW = range(4)

# Counts are sampled from their exact distribution up to this variance, and from a skew-corrected normal above it.
_EXACT_VARIANCE = 100
_PROBABILITY_BITS = 40

# This many leading bits of a uniform variate nearly always determine the count, which avoids a binary search.
_GUIDE_TABLE_BITS = 8

# Each shuffle round leaves a slot in place with probability 1/2, so it never moves with probability 1/65,536.
_SHUFFLE_ROUNDS = 16

# The two multipliers of the SplitMix64 generator.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    hashes = hashes ^ (hashes >> np.uint64(30))
    hashes *= _MIX_1
    hashes ^= hashes >> np.uint64(27)
    hashes *= _MIX_2
    hashes ^= hashes >> np.uint64(31)
    return hashes


class SlotDraw(NamedTuple):
    """Tracks which of the given slots are in a random sample of size `count`, without enumerating the others.

    Sampling permutes the positions of the remaining slots and keeps the first ones. Each position can
    be permuted independently, so the cost does not depend on the length of the vector.
    """

    places: np.ndarray
    is_drawn: np.ndarray
    count: int

    @classmethod
    def among(cls, slots: np.ndarray, width: int) -> "SlotDraw":
        """Create an initial sample that contains all `width` slots and tracks the given `slots`."""
        return cls(slots.astype(np.uint64), np.ones(len(slots), np.bool_), width)

    def narrowed(
        self, share: float, seed: Sequence[int], group_ids: np.ndarray | int = 0
    ) -> "SlotDraw":
        """Subsample the fraction `share` of the sampled slots, rounding down but keeping at least one.

        `group_ids` is broadcast against the slots, and each group gets an independent sample.
        """
        if share == 1 or not self.count:
            return self
        return self.keeping(max(1, int(share * self.count)), seed, group_ids)

    def keeping(
        self, count: int, seed: Sequence[int], group_ids: np.ndarray | int = 0
    ) -> "SlotDraw":
        """Subsample like `narrowed`, but to exactly `count` slots."""
        keys = mix64(
            np.random.SeedSequence(seed).generate_state(1, np.uint64)
            + np.asarray(group_ids, np.uint64)
        )
        positions = _swap_or_not_shuffle(self.places, self.count, keys)
        is_sampled = self.is_drawn & (positions < count)
        return SlotDraw(positions * is_sampled, is_sampled, count)


class NodeFeatureSampler(NamedTuple):
    """Samples candidate slots per node: the fraction `share` of `width`, or its square root if `share` is None.

    If `feature_starts` (the first slot of each feature, ascending) is given, whole features are sampled instead.
    """

    width: int
    share: float | None
    seed: int
    feature_starts: Sequence[int] | None = None

    def __call__(
        self, tree_no: int, node_nos: np.ndarray, slots: np.ndarray
    ) -> np.ndarray:
        """Return whether each (node, slot) pair is a split candidate. Consecutive duplicates are evaluated once."""
        starts = self.feature_starts
        feature_ids = (
            slots if starts is None else np.searchsorted(starts, slots, "right") - 1
        )
        run_starts = np.flatnonzero(
            np.diff(feature_ids, prepend=-1) | np.diff(node_nos, prepend=0)
        )
        population = SlotDraw.among(
            feature_ids[run_starts], self.width if starts is None else len(starts)
        )
        sample_size = (
            ceil(sqrt(population.count))
            if self.share is None
            else max(1, int(self.share * population.count))
        )
        sample = population.keeping(
            sample_size, (self.seed, tree_no, NODE_DRAW), node_nos[run_starts]
        )
        return sample.is_drawn.repeat(np.diff(run_starts, append=len(slots)))


def _swap_or_not_shuffle(
    positions: np.ndarray, count: int, keys: np.ndarray
) -> np.ndarray:
    """Permute positions in `range(count)`. Each round pairs up all positions and swaps each pair on a random bit.

    This is the swap-or-not shuffle of Hoang et al., "An Enciphering Scheme Based on a Card Shuffle", CRYPTO 2012.
    """
    for round_no in range(_SHUFFLE_ROUNDS):
        round_keys = mix64(keys + round_no)
        partners = (round_keys % count + count - positions) % count
        positions = np.where(
            mix64(np.maximum(positions, partners) ^ round_keys) & 1, partners, positions
        )
    return positions


class RowSampler:
    """Samples deduplicated rows (patterns), given their 64-bit `keys` and `counts`.

    Each copy is included with probability `share`, so a pattern's sampled count is binomial. If `share`
    is None, this is a Poisson bootstrap: each copy is included a Poisson(1) number of times.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, share: float | None):
        self._keys = keys.view(np.uint64)
        self._counts = counts.astype(np.int64)
        # For fractions above 0.5, sample the excluded copies instead, which keeps the CDF tables small.
        self._is_complement = share is not None and share > 0.5
        self._chance = 1 - share if self._is_complement else share
        self._rate, self._dispersion = (
            (1, 1) if share is None else (self._chance, 1 - self._chance)
        )
        is_large = self._counts * (self._rate * self._dispersion) > _EXACT_VARIANCE
        small_counts = np.where(is_large, 0, self._counts)
        distinct = np.unique(small_counts)
        self._large = np.flatnonzero(is_large)
        self._table_rows = np.searchsorted(distinct, small_counts)
        self._table = (
            self._cumulative_chances(distinct)
            + (np.arange(len(distinct)) << _PROBABILITY_BITS)[:, None]
        )
        bucket_starts = (
            np.arange(len(distinct) << _GUIDE_TABLE_BITS)
            << _PROBABILITY_BITS - _GUIDE_TABLE_BITS
        )
        low = self._searched(bucket_starts)
        high = self._searched(
            bucket_starts + 2 ** (_PROBABILITY_BITS - _GUIDE_TABLE_BITS) - 1
        )
        self._guide, self._guide_rows = (
            np.where(low == high, low, -1),
            self._table_rows << _GUIDE_TABLE_BITS,
        )

    def __call__(self, seed: Sequence[int]) -> np.ndarray:
        """Return the number of copies of each pattern in the sample for `seed`."""
        hashes = mix64(
            self._keys
            ^ np.random.SeedSequence([*seed, ROW_DRAW]).generate_state(1, np.uint64)
        )
        sampled = self._guide.take(
            self._guide_rows
            + (hashes >> np.uint64(64 - _GUIDE_TABLE_BITS)).view(np.int64)
        )
        unresolved = np.flatnonzero(sampled < 0)
        uniforms = (hashes.take(unresolved) >> np.uint64(64 - _PROBABILITY_BITS)).view(
            np.int64
        )
        sampled[unresolved] = self._searched(
            self._table_rows.take(unresolved) << _PROBABILITY_BITS | uniforms
        )
        sampled[self._large] = self._nearly_normal(
            hashes[self._large], self._counts[self._large]
        )
        return self._counts - sampled if self._is_complement else sampled

    def _searched(self, search_keys: np.ndarray) -> np.ndarray:
        """Invert the CDF by binary search. Each key is a fixed-point probability with its table row in the high bits."""
        return (
            np.searchsorted(self._table.ravel(), search_keys, "right")
            - (search_keys >> _PROBABILITY_BITS) * self._table.shape[1]
        )

    def _cumulative_chances(self, counts: np.ndarray) -> np.ndarray:
        """Return one fixed-point CDF row per count: the probabilities of sampling at most 0, 1, 2... copies."""
        max_mean = counts.max(initial=0) * self._rate
        counts = counts[:, None]
        k = np.arange(1, int(max_mean + 9 * max_mean**0.5) + 16)
        if self._chance is None:
            p_zero, pmf_ratios = np.exp(-counts), counts / k
        else:
            odds = self._chance / (1 - self._chance)
            p_zero = (1.0 - self._chance) ** counts
            pmf_ratios = np.maximum(counts - k + 1, 0) / k * odds
        cdf = np.hstack([p_zero, pmf_ratios]).cumprod(axis=1).cumsum(axis=1)
        return np.minimum(
            np.ceil(cdf * 2**_PROBABILITY_BITS), 2**_PROBABILITY_BITS
        ).astype(np.int64)

    def _nearly_normal(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Sample approximate counts using the Box-Muller transform and a Cornish-Fisher expansion to the third moment."""
        u1, u2 = ((half + 0.5) / 2**32 for half in np.divmod(hashes, np.uint64(2**32)))
        normal = np.sqrt(-2 * np.log(u1)) * np.cos(2 * np.pi * u2)
        mean = counts * self._rate
        skew_correction = (2 * self._dispersion - 1) * (normal**2 - 1) / 6
        return np.rint(
            mean + np.sqrt(mean * self._dispersion) * normal + skew_correction
        ).astype(np.int64)
