import math

import numpy as np
import pytest

from tabgrove.models.draws import RowSampler, SlotDraw, mix64

KEYS = mix64(np.arange(200_000, dtype=np.uint64))


@pytest.mark.parametrize("share", [None, 0.001, 0.4, 0.5, 0.9])
@pytest.mark.parametrize("count", [1, 7, 100, 101, 400, 450, 10**6, 10**12])
def test_row_samples_have_expected_mean_and_variance(share, count):
    samples = RowSampler(KEYS, np.full(len(KEYS), count), share)((1, 2))
    mean, variance = (
        (count, count)
        if share is None
        else (count * share, count * share * (1 - share))
    )
    assert samples.mean() == pytest.approx(
        mean, abs=5 * math.sqrt(variance / len(KEYS))
    )
    assert samples.var() == pytest.approx(
        variance, abs=5 * math.sqrt((variance + 2 * variance**2) / len(KEYS))
    )
    assert samples.min() >= 0 and (share is None or samples.max() <= count)


def test_small_counts_match_binomial_and_poisson_pmf():
    counts = np.full(len(KEYS), 3)
    binomial, poisson = (
        np.bincount(RowSampler(KEYS, counts, fraction)((5,)))[:4] / len(KEYS)
        for fraction in (0.4, None)
    )
    assert binomial == pytest.approx(
        [math.comb(3, k) * 0.4**k * 0.6 ** (3 - k) for k in range(4)], abs=0.004
    )
    assert poisson == pytest.approx(
        [3**k * math.exp(-3) / math.factorial(k) for k in range(4)], abs=0.004
    )
    assert (RowSampler(KEYS, counts, 1)((5,)) == 3).all()


@pytest.mark.parametrize("share", [None, 0.4])
def test_row_sample_depends_on_seed_and_key_but_not_on_other_rows(share):
    counts = np.random.default_rng(0).integers(1, 600, len(KEYS))
    sampler = RowSampler(KEYS, counts, share)
    for indices in (np.arange(len(KEYS))[::-7], np.flatnonzero(counts < 3)):
        assert (
            RowSampler(KEYS[indices], counts[indices], share)((1, 2))
            == sampler((1, 2))[indices]
        ).all()
    residuals_a, residuals_b = (
        sampler(seed) - counts * (share or 1) for seed in [(1, 2), (1, 3)]
    )
    assert abs(np.corrcoef(residuals_a, residuals_b)[0, 1]) < 0.01


@pytest.mark.parametrize("width", [1, 2, 3, 12, 100, 4_097])
def test_feature_samples_have_exact_size_and_are_nested(width):
    parent_sample = SlotDraw.among(np.arange(width), width).narrowed(0.5, (1,))
    child_sample = parent_sample.narrowed(0.3, (2,), np.arange(20)[:, None])
    assert parent_sample.is_drawn.sum() == max(1, width // 2)
    assert set(child_sample.is_drawn.sum(axis=1)) == {
        max(1, int(0.3 * parent_sample.count))
    }
    assert not (child_sample.is_drawn & ~parent_sample.is_drawn).any()


def test_features_and_feature_pairs_are_sampled_uniformly():
    masks = (
        SlotDraw.among(np.arange(12), 12)
        .narrowed(0.25, (3,), np.arange(50_000)[:, None])
        .is_drawn.astype(float)
    )
    cooccurrence_rates = masks.T @ masks / len(masks)
    assert cooccurrence_rates == pytest.approx(
        np.where(np.eye(12), 3 / 12, 3 / 12 * 2 / 11), abs=0.007
    )


def test_feature_sampling_is_independent_of_queried_subset():
    full_mask = SlotDraw.among(np.arange(1_000), 1_000).narrowed(0.4, (7,)).is_drawn
    assert (
        SlotDraw.among(np.arange(1_000)[::-9], 1_000).narrowed(0.4, (7,)).is_drawn
        == full_mask[::-9]
    ).all()
    max_width_mask = (
        SlotDraw.among(np.arange(100_000), 2**31 - 1).narrowed(0.4, (7,)).is_drawn
    )
    assert max_width_mask.mean() == pytest.approx(0.4, abs=0.01)
