"""Deterministic random sampling that each task can compute independently and reproduce on retry."""

import numpy as np

from claimloom.llm.words import xxh64_avalanche

_FEISTEL_ROUNDS = 4


def sample_shard_counts(
    quotas: np.ndarray, shard_size: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-source sample counts for all preceding shards and for `shard`. Totals across shards equal `quotas`.

    The shard range is bisected repeatedly. At each step, the first half samples its counts from a multinomial
    distribution over the counts of the range, and the second half gets the remainder.
    """
    preceding_counts = np.zeros_like(quotas)
    counts = quotas
    low, high = 0, -(-int(quotas.sum()) // shard_size)
    while high - low > 1:
        middle = (low + high) // 2
        left_counts = _sample_capped_multinomial(
            counts,
            (middle - low) * shard_size,
            np.random.default_rng([seed, low, high]),
        )
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            counts = counts - left_counts
            preceding_counts = preceding_counts + left_counts
    return preceding_counts, counts


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of `range(size)` determined by its key.

    A Feistel network permutes the range up to the next power of four and is reapplied until the result is in
    range (cycle walking).
    """
    half_widths = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    permuted = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        half_width = half_widths[pending]
        mask = (np.uint64(1) << half_width) - np.uint64(1)
        left = permuted[pending] >> half_width
        right = permuted[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = (
                right,
                left
                ^ xxh64_avalanche(keys[pending] + (right << 8 | round_index + 1))
                & mask,
            )
        permuted[pending] = left << half_width | right
        pending = pending[permuted[pending].astype(np.int64) >= sizes[pending]]
    return permuted.astype(np.int64)


def _sample_capped_multinomial(
    limits: np.ndarray, num_samples: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample multinomial counts proportional to `limits`, resampling any excess over a limit."""
    counts = np.zeros_like(limits)
    while num_missing := num_samples - counts.sum():
        remaining = limits - counts
        counts += np.minimum(
            rng.multinomial(num_missing, remaining / remaining.sum()), remaining
        )
    return counts
