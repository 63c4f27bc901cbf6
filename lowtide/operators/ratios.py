"""Strategies for selecting the feature pairs used to build ratio features."""

from __future__ import annotations

import random
from collections.abc import Sequence
from itertools import islice, permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowtide.config import SEED

# Round kurtosis to this many decimals so that floating-point noise cannot change the ranking.
_KURTOSIS_DECIMALS = 6


def list_all_pairs(names: Sequence[str]) -> list[tuple[str, str]]:
    """Return every ordered pair of distinct features."""
    return list(permutations(names, 2))


def sample_random_pairs(
    names: Sequence[str], n_pairs: int, seed: int = SEED
) -> list[tuple[str, str]]:
    """Sample ordered pairs uniformly without replacement, without enumerating all pairs."""
    n_others = len(names) - 1
    flat_indices = random.Random(seed).sample(range(len(names) * n_others), n_pairs)
    index_pairs = (divmod(flat_index, n_others) for flat_index in flat_indices)
    return [
        (names[first], names[second + (second >= first)])
        for first, second in index_pairs
    ]


def select_low_kurtosis_pairs(
    statistics: DataFrame, n_pairs: int
) -> list[tuple[str, str]]:
    """Return the first ``n_pairs`` ordered pairs of features ranked by ascending kurtosis.

    Low-kurtosis features have few outliers that could produce extreme ratios. If there are more
    features than pairs, every pair has the lowest-kurtosis feature as its numerator.
    """
    kurtosis = F.round("excess_kurtosis", _KURTOSIS_DECIMALS)
    sort_keys = statistics.select(
        F.isnull(kurtosis), F.zeroifnull(kurtosis), "position", "feature_name"
    )
    ranked_names = [row.feature_name for row in sorted(sort_keys.collect())]
    return list(islice(permutations(ranked_names, 2), n_pairs))
