"""Random sampling, train/test splits and cross-validation folds.

Exact sizes do not require a sort. Each row gets a random 64-bit value, a few counting passes find
the cutoff that selects exactly the requested number of rows, and each row is then compared with
that cutoff.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from fractions import Fraction
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import column
from tablecraft.functions.draws import random_bits_by_key, uniform
from tablecraft.operators.cutoffs import Cutoff, find_class_cutoffs, find_cutoff
from tablecraft.operators.ordering import add_row_numbers_by_group
from tablecraft.workspace import checkpoint

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

# Oversampling margin, in standard deviations, for the approximate first stage of an exact sample.
SAMPLE_MARGIN = 8


class Split(NamedTuple):
    """A DataFrame with a ``split`` column, and the row count of each split."""

    rows: DataFrame
    sizes: dict[str, int]

    def part(self, *names: str) -> DataFrame:
        """Return the rows of the named splits, without the ``split`` column."""
        return self.rows.filter(F.col("split").isin(*names)).drop("split")


def sample_fraction(
    df: DataFrame, fraction: float, seed: int, key: str | None = None
) -> DataFrame:
    """Return a Bernoulli sample; with a ``key``, the result is independent of the data layout."""
    if key is None:
        return df.sample(fraction=fraction, seed=seed)
    return df.filter(uniform(random_bits_by_key(df, key, seed, "sample")) < fraction)


def sample_exact(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or all rows if there are fewer.

    No key is required. A slightly oversized sample is checkpointed first to keep its random values
    stable, then trimmed to the requested size.
    """
    total = df.count()
    if total <= size:
        return df
    fraction = min(1.0, (size + SAMPLE_MARGIN * (math.sqrt(size) + 2)) / total)
    random_bits = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    oversampled = checkpoint(
        df.sample(fraction=fraction, seed=seed).withColumn("_draw", random_bits)
    )
    cutoff = find_cutoff(oversampled, F.col("_draw"), partial(min, size))
    if cutoff.quota < size:
        return sample_exact(df, size, seed + 1)
    return oversampled.filter(cutoff.includes(F.col("_draw"))).drop("_draw")


def split_random(df: DataFrame, key: str, test_fraction: float, seed: int) -> DataFrame:
    """Add ``split``, assigning rows to 'test' independently with probability ``test_fraction``."""
    is_test = uniform(random_bits_by_key(df, key, seed, TEST)) < test_fraction
    return df.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def split_exact(
    df: DataFrame, key: str, fractions: Mapping[str, float], seed: int
) -> Split:
    """Hold out exact-size splits, e.g. ``{"test": 0.1, "validation": 0.1}``; the rest is 'train'.

    Each fraction applies to the rows remaining after the preceding splits. Counts are rounded up.
    """
    remaining, split_cases, sizes = df, [], {}
    for name, fraction in fractions.items():
        random_bits = random_bits_by_key(df, key, seed, name)
        cutoff = find_cutoff(
            remaining, random_bits, partial(fraction_to_count, share=fraction)
        )
        sizes |= {name: cutoff.quota, TRAIN: cutoff.rows - cutoff.quota}
        split_cases.append(F.when(cutoff.includes(random_bits), name))
        remaining = remaining.filter(~cutoff.includes(random_bits))
    return Split(df.withColumn("split", F.coalesce(*split_cases, F.lit(TRAIN))), sizes)


def split_stratified(
    df: DataFrame, key: str, label: str, test_fraction: float, seed: int
) -> Split:
    """Hold out an exact fraction of the labelled rows, preserving class proportions.

    Also adds ``class_test_rows``, each class's test quota under the largest remainder method.
    """
    labelled = df.filter(column(label).isNotNull())
    random_bits = random_bits_by_key(df, key, seed, TEST)
    allocate_quotas = partial(allocate_class_quotas, share=test_fraction)
    cutoffs = find_class_cutoffs(labelled, column(label), random_bits, allocate_quotas)

    def build_class_expr(
        get_value: Callable[[Cutoff], Column | int], default: object
    ) -> Column:
        cases = [
            F.when(column(label) == class_label, get_value(cutoff))
            for class_label, cutoff in cutoffs.items()
        ]
        return F.coalesce(*cases, F.lit(default))

    is_test = build_class_expr(lambda cutoff: cutoff.includes(random_bits), False)
    split_df = labelled.withColumns(
        {
            "split": F.when(is_test, TEST).otherwise(TRAIN),
            "class_test_rows": build_class_expr(lambda cutoff: cutoff.quota, 0).cast(
                "long"
            ),
        }
    )
    n_test = sum(cutoff.quota for cutoff in cutoffs.values())
    return Split(
        split_df,
        {TEST: n_test, TRAIN: sum(cutoff.rows for cutoff in cutoffs.values()) - n_test},
    )


def assign_random_folds(df: DataFrame, key: str, n_folds: int, seed: int) -> DataFrame:
    """Add a random ``fold``, assigned independently for each row."""
    return df.withColumn(
        "fold",
        (uniform(random_bits_by_key(df, key, seed, "fold")) * n_folds).cast("int"),
    )


def assign_stratified_folds(
    df: DataFrame, key: str, label: str, n_folds: int, seed: int
) -> DataFrame:
    """Add ``fold`` so that each class's fold sizes differ by at most one."""
    randomized = df.withColumn("_draw", random_bits_by_key(df, key, seed, "fold"))
    numbered = add_row_numbers_by_group(randomized, [label], ["_draw"], "fold")
    return numbered.withColumn("fold", (F.col("fold") % n_folds).cast("int")).drop(
        "_draw"
    )


def fraction_to_count(rows: int, share: float) -> int:
    """Return ``ceil(rows * share)`` using exact arithmetic, so 0.1 is exactly one tenth."""
    return math.ceil(rows * Fraction(str(share)))


def allocate_class_quotas(sizes: Mapping[Any, int], share: float) -> dict[Any, int]:
    """Allocate a fraction of all rows across classes using the largest remainder method."""
    total = sum(sizes.values())
    total_quota = fraction_to_count(total, share)
    quotas = {label: total_quota * size // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(total_quota * sizes[label] % total), label)
    )
    for label in by_remainder[: total_quota - sum(quotas.values())]:
        quotas[label] += 1
    return quotas
