"""Z-score outlier removal.

Columns are filtered sequentially: each column's statistics are computed on the rows that passed
the preceding filters. A naive implementation needs one scan per column. Instead, each scan covers
all remaining columns, using the previous scan's bounds as estimates of those filters. A column's
statistics are final once all preceding estimates are confirmed, so the result is the same and wide
tables converge in four or five scans.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import nan_to_null_sql
from tablecraft.functions.numeric import double_or_null
from tablecraft.literals import create_literal_df

# Floating-point tolerance between scans of the same rows, since partial sums merge in any order.
SUMMATION_EPSILON = 1e-12

TRACE_SCHEMA = """
    pass_no int, column_name string, rows_in bigint, mean double, stddev double, rows_out bigint
"""


@dataclass(frozen=True)
class OutlierRule:
    """Threshold that keeps a row if its absolute z-score is below ``reach + tolerance``."""

    reach: float = 3.0
    tolerance: float = 0.01


@dataclass(frozen=True)
class OutlierPass:
    """A column's mean and sample standard deviation over the rows that passed earlier filters."""

    column_name: str
    rows_in: int = 0
    mean: float | None = None
    stddev: float | None = None

    def keeps(self, rule: OutlierRule) -> str:
        """Return a SQL predicate that is true for inliers.

        Missing values always pass, as does every row if ``stddev`` is None, zero or non-finite.
        """
        if not self.stddev or not math.isfinite(self.stddev):
            return "true"
        z_score = f"abs({nan_to_null_sql(self.column_name)} - ({self.mean!r}D)) / {self.stddev!r}D"
        return f"coalesce({z_score} - {rule.reach!r}D < {rule.tolerance!r}D, true)"

    def confirms(self, estimate: OutlierPass) -> bool:
        """Return whether ``estimate`` gives the same bounds, within floating-point tolerance."""
        if not self.stddev or not estimate.stddev:
            return self.stddev == estimate.stddev
        deltas = abs(self.mean - estimate.mean), abs(self.stddev - estimate.stddev)
        return max(deltas) <= SUMMATION_EPSILON * self.stddev


def fit_outlier_passes(
    df: DataFrame, columns: Sequence[str], rule: OutlierRule = OutlierRule()
) -> list[OutlierPass]:
    """Compute each column's statistics after removing the outliers of the preceding columns."""
    finalized: list[OutlierPass] = []
    estimates: list[OutlierPass] = []
    while len(finalized) < len(columns):
        stats = _compute_pass_stats(
            _filter_inliers(df, finalized, rule),
            columns[len(finalized) :],
            estimates,
            rule,
        )
        n_confirmed = sum(takewhile(bool, map(OutlierPass.confirms, stats, estimates)))
        finalized += stats[: n_confirmed + 1]
        estimates = stats[n_confirmed + 1 :]
    return finalized


def drop_outliers(
    df: DataFrame,
    columns: Sequence[str],
    rule: OutlierRule = OutlierRule(),
    in_turn: bool = True,
) -> DataFrame:
    """Drop outliers one column at a time, without shuffling the input rows.

    With ``in_turn=False``, all statistics are computed once on the full table. This takes a single
    scan, but one column's outlier rows then inflate the standard deviations of the others.
    """
    passes = (
        fit_outlier_passes(df, columns, rule)
        if in_turn
        else _compute_pass_stats(df, columns, [], rule)
    )
    return _filter_inliers(df, passes, rule)


def trace_outlier_passes(
    df: DataFrame, columns: Sequence[str], rule: OutlierRule = OutlierRule()
) -> DataFrame:
    """Report the statistics and input and output row counts of each ``drop_outliers`` pass."""
    passes = fit_outlier_passes(df, columns, rule)
    rows_out = [stats.rows_in for stats in passes[1:]] + [
        _filter_inliers(df, passes, rule).count()
    ]
    rows = [
        (pass_no, *astuple(stats), n_out)
        for pass_no, (stats, n_out) in enumerate(zip(passes, rows_out), 1)
    ]
    return create_literal_df(df.sparkSession, rows, TRACE_SCHEMA)


def _filter_inliers(
    df: DataFrame, passes: Sequence[OutlierPass], rule: OutlierRule
) -> DataFrame:
    return df.filter(" AND ".join(["true", *[stats.keeps(rule) for stats in passes]]))


def _compute_pass_stats(
    df: DataFrame,
    columns: Sequence[str],
    estimates: Sequence[OutlierPass],
    rule: OutlierRule,
) -> list[OutlierPass]:
    """Compute statistics for all columns in one scan.

    A row contributes to each column up to and including the first whose estimate rejects it.
    """
    reject_cases = [
        f"WHEN NOT {estimate.keeps(rule)} THEN {pass_no}"
        for pass_no, estimate in enumerate(estimates, 1)
    ]
    last_pass_sql = f"CASE {' '.join(reject_cases)} WHEN true THEN {len(columns)} END"
    values_sql = (
        f"slice(array({', '.join(map(nan_to_null_sql, columns))}), 1, {last_pass_sql})"
    )
    # Merging partial aggregates can give a constant column a tiny nonzero standard deviation.
    stddev = F.stddev_samp("x") * (F.min("x") < F.max("x")).cast("int")
    stats_df = (
        df.selectExpr(f"posexplode({values_sql}) AS (place, x)")
        .groupBy("place")
        .agg(F.struct(F.count("*"), double_or_null(F.avg("x")), double_or_null(stddev)))
    )
    moments = dict(stats_df.collect())
    return [
        OutlierPass(name, *moments.get(index, ())) for index, name in enumerate(columns)
    ]
