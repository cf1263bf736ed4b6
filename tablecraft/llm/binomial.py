"""Exact binomial tail probabilities and confidence bounds as Spark SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BISECTION_STEPS = 30


def binomial_log_cdf(failures: Column, trials: Column, rate: Column) -> Column:
    """Return the binomial log CDF, ``log P(X <= failures)``, for a rate between 0 and 1.

    Each term is derived from the previous one. The sum is in log space, as early terms may
    underflow.
    """

    def make_state(term: Column, total: Column) -> Column:
        return F.struct(term.alias("term"), total.alias("total"))

    def add_term(acc: Column, count: Column) -> Column:
        term = acc.term + F.log((trials - count + 1) / count * rate / (1 - rate))
        total = F.greatest(term, acc.total) + F.log1p(F.exp(-F.abs(term - acc.total)))
        return make_state(term, total)

    log_p_zero = trials * F.log1p(-rate)
    counts = F.slice(F.sequence(F.lit(0), failures), 2, failures.cast("int"))
    return F.aggregate(
        counts, make_state(log_p_zero, log_p_zero), add_term, lambda acc: acc.total
    )


def clopper_pearson_upper_bound(
    failures: Column, trials: Column, alpha: Column
) -> Column:
    """Return the one-sided Clopper-Pearson upper bound on the rate at confidence ``1 - alpha``."""

    def interval(low: Column, high: Column) -> Column:
        return F.struct(low.alias("low"), high.alias("high"))

    def bisect(bounds: Column, _: Column) -> Column:
        mid = (bounds.low + bounds.high) / 2
        too_high = binomial_log_cdf(failures, trials, mid) <= F.log(alpha)
        return F.when(too_high, interval(bounds.low, mid)).otherwise(
            interval(mid, bounds.high)
        )

    steps = F.sequence(F.lit(1), F.lit(BISECTION_STEPS))
    return F.aggregate(
        steps, interval(F.lit(0.0), F.lit(1.0)), bisect, lambda bounds: bounds.high
    )
