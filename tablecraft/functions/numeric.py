"""Column expressions for arithmetic, rounding, band lookups and strict numeric parsing."""

from __future__ import annotations

import json
import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A\s*([+-]?[0-9]+)\s*\z"
DECIMAL_PATTERN = r"\A([+-]?[0-9]+)(?:\.[0-9]+)?\z"
FLOAT_PATTERN = r"\A\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"

# (low, high, rate) with inclusive bounds; a high of None means no upper bound.
Band = tuple[int, int | None, float]


def finite_or_null(value: Column) -> Column:
    """Return the value as a double, or null if it is NaN or infinite."""
    number = value.cast("double")
    # Spark orders NaN above infinity, so one comparison rejects both.
    return F.when(F.abs(number) < math.inf, number)


def double_or_null(value: Column) -> Column:
    """Return the value as a double, or null if it is NaN."""
    return F.nanvl(value.cast("double"), F.lit(None))


def clip(value: Column, low: float | None = None, high: float | None = None) -> Column:
    """Clip a value to the range ``[low, high]``; return null for null or NaN input."""
    clipped = value.cast("double")
    if low is not None:
        clipped = F.greatest(clipped, F.lit(low))
    if high is not None:
        clipped = F.least(clipped, F.lit(high))
    return F.when(value <= math.inf, clipped)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round the scaled binary value half to even, as NumPy does: 1.015 rounds to 1.01."""
    factor = float(10**decimals)
    return F.rint(value * factor) / factor


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def valid_or_default(
    value: Column, valid_values: Collection[object], default: Column
) -> Column:
    """Replace null and any value not in ``valid_values`` with ``default``."""
    return F.when(value.isin(*valid_values), value).otherwise(default)


def lookup_band_rate(value: Column, bands: Sequence[Band]) -> Column:
    """Return the rate of the first band containing an integer value, or null if none matches.

    Rates for all values between the outermost bounds are precomputed in an array, so the lookup is
    O(1) in the number of bands. Intended for small ranges, such as ages.
    """
    start = min(low for low, _, _ in bands)
    end = max(low if high is None else high for low, high, _ in bands) + 1
    rates_json = json.dumps(
        [lookup_band_rate_scalar(x, bands) for x in range(start, end + 1)]
    )
    index = F.when(value >= start, F.least(value, F.lit(end)) - start)
    return F.get(F.from_json(F.lit(rates_json), "array<double>"), index.cast("int"))


def lookup_band_rate_scalar(value: int, bands: Sequence[Band]) -> float | None:
    """Look up the rate for a scalar value, as ``lookup_band_rate`` does for a column."""
    for low, high, rate in bands:
        if low <= value and (high is None or value <= high):
            return rate
    return None


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer; return null for invalid input."""
    return F.regexp_extract(text, INTEGER_PATTERN, 1).try_cast("int")


def parse_truncated_integer(text: Column) -> Column:
    """Parse a decimal, truncating toward zero to a 32-bit integer; return null if invalid."""
    return F.regexp_extract(text, DECIMAL_PATTERN, 1).try_cast("int")


def parse_finite(text: Column) -> Column:
    """Parse a finite double, rejecting forms like ``1d`` and ``0x1p3`` that a cast accepts."""
    return F.when(text.rlike(FLOAT_PATTERN), finite_or_null(text.try_cast("double")))
