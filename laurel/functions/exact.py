"""Exact fixed-point arithmetic on marks.

Floating-point sums are order-dependent, and the last digit can decide a tie or a pass. Marks are
therefore represented as integer millionths, so sums are deterministic under any partitioning.
Marks of any magnitude are rounded half away from zero on their decimal representation. Long arithmetic is
a fast path, used only where the result is identical. Marks too large for any decimal type are summed
separately as doubles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLION = 1_000_000

# Limits within which a mark in millionths times any 32-bit weight fits in a decimal and a long, respectively.
_MAX_DECIMAL_SAFE_MARK = 1e20
_MAX_LONG_SAFE_MARK = 4000
_DOUBLE_EXACT_INT_LIMIT = 2**53

# Oversize marks are scaled down by this factor before summing, so even the largest doubles cannot overflow.
_EXCESS_UNIT = 2.0**128


def to_millionths(value: Column, weight: Column | int = 1) -> Column:
    """Round ``value`` to integer millionths and multiply by a 32-bit ``weight``. Return null if oversize or NaN."""
    magnitude = F.abs(value)
    scaled_double = F.rint(value * MILLION)
    scaled_decimal = (value.cast("decimal(27,6)") * MILLION).cast("decimal(27,0)")
    is_exact_as_long = (magnitude < _MAX_LONG_SAFE_MARK) & (
        scaled_double / MILLION == value
    )
    return F.when(is_exact_as_long, scaled_double.cast("bigint") * weight).when(
        magnitude <= _MAX_DECIMAL_SAFE_MARK, scaled_decimal * weight
    )


def weighted_millionths(value: Column, weight: Column) -> Column:
    """Return the exact weighted value in millionths, or 0 for an oversize value (handled by `weighted_excess`)."""
    return F.when(_is_oversize(value), 0).otherwise(to_millionths(value, weight))


def weighted_excess(value: Column, weight: Column) -> Column:
    """Return an oversize ``value`` times ``weight``, scaled for `rounded_ratio`, or null for any other value."""
    return F.when(_is_oversize(value), value / _EXCESS_UNIT * weight)


def differ_by_at_least(left: Column, right: Column, threshold: float) -> Column:
    """Check whether the absolute difference between two marks is at least ``threshold``."""
    exact_result = F.abs(to_millionths(left) - to_millionths(right)) >= to_millionths(
        F.lit(float(threshold))
    )
    return F.coalesce(exact_result, F.abs(left - right) >= threshold)


def rounded_ratio(
    total_millionths: Column, divisor: Column, scale: int, excess: Column | None = None
) -> Column:
    """Divide exactly and round half away from zero to ``scale`` decimals (at most 5). Return null for a zero divisor.

    The quotient is truncated at six decimals to avoid rounding twice. ``excess`` is the sum of
    `weighted_excess` over the same rows as ``total_millionths``.
    """
    fits_in_double = F.abs(total_millionths) < _DOUBLE_EXACT_INT_LIMIT
    quotient = F.try_divide(
        total_millionths - total_millionths % divisor, divisor
    ).try_cast("decimal(31,0)")
    approx_ratio = total_millionths.cast("double") / MILLION / divisor
    ratio = F.when(divisor == 0, None)
    if excess is not None:
        ratio = ratio.when(
            excess != 0, F.round(approx_ratio + excess / divisor * _EXCESS_UNIT, scale)
        )
    return ratio.when(
        fits_in_double,
        small_rounded_ratio(total_millionths.cast("bigint"), divisor, scale),
    ).otherwise(
        F.coalesce(
            F.round(quotient * F.lit(Decimal("0.000001")), scale).cast("double"),
            approx_ratio,
        )
    )


def small_rounded_ratio(
    total_millionths: Column, divisor: Column, scale: int
) -> Column:
    """Fast path for `rounded_ratio`. Requires a total below 2^53 millionths and a non-zero divisor."""
    return (
        F.round(F.call_function("div", total_millionths, divisor), scale - 6) / MILLION
    )


def sum_of_shares(share: Column) -> Column:
    """Sum two-decimal percentages exactly, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(share.cast("decimal(28,2)")), F.lit(0))


def _is_oversize(value: Column) -> Column:
    return (F.abs(value) > _MAX_DECIMAL_SAFE_MARK) & ~F.isnan(value)
