"""Sums and ratios that are deterministic regardless of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    log1p,
    nanvl,
    signum,
    struct,
    try_divide,
    when,
)

_EXACT_AMOUNT = "decimal(28,10)"


def sum_amounts(amount: Column) -> Column:
    """Sum a group's non-null amounts and return a double, or 0 if there are none.

    Floating-point addition is order-dependent, so results could differ between runs. Amounts are
    summed as decimals instead; only those that overflow the decimal type are summed as is.
    """
    decimal_amount, overflow_amount = split_decimal_overflow(amount)
    return zero_if_null(F.sum(decimal_amount).cast("double")) + zero_if_null(
        F.sum(overflow_amount)
    )


def split_decimal_overflow(amount: Column) -> tuple[Column, Column]:
    """Return (decimal amount, null) if the amount fits a decimal, else (null, original amount)."""
    decimal_amount = amount.try_cast(_EXACT_AMOUNT)
    return decimal_amount, when(decimal_amount.isNull(), amount)


def is_exact_in_cents(amount: Column) -> Column:
    """Return whether a double round-trips losslessly through a decimal with cent precision."""
    return amount.try_cast("decimal(15,2)").cast("double").eqNullSafe(amount)


def to_cents(amount: Column) -> Column:
    """Cast an amount to a decimal rounded to cents (half away from zero), or null on overflow.

    A null amount is treated as 0.
    """
    return zero_if_null(amount).try_cast("decimal(28,2)")


def sum_rounded_amounts(amount: Column) -> Column:
    """Sum a group's amounts rounded to cents, returning a struct that sorts by the total.

    `value` is the total as a double. `exact` sums the amounts that fit a decimal, and breaks ties
    between totals that are equal at double precision.
    """
    rounded = to_cents(amount)
    decimal_sum = zero_if_null(F.sum(rounded))
    overflow_sum = zero_if_null(F.sum(when(rounded.isNull(), amount)))
    return struct(
        (decimal_sum.cast("double") + overflow_sum).alias("value"),
        decimal_sum.alias("exact"),
    )


def zero_if_null(column: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(column, lit(0))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a double, or 0 if the denominator is 0."""
    return zero_if_null(try_divide(numerator, denominator))


def magnitude_bucket(column: Column) -> Column:
    """Map values to monotonically non-decreasing log-scale buckets, each about 0.1% wide."""
    value = nanvl(column.cast("double"), lit(float("inf")))
    return floor(signum(value) * log1p(F.abs(value)) * 1000)
