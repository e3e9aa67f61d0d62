"""Arithmetic on money and counts that behaves the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    call_function,
    coalesce,
    count_if,
    expr,
    floor,
    isnan,
    nullifzero,
    rint,
    try_divide,
    try_sum,
    when,
)

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# 16 integer digits and 18 fractional digits fit the shortest decimal representation of any
# monetary amount, with headroom to multiply a sum without Spark losing precision.
_EXACT_DECIMAL_TYPE = "decimal(34,18)"
_MAX_AMOUNT_FOR_CENTS_SUM = 1e9


def round_money(amount: Column) -> Column:
    """Round to two decimal places, ties away from zero, based on the double's shortest decimal representation."""
    return F.round(amount, 2)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(part * 100.0, total)


def percent_half_even(part: Column, total: Column) -> Column:
    """Return the percentage rounded half-even to two decimal places, so 1 of 32 gives 3.12."""
    return bround(percent(part, total), 2)


def is_missing(number: Column) -> Column:
    return number.isNull() | isnan(number)


def finite_or_null(number: Column) -> Column:
    """Return ``number``, or null if it is NaN or infinite."""
    return when(F.abs(number) < float("inf"), number)


def truncate_to_int(number: Column) -> Column:
    """Truncate toward zero. Return null for NaN and values outside the int range."""
    return when((number > INT_MIN - 1.0) & (number < INT_MAX + 1.0), number.cast("int"))


def _decimal_sum(amount: Column) -> Column:
    """Return the exact decimal sum of the amounts, or null if it doesn't fit the decimal type.

    Whole-cent amounts, by far the most common case, are summed as integers. Only the remaining
    amounts incur the cost of high-precision decimal arithmetic.
    """
    cents = rint(amount * 100)
    is_whole_cents = (cents / 100 == amount) & (
        F.abs(amount) < _MAX_AMOUNT_FOR_CENTS_SUM
    )
    decimal_amount = when(~is_whole_cents, amount.try_cast(_EXACT_DECIMAL_TYPE))
    cents_total = try_sum(when(is_whole_cents, cents.cast("long")).otherwise(0))
    total = (cents_total * expr("0.01")).try_cast(_EXACT_DECIMAL_TYPE) + when(
        F.count(decimal_amount) > 0,
        try_sum(decimal_amount).try_cast(_EXACT_DECIMAL_TYPE),
    ).otherwise(0)
    is_complete = (F.count(amount) > 0) & (
        count_if(is_whole_cents) + F.count(decimal_amount) == F.count(amount)
    )
    return when(is_complete, total.try_cast(_EXACT_DECIMAL_TYPE))


def exact_sum(amount: Column) -> Column:
    """Aggregate doubles into a sum that is independent of row order.

    Equal totals therefore compare equal regardless of partitioning. Infinite or extremely large
    amounts fall back to the floating-point sum.
    """
    return coalesce(_decimal_sum(amount).cast("double"), F.sum(amount))


def exact_money_mean(amount: Column) -> Column:
    """Aggregate amounts into an exact decimal mean, rounded once to two places with ties away from zero."""
    total = _decimal_sum(amount)
    count = F.count(amount)
    half_cents = floor(F.abs(total) * 200)
    mean_cents = call_function("div", half_cents + count, nullifzero(count) * 2)
    return coalesce(
        when(total < 0, -mean_cents).otherwise(mean_cents) / 100.0,
        round_money(avg(amount)),
    )
