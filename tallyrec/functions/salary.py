"""Expressions that compute yearly pay from a respondent's reported amount and pay period.

Amounts must already have their commas removed. Currencies are never converted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyrec.functions.numeric import clamp, integer_divide
from tallyrec.functions.text import DECIMAL, matches

# Payments per year by period. Labels must match exactly; any other label is treated as yearly.
PAYMENTS_PER_YEAR = {"Monthly": 12, "Weekly": 52}
YEARLY = "Yearly"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# Fractional digits are multiplied in chunks of this size, so that each product fits in 64 bits.
_DIGITS_PER_STEP = 12


def pay_period(
    label: Column, payments: Mapping[str, int] = PAYMENTS_PER_YEAR
) -> Column:
    """Normalize a pay period label, defaulting to ``Yearly`` for unknown labels."""
    return F.when(label.isin(*payments), label).otherwise(YEARLY)


def _payments_per_year(label: Column, payments: Mapping[str, int]) -> Column:
    count = F.lit(1)
    for name, per_year in payments.items():
        count = F.when(label == name, per_year).otherwise(count)
    return count.cast("bigint")


def _fraction_carry(fraction_digits: Column, multiplier: Column) -> Column:
    """Compute the integer part of ``0.<fraction_digits> * multiplier`` by right-to-left long multiplication."""
    chunks = F.reverse(
        F.regexp_extract_all(fraction_digits, F.lit(f".{{1,{_DIGITS_PER_STEP}}}"), 0)
    )

    def propagate_carry(carry: Column, chunk: Column) -> Column:
        value = F.rpad(chunk, _DIGITS_PER_STEP, "0").cast("bigint")
        return integer_divide(value * multiplier + carry, F.lit(10**_DIGITS_PER_STEP))

    return F.aggregate(chunks, F.lit(0).cast("bigint"), propagate_carry)


def annualize(
    amount: Column, period: Column, payments: Mapping[str, int] = PAYMENTS_PER_YEAR
) -> Column:
    """Multiply ``amount`` by its payments per year and truncate toward zero to a 64-bit integer.

    The product is exact for any number of digits and is computed before truncation, so ``1000.75`` monthly is
    12009. Returns null if ``amount`` is not a plain decimal or the product overflows 64 bits.
    """
    multiplier = _payments_per_year(period, payments)
    integer_digits = F.substring_index(amount, ".", 1)
    integer_part = F.when(integer_digits.isin("", "+", "-"), 0).otherwise(
        integer_digits.try_cast("bigint")
    )
    sign = F.when(amount.startswith("-"), -1).otherwise(1)
    carry = sign * _fraction_carry(F.substring_index(amount, ".", -1), multiplier)
    pay = F.try_add(
        F.try_multiply(integer_part, multiplier),
        F.when(amount.contains("."), carry).otherwise(0),
    )
    return F.when(matches(amount, DECIMAL), pay)


def try_parse_int(text: Column) -> Column:
    """Parse the integer part of a plain decimal as a 32-bit integer. Returns null on invalid input or overflow."""
    integer_digits = F.substring_index(text, ".", 1)
    integer_part = F.when(integer_digits.isin("", "+", "-"), 0).otherwise(
        integer_digits.try_cast("int")
    )
    return F.when(matches(text, DECIMAL), integer_part)


def saturating_int(value: Column) -> Column:
    """Cast a double to an integer, truncating toward zero and clamping to the 32-bit range."""
    return clamp(value, INT32_MIN, INT32_MAX).cast("int")


def annualize_int32(
    amount: Column, period: Column, payments: Mapping[str, int] = PAYMENTS_PER_YEAR
) -> Column:
    """Compute yearly pay as a 32-bit integer, for comparison with reports produced with Spark 2's lenient casts.

    Non-yearly amounts are parsed as doubles, so they may have an exponent or surrounding spaces, and the result
    saturates at the 32-bit limits. Yearly amounts are parsed by ``try_parse_int``, so overflow returns null.
    """
    as_double = F.when(
        matches(amount, f" *+{DECIMAL}(?:[eE][+-]?[0-9]++)? *+"),
        amount.try_cast("double"),
    )
    annualized = saturating_int(as_double * _payments_per_year(period, payments))
    return F.when(period.isin(*payments), annualized).otherwise(try_parse_int(amount))
