"""Exact arithmetic for money and rates, plus aggregates shared across reports."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, nullifzero, signum, when

from dealtrail.functions import ColumnOrName, as_column

MONEY_TYPE = "decimal(38,2)"


def row_count() -> Column:
    return F.count(lit(1))


def sum_or_zero(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the non-null values, optionally filtered by `where`. Return 0 if there are none."""
    filtered_value = value if where is None else when(where, as_column(value))
    return coalesce(F.sum(filtered_value), lit(0))


def sum_money(amount: ColumnOrName, where: Column | None = None) -> Column:
    return sum_or_zero(amount, where).cast(MONEY_TYPE)


def round_to_cents(amount: Column, data_type: str = MONEY_TYPE) -> Column:
    """Round a decimal amount half up to two decimal places."""
    return F.round(amount, 2).cast(data_type)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def rounded_ratio(numerator: Column, count: Column) -> Column:
    """Return `numerator / count` as a decimal rounded half up to two places; null if `count` is 0.

    Dividing and then rounding causes double rounding, which can change the last digit of the mean
    for large groups. Integer division rounds only once.
    """
    decimal_numerator = numerator.cast("decimal(30,2)")
    hundredths = integer_divide(
        F.abs(decimal_numerator) * 200 + count, nullifzero(count) * 2
    )
    return (hundredths * signum(decimal_numerator).cast("int")) * Decimal("0.01")
