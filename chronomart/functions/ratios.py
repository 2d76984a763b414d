"""Ratios and means rounded to two decimal places."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

TWO_DECIMALS = "decimal(14,2)"


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two integers, rounding half away from zero. Division by zero returns null.

    Uses decimal division because a double cannot represent ties such as 29/200 = 0.145 exactly.
    """
    quotient = try_divide(
        numerator.cast("decimal(22,0)"), denominator.cast("decimal(15,0)")
    )
    return quotient.cast(TWO_DECIMALS)


def rounded_mean(value: Column) -> Column:
    """Aggregate an integer or boolean column to its rounded mean, ignoring nulls."""
    return rounded_ratio(F.sum(value.cast("long")), count(value))


def complement(ratio: Column) -> Column:
    """Return one minus a rounded ratio, so that the two always sum to one."""
    return (1 - ratio).cast(TWO_DECIMALS)
