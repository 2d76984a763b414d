"""Sort keys and null checks as column expressions, for use in ``min``, ``max`` and comparisons."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, struct


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def sort_key(*columns: Column | str) -> Column:
    """Build a composite key that sorts by each column in turn, ascending with nulls first."""
    return struct(
        *(as_column(column).alias(f"_{i}") for i, column in enumerate(columns))
    )


def nulls_last(*columns: Column | str) -> list[Column]:
    """Return sort expressions that order the columns ascending with nulls last."""
    return [
        expr for column in map(as_column, columns) for expr in (column.isNull(), column)
    ]


def any_null(*columns: Column | str) -> Column:
    return reduce(or_, (as_column(column).isNull() for column in columns), lit(False))


def all_not_null(*columns: Column | str) -> Column:
    """Return true if no column is null. Unlike ``dropna``, this is pushed down to file scans."""
    return ~any_null(*columns)
