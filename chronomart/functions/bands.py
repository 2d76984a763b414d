"""Bucketing of numeric values into labelled ranges."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def label_bands(
    value: Column, bands: Mapping[str, tuple[int, int]], default: str | None = None
) -> Column:
    """Return the label of the first band that contains the value. Bounds are inclusive.

    Nulls and values outside every band get ``default``.
    """
    labels = [
        when(value.between(low, high), label) for label, (low, high) in bands.items()
    ]
    return coalesce(*labels, lit(default))
