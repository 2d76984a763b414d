"""Hash-based row fingerprints."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    sha2,
    to_json,
    unix_micros,
)
from pyspark.sql.types import ArrayType, StructField, StructType, TimestampType


def fingerprint(fields: Sequence[StructField]) -> Column:
    """Return a SHA-256 hex digest that matches exactly when all fields are null-safe equal.

    Each field is encoded as ``length:text``, or ``N`` when null, which distinguishes ``(1, 23)``
    from ``(12, 3)`` and null from an empty string. The session time zone has no effect.
    """
    texts = [_cast_to_string(field) for field in fields]
    length_prefixed = [
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("N"))
        for text in texts
    ]
    return sha2(concat(*length_prefixed), 256)


def _cast_to_string(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, TimestampType):
        return unix_micros(value).cast("string")
    if isinstance(field.dataType, (ArrayType, StructType)):
        json_options = {
            "timeZone": "UTC",
            "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        }
        return to_json(value, json_options)
    return value.cast("string")
