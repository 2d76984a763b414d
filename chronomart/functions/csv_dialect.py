"""The CSV dialect used to exchange tables between source systems and the warehouse.

There is no header. Fields with commas or line breaks are double-quoted, and embedded quotes are
escaped by doubling. An unquoted empty field is null while ``""`` is an empty string. Backslashes
are literal. Booleans are ``t`` and ``f``, arrays ``{1,NULL,2}`` and timestamps
``2025-02-03 10:11:12+03``.

Spark's CSV reader accepts stray quotes and padded numbers, which this dialect must reject, so
records are parsed with regular expressions. Their quantifiers are possessive, so matching takes
linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from chronomart.functions.times import format_utc_timestamp

QUOTE = '"'
NULL_ELEMENT = "NULL"

_FIELD_PATTERN = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_INTEGER_PATTERN = "[+-]?[0-9]++"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_LOCAL_TIMESTAMP_PATTERN = _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}"
_TYPE_PATTERNS = {
    IntegralType: _INTEGER_PATTERN,
    FractionalType: rf"{_INTEGER_PATTERN}(?:\.[0-9]++)?(?:[eE]{_INTEGER_PATTERN})?|NaN|-?Infinity",
    BooleanType: "[tf]",
    DateType: _DATE_PATTERN,
    TimestampNTZType: _LOCAL_TIMESTAMP_PATTERN,
    TimestampType: _LOCAL_TIMESTAMP_PATTERN + "[+-][0-9]{2}(?::[0-9]{2})?",
}
_TEXT_TYPES = (StringType, VarcharType)


def format_record(schema: StructType) -> Column:
    """Serialise a row as a CSV record, without a line terminator."""
    fields = [_format_field(col(field.name), field.dataType) for field in schema]
    return concat_ws(",", *(coalesce(field, lit("")) for field in fields))


def split_record(record: Column) -> Column:
    """Split a record into fields, keeping their quotes; null for an unclosed or stray quote."""
    is_well_formed = record.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return when(~record.contains(QUOTE), split(record, ",")).when(
        is_well_formed, fields
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape embedded ones. An unquoted empty field becomes null."""
    inner = substring(field, 2, length(field) - 2)
    unquoted = replace(inner, lit(QUOTE * 2), lit(QUOTE))
    return when(field.startswith(QUOTE), unquoted).when(field != "", field)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse an unquoted field as ``data_type``, returning null if it is invalid for that type."""
    if isinstance(data_type, VarcharType):
        return when(length(text) <= data_type.length, text)
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, ArrayType):
        return _parse_list(text, data_type)
    return when(
        text.rlike(rf"\A(?:{_get_type_pattern(data_type)})\z"), text.try_cast(data_type)
    )


def count_quotes(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(QUOTE)))


def _parse_list(text: Column, data_type: ArrayType) -> Column:
    element_pattern = f"(?:{_get_type_pattern(data_type.elementType)}|{NULL_ELEMENT})"
    is_well_formed = text.rlike(
        rf"\A\{{(?:{element_pattern}(?:,{element_pattern})*+)?\}}\z"
    )
    items = regexp_extract_all(text, lit("[^{},]++"), 0)
    values = transform(items, lambda item: item.try_cast(data_type.elementType))
    all_parsed = size(array_compact(values)) == size(array_remove(items, NULL_ELEMENT))
    return when(is_well_formed & all_parsed, values)


def _get_type_pattern(data_type: DataType) -> str:
    for type_class, pattern in _TYPE_PATTERNS.items():
        if isinstance(data_type, type_class):
            return pattern
    raise TypeError(f"the CSV dialect has no form for {data_type.simpleString()}")


def _format_field(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, _TEXT_TYPES):
        return _quote_if_needed(value)
    if isinstance(data_type, ArrayType):
        items = transform(
            value, lambda item: _format_scalar(item, data_type.elementType)
        )
        joined = array_join(items, ",", NULL_ELEMENT)
        return _quote_if_needed(concat(lit("{"), joined, lit("}")))
    return _format_scalar(value, data_type)


def _format_scalar(value: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, tuple(_TYPE_PATTERNS)):
        raise TypeError(f"the CSV dialect has no form for {data_type.simpleString()}")
    if isinstance(data_type, BooleanType):
        return when(value, "t").when(~value, "f")
    if isinstance(data_type, TimestampType):
        return concat(format_utc_timestamp(value), lit("+00"))
    return value.cast("string")


def _quote_if_needed(text: Column) -> Column:
    escaped = replace(text, lit(QUOTE), lit(QUOTE * 2))
    quoted = concat(lit(QUOTE), escaped, lit(QUOTE))
    return when((text == "") | text.rlike('[,"\r\n]'), quoted).otherwise(text)
