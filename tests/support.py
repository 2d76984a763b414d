"""Helpers for building small tables and comparing results."""

import io
import math
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chronomart import limits
from chronomart.functions.times import utc
from chronomart.sources.store import Folders
from chronomart.sources.tables import SCHEMAS, table_path
from chronomart.spec import CLOSED

OPEN_END = CLOSED.open_end
T0 = utc("2024-01-01")

LOW_SKEW_THRESHOLDS_CONF = {
    limits.HOT_KEY_ROWS.name: "20",
    limits.HOT_KEY_VERSIONS.name: "3",
    limits.BROADCAST_KEY_BYTES.name: "0",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def folders_read():
    """Record the paths read through ``Folders.read`` while the context is active."""
    paths, original_read = set(), Folders.read

    def read_spy(folders, spark):
        paths.update(folders.paths)
        return original_read(folders, spark)

    with patch.object(Folders, "read", read_spy):
        yield paths


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def at(seconds: int | None) -> datetime | None:
    """Return the timestamp ``seconds`` after 2024-01-01 00:00 UTC, or None for None."""
    return None if seconds is None else T0 + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows) -> pa.Table:
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or a source table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as hashable tuples, with UTC timestamps regardless of session time zone."""
    arrow = data.toArrow() if isinstance(data, DataFrame) else data
    return list(
        zip(
            *(
                [_normalise_value(value) for value in column.to_pylist()]
                for column in arrow.columns
            )
        )
    )


def assert_rows(actual: DataFrame, expected) -> None:
    """Assert that rows match in any order, counting duplicates and allowing float tolerance."""
    expected = (
        to_tuples(expected) if isinstance(expected, (DataFrame, pa.Table)) else expected
    )
    actual_counts = Counter(to_tuples(actual))
    expected_counts = Counter(expected)
    extra = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    rows_match = len(extra) == len(missing) and all(
        map(_rows_approx_equal, extra, missing)
    )
    assert (
        rows_match
    ), f"{len(extra)} extra rows: {extra[:4]}\n{len(missing)} missing rows: {missing[:4]}"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` in DuckDB."""
    expected = run_sql(data_dir, sql)
    assert actual.columns == expected.column_names
    assert [_format_field_type(field) for field in to_arrow_schema(actual.schema)] == [
        _format_field_type(field) for field in expected.schema
    ]
    assert_rows(actual, expected)


def _normalise_value(value):
    if isinstance(value, list):
        return tuple(map(_normalise_value, value))
    if isinstance(value, dict):
        return tuple(map(_normalise_value, value.values()))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(T0.tzinfo)
    return value


def _sort_key(row: tuple) -> str:
    return repr(
        [f"{value:.6g}" if isinstance(value, float) else value for value in row]
    )


def _rows_approx_equal(one: tuple, other: tuple) -> bool:
    return all(
        math.isclose(a, b) if isinstance(a, float) and isinstance(b, float) else a == b
        for a, b in zip(one, other, strict=True)
    )


def _format_field_type(field: pa.Field) -> str:
    data_type = (
        f"list of {field.type.value_type}"
        if pa.types.is_list(field.type)
        else field.type
    )
    return f"{field.name}: {data_type}"
