"""Tests for CSV import and export. Malformed records are intentional test data."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from chronomart.functions.times import utc
from chronomart.sources.csv_files import csv_export, csv_import, read_records
from chronomart.sources.scratch import new_folder, scratch_scope
from tests.support import OPEN_END, assert_rows, settings, table


def assert_csv_round_trip(spark, df):
    with scratch_scope(spark):
        export_dir = new_folder(spark)
        assert csv_export(df, export_dir) == df.count()
        result = csv_import(spark, export_dir, df.schema)
        assert result.bad_records == 0
        assert_rows(result.accepted.select(*df.columns), df)


def test_export_writes_expected_csv_dialect(spark, tmp_path):
    rows = [
        (1, 'a,"b"', True, [1, None], utc("2025-02-03 10:11:12")),
        (None, "", None, [], None),
    ]
    schema = "id int, name string, flag boolean, items array<int>, t timestamp"
    csv_export(table(spark, schema, rows), str(tmp_path / "out"))
    assert_rows(
        read_records(spark, str(tmp_path / "out")).select("record_text"),
        [('1,"a,""b""",t,"{1,NULL}",2025-02-03 10:11:12+00',), (',"",,{},',)],
    )


def test_round_trip_preserves_typed_values(spark):
    schema = "a bigint, b double, c decimal(9,2), d date, e timestamp, f timestamp_ntz, g boolean"
    values = (
        -(2**63),
        1e-30,
        Decimal("-1.50"),
        date(1900, 1, 1),
        OPEN_END,
        datetime(2024, 3, 10, 2),
    )
    assert_csv_round_trip(spark, table(spark, schema, [(*values, False), (None,) * 7]))


texts = st.none() | st.text(alphabet=',"\n\r\\ \tN{}я́😀', max_size=8)


@hypothesis_settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(st.tuples(texts, texts), min_size=40, max_size=60))
def test_round_trip_preserves_special_characters(spark, rows):
    assert_csv_round_trip(spark, table(spark, "a string, b string", rows))


def test_round_trip_preserves_long_fields_and_records_spanning_file_splits(spark, hot):
    rows = [(i, f'line "{i}"\n' * (i % 30)) for i in range(100)]
    rows.append((100, 'x"' * 50_000))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        assert_csv_round_trip(
            spark, table(spark, "id int, text string", rows).coalesce(1)
        )


def test_import_rejects_entire_file_and_reports_malformed_record(spark, tmp_path):
    files = {
        "good": b'1,"two\nlines"\n2,\n',
        "count": b'1,"two\nlines"\n2,b,c\nx,d\n',
        "header": b"id,name\n1,a\n",
        "open": b'1,a\n2,"b\n3,c\n',
        "stray": b'1,a"b"\n',
        "blank": b"1,a\n\n",
        "bytes": b"1,\xff\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    result = csv_import(spark, str(tmp_path), "id int, name string")
    assert_rows(result.accepted.select("id", "name"), [(1, "two\nlines"), (2, None)])
    assert_rows(
        result.rejected.selectExpr(
            "substring_index(file_name, '/', -1)", "record_no", "problem"
        ),
        [
            ("count", 2, "field count"),
            ("header", 1, "bad id"),
            ("open", 2, "quoting"),
            ("stray", 1, "quoting"),
            ("blank", 2, "field count"),
            ("bytes", 1, "encoding"),
        ],
    )


def test_field_names_do_not_collide_with_internal_columns(spark):
    assert_csv_round_trip(
        spark, table(spark, "position int, problem string", [(1, "none")])
    )


def test_import_handles_lf_and_crlf_and_preserves_quoted_newlines(spark, tmp_path):
    (tmp_path / "crlf").write_bytes(b'1,"a\r\nb"\r\n2,c\r\n3,"d\n\r"\r\n4,\r\n')
    (tmp_path / "lf").write_bytes(b'5,"e\r\nf"\n6,g')
    result = csv_import(spark, str(tmp_path), "id int, name string")
    assert_rows(
        result.accepted.select("id", "name"),
        [(1, "a\r\nb"), (2, "c"), (3, "d\n\r"), (4, None), (5, "e\r\nf"), (6, "g")],
    )


def test_round_trip_preserves_large_multiline_record(spark):
    rows = [(1, "".join(f'line "{i}"\n' for i in range(200_000))), (2, "short")]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "512k"}):
        assert_csv_round_trip(
            spark, table(spark, "id int, text string", rows).coalesce(1)
        )


def test_export_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(AnalysisException):
        csv_export(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious").read_text() == "keep"
