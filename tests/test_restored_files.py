"""Test archived records restored as files. The edge-case records are synthetic."""

from chronomart.session import default_task_count
from chronomart.sources.csv_files import csv_import
from tests.support import assert_rows, table

RECORDS_SCHEMA = "file_name string, record_no bigint, record_text string"


def test_csv_import_coalesces_small_files_and_validates_each_separately(
    spark, tmp_path
):
    for file_index in range(400):
        (tmp_path / f"{file_index}.csv").write_text(
            f"{file_index}\n{'x' if file_index == 7 else -file_index}\n"
        )
    result = csv_import(spark, str(tmp_path), "n int")
    assert len(result.accepted.inputFiles()) <= 2 * default_task_count(spark)
    assert result.accepted.count() == 2 * 399
    assert_rows(result.rejected.select("record_no", "problem"), [(2, "bad n")])
