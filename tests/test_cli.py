from pathlib import Path

import pytest

from chronomart.cli import main
from chronomart.functions.times import utc
from chronomart.queries import all_jobs
from chronomart.sources.scratch import new_folder
from tests.support import assert_rows


def test_run_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert not [name for name in all_jobs() if name not in help_text]


def test_job_accepts_typed_options_and_writes_output(spark, small_tables, tmp_path):
    timestamps = ["2025-01-10 08:00:00", "2025-01-20"]
    output_path = str(tmp_path / "result")
    options = ["--output", output_path, "--moments", *timestamps]
    main(["run", "point_in_time_join", small_tables, *options], spark)
    output_df = spark.read.parquet(output_path).select("as_of_dttm").distinct()
    assert_rows(output_df, [(utc(timestamp),) for timestamp in timestamps])


def test_job_cleans_up_intermediate_results(spark, small_tables):
    scratch_dir = Path(new_folder(spark)).parent
    initial_paths = set(scratch_dir.glob("*"))
    main(["run", "cdc_apply", small_tables], spark)
    assert set(scratch_dir.glob("*")) == initial_paths


def test_load_watch_show_and_sql_commands(
    spark, small_tables, warehouse, tmp_path, capsys
):
    options = ["--adopt", "--refresh", "none", "--at", "2025-04-30 23:00"]
    main(["load", small_tables, warehouse.root, *options], spark)
    assert "continuity_errors" in capsys.readouterr().out

    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    (landing_dir / "late.csv").write_text("-1,10001,,I,2025-05-01 00:00:00+00\n")
    main(
        [
            "watch",
            str(landing_dir),
            warehouse.root,
            "--feed",
            "status_log",
            "--refresh",
            "none",
        ],
        spark,
    )
    assert warehouse.read("status_hist").filter("order_id = -1").count() == 1

    main(["show", warehouse.root], spark)
    assert "date_calendar" in capsys.readouterr().out.split()
    main(["show", warehouse.root, "task_log"], spark)
    assert "2025-04-30 23:00:00" in capsys.readouterr().out
    main(
        [
            "sql",
            warehouse.root,
            "SELECT valid_to_dttm FROM status_hist WHERE order_id < 0",
        ],
        spark,
    )
    assert "2999-12-31 11:00:00" in capsys.readouterr().out
