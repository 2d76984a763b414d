import subprocess
import sys

from pyspark import cloudpickle

from chronomart.llm.__main__ import main
from chronomart.llm.words import split_words


def test_job_writes_one_row_per_document(spark, small_tables, tmp_path):
    main(["secret_spans", small_tables, str(tmp_path / "result")], spark)
    documents = spark.read.parquet(f"{small_tables}/documents.parquet")
    assert spark.read.parquet(str(tmp_path / "result")).count() == documents.count()


def test_task_code_unpickles_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['chronomart'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps(split_words)
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )
