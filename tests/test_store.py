import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, floor, lit

from chronomart import limits
from chronomart.operators.reach import Reach
from chronomart.session import run_concurrently
from chronomart.sources import scratch
from chronomart.sources.files import make_folder
from chronomart.sources.store import Store
from chronomart.sources.upserts import PartitionedTable
from tests.support import assert_rows, get_query_plan, settings, table


def make_partitioned_table(transaction):
    return PartitionedTable(transaction, "t", floor(col("k") / 10))


def local(path):
    return Path(path.removeprefix("file:"))


def upsert(store, *rows):
    with store.transaction() as transaction:
        updates = table(store.spark, "k int, v string", rows)
        make_partitioned_table(transaction).upsert(updates, ["k"])
    return transaction.tables["t"]


def test_failed_write_rolls_back_transaction(spark, warehouse):
    warehouse.publish("a", spark.range(1))
    failing_df = spark.range(9).filter(assert_true(col("id") < 8).isNull())
    with pytest.raises(PySparkException), warehouse.transaction() as transaction:
        transaction.replace("a", spark.range(5))
        assert (transaction.read("a").count(), warehouse.read("a").count()) == (5, 1)
        transaction.replace("b", failing_df)
    snapshot = Store(spark, warehouse.root).snapshot()
    assert list(snapshot.tables) == ["a"]
    assert snapshot.read("a").count() == 1


def test_overwriting_table_from_itself_preserves_existing_reads(spark, warehouse):
    before = warehouse.publish("a", spark.range(2))
    after = warehouse.publish("a", before.select((col("id") + 10).alias("id")))
    assert_rows(before, [(0,), (1,)])
    assert_rows(after, [(10,), (11,)])


def test_conflicting_commit_fails_without_overwriting(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.transaction() as stale_transaction:
        stale_transaction.replace("log", spark.range(7))
        warehouse.publish("log", spark.range(4))
    assert warehouse.read("log").count() == 4


def test_upsert_does_not_rewrite_unaffected_partitions(warehouse):
    before = upsert(warehouse, (1, "a"), (11, "b"), (12, "c"))
    after = upsert(warehouse, (11, "B"), (21, "d"))
    assert after.within([0]).paths == before.within([0]).paths
    assert_rows(warehouse.read("t"), [(1, "a"), (11, "B"), (12, "c"), (21, "d")])
    assert upsert(warehouse).paths == after.paths


def test_replacing_groups_handles_partition_changes_and_deletes(spark, warehouse):
    upsert(warehouse, (1, "moves"), (2, "stays"), (11, "vanishes"))
    with warehouse.transaction() as transaction:
        affected_keys = Reach.of(
            table(spark, "v string", [("moves",), ("vanishes",)]), ["v"]
        )
        replacements = table(spark, "k int, v string", [(31, "moves")])
        make_partitioned_table(transaction).replace(affected_keys, replacements)
    assert_rows(warehouse.read("t"), [(2, "stays"), (31, "moves")])


def test_exchange_respects_duplicate_row_counts(spark, warehouse):
    def make_df(*keys):
        return table(spark, "k int, v string", [(key, None) for key in keys])

    with warehouse.transaction() as transaction:
        make_partitioned_table(transaction).append(make_df(1, 1, 1, 2, 3, 11, 21))
        append_only_paths = transaction.tables["t"].within([1]).paths
        make_partitioned_table(transaction).exchange(
            make_df(1, 1, 1, 2, 11), make_df(1, 2, 2, 11, 11, 11)
        )
    assert_rows(warehouse.read("t"), make_df(1, 2, 2, 3, 11, 11, 11, 21))
    assert append_only_paths.keys() < transaction.tables["t"].paths.keys()


def test_superseded_files_can_be_deleted(spark, warehouse):
    (superseded_path,) = upsert(warehouse, (1, "a"), (11, "b")).within([1]).paths
    reader = Store(spark, warehouse.root)
    reader.snapshot()
    upsert(warehouse, (11, "B"))
    shutil.rmtree(local(superseded_path))
    local(f"{warehouse.root}/_catalog/0000000001.json").unlink()
    assert_rows(reader.read("t"), [(1, "a"), (11, "B")])


def test_copied_store_reads_its_own_files(spark, warehouse, tmp_path):
    upsert(warehouse, (1, "a"))
    copied_store = Store(
        spark, shutil.copytree(local(warehouse.root), tmp_path / "copy")
    )
    assert all("/copy/" in path for path in copied_store.read("t").inputFiles())


def test_repeated_appends_are_compacted_without_data_loss(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("chronomart.sources.upserts.FOLDERS_PER_PARTITION", 3)
    for batch_id in range(7):
        with warehouse.transaction() as transaction:
            PartitionedTable(transaction, "log", lit(0)).append(
                spark.range(batch_id, batch_id + 1)
            )
    assert len(warehouse.snapshot().tables["log"].paths) == 3
    assert_rows(warehouse.read("log"), spark.range(7))


def test_keys_are_broadcast_only_below_size_limit(spark):
    def get_plan(limit):
        no_auto_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        with settings(
            spark, {limits.BROADCAST_KEY_BYTES.name: limit, **no_auto_broadcast_conf}
        ):
            return get_query_plan(
                Reach.of(spark.range(100), ["id"]).inside(spark.range(10**9))
            )

    assert "BroadcastHashJoin" in get_plan("100000")
    assert "BroadcastHashJoin" not in get_plan("1000")


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        (inner_df,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(3))
        )
        inner_file = local(inner_df.inputFiles()[0])
        assert inner_file.exists()
    assert not inner_file.exists()
    assert outer_df.count() == 3


def test_checkpoint_dir_is_optional_only_in_local_mode():
    def make_fake_session(master, **conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    checkpoint_conf = {scratch.CHECKPOINT_SETTING: "hdfs:///shared/"}
    assert scratch.new_folder(make_fake_session("yarn", **checkpoint_conf)).startswith(
        "hdfs:///shared/chronomart/"
    )
    assert Path(
        scratch.new_folder(make_fake_session("local[2]"))
    ).parent.parent.is_dir()
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.new_folder(make_fake_session("yarn"))


def test_rejects_checkpoint_dir_inaccessible_to_executors(spark, tmp_path, monkeypatch):
    def create_scratch_dir(name):
        with settings(
            spark, {"spark.test.checkpointFolder": f"file:{tmp_path}/{name}"}
        ):
            return scratch.new_folder(spark)

    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.test.checkpointFolder")
    monkeypatch.setattr(scratch, "is_single_machine", lambda spark: False)
    assert "/mounted/" in create_scratch_dir("mounted")
    monkeypatch.setattr(
        scratch, "create_text", lambda spark, path, text: make_folder(spark, path)
    )
    with pytest.raises(RuntimeError, match="cannot reach"):
        create_scratch_dir("private")
