"""Tests for warehouse table publishing and scratch storage."""

import os
import random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from subtide.operators.frames import create_local_df
from subtide.storage import scratch
from subtide.storage import warehouse as warehouse_module
from subtide.storage.warehouse import Warehouse
from tests.support.compare import assert_same_rows


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_df(spark, rows, "name string, value int")


def test_multi_table_commit_is_atomic(spark, output_dir, frame):
    writer = Warehouse(spark, output_dir)
    writer.replace_all({"left": frame(("a", 1)), "right": frame(("b", 2))})
    assert Warehouse(spark, output_dir).table_names() == []
    writer.commit()
    assert Warehouse(spark, output_dir).table_names() == ["left", "right"]


def test_earlier_versions_stay_readable(spark, output_dir, frame):
    writer = Warehouse(spark, output_dir)
    old_df = writer.publish("table", frame(("old", 1)))
    old_folders = writer.folders("table")
    writer.publish("table", frame(("new", 2)))

    assert (
        old_df.collect()
        == Warehouse(spark, output_dir, version=1).read("table").collect()
        == [("old", 1)]
    )
    assert Warehouse(spark, output_dir).read("table").collect() == [("new", 2)]
    assert writer.superseded_folders() == old_folders


def test_warehouse_opens_latest_version(spark, output_dir):
    writer = Warehouse(spark, output_dir)
    for version in range(1, 12):
        writer.commit()
        assert Warehouse(spark, output_dir).version == version


def test_second_concurrent_writer_fails_on_commit_conflict(spark, output_dir, frame):
    first_writer = Warehouse(spark, output_dir)
    second_writer = Warehouse(spark, output_dir)
    first_writer.publish("table", frame(("first", 1)))
    with pytest.raises(FileExistsError):
        second_writer.publish("table", frame(("second", 2)))
    assert Warehouse(spark, output_dir).read("table").collect() == [("first", 1)]


def test_missing_table_error_includes_table_name(spark, output_dir):
    with pytest.raises(LookupError, match="no table absent"):
        Warehouse(spark, output_dir).read("absent")


def test_replace_partitions_overwrites_only_affected_partitions(
    spark, output_dir, frame
):
    warehouse = Warehouse(spark, output_dir)
    warehouse.replace(
        "table", frame(("a", 1), ("b", 2), ("c", 3)), partition_by="value"
    )
    unchanged_folder = warehouse.folders("table")[0]
    warehouse.replace_partitions(
        "table", frame(("x", 2), ("y", 4)), "value", emptied=[3]
    )
    assert_same_rows(warehouse.read("table").collect(), [("a", 1), ("x", 2), ("y", 4)])
    assert unchanged_folder in warehouse.folders("table")


@pytest.mark.parametrize(
    "stored_rows", [1, 20_000], ids=["folded into the table", "folded together"]
)
def test_upserts_match_dict_update_semantics(
    spark, output_dir, frame, monkeypatch, stored_rows
):
    monkeypatch.setattr(warehouse_module, "MAX_UPSERTS", 2)
    rng, expected = random.Random(0), {f"name {i}": i + 1 for i in range(stored_rows)}
    Warehouse(spark, output_dir).publish("table", frame(*expected.items()))
    for _ in range(6):
        changes = {
            name: rng.randrange(3)
            for name in rng.sample(["name 0", "name 1", "other", "", None], 3)
        }
        warehouse = Warehouse(spark, output_dir)
        warehouse.upsert("table", frame(*changes.items()), ["name"], keep="value > 0")
        warehouse.commit()
        expected = {
            name: value for name, value in (expected | changes).items() if value > 0
        }
        assert_same_rows(warehouse.read("table").collect(), expected.items())
        assert len(warehouse.folders("table")) <= 3


def test_appends_are_compacted_to_limit_folder_count(
    spark, output_dir, frame, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_APPENDS", 3)
    warehouse = Warehouse(spark, output_dir)
    rows = [("row", i) for i in range(7)]
    for row in rows:
        assert warehouse.append("table", frame(row)).collect() == [row]
    assert_same_rows(warehouse.read("table").collect(), rows)
    assert len(warehouse.folders("table")) <= 3


def test_appended_partitions_are_compacted_and_read_independently(
    spark, output_dir, frame, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_APPENDS", 3)
    warehouse = Warehouse(spark, output_dir)
    rows = [(f"row {i}", min(i, 1)) for i in range(7)]
    for row in rows:
        assert warehouse.append(
            "table", frame(row), partition_by="value"
        ).collect() == [row]
    assert_same_rows(warehouse.read("table").collect(), rows)
    assert warehouse.read("table", partitions=[0, 5]).collect() == rows[:1]
    assert len(warehouse.folders("table")) <= 1 + 3


def test_staged_files_use_scratch_root_and_are_cleaned_up_on_failure(spark, frame):
    with pytest.raises(InterruptedError), scratch.staged(
        spark, frame(("a", 1))
    ) as staged_df:
        staged_path = urlparse(staged_df.inputFiles()[0]).path
        assert staged_path.startswith(
            urlparse(scratch.get_scratch_root(spark)).path
        ) and os.path.exists(staged_path)
        raise InterruptedError
    assert not os.path.exists(staged_path)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert scratch.get_scratch_root(configured_session) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
