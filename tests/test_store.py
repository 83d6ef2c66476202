"""Tests for table store transactions and scratch directories."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from skillsift.operators.staging import stage
from skillsift.session import run_in_parallel, scratch_scope, shared_folder
from skillsift.sources.filesystem import FileSystem
from skillsift.sources.store import ConcurrentCommitError, TableStore
from tests.support import collect_sorted_tuples


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(
        spark, str(tmp_path / "a store"), {"left": "id bigint", "right": "id bigint"}
    )


def ids(df):
    return sorted(id_ for (id_,) in collect_sorted_tuples(df))


def get_input_paths(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_multi_table_writes_become_visible_atomically_on_commit(spark, store):
    old_snapshot = store.snapshot()
    txn = store.begin()
    txn.append_all({"left": spark.range(2), "right": spark.range(3)})
    assert ids(txn.read("left")) == [0, 1]
    assert ids(store.read("left")) == ids(store.read("right")) == []

    txn.commit(job="test")
    assert (ids(store.read("left")), ids(store.read("right"))) == ([0, 1], [0, 1, 2])
    assert ids(old_snapshot.read("left")) == []
    assert collect_sorted_tuples(store.history()) == [(1, [("job", "test")])]


def test_second_concurrent_commit_fails(spark, store):
    slow_txn, fast_txn = store.begin(), store.begin()
    slow_txn.append("left", spark.range(1))
    fast_txn.append("left", spark.range(5, 6))
    fast_txn.commit()
    with pytest.raises(ConcurrentCommitError):
        slow_txn.commit()
    assert ids(store.read("left")) == [5]
    assert store.unused_segments() == [f"{store.root}/{slow_txn.segments['left'][0]}"]


def test_delete_rewrites_only_affected_files(spark, store, tmp_path):
    attached_path = str(tmp_path / "attached")
    spark.range(20, 24, numPartitions=2).write.parquet(attached_path)
    txn = store.begin()
    txn.append("left", spark.range(0, 3))
    txn.append("left", spark.range(10, 13))
    txn.attach("left", attached_path)
    unaffected_segment = txn.segments["left"][0]

    txn.delete(["left", "right"], spark.range(11, 21))
    assert ids(txn.read("left")) == [0, 1, 2, 10, 21, 22, 23]
    assert unaffected_segment in txn.segments["left"]
    assert sum(attached_path in segment for segment in txn.segments["left"]) == 1
    assert ids(spark.read.parquet(attached_path)) == [20, 21, 22, 23]


def test_existing_files_are_not_overwritten(spark, tmp_path):
    path = str(tmp_path / "note")
    fs = FileSystem(spark, path)
    fs.create_text(path, "früh")
    with pytest.raises(FileExistsError):
        fs.create_text(path, "spät")
    with pytest.raises(FileExistsError), fs.temporary_folder(str(tmp_path)):
        pass
    assert fs.read_text(path) == "früh"


def test_scratch_scope_cleans_up_only_its_own_staged_tables(spark):
    unscoped_paths = get_input_paths(stage(spark.range(1)))
    with scratch_scope(spark):
        scoped_paths = get_input_paths(
            run_in_parallel(spark, {"staged": lambda: stage(spark.range(1))})["staged"]
        )
        assert all(
            path.is_relative_to(urlparse(shared_folder(spark)).path)
            for path in scoped_paths
        )
    assert all(path.exists() for path in unscoped_paths)
    assert not any(path.exists() for path in scoped_paths)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_creates_checkpoint_dir_only_if_unconfigured():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert shared_folder(configured_spark) == "hdfs:///shared" and checkpoint_dirs == [
        None
    ]
    assert Path(shared_folder(SimpleNamespace(conf={}, sparkContext=context))).is_dir()
