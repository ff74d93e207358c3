from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, get_file_mtimes, create_df
from tillbook.sources.scratch import Workspace, get_checkpoint_dir, stage
from tillbook.sources.store import ConcurrentUpdateError, MissingTableError, TableStore

TABLE_SCHEMA = "part int, value string"


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.update() as txn:
        txn.replace(
            "items",
            create_df(spark, [(1, "a"), (2, "b"), (3, None)], TABLE_SCHEMA),
            "part",
        )
    return store


def test_failed_transaction_commits_nothing(spark, store):
    with pytest.raises(InterruptedError), store.update() as txn:
        txn.replace("items", create_df(spark, [], TABLE_SCHEMA), "part")
        txn.replace("other", create_df(spark, [(9, "z")], TABLE_SCHEMA))
        raise InterruptedError
    assert store.current().read("items").count() == 3
    with pytest.raises(MissingTableError, match="no table other"):
        store.current().read("other")
    assert [
        Path(directory).parent.name for directory in store.superseded_folders()
    ] == ["items", "other"]


def test_replace_partitions_preserves_old_files_and_versions(spark, store, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path)
    with store.update() as txn:
        txn.replace_partitions(
            "items", create_df(spark, [(2, "B")], TABLE_SCHEMA), "part", [1, 2]
        )

    assert_same_rows(store.current().read("items"), [(2, "B"), (3, None)])
    assert_same_rows(store.as_of(1).read("items", [1, 2, 7]), [(1, "a"), (2, "b")])
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert [Path(directory).name for directory in store.superseded_folders()] == [
        "part=1",
        "part=2",
    ]


def test_append_allows_new_columns_but_rejects_type_changes(spark, store):
    with store.update() as txn:
        appended_df = txn.append(
            "items", create_df(spark, [(0.5, 1)], "weight double, part int"), "part"
        )
        assert_same_rows(appended_df, [(1, None, 0.5)])
        with pytest.raises(TypeError, match="value:string"):
            txn.append(
                "items", create_df(spark, [(1, 1)], "part int, VALUE int"), "part"
            )
    assert_same_rows(
        store.current().read("items", [1]), [(1, "a", None), (1, None, 0.5)]
    )


def test_compaction_merges_small_directories_and_skips_large_ones(spark, store):
    with store.update() as txn:
        large_files = txn.append("numbers", spark.range(100_000)).inputFiles()
        for _ in range(3):
            txn.append("numbers", spark.range(10))
        assert (
            txn.merge_small_folders("numbers", max_folders=2, small_bytes=50_000) == 3
        )
    numbers_df = store.current().read("numbers")
    assert numbers_df.count() == 100_030
    assert len(set(numbers_df.inputFiles()) ^ set(large_files)) == 1


def test_concurrent_updates_to_same_table_reject_second_commit(spark, store):
    with pytest.raises(ConcurrentUpdateError), store.update() as slow_txn:
        slow_txn.replace("items", create_df(spark, [(1, "slow")], TABLE_SCHEMA))
        with store.update() as fast_txn:
            fast_txn.replace("items", create_df(spark, [(1, "fast")], TABLE_SCHEMA))
    assert_same_rows(store.current().read("items"), [(1, "fast")])


def test_concurrent_updates_to_different_tables_both_commit(spark, store):
    with store.update() as slow_txn:
        slow_txn.replace("other", create_df(spark, [(1, "slow")], TABLE_SCHEMA))
        with TableStore(spark, store.location).update() as fast_txn:
            fast_txn.replace("items", create_df(spark, [(1, "fast")], TABLE_SCHEMA))
    snapshot = TableStore(spark, store.location).current()
    assert_same_rows(
        snapshot.read("items").union(snapshot.read("other")), [(1, "fast"), (1, "slow")]
    )


def test_job_retries_on_latest_version_after_write_conflict(spark, store):
    row_counts = []

    def append_row_count(txn):
        row_counts.append(txn.read("items").count())
        if len(row_counts) == 1:
            store.run(
                lambda other_txn: other_txn.append(
                    "items", create_df(spark, [(4, "d")], TABLE_SCHEMA), "part"
                )
            )
        txn.append(
            "items", create_df(spark, [(9, str(row_counts[-1]))], TABLE_SCHEMA), "part"
        )

    store.run(append_row_count)
    assert row_counts == [3, 4]
    assert_same_rows(store.current().read("items", [4, 9]), [(4, "d"), (9, "4")])


def test_workspace_cleans_up_only_its_own_staged_tables(spark):
    with Workspace(spark) as workspace:
        staged_df = workspace.stage(spark.range(3))
        result_df = stage(staged_df)
        staged_files = staged_df.inputFiles()
    assert result_df.count() == 3
    assert staged_files and not any(
        Path(file.removeprefix("file://")).exists() for file in staged_files
    )


def test_cluster_session_requires_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_dir(make_cluster_session({}))
