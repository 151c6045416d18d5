"""Warehouse writes are atomic, and a run deletes only the files it wrote."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tenura.functions.rows import create_local_df
from tenura.sources import scratch, warehouse
from tenura.sources.files import Location, ManagedFolder
from tenura.sources.warehouse import Warehouse
from tests.support import collect_multiset, get_physical_plan, stopping


@pytest.fixture
def store(spark, target):
    return Warehouse(spark, target)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_local_df(spark, pairs, "key int, value string")


def test_reading_missing_table_raises_unless_schema_is_given(store):
    assert store.read("absent", "key int").isEmpty()
    with pytest.raises(FileNotFoundError):
        store.read("absent")


def test_failed_or_interrupted_write_leaves_table_unchanged(store, rows):
    store.replace("t", rows((1, "old")), as_of=date(2024, 1, 1))
    with pytest.raises(Exception, match="broken row"):
        store.replace(
            "t",
            store.spark.range(4).select(
                F.assert_true(F.col("id") < 3, "broken row").cast("int")
            ),
        )
    with stopping(at_write=1):
        store.replace("t", rows((2, "lost")))
    assert (collect_multiset(store.read("t")), store.as_of("t")) == (
        collect_multiset([(1, "old")]),
        date(2024, 1, 1),
    )
    assert collect_multiset(store.replace("t", rows((3, "new")))) == collect_multiset(
        [(3, "new")]
    )


def get_table_files(store, table):
    return {
        Path(file.removeprefix("file://")) for file in store.read(table).inputFiles()
    }


@pytest.mark.parametrize("most_keys", [5, 1])
def test_upsert_replaces_matching_rows_idempotently_and_reads_without_join(
    store, rows, monkeypatch, most_keys
):
    monkeypatch.setattr("tenura.functions.rows.MAX_BROADCAST_ROWS", most_keys)
    store.replace("t", rows((1, "a"), (1, "b"), (2, "c"), (None, "d")))
    store.upsert("t", rows((1, "e"), (None, "f"), (None, "f")), ["key"], "first")
    store.upsert("t", rows((1, "g"), (3, "h")), ["key"], "second")
    store.upsert("t", rows((1, "again")), ["key"], "first")
    assert collect_multiset(store.read("t")) == collect_multiset(
        [(1, "g"), (2, "c"), (3, "h"), (None, "f"), (None, "f")]
    )
    assert "Join" not in get_physical_plan(store.read("t"))


def test_upsert_rewrites_only_affected_partitions(store, rows):
    store.replace("t", rows((1, "a"), (2, "b"), (None, "c")), layout="key % 2")
    original_files = get_table_files(store, "t")
    store.upsert("t", rows((3, "d"), (None, "e")), ["key"], layout="key % 2")
    assert collect_multiset(store.read("t")) == collect_multiset(
        [(1, "a"), (2, "b"), (3, "d"), (None, "e")]
    )
    assert [
        file.parent.name for file in original_files & get_table_files(store, "t")
    ] == ["part=0"]
    assert collect_multiset(store.read("t", near=rows((4, None)))) == collect_multiset(
        [(2, "b")]
    )


def test_large_table_is_bucketed_by_key(spark, store, rows, monkeypatch):
    monkeypatch.setattr(warehouse, "BUCKET_BYTES", 20_000)
    store.replace(
        "t", spark.range(5000).selectExpr("int(id) AS key", "md5(string(id)) AS value")
    )
    store.upsert("t", rows((7, "changed"), (-1, "new")), ["key"])
    assert (
        store.read("t").count(),
        store.read("t").where("value IN ('changed', 'new')").count(),
    ) == (5001, 2)
    bucket_rows = collect_multiset(store.read("t", near=rows((7, None))))
    assert (7, "changed") in bucket_rows and len(bucket_rows) < 1000


def test_multi_table_commit_is_atomic_and_named_transaction_resumes(spark, store, rows):
    def append_in_transaction(name, tables):
        with store.together(name):
            for table in tables:
                store.append(table, rows((2, table)), "batch")
            assert [reader.read(table).count() for table in "ab"] == [1, 1]

    reader = Warehouse(spark, store.root)
    for table in "ab":
        store.replace(table, rows((1, "old")))
    for transaction_name in (None, "both"):
        with stopping(at_write=2):
            append_in_transaction(transaction_name, "ab")
    append_in_transaction("both", "b")
    assert all(
        collect_multiset(df) == collect_multiset([(1, "old"), (2, name)])
        for name, df in reader.read_together("ab").items()
    )


def test_appends_and_upserts_are_applied_in_order(store, rows):
    store.append("t", rows((1, "a"), (2, "b")), "first")
    store.upsert("t", rows((1, "c")), ["key"], "second")
    store.append("t", rows((1, "d")), "third")
    assert collect_multiset(store.read("t")) == collect_multiset(
        [(1, "c"), (1, "d"), (2, "b")]
    )


def test_replace_clears_batch_history(store, rows):
    store.append("t", rows((1, "a")), "first")
    store.replace("t", rows())
    store.append("t", rows((1, "b")), "first")
    assert collect_multiset(store.read("t")) == collect_multiset([(1, "b")])


def test_repeated_appends_are_compacted(store, rows, monkeypatch):
    monkeypatch.setattr(warehouse, "MAX_FOLDERS", 3)
    store.replace("t", rows(), as_of=date(2024, 1, 6))
    for i in range(7):
        store.append("t", rows((i, "a")), f"b{i}")
    assert collect_multiset(store.read("t")) == collect_multiset(
        [(i, "a") for i in range(7)]
    )
    assert (len(store.batches("t")), store.as_of("t")) == (7, date(2024, 1, 6))
    assert len(list(Path(store.root, "t").iterdir())) == 2


def test_partitioned_table_preserves_column_order(store, rows):
    assert collect_multiset(
        store.replace("t", rows((1, "a"), (None, "b")), partition_by=["key"])
    ) == collect_multiset([(1, "a"), (None, "b")])


def test_reclaim_deletes_only_files_written_by_current_run(spark, store, rows):
    earlier_run = Warehouse(spark, store.root)
    earlier_run.replace("t", rows((0, "replaced")))
    earlier_run.replace("t", rows((1, "base")))
    store.append("t", rows((2, "this run")), "ours")
    store.rewrite("t", lambda df: df.where("key > 1"))
    assert store.reclaim("t") > 0 == store.reclaim("t")
    assert sorted(folder.name for folder in Path(store.root, "t").iterdir()) == [
        "000001",
        "000002",
        "000004",
    ]
    assert [Path(folder).name for folder in store.superseded("t")] == [
        "000001",
        "000002",
    ]
    assert (collect_multiset(store.read("t")), store.batches("t")) == (
        collect_multiset([(2, "this run")]),
        ["ours"],
    )
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, store.root)


def test_batch_name_cannot_cause_path_traversal(store, rows):
    store.append("t", rows(), "../elsewhere")
    assert [path.name for path in Path(store.root).glob("*/*")] == ["000001"]


def test_scratch_folder_is_deleted_on_scope_exit(spark, rows):
    outer_scope_df = scratch.materialize(rows((1, "kept")))
    with scratch.scratch_scope():
        folder = Location(spark, scratch.create_scratch_folder(spark))
        assert folder.exists()
    assert not folder.exists()
    assert outer_scope_df.count() == 1


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_cluster_session({}))
