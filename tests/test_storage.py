"""Writes to Parquet folders and keyed tables are safe to retry after a crash at any step."""

import pytest
from pyspark.sql.types import StructType

from tapeline.sources.folder import ParquetFolder
from tapeline.sources.keyed import KeyedTable
from tests.builders import list_data_files, create_df, collect_sorted
from tests.crashes import crash_before

SCHEMA = "n long, part string"
OLD_ROWS = [(0, "a"), (0, "b")]
NEW_ROWS = [(1, "a"), (2, "b"), (2, "b"), (3, "c %2F")]


@pytest.fixture
def folder(spark, tmp_path) -> ParquetFolder:
    seeded_folder = ParquetFolder(spark, str(tmp_path), SCHEMA, partition_by=["part"])
    seeded_folder.append(create_df(spark, SCHEMA, OLD_ROWS))
    return seeded_folder


def test_append_is_idempotent_for_same_write_id(spark, folder):
    counts = [
        folder.append(create_df(spark, SCHEMA, NEW_ROWS), "same").rows for _ in range(2)
    ]
    assert counts == [4, 4]
    assert collect_sorted(folder.read()) == OLD_ROWS + NEW_ROWS


@pytest.mark.parametrize(
    "step", [("sealed.json", 0), ("part=", 0), ("part=", 2)], ids=str
)
def test_retry_completes_interrupted_append(spark, folder, step):
    with crash_before(*step):
        folder.append(create_df(spark, SCHEMA, NEW_ROWS), "batch")
    folder.append(create_df(spark, SCHEMA, NEW_ROWS), "batch")
    assert collect_sorted(folder.read()) == OLD_ROWS + NEW_ROWS


@pytest.mark.parametrize(
    "step", [("part=", 1), ("backup-", 1), ("finished.json", 0)], ids=str
)
def test_recovery_completes_committed_rewrite(spark, folder, step):
    with crash_before(*step):
        folder.replace_all(create_df(spark, SCHEMA, NEW_ROWS))
    assert [folder.finish_rewrites(), folder.finish_rewrites()] == [1, 0]
    assert collect_sorted(folder.read()) == NEW_ROWS


def test_uncommitted_rewrite_leaves_data_unchanged(spark, folder):
    with crash_before("sealed.json"):
        folder.replace_all(create_df(spark, SCHEMA, NEW_ROWS))
    assert folder.finish_rewrites() == 0
    assert collect_sorted(folder.read()) == OLD_ROWS


def test_rewrite_backs_up_old_files_and_preserves_concurrent_appends(
    spark, folder, tmp_path
):
    old_files = folder.files()
    folder.append(create_df(spark, SCHEMA, NEW_ROWS[:1]))
    folder.replace(create_df(spark, SCHEMA, NEW_ROWS[1:]), old_files)
    assert collect_sorted(folder.read()) == NEW_ROWS
    assert len(list(tmp_path.glob("_rewrites/*/backup-*/*/*.parquet"))) == len(
        old_files
    )
    assert sorted(row.file for row in folder.inventory().collect()) == sorted(
        folder.files()
    )


def test_empty_write_leaves_no_data_files_or_staging_directory(spark, tmp_path):
    unpartitioned = ParquetFolder(spark, str(tmp_path), SCHEMA)
    assert unpartitioned.append(create_df(spark, SCHEMA, [])).rows == 0
    assert list_data_files(tmp_path) == list(tmp_path.glob("_appends/*")) == []


def test_keyed_table_returns_latest_rows_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["part"], fold_every=3
    )
    table.upsert(create_df(spark, SCHEMA, [(1, "a"), (2, "b"), (3, None)]), 0, "first")
    deleted_keys_df = create_df(spark, "part string", [("b",)])
    for _ in range(2):
        table.upsert(
            create_df(spark, SCHEMA, [(4, "a")]), 1, "second", retract=deleted_keys_df
        )
    assert collect_sorted(table.read()) == [(3, None), (4, "a")]

    table.upsert(create_df(spark, SCHEMA, [(5, None)]), 2, "third")
    assert collect_sorted(table.read()) == [(4, "a"), (5, None)]
    assert spark.read.parquet(str(tmp_path)).count() == 2
