"""Tests for Parquet tables, database tables and the scratch directory. All credentials are fake."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from gleanery.schemas import TableSchema
from gleanery.scratch import (
    materialize,
    materialize_counted,
    scratch_scope,
    get_checkpoint_dir,
)
from gleanery.session import run_concurrently
from gleanery.sources import tables
from gleanery.sources.folders import Folder
from gleanery.sources.parquet import ParquetStore, read_table
from gleanery.sources.tables import insert_if_absent, scan_where
from tests.support import SPARK_ERRORS, assert_same_rows, execute, create_df

NOTES_SCHEMA = TableSchema({"key": "string", "value": "int"}, keys=("key",))


def test_uncommitted_writes_are_not_visible(spark, store):
    table = store.table("notes", NOTES_SCHEMA)
    table.append(create_df(spark, NOTES_SCHEMA.ddl, [("a", 1)]))
    table.fill(
        Folder(spark, f"{table.folder.path}/_of_a_killed_job"),
        create_df(spark, NOTES_SCHEMA.ddl, [("half", 0)]),
    )
    with pytest.raises(SPARK_ERRORS):
        table.replace(
            table.read().selectExpr("key", "int(raise_error('stop')) AS value")
        )
    table.append(create_df(spark, NOTES_SCHEMA.ddl, [("b", 2)]))
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_overwriting_table_from_itself_preserves_read_snapshot(spark, store):
    table = store.table("stop_words")
    table.append(create_df(spark, "stop_words", [("a",)]))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("word || word AS word"))
    assert_same_rows(snapshot_df, [("a",)])
    assert_same_rows(read_table(spark, store.folder, "stop_words"), [("aa",)])


def test_plain_parquet_directory_is_readable_as_input_but_rejected_by_store(
    spark, tmp_path
):
    words_df = create_df(spark, "stop_words", [("a",)])
    words_df.write.parquet(str(tmp_path / "stop_words.parquet"))
    assert_same_rows(read_table(spark, tmp_path, "stop_words"), [("a",)])
    with pytest.raises(FileExistsError):
        ParquetStore(spark, tmp_path).table("stop_words").append(words_df)
    with pytest.raises(FileExistsError):
        ParquetStore(spark, tmp_path).read("stop_words")


def test_missing_input_raises_but_missing_store_table_reads_as_empty(spark, store):
    assert store.read("authors").dtypes == [
        ("authorid", "bigint"),
        ("authorname", "string"),
    ]
    with pytest.raises(AnalysisException):
        read_table(spark, store.folder, "authors")


def test_large_table_is_pruned_by_small_batch_keys(spark, store, monkeypatch):
    monkeypatch.setattr(tables, "LARGE_TABLE_BYTES", 0)
    table = store.table("notes", NOTES_SCHEMA)
    table.append(create_df(spark, NOTES_SCHEMA.ddl, [("a", 0), ("a", 0), ("z", 0)]))
    absent_df = tables.filter_absent_rows(
        table, create_df(spark, NOTES_SCHEMA.ddl, [("a", 1), ("b", 2)])
    )
    assert_same_rows(absent_df, [("b", 2)])
    assert_same_rows(
        tables.prune_by_batch_keys(
            table.read(), create_df(spark, "key string", [("a",)]), ["key"]
        ),
        [("a", 0)] * 2,
    )


def test_local_session_creates_checkpoint_dir_when_unset():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    local_session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        get_checkpoint_dir(local_session) == get_checkpoint_dir(local_session)
        and Path(checkpoint_dirs[-1]).is_dir()
    )


@pytest.mark.parametrize("n_rows", [0, 5])
def test_materialize_counted_writes_to_checkpoint_dir_and_returns_row_count(
    spark, n_rows
):
    materialized_df, row_count = materialize_counted(spark.range(n_rows).distinct())
    assert row_count == materialized_df.count() == n_rows
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        assert scoped_df.count() == 3
    assert outer_df.count() == 3
    assert not any(
        Path(uri.removeprefix("file:")).exists() for uri in scoped_df.inputFiles()
    )
