"""Test commits under interrupted, repeated and concurrent writes. All faults and rows are synthetic."""

import threading
from concurrent.futures import ThreadPoolExecutor
from copy import copy
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from gleanery.jobs import articles
from gleanery.schemas import TableSchema
from gleanery.sources.folders import Folder
from gleanery.sources.parquet import ParquetStore
from gleanery.sources.tables import insert_if_absent
from tests.expected import loads
from tests.support import assert_same_rows, execute, create_df

NOTES_SCHEMA = TableSchema(
    {"key": "string", "value": "int"}, keys=("key",), lookups=("key",)
)
ROWS = [(str(i % 100), i % 100) for i in range(250)]


def with_before_commit_hook(table, hook):
    """Return a copy of ``table`` that calls ``hook`` once, between staging a write and committing it."""
    hooked_table, pending_hooks = copy(table), [hook]

    def fill_and_run_hook(location, df):
        staged = table.fill(location, df)
        hooked_table.n_fills += 1
        while pending_hooks:
            pending_hooks.pop()()
        return staged

    hooked_table.fill, hooked_table.n_fills = fill_and_run_hook, 0
    return hooked_table


def notes(spark, *rows):
    return create_df(spark, NOTES_SCHEMA.ddl, rows)


def list_staging_tables(store):
    if isinstance(store, ParquetStore):
        return list(Path(store.folder).glob("*/_*"))
    with store.database.connect(store.spark) as connection:
        return connection.values(
            "SELECT tablename FROM sys.systables WHERE tablename LIKE 'GLEANERY%'"
        )


def test_non_conflicting_write_is_not_restaged(spark, store):
    table = with_before_commit_hook(
        store.table("notes", NOTES_SCHEMA),
        lambda: store.table("notes", NOTES_SCHEMA).append(notes(spark, ("a", 1))),
    )
    insert_if_absent(notes(spark, ("b", 2)), table)
    assert table.n_fills == 1 and [version.n_rows for version in table.versions()] == [
        1,
        1,
    ]


def test_empty_batch_creates_no_version(spark, store):
    table = store.table("notes", NOTES_SCHEMA)
    for _ in range(2):
        insert_if_absent(notes(spark, ("a", 1)), table)
        assert table.append(notes(spark)).isEmpty()
    assert len(table.versions()) == 1


@pytest.mark.parametrize(
    ("write", "adds_keys", "expected"),
    [
        ("append", False, [("a", 11), ("b", 2)]),
        ("append", True, [("a", 11), ("b", 12)]),
        ("replace", False, [("b", 12)]),
    ],
)
def test_rewrite_preserves_concurrent_writes(spark, store, write, adds_keys, expected):
    table = store.table("notes", NOTES_SCHEMA)
    table.append(notes(spark, ("a", 1)))
    hooked_table = with_before_commit_hook(
        table, partial(getattr(table, write), notes(spark, ("b", 2)))
    )
    hooked_table.rewrite(
        lambda df: df.selectExpr("key", "value + 10 AS value"), adds_keys=adds_keys
    )
    assert_same_rows(table.read(), expected)


def test_exactly_one_concurrent_claim_succeeds(spark, tmp_path):
    def try_claim(name, writer_id):
        (staging_dir := tmp_path / f"_{name}-{writer_id}").mkdir()
        (staging_dir / "owner").write_text(str(writer_id))
        barrier.wait()
        claimed = folder.claim(str(staging_dir), name)
        assert (
            (tmp_path / name if claimed else staging_dir) / "owner"
        ).read_text() == str(writer_id)
        return claimed

    folder = Folder(spark, tmp_path)
    barrier = threading.Barrier(6)
    with ThreadPoolExecutor(6) as pool:
        for name in map(str, range(40)):
            assert sum(pool.map(partial(try_claim, name), range(6))) == 1
            assert [path.name for path in (tmp_path / name).iterdir()] == ["owner"]
