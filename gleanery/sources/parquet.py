"""Versioned Parquet tables, stored as one directory per table.

Each write is staged in a hidden directory and committed by renaming it to the table's next version::

    authors.parquet/00000001.version/rows/key_bucket=17/          a large write, bucketed by its first lookup column
    authors.parquet/00000001.version/by_authorid/key_bucket=3/    the same rows, bucketed by another lookup column
    authors.parquet/00000002.version/rows/                        a small write
    authors.parquet/00000002.version/_version.json                superseded versions, bucket counts and max values
    article_pages.parquet/00000001.version/_index/by_url/         URL-to-file index of a fetch table

Partial writes are therefore never visible, and each DataFrame reads a consistent snapshot. Writers use optimistic
concurrency control: only one can commit a given version number, and the others check their staged data against the
intervening versions and retry with the next number. This requires atomic directory renames, as on local file systems
and HDFS; elsewhere, allow only one writer per table at a time. Versions are never deleted: cleaning up superseded
versions is left to the table's owner.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from gleanery.operators.keys import filter_new_rows, union_records
from gleanery.operators.pruning import MAX_LISTED_FILES
from gleanery.operators.skew import get_shuffle_partitions
from gleanery.schemas import FETCH_TABLES, TABLES, TableSchema
from gleanery.scratch import materialize, new_scratch_path
from gleanery.session import run_concurrently
from gleanery.sources import buckets, shelves, tables
from gleanery.sources.folders import Folder, TemporaryFolder
from gleanery.sources.tables import IdAllocation, Store, Table

BUCKET_BYTES = 32 * 2**20
MIN_COMPACTION_VERSIONS = 8
MAX_COMPACTION_BYTES = 2**30
_FACTS, _SUFFIX = "_version.json", ".version"
_VERSION_GLOB = f"[0-9]*{_SUFFIX}"
# The leading underscore hides the index from Parquet readers that scan the pages.
_URL_INDEX_DIR = "_index/by_url"
_INDEX_BYTES_PER_PAGE = 32


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one write. Once committed as ``number``, it adds its rows and supersedes versions up to ``replaces``.

    A compacted version only substitutes for the versions listed in ``merges``. If a concurrent rewrite later supersedes
    some of those, the rest become active again individually, so compaction never forces a rewrite to retry.
    """

    path: str
    n_rows: int
    n_bytes: int
    n_buckets: int
    highest: Mapping[str, int | None]
    number: int = 0
    replaces: int = 0
    n_index_buckets: int = 0
    merges: Sequence[int] = ()

    @property
    def rows(self) -> str:
        return f"{self.path}/rows"


class ParquetTable(Table):
    """A versioned table in a :class:`ParquetStore`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: TableSchema,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.bucket_bytes = bucket_bytes
        self._known: dict[str, TableVersion] = {}

    def versions(self) -> list[TableVersion]:
        """Return the active versions of the table, oldest first."""
        active, max_superseded, compacted = [], 0, set()
        for path in self.folder.glob(_VERSION_GLOB):
            number = int(path.rpartition("/")[2].removesuffix(_SUFFIX))
            if number <= max_superseded:
                break
            if number in compacted:
                continue
            if path not in self._known:
                self._known[path] = TableVersion(
                    path, **json.loads(Folder(self.spark, path).read_text(_FACTS))
                )
            version = self._known[path]
            if min(version.merges, default=number) > max_superseded:
                active.append(version)
                compacted.update(version.merges)
                max_superseded = max(max_superseded, version.replaces)
        return active[::-1]

    def current_folders(self) -> list[str]:
        """Return the data directories of the active versions, for tools that read the Parquet files directly."""
        return [version.rows for version in self.versions()]

    def read(self) -> DataFrame:
        if not (paths := self.current_folders()):
            self._refuse_other_data()
        return self._scan(paths)

    def near(
        self, batch: DataFrame, keys: Sequence[str], columns: Sequence[str] = ()
    ) -> DataFrame:
        return self._near(self.versions(), batch, keys).select(
            *(columns or self.schema.columns)
        )

    def where_equal(self, column: str, value: object) -> DataFrame:
        key_df = self.spark.range(1).select(lit(value).alias(column))
        return tables.scan_where(self.near(key_df, [column]), column, value)

    def highest(self, column: str) -> int | None:
        return _highest(self.versions(), column)

    def append(self, df: DataFrame, remarks: Sequence[str] = ()) -> DataFrame:
        """Append ``df`` and return the rows as stored. See :meth:`replace` for ``remarks``."""
        return self._write(self.schema.conform(df, also=remarks), replacing=False)

    def replace(self, df: DataFrame, remarks: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows. Use :meth:`rewrite` if ``df`` derives from it.

        ``remarks`` lists extra audit columns that record what happened to each row. They are written to the files and
        included in the result, but are not part of the table schema.
        """
        return self._write(self.schema.conform(df, also=remarks), replacing=True)

    def append_unseen(
        self, df: DataFrame, keys: Sequence[str], allocation: IdAllocation | None = None
    ) -> DataFrame:
        df, staged, last_checked = self.schema.conform(df), None, 0
        with self._workspace() as staging_dir:
            while True:
                versions = self.versions()
                new_versions = [
                    version for version in versions if version.number > last_checked
                ]
                if not staged and self._narrows(new_versions, keys):
                    df = materialize(df)
                existing_df = self._near(new_versions, df, keys)
                if id_offset := (
                    allocation.shift(_highest(new_versions, allocation.column))
                    if allocation
                    else 0
                ):
                    df = df.withColumn(
                        allocation.column, col(allocation.column) + id_offset
                    )
                    allocation = allocation._replace(above=allocation.above + id_offset)
                # Reuse the staged data if there are no conflicts, so that small writers cannot starve a large one.
                if (
                    not staged
                    or id_offset
                    or not existing_df.join(df, list(keys), "left_semi").isEmpty()
                ):
                    staged = self.fill(
                        staging_dir,
                        filter_new_rows(df, existing_df, keys).select(*df.columns),
                    )
                last_checked = _latest_version_number(versions)
                if (paths := self._commit(staged, last_checked + 1)) is not None:
                    return self._scan(paths)
                df = self._scan([staged.rows])

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        remarks: Sequence[str] = (),
        adds_keys: bool = False,
    ) -> DataFrame:
        """Overwrite the table's rows with ``transform(df)`` and return the result. See :meth:`replace` for ``remarks``.

        Concurrently appended rows are preserved unchanged. The transform is retried if another rewrite commits first.
        With ``adds_keys``, it is also retried after a concurrent append, which may have inserted the same keys.
        """
        with self._workspace() as staging_dir:
            while True:
                versions = self.versions()
                read_version, max_superseded = _latest_version_number(
                    versions
                ), _max_superseded_version(versions)
                df = self.schema.conform(
                    transform(self._scan([version.rows for version in versions])),
                    also=remarks,
                )
                staged = self.fill(staging_dir, df)
                while _max_superseded_version(versions) == max_superseded and not (
                    adds_keys and _latest_version_number(versions) > read_version
                ):
                    if (
                        paths := self._commit(
                            staged,
                            _latest_version_number(versions) + 1,
                            replaces=read_version,
                        )
                    ) is not None:
                        return self._scan(paths, df.schema.toDDL())
                    versions = self.versions()

    def merge_small_versions(self) -> None:
        """Compact the versions chosen by :func:`select_versions_to_compact`, if any, into one. The data is unchanged.

        Concurrent writes are safe. Nothing is committed if another writer compacts or supersedes any of them first.
        """
        if not (candidates := select_versions_to_compact(self.versions())):
            return
        sort_cols = (
            self.schema.lookups[:1] or self.schema.keys or list(self.schema.columns)[:1]
        )
        compacted = sorted(
            number
            for candidate in candidates
            for number in (candidate.number, *candidate.merges)
        )
        with self._workspace() as staging_dir:
            staged = self.fill(
                staging_dir,
                self._scan([candidate.rows for candidate in candidates]).orderBy(
                    *sort_cols
                ),
            )
            staged, versions = replace(staged, merges=compacted), self.versions()
            while {candidate.number for candidate in candidates} <= {
                version.number for version in versions
            }:
                if (
                    self._commit(
                        staged,
                        _latest_version_number(versions) + 1,
                        replaces=_max_superseded_version(candidates),
                    )
                    is not None
                ):
                    return
                versions = self.versions()

    def fill(self, staging_dir: Folder, df: DataFrame) -> TableVersion:
        """Stage ``df`` as an uncommitted version. Each call uses a new directory, where Spark keeps one attempt per task.

        The size is only known after writing, so output larger than one bucket is read back and rewritten into buckets.
        """
        unbucketed = self._draft(
            staging_dir,
            df,
            1,
            lambda observed_df, path: observed_df.write.parquet(path),
        )
        if (
            not self.schema.lookups
            or not unbucketed.n_rows
            or unbucketed.n_bytes <= self.bucket_bytes
        ):
            return unbucketed
        n_buckets = buckets.compute_bucket_count(unbucketed.n_bytes, self.bucket_bytes)
        staged = replace(
            unbucketed, path=_new_staging_path(staging_dir), n_buckets=n_buckets
        )
        unbucketed_df = self._scan([unbucketed.rows], df.schema.toDDL())
        for column in self.schema.lookups:
            buckets.write(
                unbucketed_df, column, n_buckets, self._bucketed_by(staged, column)
            )
        return staged

    def _draft(
        self,
        staging_dir: Folder,
        df: DataFrame,
        n_buckets: int,
        write_fn: Callable[[DataFrame, str], None],
    ) -> TableVersion:
        path = _new_staging_path(staging_dir)
        observation = Observation()
        bigint_cols = [
            name for name, dtype in self.schema.columns.items() if dtype == "bigint"
        ]
        write_fn(
            df.observe(observation, F.count("*"), *map(F.max, bigint_cols)),
            f"{path}/rows",
        )
        n_rows, *max_values = observation.get.values()
        return TableVersion(
            path,
            n_rows,
            Folder(self.spark, path).size(),
            n_buckets,
            dict(zip(bigint_cols, max_values)),
        )

    def _write(self, df: DataFrame, replacing: bool) -> DataFrame:
        with self._workspace() as staging_dir:
            staged, paths = self.fill(staging_dir, df), None
            while paths is None:
                latest_version = _latest_version_number(self.versions())
                paths = self._commit(
                    staged,
                    latest_version + 1,
                    replaces=latest_version if replacing else 0,
                )
            return self._scan(paths, df.schema.toDDL())

    def _commit(
        self, staged: TableVersion, number: int, replaces: int = 0
    ) -> list[str] | None:
        """Commit ``staged`` as version ``number`` and return the added data paths, or ``None`` if that version exists.

        An empty append to an existing table creates no version.
        """
        if not staged.n_rows and not replaces and number > 1:
            return []
        name = f"{number:08d}{_SUFFIX}"
        metadata = asdict(replace(staged, number=number, replaces=replaces))
        Folder(self.spark, metadata.pop("path")).write_text(
            _FACTS, json.dumps(metadata)
        )
        return (
            [f"{self.folder.path}/{name}/rows"]
            if self.folder.claim(staged.path, name)
            else None
        )

    def _workspace(self) -> TemporaryFolder:
        if not any(self.folder.glob(_VERSION_GLOB)):
            self._refuse_other_data()
        return TemporaryFolder(self.spark, self.folder.path, prefix="_drafts")

    def _refuse_other_data(self) -> None:
        if self.folder.is_file() or not all(
            path.endswith(_SUFFIX) for path in self.folder.glob("[^_.]*")
        ):
            raise FileExistsError(
                f"{self.folder.path} holds other data; copy it into a new store instead."
            )

    def _scan(self, paths: Sequence[str], columns: str | None = None) -> DataFrame:
        if not paths:
            return (
                self.spark.createDataFrame([], columns).limit(0)
                if columns
                else self.schema.empty(self.spark)
            )
        return (
            self.spark.read.schema(columns or self.schema.ddl)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _near(
        self, versions: Sequence[TableVersion], batch: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Scan only the buckets that match ``batch``. If those are still large, also filter the scan by its keys."""
        batch = self.schema.with_key_types(batch, keys).select(*keys)
        paths = [version.rows for version in versions]
        n_bytes = sum(version.n_bytes for version in versions)
        if column := self._bucket_column(versions, keys):
            batch, bucket_ids = buckets.find_touched_buckets(
                batch, column, max(version.n_buckets for version in versions)
            )
            roots = [
                (self._bucketed_by(version, column), version.n_buckets)
                for version in versions
            ]
            paths = [
                path
                for root in roots
                for path in buckets.get_bucket_paths(self.spark, *root, bucket_ids)
            ]
            n_bytes = sum(
                version.n_bytes * min(len(bucket_ids) / version.n_buckets, 1)
                for version in versions
            )
        table_df = self._scan(paths)
        return (
            tables.prune_by_batch_keys(table_df, batch, keys)
            if n_bytes > tables.LARGE_TABLE_BYTES
            else table_df
        )

    def _narrows(self, versions: Sequence[TableVersion], keys: Sequence[str]) -> bool:
        """Return whether :meth:`_near` would evaluate the batch to prune the scan."""
        is_large = (
            sum(version.n_bytes for version in versions) > tables.LARGE_TABLE_BYTES
        )
        return is_large or self._bucket_column(versions, keys) is not None

    def _bucket_column(
        self, versions: Sequence[TableVersion], keys: Sequence[str]
    ) -> str | None:
        has_buckets = any(version.n_buckets > 1 for version in versions)
        return next(
            (
                column
                for column in self.schema.lookups
                if column in keys and has_buckets
            ),
            None,
        )

    def _bucketed_by(self, version: TableVersion, column: str) -> str:
        is_primary = version.n_buckets == 1 or column == self.schema.lookups[0]
        return version.rows if is_primary else f"{version.path}/by_{column}"


class FetchTable(ParquetTable):
    """A table of fetched pages, sharded in arrival order (see :mod:`~gleanery.sources.shelves`).

    Each version is committed with a URL-to-file index, bucketed by ``url``. A URL lookup reads the matching index
    buckets and then lists and opens only the data files that contain those URLs. A URL has one index entry per file,
    no matter how often it is fetched.
    """

    def fill(self, staging_dir: Folder, df: DataFrame) -> TableVersion:
        n_buckets = get_shuffle_partitions(df)
        write_fn = partial(shelves.write_shelves, n_buckets=n_buckets)
        staged = self._draft(
            staging_dir, shelves.assign_new_shards(df), n_buckets, write_fn
        )
        if not staged.n_rows:
            return staged
        n_index_buckets = buckets.compute_bucket_count(
            staged.n_rows * _INDEX_BYTES_PER_PAGE, self.bucket_bytes
        )
        index_df = (
            self._scan([staged.rows])
            .selectExpr("url", "_metadata.file_name AS file")
            .distinct()
        )
        buckets.write(
            index_df, "url", n_index_buckets, f"{staged.path}/{_URL_INDEX_DIR}"
        )
        return replace(staged, n_index_buckets=n_index_buckets)

    def read_shelved(self) -> DataFrame:
        """Return all rows with their shard IDs and positions, for :func:`~gleanery.sources.archive.attach_pages`.

        Spark joins them without a shuffle if all versions were written with the same number of shuffle partitions, or
        have since been compacted.
        """
        versions = self.versions()
        schema_ddl = f"{self.schema.ddl}, {shelves.SHARD_COLUMNS_DDL}"
        version_col = _version_from_file_path(depth=2)
        scans = [
            shelves.read_shards(
                self.spark, self.folder.path, schema_ddl, n_buckets
            ).where(
                version_col.isin(
                    [
                        version.number
                        for version in versions
                        if version.n_buckets == n_buckets
                    ]
                )
            )
            for n_buckets in {version.n_buckets for version in versions}
        ]
        return union_records(*scans) if scans else self._scan([], schema_ddl)

    def _near(
        self, versions: Sequence[TableVersion], batch: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        if not (indexed := _filter_indexed_versions(versions, keys)):
            return super()._near(versions, batch, keys)
        unindexed_paths = [
            version.rows for version in versions if not version.n_index_buckets
        ]
        return self._scan(
            [
                *unindexed_paths,
                *self._files_holding(
                    indexed, self.schema.with_key_types(batch, ["url"])
                ),
            ]
        )

    def _narrows(self, versions: Sequence[TableVersion], keys: Sequence[str]) -> bool:
        return bool(_filter_indexed_versions(versions, keys)) or super()._narrows(
            versions, keys
        )

    def _files_holding(
        self, versions: Sequence[TableVersion], batch: DataFrame
    ) -> list[str]:
        """Return the files containing any ``url`` in ``batch``, or the versions' data directories if too many match."""
        n_buckets = max(version.n_index_buckets for version in versions)
        urls_df, bucket_ids = buckets.find_touched_buckets(
            batch.select("url"), "url", n_buckets
        )
        roots = [
            (f"{version.path}/{_URL_INDEX_DIR}", version.n_index_buckets)
            for version in versions
        ]
        if not (
            paths := [
                path
                for root in roots
                for path in buckets.get_bucket_paths(self.spark, *root, bucket_ids)
            ]
        ):
            return []
        index_df = self._scan(paths, "url string, file string").withColumn(
            "number", _version_from_file_path(depth=4)
        )
        files = (
            index_df.join(urls_df, "url", "left_semi")
            .select("number", "file")
            .distinct()
            .take(MAX_LISTED_FILES + 1)
        )
        data_dirs = {version.number: version.rows for version in versions}
        if len(files) > MAX_LISTED_FILES:
            return list(data_dirs.values())
        return [f"{data_dirs[number]}/{file}" for number, file in sorted(files)]


def select_versions_to_compact(versions: Sequence[TableVersion]) -> list[TableVersion]:
    """Select as many of the smallest versions as fit in ``MAX_COMPACTION_BYTES``, with none holding over half the rows.

    Each compaction thus at least doubles the size of the version that a row is in, so after n equal appends a row has
    been rewritten at most log2(n) times. Fewer than ``MIN_COMPACTION_VERSIONS`` + log2(n) versions remain, excluding
    those that have outgrown the size limit.
    """
    sorted_versions = sorted(versions, key=lambda version: version.n_rows)
    n_selected = 0
    n_rows = 0
    n_bytes = 0
    for count, version in enumerate(sorted_versions, 1):
        n_rows = n_rows + version.n_rows
        n_bytes = n_bytes + version.n_bytes
        if (
            count >= MIN_COMPACTION_VERSIONS
            and n_bytes <= MAX_COMPACTION_BYTES
            and 2 * version.n_rows <= n_rows
        ):
            n_selected = count
    return sorted_versions[:n_selected]


def _filter_indexed_versions(
    versions: Sequence[TableVersion], keys: Sequence[str]
) -> list[TableVersion]:
    return [
        version for version in versions if version.n_index_buckets and "url" in keys
    ]


def _version_from_file_path(depth: int) -> Column:
    """Parse the version number from a row's file path, for files ``depth`` levels below the version directory."""
    return expr(
        f"try_cast(left(substring_index(_metadata.file_path, '/', {-depth - 1}), 8) AS int)"
    )


def _new_staging_path(staging_dir: Folder) -> str:
    return f"{staging_dir.path}/_{uuid.uuid4().hex}"


def _latest_version_number(versions: Sequence[TableVersion]) -> int:
    return versions[-1].number if versions else 0


def _max_superseded_version(versions: Sequence[TableVersion]) -> int:
    return max((version.replaces for version in versions), default=0)


def _highest(versions: Sequence[TableVersion], column: str) -> int | None:
    return max(
        (
            value
            for version in versions
            if (value := version.highest[column]) is not None
        ),
        default=None,
    )


class ParquetStore(Store):
    """A store that keeps each table in a ``<name>.parquet`` subdirectory.

    A key lookup reads at most about ``bucket_bytes`` from each active version of the table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, bucket_bytes: int = BUCKET_BYTES
    ):
        self.spark = spark
        self.folder = str(folder)
        self.bucket_bytes = bucket_bytes
        self._tables: dict[str, ParquetTable] = {}

    def table(self, name: str, schema: TableSchema | None = None) -> ParquetTable:
        schema = schema or TABLES[name]
        table = self._tables.get(name)
        if not table or table.schema != schema:
            table_cls = FetchTable if schema == FETCH_TABLES.get(name) else ParquetTable
            table = self._tables[name] = table_cls(
                self.spark, f"{self.folder}/{name}.parquet", schema, self.bucket_bytes
            )
        return table

    def merge_small_versions(self) -> None:
        run_concurrently(
            self.spark,
            [table.merge_small_versions for table in list(self._tables.values())],
        )

    def copy_from(self, folder: str, *names: str) -> ParquetStore:
        """Overwrite the named tables with the corresponding tables in ``folder``."""

        def copy_table(name: str) -> None:
            self.table(name).replace(read_table(self.spark, folder, name))

        run_concurrently(self.spark, [partial(copy_table, name) for name in names])
        return self


def create_scratch_store(
    spark: SparkSession, bucket_bytes: int = BUCKET_BYTES
) -> ParquetStore:
    """Create an empty store that lasts until the application exits, for testing jobs without touching real tables."""
    return ParquetStore(spark, new_scratch_path(spark, "store"), bucket_bytes)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table from a Parquet file, a plain Parquet directory or a versioned table. It must exist."""
    table = ParquetStore(spark, folder).table(name)
    if any(table.folder.glob(_VERSION_GLOB)):
        return table.read()
    return spark.read.schema(table.schema.ddl).parquet(table.folder.path)


def open_archive(spark: SparkSession, folder: str, name: str) -> FetchTable | DataFrame:
    """Open a fetch table for page lookups: the indexed table if it is versioned, otherwise a plain Parquet scan."""
    table = ParquetStore(spark, folder).table(name)
    return table if table.versions() else read_table(spark, folder, name)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order of ``names``."""
    return [read_table(spark, folder, name) for name in names]
