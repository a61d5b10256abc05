"""Sharded storage layout for fetch tables, which lets pages be joined without shuffling them.

Consecutively written pages share a shard ID (``SHELF``), and each has a position (``PLACE``) within its shard. Files
are bucketed by shard ID. Each task writes only a few shards, so writes need no shuffle and produce few files. A join on
the shard ID shuffles only the other side, and compares each page with the rows that reference its shard.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, xxhash64

from gleanery.sources.folders import Folder

SHELF, PLACE = "_shelf", "_place"
SHARD_COLUMNS_DDL = f"{SHELF} bigint, {PLACE} int"
ROWS_PER_SHARD = 1024
# A filter on seq lets the reader skip bodies only in whole Parquet pages, which hold 20,000 rows by default.
ROWS_PER_PARQUET_PAGE = 128


def assign_shards(pages: DataFrame, source_id: Column, row_id: Column) -> DataFrame:
    """Add the ``SHELF`` and ``PLACE`` columns. ``row_id`` must be unique within each ``source_id``."""
    shard_id = xxhash64(source_id, row_id - row_id % ROWS_PER_SHARD)
    return pages.withColumns(
        {SHELF: shard_id, PLACE: (row_id % ROWS_PER_SHARD).cast("int")}
    )


def assign_new_shards(pages: DataFrame) -> DataFrame:
    """Assign pages to new shards in input order. The result is nondeterministic, so write it before relying on it."""
    numbered_df = pages.withColumn(PLACE, monotonically_increasing_id())
    return assign_shards(numbered_df, lit(uuid.uuid4().hex), col(PLACE))


def write_shelves(pages: DataFrame, path: str, n_buckets: int) -> None:
    """Write sharded pages to a new directory, bucketed by shard ID. Any Parquet reader can read the output."""
    spark = pages.sparkSession
    options = {
        "path": Folder(spark, path).full_path(),
        "parquet.page.row.count.limit": ROWS_PER_PARQUET_PAGE,
    }
    with _temporary_table_name(spark) as name:
        pages.write.format("parquet").options(**options).bucketBy(
            n_buckets, SHELF
        ).sortBy("seq").saveAsTable(name)


def read_shards(
    spark: SparkSession, path: str, schema_ddl: str, n_buckets: int
) -> DataFrame:
    """Recursively read the sharded pages under ``path`` as a scan that Spark knows is bucketed by ``SHELF``."""
    location = Folder(spark, path).full_path().replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema_ddl}) USING parquet OPTIONS (recursiveFileLookup true) "
            f"CLUSTERED BY ({SHELF}) INTO {n_buckets:d} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing through its catalog. Dropping an external table leaves its files and scans intact.
    """
    name = f"gleanery_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
