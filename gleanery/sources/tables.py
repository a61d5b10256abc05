"""Storage-agnostic interfaces and helpers for reading and loading tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from gleanery.operators.bloom import might_contain
from gleanery.operators.keys import first_per_key, filter_new_rows
from gleanery.operators.skew import skew_join
from gleanery.schemas import TableSchema
from gleanery.scratch import materialize_with_metrics

LARGE_TABLE_BYTES = 2**30


class IdAllocation(NamedTuple):
    """A batch's new IDs in ``column``, all greater than ``above``, the maximum ID that its writer found in use."""

    column: str
    above: int

    def shift(self, max_id: int | None) -> int:
        """Return the offset to add to the batch's IDs, given that the table's maximum ID is now ``max_id``."""
        return 0 if max_id is None else max(max_id - self.above, 0)


class Table(ABC):
    """A table that supports scans, key lookups and appends from any number of concurrent jobs.

    Writes are atomic and applied exactly once, even if tasks are retried.
    """

    schema: TableSchema
    generated: frozenset[str] = frozenset()
    """Columns whose values are generated by the table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all rows. A table that has never been written is empty."""

    @abstractmethod
    def near(
        self, batch: DataFrame, keys: Sequence[str], columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return a superset of the rows whose ``keys`` occur in ``batch``. Join with this instead of the full table.

        The cost is roughly proportional to the batch size if one of the keys is in the schema's ``lookups``. This call
        may evaluate ``batch``, so it should be cheap to compute. ``columns`` defaults to all columns.
        """

    @abstractmethod
    def highest(self, column: str) -> int | None:
        """Return the maximum value of a ``bigint`` column without scanning the rows."""

    @abstractmethod
    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` by column name, keeping duplicates, and return the stored rows. Create the table if needed."""

    @abstractmethod
    def append_unseen(
        self, df: DataFrame, keys: Sequence[str], allocation: IdAllocation | None = None
    ) -> DataFrame:
        """Like :meth:`append`, but only for rows whose ``keys`` are not in the table at commit time.

        Keys must be unique within ``df``, except that keys containing a null never conflict. If a concurrent writer has
        used IDs from ``allocation`` by then, all of the batch's IDs are shifted past them.
        """

    def lookup(self, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return exactly the rows whose ``keys`` occur in ``batch``, preserving any stored duplicates."""
        keys_df = self.schema.with_key_types(batch, keys).select(*keys).distinct()
        return skew_join(self.near(batch, keys), keys_df, keys, "left_semi").select(
            *self.schema.columns
        )

    def where_equal(self, column: str, value: object) -> DataFrame:
        """See :func:`scan_where`."""
        return scan_where(self.read(), column, value)


class Store(ABC):
    """A set of named tables."""

    spark: SparkSession

    @abstractmethod
    def table(self, name: str, schema: TableSchema | None = None) -> Table:
        """Return the named table. ``schema`` is required only if :mod:`gleanery.schemas` does not declare it."""

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    @abstractmethod
    def merge_small_versions(self) -> None:
        """Compact small writes in the tables opened through this store to keep lookups fast. The data is unchanged."""


def scan_where(source: Table | DataFrame, column: str, value: object) -> DataFrame:
    """Return the rows where ``column`` exactly equals ``value``, pushing the filter down to the reader or database.

    For a database table, pass the :class:`Table` rather than its DataFrame: only the table knows the collation rules.
    """
    if isinstance(source, Table):
        return source.where_equal(column, value)
    return source.where(col(column) == lit(value))


def prune_by_batch_keys(
    table_df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter the ``table_df`` scan to rows whose ``keys`` occur in ``batch``, plus a few Bloom filter false positives.

    Files outside the batch's min/max range of the first key are skipped, which helps if that key increases over time.
    """
    aggregates = {"n": count("*"), "least": F.min(keys[0]), "greatest": F.max(keys[0])}
    keys_df, metrics = materialize_with_metrics(
        batch.select(*keys).distinct(), **aggregates
    )
    in_range = col(keys[0]).between(lit(metrics["least"]), lit(metrics["greatest"]))
    return table_df.where(in_range & might_contain(keys_df, metrics["n"], keys))


def filter_absent_rows(
    table: Table, df: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Return the rows of ``df`` whose key is not currently in the table. ``df`` may be evaluated twice."""
    keys = list(keys or table.schema.keys)
    return filter_new_rows(
        table.schema.with_key_types(df, keys), table.near(df, keys, columns=keys), keys
    )


def insert_if_absent(
    df: DataFrame,
    table: Table,
    keys: Sequence[str] | None = None,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Insert the first row of ``df`` for each key that is not in the table, and return the inserted rows.

    Existing rows are never updated, so reloading a batch is idempotent, and keys inserted by a concurrent writer are
    skipped. As with a unique index, keys containing a null never conflict. ``keys`` defaults to the table's key
    columns. Without ``order_by``, rows with the same key are assumed to be interchangeable.
    """
    keys = list(keys or table.schema.keys)
    if not keys:
        raise ValueError(
            "The table has no key; name the key columns, or append instead."
        )
    df = table.schema.with_key_types(df, keys)

    def deduplicate(keyed_df: DataFrame) -> DataFrame:
        return (
            first_per_key(keyed_df, keys, order_by)
            if order_by
            else keyed_df.dropDuplicates(keys)
        )

    nullable_keys = [key for key in keys if key not in table.schema.required]
    if not nullable_keys:
        return table.append_unseen(deduplicate(df), keys)
    has_null_key = expr(" OR ".join(f"`{key}` IS NULL" for key in nullable_keys))
    return table.append_unseen(
        deduplicate(df.where(~has_null_key)).unionByName(df.where(has_null_key)), keys
    )
