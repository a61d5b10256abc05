"""Deduplicate, rank and filter rows by key. Inputs are reduced map-side, so hot keys do not skew the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, max_by, min_by, row_number, struct

SortColumns = Sequence[Column | str]


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: SortColumns, agg_func: Callable
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    if not value_cols:
        return rows.distinct()
    selected_row = agg_func(struct(*value_cols), struct(*order_by)).alias("_chosen")
    return rows.groupBy(*keys).agg(selected_row).select(*keys, "_chosen.*")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: SortColumns
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``. Nulls sort first."""
    return _deduplicate_by_key(rows, keys, order_by, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: SortColumns
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by``."""
    return _deduplicate_by_key(rows, keys, order_by, max_by)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: SortColumns,
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per key, ranked from 1. Spark keeps only ``n`` rows per key in each map task."""
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(f"`{rank_col}` <= {n:d}")


def count_per_key(rows: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Return the row count per key, in the column ``count_col``."""
    return rows.groupBy(*keys).agg(expr(f"count(*) AS `{count_col}`"))


def filter_new_rows(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``existing``, which may contain duplicate keys."""
    return batch.join(existing.select(*keys).distinct(), list(keys), "left_anti")


def union_records(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
