"""Skew-resistant window operations (row numbers, running sums, lag and lead) over groups of any size.

A plain window sends each group to one task. Here the rows are first range-partitioned into slices of similar size,
so a large group spans many slices. Windows run within a slice, and only boundary rows or totals are exchanged
between slices. Results do not depend on the slice boundaries. The ordering must have no ties within a group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnull,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from gleanery.operators.keys import first_per_key, last_per_key
from gleanery.scratch import materialize

SLICE_COL = "_slice"


@dataclass(frozen=True)
class OrderedScan:
    """Window operations over rows grouped by ``keys`` and ordered by ``order_by``.

    Call :meth:`slice` once, then chain the other methods. Slices computed with at least one key remain valid for a
    scan that appends further keys.
    """

    keys: Sequence[str]
    order_by: Sequence[str]

    def slice(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows and add each row's partition id as ``SLICE_COL``."""
        return df.repartitionByRange(*self.keys, *self.order_by).withColumn(
            SLICE_COL, spark_partition_id()
        )

    def with_previous(
        self, sliced_df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add ``value`` from the previous row in the group, or null for the first row."""
        return self._with_neighbour(sliced_df, output_col, value, step=-1)

    def with_next(
        self, sliced_df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add ``value`` from the next row in the group, or null for the last row."""
        return self._with_neighbour(sliced_df, output_col, value, step=1)

    def with_running_sum(
        self, sliced_df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the running sum of ``value`` within the group, including the current row.

        The rows are materialized to pin their slice ids, then shuffled once. An offset row holding the total of
        the preceding slices is prepended to each slice.
        """
        df = materialize(sliced_df.withColumn(output_col, value))
        slice_totals = df.groupBy(*self.keys, SLICE_COL).agg(
            F.sum(output_col).alias(output_col)
        )
        cross_slice_window = Window.partitionBy(*self.keys, isnull(SLICE_COL)).orderBy(
            SLICE_COL
        )
        offsets = slice_totals.withColumn(
            output_col,
            F.sum(output_col).over(
                cross_slice_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        with_offsets = df.withColumn("_is_row", lit(True)).unionByName(
            offsets.dropna(subset=output_col), True
        )
        slice_window = Window.partitionBy(*self.keys, SLICE_COL).orderBy(
            "_is_row", *self.order_by
        )
        summed = with_offsets.withColumn(
            output_col,
            F.sum(output_col).over(
                slice_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        return summed.where("_is_row").drop("_is_row")

    def _with_neighbour(
        self, sliced_df: DataFrame, output_col: str, value: Column, step: int
    ) -> DataFrame:
        """Compute lag or lead by copying boundary rows into the group's adjacent slice. Rows are shuffled once."""
        df = materialize(sliced_df)
        select_boundary = first_per_key if step > 0 else last_per_key
        boundary_rows = select_boundary(
            self._near_cuts(df), [*self.keys, SLICE_COL], self.order_by
        )
        cross_slice_window = Window.partitionBy(*self.keys, isnull(SLICE_COL)).orderBy(
            SLICE_COL
        )
        overlap_rows = boundary_rows.withColumn(
            SLICE_COL, lag(SLICE_COL, step).over(cross_slice_window)
        ).dropna(subset=SLICE_COL)
        with_overlap = df.withColumn("_is_row", lit(True)).unionByName(
            overlap_rows, True
        )
        slice_window = Window.partitionBy(*self.keys, SLICE_COL).orderBy(*self.order_by)
        return (
            with_overlap.withColumn(output_col, lead(value, step).over(slice_window))
            .where("_is_row")
            .drop("_is_row")
        )

    def _near_cuts(self, df: DataFrame) -> DataFrame:
        """Keep rows whose first key is their slice's minimum or maximum. Only those groups can span slices."""
        if not self.keys:
            return df
        # A struct makes null keys comparable. The broadcast has at most one row per shuffle partition.
        key = struct(self.keys[0])
        bounds = df.groupBy(SLICE_COL).agg(
            F.min(key).alias("_low"), F.max(key).alias("_high")
        )
        is_boundary_key = (key == col("_low")) | (key == col("_high"))
        return (
            df.join(broadcast(bounds), SLICE_COL)
            .where(is_boundary_key)
            .drop("_low", "_high")
        )


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers within each group. If ``keys`` is empty, the whole table is one group."""
    scan = OrderedScan(keys, order_by)
    return scan.with_running_sum(scan.slice(df), output_col, lit(1)).drop(SLICE_COL)
