"""Scan pruning for reading selected response bodies from an archive of any size.

Fetches are selected by a scan of the narrow columns that also records each row's source file. Bodies are then read
with three levels of pruning: only those files are opened; ``seq`` range predicates let the reader skip row groups
and Parquet pages; and a Bloom filter drops nearly all remaining unselected rows at the scan. The archive needs no
index or special layout, though the ranges skip more data the better it is clustered by ``seq``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    lit,
    percentile_approx,
    xxhash64,
)

from gleanery.operators.bloom import KEYS_PER_WORD, MAX_WORDS
from gleanery.operators.fetches import prefilter_fetches
from gleanery.operators.keys import union_records
from gleanery.scratch import materialize, materialize_with_metrics
from gleanery.sources.folders import is_file_scan

FILE_HASH_COL = "_file"
MAX_RANGES = 128
MAX_LISTED_FILES = 50_000
# The key capacity of a maximum-size Bloom filter.
FETCHES_PER_WAVE = KEYS_PER_WORD * MAX_WORDS
_NUM_CELLS = 4096


def with_file_hash(pages: DataFrame) -> DataFrame:
    """Add ``FILE_HASH_COL``: a hash of each row's source file path, or 0 if ``pages`` is not a plain file scan."""
    if FILE_HASH_COL in pages.columns:
        return pages
    return pages.withColumn(
        FILE_HASH_COL,
        (
            xxhash64("_metadata.file_path")
            if is_file_scan(pages)
            else lit(0).cast("bigint")
        ),
    )


@dataclass(frozen=True)
class FetchSelection:
    """Selected fetches and the statistics used to prune scans for them.

    Each row of ``rows`` references a fetch by ``seq`` and ``FILE_HASH_COL``, or has nulls if it references none.
    """

    rows: DataFrame
    n_fetches: int
    files: Sequence[int]
    low: int | None
    high: int | None

    @classmethod
    def of(cls, selected_df: DataFrame) -> FetchSelection:
        """Materialize ``selected_df``. Only distinct file hashes are collected; Spark already lists those files."""
        rows, metrics = materialize_with_metrics(
            selected_df,
            n_fetches=count("seq"),
            files=collect_set(FILE_HASH_COL),
            low=F.min("seq"),
            high=F.max("seq"),
        )
        return cls(rows, **metrics)

    def ranges(self) -> list[tuple[int, int]]:
        """Return at most ``MAX_RANGES`` ranges that cover every selected ``seq`` and exclude the widest gaps."""
        if not self.n_fetches:
            return []
        bucket = expr(f"seq div {(self.high - self.low) // _NUM_CELLS + 1}")
        bucket_bounds = (
            self.rows.where("seq IS NOT NULL")
            .groupBy(bucket)
            .agg(F.min("seq"), F.max("seq"))
        )
        spans = sorted((low, high) for _, low, high in bucket_bounds.collect())
        gaps = sorted(
            ((left[1], right[0]) for left, right in pairwise(spans)),
            key=lambda gap: gap[0] - gap[1],
        )
        endpoints = [
            self.low,
            *sorted(endpoint for gap in gaps[: MAX_RANGES - 1] for endpoint in gap),
            self.high,
        ]
        return list(zip(endpoints[::2], endpoints[1::2]))

    def surroundings(self, pages: DataFrame) -> DataFrame:
        """Add ``FILE_HASH_COL`` and prune ``pages`` to the files and ``seq`` ranges of the selected fetches."""
        pages = with_file_hash(pages)
        if not self.n_fetches:
            return pages.limit(0)
        if len(self.files) <= MAX_LISTED_FILES:
            pages = pages.where(
                f"{FILE_HASH_COL} IN ({', '.join(f'{file_hash}L' for file_hash in self.files)})"
            )
        return pages.where(
            " OR ".join(
                f"(seq >= {low}L AND seq <= {high}L)" for low, high in self.ranges()
            )
        )

    def parse(
        self, pages: DataFrame, parser: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``parser`` to the selected pages without shuffling their bodies.

        The result may include a few false positives, so callers must follow up with an exact join.
        """

        def parse_batch(batch: FetchSelection) -> DataFrame:
            return parser(
                prefilter_fetches(
                    batch.surroundings(pages).drop(FILE_HASH_COL),
                    batch.rows,
                    batch.n_fetches,
                )
            )

        if self.n_fetches <= FETCHES_PER_WAVE:
            return parse_batch(self)
        return union_records(
            *(materialize(parse_batch(batch)) for batch in self._waves())
        )

    def _waves(self) -> list[FetchSelection]:
        """Split the selection into batches by ``seq`` range, each small enough for one Bloom filter."""
        n_batches = math.ceil(self.n_fetches / FETCHES_PER_WAVE)
        fetches = self.rows.select("seq", FILE_HASH_COL)
        quantiles = [i / n_batches for i in range(1, n_batches)]
        split_points = fetches.agg(
            percentile_approx("seq", quantiles, 100 * n_batches)
        ).first()[0]
        starts = sorted(
            {
                self.low,
                *(point for point in split_points if self.low < point <= self.high),
            }
        )
        ends = [*(start - 1 for start in starts[1:]), self.high]
        return [
            FetchSelection.of(fetches.where(col("seq").between(start, end)))
            for start, end in zip(starts, ends)
        ]
