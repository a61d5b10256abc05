"""Join and partitioning helpers for skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from gleanery.scratch import materialize_with_metrics
from gleanery.sources.folders import input_bytes

MAX_BROADCAST_ROWS = 2_000_000
# Spark does not create input splits smaller than this, even though one such split holds thousands of texts.
MIN_SPLIT_BYTES = 4 * 2**20
# Parsing this much compressed text takes about as long as launching a task.
MIN_TASK_BYTES = 2**17
# A task can sort and group the tokens of this much text in memory, where they take about 100x the text size.
TEXT_BYTES_PER_TASK = 4 * 2**20
# Uncompressed prose rarely exceeds this multiple of its size on disk.
TEXT_COMPRESSION_RATIO = 4


def skew_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed join only if neither of its shuffles is shared. Next to an aggregation on the same key,
    such as when joining rows to their group size, the join shares a shuffle and leaves the hot key in one task.
    Adding a redundant join column derived from the key prevents this. In outer, semi and anti joins only
    ``left_df`` is split, so ``right_df`` should be unique on ``keys``.
    """
    key_hash = expr(f"hash(CAST(`{keys[0]}` AS STRING))")
    left = left_df.withColumn("_key", key_hash)
    right = right_df.withColumn("_key", key_hash)
    return left.join(right, [*keys, "_key"], how).drop("_key")


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` is within ``MAX_BROADCAST_ROWS``. Assumes a few numeric columns."""
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def fits_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` fit within the session's auto-broadcast join threshold."""
    return input_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions, for rows that are small but expensive to process.

    The explicit partition count stops AQE from coalescing partitions based on their size in bytes.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def repartition_by_text_size(docs: DataFrame) -> DataFrame:
    """Repartition by ``doc_id`` so that each task gets at most about ``TEXT_BYTES_PER_TASK`` of ``text``.

    Unless they all fit in one task, the documents are materialized and measured first. Directly after a grouping by
    ``doc_id``, Spark may drop the repartition as redundant and coalesce the partitions by their compressed size.
    """
    total_text_bytes = expr("coalesce(sum(octet_length(text)), 0)")
    is_small_input = (
        0 < input_bytes(docs) * TEXT_COMPRESSION_RATIO <= TEXT_BYTES_PER_TASK
    )
    # Duplicates compress extremely well, so small files can still hold a lot of text.
    if is_small_input and docs.agg(total_text_bytes).first()[0] <= TEXT_BYTES_PER_TASK:
        return repartition_by_keys(docs, "doc_id")
    docs, metrics = materialize_with_metrics(docs, n_bytes=total_text_bytes)
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    return docs.repartition(
        max(n_cores, metrics["n_bytes"] // TEXT_BYTES_PER_TASK + 1), "doc_id"
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's ``spark.sql.shuffle.partitions`` setting."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a table too small to give each core an input split. Parsing costs far more than the shuffle."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = 0 if df.isStreaming else input_bytes(df)
    if 2 * MIN_TASK_BYTES <= n_bytes < n_cores * MIN_SPLIT_BYTES:
        return df.repartition(min(n_cores, n_bytes // MIN_TASK_BYTES))
    return df
