"""Parquet directories hash-partitioned on a column, so that a key lookup reads only a few files.

Bucket counts are powers of two, so each bucket of a larger directory maps to exactly one bucket of a smaller one. A
batch's bucket IDs therefore only need to be computed once, using the largest bucket count among the directories read.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from gleanery.scratch import materialize_with_metrics
from gleanery.sources.folders import Folder

_BUCKET_COL = "key_bucket"


def compute_bucket_count(n_bytes: int, bucket_bytes: int) -> int:
    """Return the smallest power-of-two bucket count that keeps the average bucket size within ``bucket_bytes``."""
    return 2 ** (max(n_bytes - 1, 0) // bucket_bytes).bit_length()


def write(df: DataFrame, column: str, n_buckets: int, path: str) -> None:
    """Write ``df`` to a new bucketed directory. Unlike repartition, rebalance splits a skewed bucket across tasks."""
    bucketed_df = df.withColumn(_BUCKET_COL, _bucket_id(column, n_buckets)).hint(
        "rebalance", _BUCKET_COL
    )
    bucketed_df.sortWithinPartitions(_BUCKET_COL, column).write.partitionBy(
        _BUCKET_COL
    ).parquet(path)


def find_touched_buckets(
    batch: DataFrame, column: str, n_buckets: int
) -> tuple[DataFrame, list[int]]:
    """Deduplicate and materialize ``batch``, and return it with the IDs of the buckets its ``column`` hashes to."""
    batch, metrics = materialize_with_metrics(
        batch.distinct(), buckets=collect_set(_bucket_id(column, n_buckets))
    )
    return batch, metrics["buckets"]


def get_bucket_paths(
    spark: SparkSession, path: str, n_buckets: int, bucket_ids: Collection[int]
) -> list[str]:
    """Return the existing partition directories for ``bucket_ids``, or ``path`` itself if most buckets are needed."""
    target_ids = {bucket % n_buckets for bucket in bucket_ids}
    if 2 * len(target_ids) > n_buckets:
        return [path]
    bucket_paths = (f"{path}/{_BUCKET_COL}={bucket}" for bucket in sorted(target_ids))
    return [folder for folder in bucket_paths if Folder(spark, folder).exists()]


def _bucket_id(column: str, n_buckets: int) -> Column:
    return pmod(xxhash64(column), lit(n_buckets))
