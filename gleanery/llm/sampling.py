"""Bounded-size samples for fitting models and auditing search results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64


def bounded_sample(df: DataFrame, size: int, key: str) -> DataFrame:
    """Return up to ``size`` rows with the smallest hashes of the unique column ``key``.

    A plain top-k would send ``size`` rows from every task to a single partition, so hashes too large to plausibly
    be selected are filtered out first.
    """
    fraction = (2 * size + 100) / max(df.count(), 1)
    key_hash = shiftrightunsigned(xxhash64(key), 1)
    return df.where(key_hash <= fraction * 2.0**63).orderBy(key_hash).limit(size)
