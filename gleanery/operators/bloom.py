"""Bloom filters from built-in expressions, for choosing rows at the scan instead of shuffling them into a join.

All bits of a key lie in one 64-bit word, so a lookup reads one array element (Putze, Sanders and Singler, "Cache-,
hash- and space-efficient Bloom filters", 2007). Keys are given as 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    call_function,
    count,
    expr,
    first,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from gleanery.operators.keys import count_per_key
from gleanery.scratch import materialize_counted

KEYS_PER_WORD = 4
BITS_PER_KEY = 5
MAX_WORDS = 2**21


@dataclass(frozen=True)
class BloomFilter:
    """The size of a filter. About one absent key in 200 passes, and more once the filter is at its 16 MB."""

    n_words: int

    @classmethod
    def sized_for(cls, n_keys: int) -> BloomFilter:
        return cls(min(MAX_WORDS, max(1, math.ceil(n_keys / KEYS_PER_WORD))))

    def build(self, rows: DataFrame, digest: Column) -> DataFrame:
        """One row with the array of ``words`` that holds ``digest`` of all ``rows``."""
        blank = rows.sparkSession.range(self.n_words, numPartitions=1).selectExpr(
            "int(id) AS place", "0L AS bits"
        )
        marks = blank.union(rows.select(self._place(digest), _bit_mask(digest)))
        words = marks.groupBy("place").agg(expr("bit_or(bits) AS bits"))
        return words.agg(
            expr("sort_array(collect_list(struct(place, bits))).bits AS words")
        )

    def holds(self, words: Column, digest: Column) -> Column:
        """True for every key that ``words`` was built from, and for few others."""
        return (
            _bit_mask(digest).bitwiseAND(bitwise_not(words[self._place(digest)])) == 0
        )

    def _place(self, digest: Column) -> Column:
        return (shiftrightunsigned(digest, 6 * BITS_PER_KEY) % self.n_words).cast("int")


def _bit_mask(digest: Column) -> Column:
    places = (
        shiftrightunsigned(digest, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), place) for place in places
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def might_contain(wanted: DataFrame, n_wanted: int, keys: Sequence[str]) -> Column:
    """A condition that holds for every row whose ``keys`` occur in ``wanted``, with equal types, and for few others."""
    bloom = BloomFilter.sized_for(n_wanted)
    digest = xxhash64(*keys)
    return bloom.holds(bloom.build(wanted, digest).scalar(), digest)


def deduplicate_with_counts(rows: DataFrame, key: str) -> DataFrame:
    """One of the rows under each ``key``, which are all alike, with their number as ``copies``.

    For wide rows that are cheap to read again: only the keys are shuffled, and the rows that have copies.
    """
    copied, n_copied = materialize_counted(
        count_per_key(rows, [key], "copies").where("copies > 1")
    )
    if not n_copied:
        return rows.selectExpr("*", "1L AS copies")
    suspect = might_contain(copied, n_copied, [key])
    others = struct(*rows.drop(key).columns)
    merged = (
        rows.where(suspect)
        .groupBy(key)
        .agg(first(others).alias("row"), count("*").alias("copies"))
    )
    return (
        rows.where(~suspect)
        .selectExpr("*", "1L AS copies")
        .unionByName(merged.select(key, "row.*", "copies"))
    )
