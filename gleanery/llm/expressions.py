"""Helpers for building column expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it on every use."""
    return transform(array(value), lambda bound: body(bound))[0]


def cumulative_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty integer array.

    Appending to an array copies it, so the sums are computed in blocks to avoid quadratic time on long arrays.
    """

    def scan(numbers: Column, initial: Column) -> Column:
        return aggregate(
            numbers,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_into_blocks(numbers: Column) -> Column:
        block_starts = sequence(lit(1), size(numbers), lit(_BLOCK_SIZE))
        return transform(
            block_starts, lambda start: F.slice(numbers, start, _BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        offsets = scan(
            transform(
                blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
            ),
            lit(0),
        )
        return zip_with(
            blocks,
            F.slice(offsets, 1, size(blocks)),
            lambda block, offset: F.slice(scan(block, offset), 2, _BLOCK_SIZE),
        )

    return flatten(let(let(values, split_into_blocks), scan_blocks))
