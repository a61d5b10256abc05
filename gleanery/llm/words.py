"""Finding and hashing the words of many texts at once, inside a task."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gleanery.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    from_binary,
    ranges,
    find_run_starts,
    mix64,
    to_binary,
)

WORD_REGEX = r"[^\x20\x09-\x0D]+"
"""A word is a run of anything but ASCII white space."""

SLICE_BYTES = 2**19
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def text_slices(
    batches: Iterable[pa.RecordBatch], n_bytes: int = SLICE_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into slices with about ``n_bytes`` of ``column``, so that working arrays stay small."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy())
        cuts = [*find_run_starts(ends // n_bytes), len(batch)]
        yield from (batch.slice(start, end - start) for start, end in pairwise(cuts))


def plain(texts: pa.Array) -> pa.Array:
    """Texts without nulls in lower case, with spaces in place of ASCII punctuation."""
    content, sizes = from_binary(pc.utf8_lower(texts), np.uint8)
    spaced = np.frombuffer(content.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8)
    return to_binary(spaced, sizes).view(pa.string())


def read_uint64_prefixes(
    padded: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """The first eight bytes of each span as one number, filled up with zeros. ``padded`` must reach that far."""
    at_every_byte = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    return at_every_byte[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


class TokenizedTexts:
    """The words of some texts, in order. A null text has none. Lines end at ``\\n``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        content, sizes = from_binary(texts.fill_null(""), np.uint8)
        parts = [
            content[start:end]
            for start, end in pairwise(counts_to_offsets(sizes).tolist())
        ]
        self._bytes = np.frombuffer(b"\n".join([*parts, b" " * 8]), np.uint8)
        self._text_bounds = counts_to_offsets(sizes + 1)
        in_word = (self._bytes != 32) & (self._bytes - np.uint8(9) > 4)
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self._starts = edges[::2].copy()
        self._lengths = edges[1::2] - edges[::2]

    @cached_property
    def per_text(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(np.searchsorted(self._starts, self._text_bounds))

    @cached_property
    def per_line(self) -> np.ndarray:
        """The number of words in each line of each text."""
        return np.diff(np.searchsorted(self._starts, self._line_ends), prepend=0)

    @cached_property
    def lines_per_text(self) -> np.ndarray:
        """The number of lines in each text, which is at least one."""
        return np.diff(np.searchsorted(self._line_ends, self._text_bounds))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        sums = (
            read_uint64_prefixes(self._bytes, self._starts, self._lengths)
            + self._lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long = np.flatnonzero(self._lengths > 8)
        if len(long):
            n_more = (self._lengths[long] - 1) >> 3
            word = np.repeat(long, n_more)
            skipped = ranges(1, n_more) << 3
            more = read_uint64_prefixes(
                self._bytes, self._starts[word] + skipped, self._lengths[word] - skipped
            )
            sums[long] += np.add.reduceat(
                mix64(more + skipped.view(np.uint64) * GOLDEN_GAMMA),
                counts_to_offsets(n_more)[:-1],
            )
        return mix64(sums)

    def stem_hashes(self, n_bytes: int) -> np.ndarray:
        """A hash of each word's first bytes, at most eight. A word no longer than that gets its own hash."""
        lengths = np.minimum(self._lengths, n_bytes)
        return mix64(
            read_uint64_prefixes(self._bytes, self._starts, lengths)
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )

    def window_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash of each run of ``width`` words within a text, and the number of the word that it begins with."""
        first = ranges(
            counts_to_offsets(self.per_text)[:-1],
            np.maximum(self.per_text - width + 1, 0),
        )
        rolled = self.hashes.copy()
        for step in range(1, width):
            rolled *= GOLDEN_GAMMA
            rolled[:-step] += self.hashes[step:]
        return mix64(rolled[first]), first

    @cached_property
    def _line_ends(self) -> np.ndarray:
        return np.flatnonzero(self._bytes == ord("\n"))
