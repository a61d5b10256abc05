"""Sequence packing: pack documents into fixed-length training sequences by exact fit, then best-fit decreasing.

The packing plan is computed from the histogram of piece lengths, which has at most ``capacity`` entries regardless of
corpus size. Each piece is then assigned a position based on its rank among the pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id

from gleanery.llm.arrays import parent_indices, ranges, to_binary
from gleanery.llm.documents import select_texts
from gleanery.llm.tokens import Encoder
from gleanery.llm.words import text_slices
from gleanery.operators.ordering import add_row_numbers
from gleanery.scratch import materialize
from gleanery.session import broadcast_with_code

Layout = tuple[Counter, int]
"""The piece count per length in one sequence, and the number of sequences that use this layout."""

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "n_pieces",
    "first_sequence",
    "n_sequences",
    "first_offset",
)


def pack_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Pack all tokens into sequences of at most ``capacity`` tokens, heuristically minimizing the sequence count.

    Each document is encoded with the tokenizer at ``tokenizer_path`` and terminated with ``end_id``. Only documents
    longer than ``capacity`` are split, into full sequences plus a remainder. Returns one row per piece: ``doc_id``,
    ``piece`` (zero-based), ``start`` (within the document), ``length``, ``ids`` (little-endian uint32),
    ``sequence_id`` (zero-based) and ``offset`` (within the sequence).

    Null or empty text is encoded as just ``end_id``. Rows are not deduplicated, and null ids are preserved. Pieces of
    equal length are assigned in ``doc_id`` order. Other columns are ignored, and empty input returns no rows.
    """
    pieces = materialize(
        _split_documents(documents, Encoder(tokenizer_path, end_id), capacity),
        compression="zstd",
    )
    counts = np.zeros(capacity + 1, np.int64)
    for length, n_pieces in pieces.groupBy("length").count().collect():
        counts[length] = n_pieces
    slots = documents.sparkSession.createDataFrame(_slots(plan_layouts(counts)))

    ranked = add_row_numbers(
        pieces.select("length", "doc_id", "key"), ["length"], ["doc_id", "key"], "rank"
    )
    candidates = ranked.join(broadcast(slots), "length").withColumn(
        "seat", expr("rank - first_rank")
    )
    assignments = candidates.where("seat >= 0 AND seat < n_pieces").selectExpr(
        "key",
        "first_sequence + seat % n_sequences AS sequence_id",
        "first_offset + seat DIV n_sequences * length AS offset",
    )
    return pieces.join(assignments.hint("shuffle_hash"), "key").drop("key")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids``, ``doc_ids`` and ``offsets``, in order."""
    sorted_parts = expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS parts"
    )
    grouped = pieces.groupBy("sequence_id").agg(sorted_parts)
    return grouped.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, part) -> concat(joined, part)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _split_documents(
    documents: DataFrame, encoder: Encoder, capacity: int
) -> DataFrame:
    encoder_bc = broadcast_with_code(documents.sparkSession, encoder)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            token_ids, n_tokens = encoder_bc.value.encode(batch["text"])
            n_pieces = -(-n_tokens // capacity)
            doc_idx = parent_indices(n_pieces)
            piece_idx = ranges(0, n_pieces)
            lengths = np.minimum(n_tokens[doc_idx] - piece_idx * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": to_binary(token_ids, lengths),
                }
            )

    pieces = select_texts(documents).mapInArrow(
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )
    return pieces.withColumn("key", monotonically_increasing_id())


def plan_layouts(counts: np.ndarray) -> list[Layout]:
    """Plan layouts that pack ``counts[length]`` pieces of each length into sequences of ``len(counts) - 1`` tokens.

    Each sequence starts with the longest remaining piece and is completed by up to three pieces that fill the free
    space exactly. If there are none, the longest piece that fits is added and the search repeats. The layout is then
    reused as often as the counts allow. Pieces from underfilled layouts are repacked with best-fit decreasing at the
    end.
    """
    capacity = len(counts) - 1
    inventory = _PieceInventory(counts)
    exact_layouts, residual = [], Counter()
    while inventory.longest(capacity):
        lengths, free_space = Counter(), capacity
        while selected := (
            lengths and inventory.complement(free_space)
        ) or inventory.longest(free_space):
            for length in selected:
                inventory.take(length, 1)
            lengths.update(selected)
            free_space -= sum(selected)
        n_extra_copies = min(
            int(inventory.counts[length]) // n for length, n in lengths.items()
        )
        for length, n in lengths.items():
            inventory.take(length, n * n_extra_copies)
        if free_space:
            residual.update(
                {length: n * (n_extra_copies + 1) for length, n in lengths.items()}
            )
        else:
            exact_layouts.append((lengths, n_extra_copies + 1))
    return exact_layouts + best_fit_decreasing(residual, capacity)


def best_fit_decreasing(counts: Counter, capacity: int) -> list[Layout]:
    """Run best-fit decreasing bin packing, updating sequences with identical layouts in bulk."""
    bins: list[tuple[int, Counter, int]] = []

    def get_free_space(entry):
        return entry[0]

    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            best_idx = bisect_left(bins, length, key=get_free_space)
            free_space, lengths, n_open = (
                bins.pop(best_idx)
                if best_idx < len(bins)
                else (capacity, Counter(), n_remaining)
            )
            n_per_bin = min(free_space // length, n_remaining)
            n_filled = min(n_open, n_remaining // n_per_bin)
            insort(
                bins,
                (
                    free_space - n_per_bin * length,
                    lengths + Counter({length: n_per_bin}),
                    n_filled,
                ),
                key=get_free_space,
            )
            if lengths and n_filled < n_open:
                insort(
                    bins, (free_space, lengths, n_open - n_filled), key=get_free_space
                )
            n_remaining -= n_per_bin * n_filled
    return [(lengths, n_sequences) for _, lengths, n_sequences in bins]


class _PieceInventory:
    """Remaining piece counts, with an index of the sums reachable from one, two or three available lengths."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.copy()
        self._singles = (counts > 0).astype(np.int64)
        self._pairs = np.convolve(self._singles, self._singles)[: len(counts)]
        self._triples = np.convolve(self._pairs, self._singles)[: len(counts)]

    def longest(self, free_space: int) -> list[int]:
        """Return the longest available length that fits as a one-element list, or an empty list if none does."""
        return np.flatnonzero(self._singles[: free_space + 1])[-1:].tolist()

    def complement(self, free_space: int) -> list[int]:
        """Return the fewest lengths (at most three) that sum to ``free_space``.

        Short pieces are saved for later where possible, since they fit anywhere.
        """
        if self._singles[free_space]:
            return [free_space]
        if self._pairs[free_space] and (pair := self._pair(free_space)):
            return pair
        if self._triples[free_space]:
            candidates = np.arange(free_space // 3, 0, -1)
            for third in candidates[
                self._singles[candidates] * self._pairs[free_space - candidates] > 0
            ].tolist():
                if pair := self._pair(free_space - third, third):
                    return [*pair, third]
        return []

    def take(self, length: int, n_pieces: int) -> None:
        """Remove ``n_pieces`` pieces of ``length``, updating the sum index if that length is exhausted."""
        self.counts[length] -= n_pieces
        if n_pieces and not self.counts[length]:
            self._singles[length] = 0
            one_hot = np.zeros_like(self._singles)
            one_hot[length] = 1

            def shift_by_length(sums: np.ndarray) -> np.ndarray:
                return np.concatenate([np.zeros(length, np.int64), sums[:-length]])

            self._pairs -= shift_by_length(2 * self._singles + one_hot)
            self._triples -= shift_by_length(
                3 * self._pairs + shift_by_length(3 * self._singles + one_hot)
            )

    def _pair(self, total: int, reserved_length: int = 0) -> list[int]:
        short = np.arange(total // 2, 0, -1)
        long = total - short
        n_short, n_long = (
            self.counts[lengths] - (lengths == reserved_length)
            for lengths in (short, long)
        )
        feasible = np.flatnonzero((n_short > (short == long)) & (n_long > 0))
        return (
            [int(long[feasible[0]]), int(short[feasible[0]])] if len(feasible) else []
        )


def _slots(layouts: list[Layout]) -> pa.Table:
    """Build a lookup table with one row per layout and length, mapping a range of ranks to sequences and offsets."""
    slots = []
    n_assigned = Counter()
    first_sequence = 0
    for lengths, n_sequences in layouts:
        offset = 0
        for length, n_per_sequence in lengths.items():
            slots.append(
                (
                    length,
                    n_assigned[length] + 1,
                    n_per_sequence * n_sequences,
                    first_sequence,
                    n_sequences,
                    offset,
                )
            )
            n_assigned[length] += n_per_sequence * n_sequences
            offset += n_per_sequence * length
        first_sequence += n_sequences
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )
