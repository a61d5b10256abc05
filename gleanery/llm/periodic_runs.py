"""Detection of periodic runs (tandem repeats of words) using maximal pairs.

Two positions form a maximal pair if their preceding words differ; the pair's depth is the length of their longest
common prefix (LCP) in words. If they are ``q`` apart, the text has period ``q`` from the first position to the end of
the second match, and that span cannot be extended in either direction. Pairs whose distance is small enough relative
to their depth therefore correspond directly to runs.

Pairs are enumerated bottom-up over the LCP intervals of the suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004). Each
interval groups its positions by preceding word, and merging two children pairs up groups with different words. Groups
are bucketed by position so that distant positions are never compared, and children are merged small-to-large.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gleanery.llm.arrays import counts_to_offsets, parent_indices
from gleanery.llm.documents import select_texts
from gleanery.llm.suffixes import build_lcp_array, build_suffix_array
from gleanery.llm.words import text_slices

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_dropped bigint, "
    "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
)
# Positions are re-bucketed once the bucket width exceeds this multiple of the maximum pair distance.
_MAX_SLACK = 8


@dataclass(frozen=True)
class RepetitionConfig:
    """Thresholds for a run: at least ``min_length`` words and at least ``min_repeats`` repetitions of its period."""

    min_length: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_length < 1 or self.min_repeats < 2:
            raise ValueError("A run has words, and holds its period at least twice.")

    @property
    def min_depth(self) -> int:
        """The minimum depth at which a maximal pair can qualify as a run."""
        return min(
            max(self.min_length, self.min_repeats * q) - q
            for q in range(1, self.min_length + 1)
        )


def find_periodic_runs(
    documents: DataFrame, config: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Find the periodic runs in each document and collapse each run to a single period.

    Returns ``doc_id``, ``n_words``, ``n_dropped``, ``runs`` and the ``collapsed`` text for each row.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Each run has a ``start``, a ``length``
    and its smallest ``period``, and cannot be extended in either direction. Runs may overlap or nest, and are sorted
    by start, then period. A word is dropped if it falls after the first period of any run; the remaining words are
    joined with single spaces.

    Null text is treated as empty: it has no runs and collapses to ``''``. Texts are never truncated; processing takes
    about ``n log n`` steps and 100 bytes of memory per word. Rows are processed independently with no shuffle, so
    duplicate rows and null ids are preserved. Other columns are ignored, and empty input returns no rows.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_find_runs_in_batch(batch, config) for batch in text_slices(batches))

    return select_texts(documents).mapInArrow(process_partition, _RESULT_SCHEMA)


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Summarize each row of :func:`find_periodic_runs`: ``n_runs``, the longest run, and hashes of the runs and text.

    Ties for the longest run are broken by earliest start, then smallest period. Its columns are null if there are no
    runs. ``exponent_milli`` is its number of repetitions (length / period), in thousandths.
    """
    longest = expr(
        "array_min(transform(runs, r -> struct(-r.length, r.start, r.period, r AS run))).run"
    )
    return runs_df.withColumn("longest", longest).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        *(f"longest.{name}" for name in _RUN_FIELDS),
        "1000 * longest.length div longest.period AS exponent_milli",
        r"""sha2(array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), ''), 256)
            AS runs_sha256""",
        "sha2(collapsed, 256) AS collapsed_sha256",
        "n_words",
        "n_dropped",
    )


def _find_runs_in_batch(
    batch: pa.RecordBatch, config: RepetitionConfig
) -> pa.RecordBatch:
    """Find runs in a batch by concatenating its texts, each with a disjoint symbol range and a trailing sentinel."""
    tokens = pc.ascii_split_whitespace(batch["text"])
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    doc_idx = parent_indices(pc.list_value_length(tokens).to_numpy())[
        is_word.to_numpy(zero_copy_only=False)
    ]
    n_words = np.bincount(doc_idx, minlength=len(batch))
    encoded = words.dictionary_encode()
    symbols = parent_indices(n_words + 1) * (len(encoded.dictionary) + 1)
    positions = np.arange(len(words)) + doc_idx
    symbols[positions] += encoded.indices.to_numpy() + 1

    start, length, period = find_runs_in_symbols(symbols, config).T
    coverage_deltas = np.bincount(start + period, minlength=len(symbols)) - np.bincount(
        start + length, minlength=len(symbols)
    )
    keep_mask = np.cumsum(coverage_deltas)[positions] == 0
    n_kept = np.bincount(doc_idx[keep_mask], minlength=len(batch))
    kept_words = pa.ListArray.from_arrays(
        counts_to_offsets(n_kept), words.filter(keep_mask)
    )
    collapsed = pc.binary_join(kept_words, pa.scalar(" ", words.type))

    doc_offsets = counts_to_offsets(n_words + 1)
    run_offsets = np.searchsorted(start, doc_offsets)
    runs = pa.StructArray.from_arrays(
        [start - doc_offsets[parent_indices(np.diff(run_offsets))], length, period],
        _RUN_FIELDS,
    )
    columns = {
        "n_words": n_words,
        "n_dropped": n_words - n_kept,
        "runs": pa.ListArray.from_arrays(run_offsets, runs),
    }
    return pa.record_batch(
        {"doc_id": batch["doc_id"], **columns, "collapsed": collapsed}
    )


def find_runs_in_symbols(symbols: np.ndarray, config: RepetitionConfig) -> np.ndarray:
    """Return one (start, length, period) row per run, sorted by start and period. The last symbol must be unique."""
    suffix_array = build_suffix_array(symbols)
    lcp = np.append(build_lcp_array(symbols, suffix_array)[1:], 0)
    prev_symbols = symbols[suffix_array - 1]
    lcp[lcp < config.min_depth] = 0

    # Split the tree into subtrees of sufficient depth. Skip those with a single preceding word, as they have no pairs.
    bounds = np.append(0, 1 + np.flatnonzero(lcp == 0))
    change_points = np.flatnonzero(
        (prev_symbols[:-1] != prev_symbols[1:]) & (lcp[:-1] > 0)
    )
    periods: dict[tuple[int, int], int] = {}
    for subtree in np.unique(np.searchsorted(bounds, change_points, side="right")):
        leaves = zip(
            *(
                column[bounds[subtree - 1] : bounds[subtree]].tolist()
                for column in (suffix_array, prev_symbols, lcp)
            )
        )
        for start, distance, depth in _find_maximal_pairs(
            leaves, config.min_repeats - 1
        ):
            # Multiples of a period cover the same span, but are shallower and emitted later, so the smallest is kept.
            if depth + distance >= config.min_length:
                periods.setdefault((start, depth + distance), distance)
    runs = np.array(
        [(*span, period) for span, period in periods.items()], np.int64
    ).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _find_maximal_pairs(
    leaves: Iterable[tuple[int, int, int]], ratio: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, distance, depth) for each maximal pair whose depth is at least ``ratio`` times its distance.

    Each leaf holds a suffix's position, its preceding symbol, and its LCP with the next leaf (0 for the last leaf).
    """
    open_intervals: list[tuple[int, _IntervalPositions]] = []
    for position, prev_symbol, next_lcp in leaves:
        child = _IntervalPositions(position, prev_symbol)
        while open_intervals and open_intervals[-1][0] >= next_lcp:
            depth, sibling = open_intervals.pop()
            if len(child.members) <= len(sibling.members):
                child, sibling = sibling, child
            for start, distance in child.absorb(sibling, depth // ratio):
                yield start, distance, depth
        open_intervals.append((next_lcp, child))


class _IntervalPositions:
    """The suffix positions of an LCP interval, indexed by position bucket and then by preceding symbol."""

    def __init__(self, position: int, prev_symbol: int):
        self.members = [(position, prev_symbol)]
        self._stretches: dict[int, dict[int, list[int]]] = {}
        self._width = 0

    def absorb(self, other: _IntervalPositions, reach: int) -> list[tuple[int, int]]:
        """Merge in a sibling and return (start, distance) for the maximal pairs between the two within ``reach``."""
        if not reach <= self._width <= _MAX_SLACK * reach:
            self._stretches, self._width = {}, reach
            self._file(self.members)
        pairs = [
            (min(position, candidate), abs(position - candidate))
            for position, prev_symbol in other.members
            for bucket in range(
                (position - reach) // self._width, (position + reach) // self._width + 1
            )
            if bucket in self._stretches
            for symbol, candidates in self._stretches[bucket].items()
            if symbol != prev_symbol
            for candidate in candidates
            if abs(position - candidate) <= reach
        ]
        self._file(other.members)
        self.members += other.members
        return pairs

    def _file(self, members: list[tuple[int, int]]) -> None:
        for position, prev_symbol in members:
            self._stretches.setdefault(position // self._width, {}).setdefault(
                prev_symbol, []
            ).append(position)
