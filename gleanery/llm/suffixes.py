"""Suffix and LCP arrays over integer symbols, built within a task. The last symbol must be a unique sentinel."""

from __future__ import annotations

import numpy as np

from gleanery.llm.arrays import find_run_starts


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each round re-sorts only the suffixes that are still tied."""
    n = len(symbols)
    suffix_array = np.argsort(symbols)
    unresolved = np.arange(n)
    rank = np.empty(n, np.int64)
    keys, prefix_len = symbols[suffix_array], 1
    while len(unresolved):
        run_starts = find_run_starts(keys)
        run_lengths = np.diff(run_starts, append=len(keys))
        rank[suffix_array[unresolved]] = np.repeat(unresolved[run_starts], run_lengths)
        unresolved = unresolved[np.repeat(run_lengths > 1, run_lengths)]
        tied = suffix_array[unresolved]
        keys = rank[tied] * n + rank[tied + prefix_len]
        sort_order = np.argsort(keys)
        suffix_array[unresolved], keys, prefix_len = (
            tied[sort_order],
            keys[sort_order],
            2 * prefix_len,
        )
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor; 0 for the first.

    If both suffixes are preceded by the same symbol, the value is one less than at the previous text position. The
    remaining (irreducible) values are computed by direct comparison, and sum to O(n log n)
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    n = len(symbols)
    irreducible = 1 + np.flatnonzero(
        symbols[suffix_array[1:] - 1] != symbols[suffix_array[:-1] - 1]
    )
    starts = suffix_array[irreducible]
    shifts = suffix_array[irreducible - 1] - suffix_array[irreducible]
    match_ends, window_size = np.arange(n), 1
    while len(starts):
        window = match_ends[starts, None] + np.arange(window_size)
        mismatches = symbols.take(window, mode="clip") != symbols.take(
            window + shifts[:, None], mode="clip"
        )
        still_matching = ~mismatches.any(axis=1)
        match_ends[starts] += np.where(
            still_matching, window_size, mismatches.argmax(axis=1)
        )
        starts = starts[still_matching]
        shifts = shifts[still_matching]
        window_size = min(2 * window_size, n // max(len(starts), 1))
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array
