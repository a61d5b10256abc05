"""Test periodic run detection against a brute-force search over all periods and positions. All text is synthetic."""

import random
import time
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm.periodic_runs import (
    RepetitionConfig,
    find_periodic_runs,
    find_runs_in_symbols,
    summarize_runs,
)
from gleanery.llm.suffixes import build_lcp_array, build_suffix_array
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import assert_same_rows, collect_rows

REPEATS = st.lists(
    st.tuples(st.lists(st.integers(1, 3), min_size=1, max_size=5), st.integers(1, 9)),
    max_size=8,
)
SEQUENCES = st.tuples(REPEATS, st.integers(1, 5)).map(
    lambda spec: sum((unit * n for unit, n in spec[0]), []) * spec[1]
)


def reference_runs(words, min_length=6, min_repeats=4):
    word_ids = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_boundaries = np.diff(
            word_ids[period:] == word_ids[:-period], prepend=False, append=False
        )
        starts, ends = np.flatnonzero(match_boundaries).reshape(-1, 2).T
        long_enough = ends - starts + period >= max(min_length, min_repeats * period)
        for start, end in zip(starts[long_enough].tolist(), ends[long_enough].tolist()):
            periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_summary(doc_id, words):
    runs = reference_runs(words)
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    return (
        doc_id,
        len(runs),
        *((*longest, 1000 * longest[1] // longest[2]) if longest else [None] * 4),
        sha256(
            "".join(
                f"{start},{length},{period}\n" for start, length, period in runs
            ).encode()
        ).hexdigest(),
        sha256(
            " ".join(
                word for pos, word in enumerate(words) if pos not in dropped
            ).encode()
        ).hexdigest(),
        len(words),
        len(dropped),
    )


def detect_runs(words, config=RepetitionConfig()):
    return list(
        map(tuple, find_runs_in_symbols(np.array([*words, 0]), config).tolist())
    )


@settings(max_examples=200, deadline=None)
@given(SEQUENCES)
def test_suffix_and_lcp_arrays_match_brute_force(words):
    symbols = [*words[:200], 0]
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    lcp_lengths = [
        next(n for n in range(len(symbols)) if symbols[a + n] != symbols[b + n])
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_suffix_array(np.array(symbols)).tolist() == suffix_array
    assert build_lcp_array(np.array(symbols), np.array(suffix_array)).tolist() == [
        0,
        *lcp_lengths,
    ]


@settings(max_examples=400, deadline=None)
@given(SEQUENCES, st.sampled_from([(6, 4), (6, 4), (1, 2), (9, 2), (20, 3)]))
def test_runs_from_maximal_pairs_match_brute_force(words, thresholds):
    assert detect_runs(words, RepetitionConfig(*thresholds)) == reference_runs(
        words, *thresholds
    )


def test_finds_all_runs_in_fibonacci_word():
    previous, words = [1], [1, 2]
    while len(words) < 4000:
        previous, words = words, words + previous
    assert detect_runs(words, RepetitionConfig(1, 2)) == reference_runs(words, 1, 2)


@pytest.mark.parametrize(
    ("blocks", "n_runs"),
    [
        (([1] for _ in range(300_000)), 1),
        (([1, 2, 3, 4, 5, 6, 10 + n] for n in range(40_000)), 0),
        (([1] * 7 + [10 + n] for n in range(30_000)), 30_000),
        (([1, 2] * (4 + n) + [10 + n] for n in range(400)), 400),
    ],
    ids=[
        "one word",
        "one phrase in ever new places",
        "many equal runs",
        "ever longer runs",
    ],
)
def test_highly_repetitive_texts_finish_within_time_limit(blocks, n_runs):
    start_time = time.process_time()
    assert len(detect_runs([word for block in blocks for word in block])) == n_runs
    assert time.process_time() - start_time < 60


def test_nested_runs_are_listed_and_collapsed(spark):
    text = "start\n" + "ha ha ha\tha ha ha ! " * 4 + "ha end"
    (row,) = collect_rows(find_periodic_runs(documents(spark, [(1, text)])))
    assert [tuple(run.values()) for run in row.runs] == [
        (1, 6, 1),
        (1, 29, 7),
        (8, 6, 1),
        (15, 6, 1),
        (22, 6, 1),
    ]
    assert (row.n_words, row.n_dropped, row.collapsed) == (31, 27, "start ha ! end")


def test_summary_handles_edge_cases_ties_and_document_boundaries(spark, generated_code):
    rng = random.Random(1)
    rows = [
        *EDGE_CASE_ROWS,
        (10, "a a a"),
        (11, "a a a"),
        (12, "b b b b b b a a a a a a"),
        (13, "a A a A a A a"),
        (14, " é x 😀\r\n" * 4),
        (15, f"{generate_text(1, 700)} " * 5),
        *((20 + i, " ".join(rng.choices("ab", k=200))) for i in range(40)),
    ]
    summary_df = summarize_runs(find_periodic_runs(documents(spark, rows)))
    assert_same_rows(
        summary_df,
        [reference_summary(doc_id, split_words(text)) for doc_id, text, *_ in rows],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_documents(spark, rows):
    assert collect_rows(find_periodic_runs(documents(spark, rows))) == [
        (doc_id, 0, 0, [], "") for doc_id, _ in rows
    ]
