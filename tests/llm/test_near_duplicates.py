"""Test ProbMinHash against exact probability Jaccard similarity, and clusters against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from gleanery.llm import near_duplicates
from gleanery.llm.arrays import mix64
from gleanery.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    prob_min_hash,
    probability_jaccard,
)
from gleanery.llm.queries import near_duplicate_classes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    label_connected_components,
    generate_text,
    get_sample_dir,
    read_sample_rows,
    split_words,
)
from tests.support import assert_same_rows


def reference_similarity(x, y):
    pairs = Counter((x[item], y[item]) for item in x.keys() | y.keys())
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in pairs.items())
        for (a, b), n in pairs.items()
        if a and b
    )


def reference_clusters(rows):
    shingles = {}
    for doc_id, text, *_ in rows:
        words = split_words(text.lower())
        shingles[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
    candidates = (
        pair
        for pair in combinations(shingles, 2)
        if not shingles[pair[0]].keys().isdisjoint(shingles[pair[1]])
    )
    edges = [
        (a, b)
        for a, b in candidates
        if reference_similarity(shingles[a], shingles[b]) > 0.8 - 1e-9
    ]
    labels = label_connected_components(shingles, edges)
    sizes = Counter(labels.values())
    return [
        (doc_id, label, sizes[label], doc_id == label)
        for doc_id, label in labels.items()
    ]


@pytest.mark.parametrize(
    ("x", "y"),
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([9, 1, 1], [1, 1, 9]),
        ([1, 2], [2, 4]),
        ([50] + [1] * 300, [1] * 301),
    ],
)
def test_signature_collision_rate_matches_similarity(x, y):
    expected = reference_similarity(
        Counter(dict(enumerate(x))), Counter(dict(enumerate(y)))
    )
    weights = np.array([x, y])
    shared_probs = (weights / weights.sum(axis=1, keepdims=True))[
        :, weights.all(axis=0)
    ]
    assert probability_jaccard(*shared_probs) == pytest.approx(expected)

    elements = mix64(np.nonzero(weights)[1].astype(np.uint64) + 1)
    signature_x, signature_y = prob_min_hash(
        elements, weights[weights > 0], (weights > 0).sum(axis=1), 8192
    )
    assert (signature_x == signature_y).mean() == pytest.approx(expected, abs=0.02)


def test_sample_clusters_match_all_pairs_comparison(spark):
    actual_df = near_duplicate_classes(spark, get_sample_dir("sf0.001"))
    assert_same_rows(actual_df, reference_clusters(read_sample_rows(name="sf0.001")))


def test_finds_all_matches_near_threshold_in_large_buckets(spark, monkeypatch):
    """Texts share most LSH buckets but rarely match a bucket's first text. Small block sizes force tiled comparison."""
    for name, size in {
        "SIGNATURES_PER_BLOCK": 16,
        "STAR_BLOCK_BYTES": 9000,
        "CROWD_BLOCK_BYTES": 9000,
    }.items():
        monkeypatch.setattr(near_duplicates, name, size)
    rng = random.Random(5)
    shared_prefix = generate_text(1, 100)
    continuations = [
        generate_text(seed, rng.randrange(11, 22)) for seed in range(100, 160)
    ]
    texts = [
        f"{shared_prefix} {rng.choice(continuations)} {generate_text(seed, rng.randrange(1, 18))}"
        for seed in range(200, 350)
    ]
    rows = [
        *enumerate(texts),
        (900, generate_text(2, 54)),
        (901, generate_text(2, 44).upper()),
        (902, generate_text(3, 54)),
    ]
    rows += [
        (903, generate_text(3, 43)),
        (904, generate_text(4, 60) + " x" * 5),
        (905, generate_text(4, 60) + " x" * 50),
    ]
    actual_df = find_near_duplicates(documents(spark, rows)).select(
        "doc_id", "class_id", "class_size", "kept"
    )
    expected = reference_clusters(rows)
    assert [row[1] for row in expected[-6:]] == [900, 900, 902, 903, 904, 905]
    assert_same_rows(actual_df, expected)


def test_keeps_one_row_per_cluster_for_edge_cases(spark):
    df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (None, generate_text(5, 29_000)),
            (20, "Two words"),
            (21, "two  words"),
            (22, "two"),
        ],
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id"),
        [(1,), (4,), (5,), (6,), (6,), (-7,), (None,), (20,), (22,)],
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
