"""Tests for the machine learning operators, using synthetic datasets with known ground truth."""

import random

from gleanery.operators import communities
from tests.support import create_df


def documents(spark, texts):
    return create_df(spark, "doc_id int, text string", enumerate(texts))


def test_community_detection_iterates_until_modularity_stops_improving(
    spark, monkeypatch
):
    """Each author in the chain co-authors more with the previous two than with later ones. Disjoint pairs add edge weight."""
    chain = [
        (f"{n}-{copy}", range(n - 2, n + 1))
        for n in range(2, 24)
        for copy in range(24 - n)
    ]
    pairs = [
        (f"pair{n}-{copy}", (100 + 2 * n, 101 + 2 * n))
        for n in range(300)
        for copy in range(20)
    ]
    publications_df = create_df(
        spark,
        "publications",
        [(pmid, author) for pmid, authors in chain + pairs for author in authors],
    )
    scores = []
    original_modularity = communities._modularity
    monkeypatch.setattr(
        communities,
        "_modularity",
        lambda *args: scores.append(original_modularity(*args)) or scores[-1],
    )
    communities.detect_author_communities(publications_df)
    assert (
        len(scores) > 10
        and scores[:-1] == sorted(set(scores[:-1]))
        and scores[-1] <= scores[-2]
    ), scores
