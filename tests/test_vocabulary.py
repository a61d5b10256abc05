"""Tests for ranking the top keywords per search term. All phrases and terms are synthetic."""

import pytest

from gleanery.operators import vocabulary
from tests.support import assert_same_rows, create_df

PHRASES = {
    "1": ["valve", "heart"],
    "2": ["heart", "leak", "aorta"],
    "3": ["wall"],
    "4": ["lung", "air"],
    "5": ["skin"],
}
QUEUE = [
    ("1", "cardiac"),
    ("2", "cardiac"),
    ("3", "cardiac"),
    ("6", "cardiac"),
    ("7", "no phrases"),
]
EXPECTED_CARDIAC_ROWS = [
    ("cardiac", 1, "heart", 2, 2 / 3),
    ("cardiac", 2, "aorta", 1, 1 / 3),
]


@pytest.fixture
def describe(spark):
    keyword_rows = [
        (pmid, phrase, rank)
        for pmid, phrases in PHRASES.items()
        for rank, phrase in enumerate(phrases, 1)
    ]
    keywords_df = create_df(
        spark, "doc_id string, keywords string, rank int", keyword_rows
    )
    return lambda queue_rows: vocabulary.top_keywords_per_term(
        keywords_df, create_df(spark, "pmid string, term string", queue_rows), n=2
    )


def test_ranks_top_keywords_without_materializing_phrase_counts(describe):
    top_keywords_df = describe(QUEUE)
    assert_same_rows(top_keywords_df, EXPECTED_CARDIAC_ROWS)
    assert not top_keywords_df.inputFiles()


def test_ranks_phrases_common_to_all_articles_and_drops_null_terms(describe):
    top_keywords_df = describe([*QUEUE, ("4", "breath"), ("4", "breath"), ("5", None)])
    assert_same_rows(
        top_keywords_df,
        [
            *EXPECTED_CARDIAC_ROWS,
            ("breath", 1, "air", 2, 1.0),
            ("breath", 2, "lung", 2, 1.0),
        ],
    )
