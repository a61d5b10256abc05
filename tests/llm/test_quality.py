"""Test quality counts against a pure-Python reference, and filter decisions against labels and synthetic junk text."""

import random
from collections import Counter

import numpy as np
import pytest

from gleanery.llm.quality import (
    LanguageProfiles,
    drop_low_quality,
    jensen_shannon_distance,
    evaluate_quality,
    fit_language_profiles,
)
from gleanery.llm.queries import quality_report
from gleanery.operators import bloom
from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    get_sample_dir,
    read_sample_rows,
    split_words,
)
from tests.support import assert_same_rows, collect_rows

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_sample_report_matches_reference_counts_and_labels(spark):
    report = {
        row.doc_id: row for row in collect_rows(quality_report(spark, get_sample_dir()))
    }
    expected = [(row.doc_id, *reference_counts(row.text)) for row in read_sample_rows()]
    assert_same_rows([row[:7] for row in report.values()], expected)
    labeled_rows = [
        (label.quality, report[label.doc_id]) for label in read_sample_rows("labels")
    ]
    assert (
        np.mean(
            [
                row.kept
                for is_good, row in labeled_rows
                if is_good and not row.base_failed
            ]
        )
        > 0.99
    )
    assert (
        np.mean(
            [
                row.kept
                for is_good, row in labeled_rows
                if not is_good and not row.base_failed
            ]
        )
        < 0.05
    )


def test_counts_match_reference_for_edge_cases_and_thresholds(spark):
    rng = random.Random(8)
    texts = [
        "".join(rng.choices("aab  \n\n\r\t\v\f\0\x1c\xa0é😀|<", k=rng.randrange(60)))
        for _ in range(300)
    ]
    unique_words = [f"w{number}" for number in range(50)]
    texts += map(
        " ".join,
        [
            unique_words,
            unique_words[1:],
            unique_words + ["a"] * 50,
            unique_words + ["a"] * 51,
        ],
    )
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    scored_df = evaluate_quality(documents(spark, rows), LanguageProfiles({}))
    assert_same_rows(
        scored_df.select("row.doc_id", *COUNT_COLUMNS),
        [(row[0], *reference_counts(row[1])) for row in rows],
    )
    assert scored_df.where("kept = base_failed").count() == 0


def test_char_and_word_histograms_detect_different_anomalies(spark):
    profiles = fit_language_profiles(
        documents(spark, [(n, generate_text(n, 200)) for n in range(30)])
    )
    assert profiles.largest.keys() == {"en"} and set(
        profiles.largest["en"].words[:20]
    ) == set(COMMON_WORDS)

    text = generate_text(99, 300)
    rare_text = " ".join(word for word in text.split() if word not in COMMON_WORDS)
    rows = [
        (1, text),
        (2, text.upper()),
        (3, rare_text),
        (4, text, None, None),
        (5, rare_text, None, None),
        (6, generate_text(98, 50)),
    ]
    scored_df = evaluate_quality(documents(spark, rows), profiles)
    assert_same_rows(
        scored_df.selectExpr(
            "row.doc_id", "kept", "char_distance > 0.3", "word_distance > 0.35"
        ),
        [
            (doc_id, doc_id in (1, 4, 6), doc_id == 2, doc_id in (3, 5))
            for doc_id in range(1, 7)
        ],
    )


def test_rare_language_uses_own_profile_whether_broadcast_or_joined(spark):
    def generate_in_alphabet(first_letter, seed):
        return generate_text(seed, 150).translate(
            {ord("a") + n: ord(first_letter) + n for n in range(26)}
        )

    rows = [(n, generate_text(n, 150)) for n in range(40)]
    for lang, first_letter, n_texts in (
        ("ka", "ა", 1),
        ("he", "א", 2),
        ("hy", "ա", 4),
        ("ru", "а", 9),
    ):
        rows += [
            (len(rows) + n, generate_in_alphabet(first_letter, n), "web", lang)
            for n in range(n_texts)
        ]
    df = documents(
        spark, [*rows, (99, generate_in_alphabet("а", 99).upper(), "web", "ru")]
    )
    profiles = fit_language_profiles(df)
    scored_rows = collect_rows(
        evaluate_quality(df, profiles).selectExpr("row.doc_id", "kept", "word_distance")
    )
    assert {row.doc_id for row in scored_rows if not row.kept} == {99}

    joined_df = evaluate_quality(df, fit_language_profiles(df, n_broadcast=1))
    assert_same_rows(
        joined_df.selectExpr("row.doc_id", "kept", "word_distance"), scored_rows
    )
    unknown_lang_df = evaluate_quality(
        documents(spark, [(1, generate_in_alphabet("ก", 1), "web", "th")]), profiles
    )
    assert_same_rows(unknown_lang_df.select("kept", "word_distance"), [(True, None)])


def test_duplicated_junk_does_not_dominate_language_profile(spark):
    junk = " | ".join(
        word.upper()
        for word in generate_text(97, 400).split()
        if word not in COMMON_WORDS
    )
    rows = [(n, generate_text(n, 200)) for n in range(30)] + [
        (n, f"{junk} {n % 50}") for n in range(30, 330)
    ]
    assert_same_rows(
        drop_low_quality(documents(spark, rows)).select("doc_id"),
        [(n,) for n in range(30)],
    )


@pytest.mark.parametrize("keys_per_word", [4, 30])
def test_profiles_ignore_duplicates_regardless_of_bloom_filter_load(
    spark, monkeypatch, keys_per_word
):
    monkeypatch.setattr(bloom, "KEYS_PER_WORD", keys_per_word)
    rows = [(n, generate_text(n, 60)) for n in range(200)]
    duplicates = [(n + 200, text) for n, text in rows[:60]] + [(None, rows[0][1])] * 100
    profile = fit_language_profiles(documents(spark, rows + duplicates)).largest["en"]
    counts = Counter(word for _, text in rows for word in text.split())
    sorted_counts = sorted(counts.values(), reverse=True)
    assert profile.word_shares[:2] == pytest.approx(
        np.array([sorted_counts[0], sum(sorted_counts[1:3])]) / counts.total()
    )


def test_profile_includes_distinct_texts_with_shared_passage(spark):
    rows = [
        (n, f"{generate_text(n, 80)} {generate_text(1000 + n % 10, 30)}")
        for n in range(100)
    ]
    profile = fit_language_profiles(documents(spark, rows)).largest["en"]
    counts = Counter(word for _, text in rows for word in text.split())
    sorted_counts = sorted(counts.values(), reverse=True)
    assert profile.word_shares[:2] == pytest.approx(
        np.array([sorted_counts[0], sum(sorted_counts[1:3])]) / counts.total()
    )


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    distances = jensen_shannon_distance(
        np.array([[3, 3, 0], [0, 0, 2], [1, 0, 1]]), np.array([0.5, 0.5, 0])
    )
    assert distances == pytest.approx([0, 1, 0.5**0.5])


@pytest.mark.parametrize(
    "rows",
    [
        EDGE_CASE_ROWS + [(n, generate_text(n, 90)) for n in range(20, 30)],
        EDGE_CASE_ROWS[:3],
        [],
    ],
)
def test_filter_keeps_valid_rows_and_preserves_columns(spark, rows):
    expected_df = documents(
        spark, [row for row in rows if len(split_words(row[1])) >= 50]
    )
    assert_same_rows(drop_low_quality(documents(spark, rows)), expected_df)
