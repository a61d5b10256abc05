"""Test source mixing against a reference budget reallocation, and sampling rates against their closed form."""

import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from gleanery.llm.mixing import mix_documents, plan_mix
from gleanery.llm.queries import source_mix, plan_default_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_sample_dir,
    read_sample_rows,
    split_words,
)
from tests.support import assert_same_rows, create_df, collect_rows


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets, budget = {}, 1.5 * sum(sizes.values())
    while capped_sources := [
        s for s in weights if budget * weights[s] / sum(weights.values()) > 2 * sizes[s]
    ]:
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets | {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def assert_valid_mix(plan_rows):
    by_source = defaultdict(list)
    for row in plan_rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert all(abs(row.copies - row.rate) < 1 for row in rows)
        assert all(row.taken == row.copies * row.size <= 2 * row.size for row in rows)
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, rel=1e-3
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-3 * target
        )
        log_rates_per_word = [
            math.log(row.rate) / row.size for row in rows if 1e-100 < row.rate < 2
        ]
        assert log_rates_per_word == pytest.approx(
            log_rates_per_word[:1] * len(log_rates_per_word)
        )


def test_every_sample_source_meets_its_target(spark):
    plan_rows = collect_rows(source_mix(spark, get_sample_dir()))
    assert_same_rows(
        [row[:2] for row in plan_rows],
        [(row.doc_id, len(split_words(row.text))) for row in read_sample_rows()],
    )
    assert_valid_mix(plan_rows)


def test_skewed_source_downsampling_is_independent_of_partitioning(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    sources = ["", "Z", "hot", "hot", "hot", "hot", "～", "😀", None]
    df = documents(
        spark,
        [
            (n, "w " * int(rng.lognormvariate(3, 1.2)), rng.choice(sources))
            for n in range(3000)
        ],
    )
    plan_rows = collect_rows(plan_default_mix(df))
    assert_valid_mix(plan_rows)
    assert_same_rows(plan_default_mix(df.repartition(7)), plan_rows)


def test_sources_of_duplicate_rows_meet_their_targets(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = (
        [(n, "w " * 10, "a") for n in range(50)]
        + [(7, "x " * 10, "b")] * 300
        + [(None, "y " * 10, "c")] * 450
    )
    df = documents(spark, rows).selectExpr(
        "*", "map('serial', monotonically_increasing_id()) AS tags"
    )
    weights_df = create_df(
        spark, "source string, weight int", [("a", 1), ("b", 5), ("c", 2)]
    )
    plan_df = plan_mix(df, weights_df)
    assert_same_rows(
        plan_df.groupBy("source").sum("taken"), [("a", 1000), ("b", 5000), ("c", 2000)]
    )

    copies_df = (
        mix_documents(df, plan_df)
        .groupBy("source", "tags.serial")
        .count()
        .toDF("source", "serial", "copies")
    )
    expected = [("a", 2, 50), ("b", 1, 100), ("b", 2, 200), ("c", 1, 200)]
    assert_same_rows(copies_df.groupBy("source", "copies").count(), expected)


def test_uniform_rates_and_source_with_missing_weight(spark):
    df = documents(
        spark, [(1, "a b", "x"), (2, "a b c d e f", "x"), (3, "a b c d", "y")]
    )
    plan_df = plan_mix(
        df, create_df(spark, "source string, weight int", [("x", 1)]), length_power=0
    )
    assert_same_rows(
        plan_df.select("doc_id", "target", "rate"),
        [(1, 12.0, 1.5), (2, 12.0, 1.5), (3, 0.0, 0.0)],
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []])
def test_mix_follows_plan_and_preserves_columns_for_edge_cases(spark, rows):
    df = documents(spark, rows)
    plan_df = plan_default_mix(df)
    plan_rows = collect_rows(plan_df)
    mixed_df = mix_documents(df, plan_df)
    assert len(plan_rows) == len(rows)
    assert_valid_mix(plan_rows)
    assert mixed_df.columns == df.columns
    assert Counter(row.doc_id for row in collect_rows(mixed_df)) == Counter(
        r.doc_id for r in plan_rows for _ in range(r.copies)
    )
