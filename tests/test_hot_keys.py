"""Test skew-handling operators with enough shuffle partitions to force large groups to be split."""

import random
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from gleanery.operators import bloom, graph, network, sets
from gleanery.operators.keys import count_per_key
from gleanery.operators.ordering import SLICE_COL, OrderedScan
from gleanery.operators.skew import skew_join
from gleanery.plans import (
    crawl_health,
    crawl_health_sql,
    extraction,
    steps,
    storage,
    storage_sql,
)
from tests.expected import network as expected_network
from tests.expected import pages
from tests.expected.helpers import bfs_distances, group_by
from tests.support import assert_same_rows, create_df, collect_rows


@pytest.fixture(autouse=True)
def many_partitions(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def families():
    """Return skewed random sets: set 0 contains every member, and member 0 belongs to every set."""
    rng = random.Random(1)
    return {
        0: set(range(40)),
        **{n: {0, *rng.sample(range(40), rng.randint(0, 6))} for n in range(1, 30)},
    }


def create_members_df(spark, members_by_set):
    return create_df(
        spark,
        "set int, member int",
        [
            (set_id, member)
            for set_id, members in members_by_set.items()
            for member in members
        ],
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 4 > 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = skew_join(skewed_df, count_per_key(skewed_df, ["key"], "n"), ["key"])
    aggregated_df = joined_df.groupBy("key").agg(F.max("n").alias("n"), F.max("value"))
    top_key_df = aggregated_df.orderBy(desc("n")).limit(1)
    assert top_key_df.collect()[0].n == 45_001
    assert "skew=true" in top_key_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("cut_by", "keys"), [([], []), (["key"], ["key"]), (["key"], ["key", "kind"])]
)
def test_lag_and_lead_match_window_when_group_skips_slices(
    spark, configure, cut_by, keys
):
    configure(
        {
            "spark.sql.shuffle.partitions": "12",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    key_expr = (
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 'hot' ELSE string(id % 40) END AS key"
    )
    df = spark.range(300).selectExpr(
        "id", key_expr, "if(id % 140 < 2, NULL, id % 5) AS kind"
    )
    scan = OrderedScan(keys, ["id"])
    over_clause = f"OVER (PARTITION BY {', '.join(['id < 0', *keys])} ORDER BY id)"
    scanned_df = scan.with_previous(
        OrderedScan(cut_by, ["id"]).slice(df), "before", col("id")
    )
    expected_df = df.selectExpr(
        "*", f"lag(id) {over_clause} AS before", f"lead(id) {over_clause} AS after"
    )
    assert_same_rows(
        scan.with_next(scanned_df, "after", col("id")).drop(SLICE_COL), expected_df
    )


def test_ordered_scan_propagates_values_across_slices(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 8 + ["a", "z", None]), n, rng.choice([None, 1, 5]))
        for n in range(200)
    ]
    rows.append(("alone", 0, 3))
    scan = OrderedScan(["key"], ["n"])
    scanned_df = scan.slice(create_df(spark, "key string, n int, value int", rows))
    scanned_df = scan.with_next(
        scan.with_previous(scanned_df, "before", col("value")), "after", col("value")
    )
    scanned_df = scan.with_running_sum(scanned_df, "total", col("n"))
    groups = group_by(
        collect_rows(scanned_df.withColumnRenamed(SLICE_COL, "part")), "key"
    )

    assert (
        sum(map(len, groups.values())) == len(rows)
        and len({row.part for row in groups["hot"]}) >= 4
    )
    for group in map(sorted, groups.values()):
        values = [row.value for row in group]
        assert [row.before for row in group] == [None, *values[:-1]]
        assert [row.after for row in group] == [*values[1:], None]
        assert [row.total for row in group] == list(accumulate(row.n for row in group))


def test_histories_are_independent_of_slice_boundaries(spark, awkward_tables):
    data_dir = awkward_tables.folder
    assert_same_rows(
        extraction.glossary_history(spark, data_dir),
        pages.glossary_history(awkward_tables),
    )
    assert_same_rows(
        crawl_health.fetch_outages(spark, data_dir),
        awkward_tables.sql(crawl_health_sql.FETCH_OUTAGES),
    )


def test_blocked_pair_generation_emits_each_pair_once(spark, families):
    expected = [
        (set_id, len(members), *pair)
        for set_id, members in families.items()
        for pair in combinations(sorted(members), 2)
    ]
    assert_same_rows(
        sets.generate_member_pairs(create_members_df(spark, families), block_size=3),
        expected,
    )


def test_overlap_counts_include_member_excluded_from_candidate_generation(
    spark, families
):
    pairs = combinations(families.items(), 2)
    expected = [
        (id_a, id_b, len(a & b), len(a), len(b))
        for (id_a, a), (id_b, b) in pairs
        if len(a & b) >= 2
    ]
    assert_same_rows(
        sets.find_overlapping_sets(create_members_df(spark, families)), expected
    )


def test_union_sizes_are_exact(spark, families):
    rng = random.Random(3)
    sets_by_owner = {
        owner: rng.sample(sorted(families), rng.randint(1, 6)) for owner in range(40)
    }
    owner_sets = [
        (owner, set_id, len(families[set_id]))
        for owner, set_ids in sets_by_owner.items()
        for set_id in set_ids
    ]
    owner_sets = create_df(spark, "owner int, set int, size bigint", owner_sets)
    assert_same_rows(
        sets.compute_union_sizes(
            owner_sets, create_members_df(spark, families), large_from=5
        ),
        [
            (owner, len(set().union(*map(families.get, set_ids))))
            for owner, set_ids in sets_by_owner.items()
        ],
    )


def test_connected_components_handles_long_path_and_hub(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(-1, n) for n in range(1000, 1100)]
        + [(500, 500), (2**62, -(2**62))]
    )
    labels = collect_rows(
        graph.connected_components(
            create_df(spark, "a bigint, b bigint", edges).repartition(7)
        )
    )
    components = sorted(
        sorted(row.node for row in rows)
        for rows in group_by(labels, "component").values()
    )
    assert components == [
        [-(2**62), 2**62],
        [-1, *range(1000, 1100)],
        list(range(151)),
        [500],
    ]


def test_bfs_breaks_shortest_path_ties_by_smallest_predecessor(spark):
    edges = [(n, n + 1) for n in range(9)] + [
        (5, 2),
        (3, 3),
        (1, 4),
        (0, 30),
        (30, 4),
        (99, 0),
    ]
    distances = bfs_distances(
        [0], lambda node: [target for source, target in edges if source == node]
    )
    predecessors = {
        b: a
        for a, b in sorted(edges, reverse=True)
        if a in distances and distances[a] + 1 == distances[b]
    }

    step = graph.make_edge_step(
        create_df(spark, "source int, target int", edges).selectExpr(
            "*", "source AS via"
        )
    )
    visited_df = graph.breadth_first_search(create_df(spark, "node int", [(0,)]), step)
    assert_same_rows(
        visited_df,
        [
            (node, distance, predecessors.get(node))
            for node, distance in distances.items()
        ],
    )


def test_page_lookup_is_unchanged_when_bloom_filter_saturates(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_WORDS", 1)
    attached_df = storage.attach_stored_pages(spark, awkward_tables.folder)
    assert_same_rows(attached_df, awkward_tables.sql(storage_sql.ATTACH_STORED_PAGES))
    assert_same_rows(
        steps.crawl_hierarchy(spark, awkward_tables.folder),
        pages.crawl_hierarchy(awkward_tables),
    )


def test_pointer_chains_resolve_to_terminal_node_or_null_on_cycle(spark):
    chain_edges = [(n, n + 1) for n in range(100)]
    cycle_edges = [(200, 201), (201, 202), (202, 200), (203, 200), (204, 204)]
    assert_same_rows(
        graph.resolve_pointer_chains(
            create_df(spark, "node int, target int", chain_edges + cycle_edges)
        ),
        [(node, 100, 100 - node) for node, _ in chain_edges]
        + [(node, None, None) for node, _ in cycle_edges],
    )


def test_ancestor_closure_handles_deep_tree(spark):
    tree_df = create_df(
        spark, "node int, parent int", [(0, None), *((n, n - 1) for n in range(1, 17))]
    )
    assert_same_rows(
        graph.build_ancestor_closure(tree_df),
        [(n, m, n - m, m == 0) for n in range(17) for m in range(n + 1)],
    )


def test_ancestor_closure_rejects_cycles(spark):
    with pytest.raises(ValueError, match="cycle"):
        graph.build_ancestor_closure(
            create_df(spark, "node int, parent int", [(1, 2), (2, 1)])
        )


def test_sharding_high_degree_authors_and_articles_preserves_pagerank(
    spark, awkward_tables
):
    links_df = create_df(spark, "publications", awkward_tables.publications)
    assert_same_rows(
        network.compute_author_pagerank(links_df, iterations=2, links_per_shard=2),
        expected_network.author_influence(awkward_tables, iterations=2),
    )
