"""Exact set operations over ``(set, member)`` rows with heavily skewed set sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from gleanery.operators.keys import count_per_key
from gleanery.operators.skew import skew_join, repartition_by_keys
from gleanery.scratch import materialize

BLOCK_SIZE = 256


def generate_member_pairs(
    members: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Generate all member pairs ``a < b`` of each ``set``, with its ``size``. Use when the output needs the pairs.

    ``members`` must be distinct. Large sets are hashed into blocks and each block pair is processed separately,
    so no single task holds an entire large set or generates all of its pairs.
    """
    sizes = count_per_key(members, ["set"], "size").where("size > 1")
    n_blocks_sql = f"ceil(size / {block_size:d})"
    replicated = skew_join(members, sizes, ["set"]).selectExpr(
        "*",
        f"pmod(xxhash64(member), {n_blocks_sql}) AS own",
        f"explode(sequence(0, {n_blocks_sql} - 1)) AS other",
    )
    with_block_keys = replicated.selectExpr(
        "*", "least(own, other) AS low", "greatest(own, other) AS high"
    )
    block_pairs = (
        repartition_by_keys(with_block_keys, "set", "low", "high")
        .groupBy("set", "low", "high", "size")
        .agg(
            expr("collect_list(if(own = low, member, NULL)) AS lefts"),
            expr("collect_list(if(own = high, member, NULL)) AS rights"),
        )
    )
    return (
        block_pairs.selectExpr(
            "set", "size", "low < high AS apart", "rights", "explode(lefts) AS x"
        )
        .selectExpr("set", "size", "apart", "x", "explode(rights) AS y")
        .where("apart OR x < y")
        .selectExpr("set", "size", "least(x, y) AS a", "greatest(x, y) AS b")
    )


def find_overlapping_sets(members: DataFrame) -> DataFrame:
    """Find pairs ``set_a < set_b`` sharing at least two members, with ``n_shared`` and sizes ``n_a`` and ``n_b``.

    Uses prefix filtering: each set's most frequent member is excluded from candidate generation. Two sets that
    share two members still share one of the rest, so no pair is missed, and a dominant hot member (say, one in a
    third of all sets) generates no candidates.
    """
    members = materialize(members.distinct())
    with_frequency = skew_join(
        members, count_per_key(members, ["member"], "n_sets"), ["member"]
    )
    set_stats = materialize(
        with_frequency.groupBy("set").agg(
            expr("count(*) AS n"), expr("max(struct(n_sets, member)) AS widest")
        )
    )
    prefix_members = members.join(
        set_stats.select("set", "widest.member"), ["set", "member"], "left_anti"
    )
    candidates = generate_member_pairs(
        prefix_members.selectExpr("member AS set", "set AS member")
    ).selectExpr("a AS set_a", "b AS set_b")

    pairs = count_per_key(candidates, ["set_a", "set_b"], "n_met")
    for side in "ab":
        pairs = skew_join(
            pairs,
            set_stats.toDF(f"set_{side}", f"n_{side}", f"widest_{side}"),
            [f"set_{side}"],
        )

    # Of the two excluded members, only the less frequent one can be in both sets.
    probes = pairs.selectExpr(
        "*",
        "if(widest_a < widest_b, set_b, set_a) AS set",
        "least(widest_a, widest_b).member AS member",
    )
    probe_results = skew_join(
        probes, members.withColumn("n_held_back", lit(1)), ["set", "member"], "left"
    )
    overlaps = probe_results.selectExpr(
        "set_a", "set_b", "n_met + coalesce(n_held_back, 0) AS n_shared", "n_a", "n_b"
    )
    return overlaps.where("n_shared >= 2")


def compute_union_sizes(
    owner_sets: DataFrame, members: DataFrame, large_from: int = 32
) -> DataFrame:
    """Compute ``n_members``, the cardinality of the union of each owner's sets.

    ``owner_sets`` has ``(owner, set, size)`` rows; both it and ``members`` must be distinct. An owner's largest set
    contributes its size without being expanded. Members added by other large sets (at least ``large_from`` members)
    are expanded once per ``kind``, a fingerprint shared by owners with the same large sets. Only members added by
    small sets are expanded per owner.
    """
    fingerprint_sql = ", ".join(
        f"bit_xor(if(size >= {large_from:d}, xxhash64({seed}, set), 0))"
        for seed in (1, 2)
    )
    owners = owner_sets.groupBy("owner").agg(
        expr("max(struct(size, set)) AS largest"),
        expr(f"concat_ws(' ', {fingerprint_sql}) AS kind"),
    )
    other_sets = skew_join(owner_sets, owners, ["owner"]).where("set != largest.set")
    other_sets = materialize(
        other_sets.selectExpr("owner", "kind", "set", "size", "largest.set AS base")
    )
    candidate_members = skew_join(
        other_sets.select("set", "base").distinct(), members, ["set"]
    )
    extra_members = skew_join(
        candidate_members,
        members.withColumnRenamed("set", "base"),
        ["base", "member"],
        "left_anti",
    )

    large_sets = (
        other_sets.where(f"size >= {large_from:d}")
        .select("kind", "set", "base")
        .distinct()
    )
    large_set_members = (
        skew_join(large_sets, extra_members, ["set", "base"])
        .select("kind", "member")
        .distinct()
    )
    small_set_members = skew_join(
        other_sets.where(f"size < {large_from:d}"), extra_members, ["set", "base"]
    )
    small_set_members = small_set_members.select("owner", "kind", "member").distinct()
    small_only_members = skew_join(
        small_set_members, large_set_members, ["member", "kind"], "left_anti"
    )

    owner_counts = owners.join(
        count_per_key(small_only_members, ["owner"], "n_small"), "owner", "left"
    )
    owner_counts = skew_join(
        owner_counts,
        count_per_key(large_set_members, ["kind"], "n_large"),
        ["kind"],
        "left",
    )
    return owner_counts.selectExpr(
        "owner",
        "largest.size + coalesce(n_large, 0) + coalesce(n_small, 0) AS n_members",
    )
