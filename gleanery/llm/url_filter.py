"""URL filtering by rules and blocklists, using a Bloom filter cascade instead of a join.

The first filter holds the listed keys. The second holds the corpus keys that are false positives of the first, the
third holds the listed keys that are false positives of the second, and so on until none remain (Larisch et al.,
"CRLite", 2017). Lookups are then exact for every key in that corpus, at about two bytes per rule.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    from_json,
    isnull,
    left,
    length,
    lit,
    raise_error,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from gleanery.llm.expressions import let
from gleanery.operators.bloom import BloomFilter
from gleanery.scratch import materialize, materialize_counted, scratch_scope

# A host name has at most 127 labels. With the path limit, this bounds the distinct (label count, path length) pairs.
MAX_RULE_LABELS, MAX_RULE_PATH = 127, 2048
MAX_LISTED = 16_000_000


@dataclass(frozen=True)
class BloomCascade:
    """A membership test that is exact for the keys it was built over.

    Each level is a Bloom filter and its bit array, stored as 64-bit words.
    """

    levels: Sequence[tuple[BloomFilter, list[int]]]

    @classmethod
    def build(cls, members: DataFrame, universe: DataFrame) -> BloomCascade:
        """Build a cascade that separates the distinct keys in ``members`` from the other keys in ``universe``.

        Both inputs need a ``key`` column. ``universe`` is scanned once and may contain duplicates. Only keys that pass
        the first level are shuffled, once per task.
        """
        levels = []
        (included, n_included), excluded = materialize_counted(members), universe
        if n_included > MAX_LISTED:
            raise ValueError(
                f"A cascade holds {MAX_LISTED:,} keys at most, not {n_included:,}."
            )
        while n_included:
            depth = len(levels)
            bloom = BloomFilter.sized_for(n_included)
            levels.append(
                (
                    bloom,
                    bloom.build(included, _hash_key(col("key"), depth)).first().words,
                )
            )
            positives = excluded.where(cls(levels)._passes(col("key"), depth))
            if depth == 0:
                tagged_keys = positives.withColumn("listed", lit(False)).union(
                    included.withColumn("listed", lit(True))
                )
                positives = (
                    tagged_keys.groupBy("key")
                    .agg(F.max("listed").alias("listed"))
                    .where("NOT listed")
                    .select("key")
                )
            (included, n_included), excluded = materialize_counted(positives), included
        return cls(levels)

    def contains(self, key: Column) -> Column:
        """Test membership: ``key`` is a member if the first level to reject it has an odd zero-based depth.

        A key that passes every level is a member if the number of levels is odd.
        """
        is_member = lit(len(self.levels) % 2 == 1)
        for depth in reversed(range(len(self.levels))):
            is_member = when(self._passes(key, depth), is_member).otherwise(
                depth % 2 == 1
            )
        return is_member

    def _passes(self, key: Column, depth: int) -> Column:
        bloom, words = self.levels[depth]
        words_literal = from_json(lit(json.dumps(words)), "array<bigint>")
        return let(
            _hash_key(key, depth), lambda digest: bloom.holds(words_literal, digest)
        )


def _hash_key(key: Column, depth: int) -> Column:
    return xxhash64(lit(depth), key)


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of ``(verdict, host, path)`` rules. Read long lists with Spark instead."""
    rules_literal = from_json(lit(json.dumps(rules)), "array<array<string>>")
    rows = spark.range(1, numPartitions=1).select(explode(rules_literal).alias("rule"))
    return rows.selectExpr("rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path")


def split_urls(pages: DataFrame) -> DataFrame:
    """Return ``page_id`` with the ``host`` and ``path`` parsed from ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path runs
    from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        coalesce(regexp_extract("url", "://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    return pages.select("page_id", _lower_ascii(host).alias("host"), path.alias("path"))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    default: str = "allow",
) -> DataFrame:
    """Return the columns of :func:`split_urls` with the matching ``rule`` and the ``verdict`` for each page.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest rule takes precedence, with ties going to the longer host; a
    rule listed as both allow and block blocks. If no rule matches, ``rule`` is null and the page is blocked if its host
    or a parent domain is a ``host`` in ``blocklist``; otherwise it gets ``default``. Malformed rules and blocklist
    hosts raise an error.

    Rows are evaluated independently, so duplicates, null ids and URLs of any length are preserved. Other columns are
    ignored, and empty input returns no rows.
    """
    urls = split_urls(pages)
    is_blocklisted = lit(False)
    with scratch_scope(pages.sparkSession):
        rules = _validate_rules(rules)
        matching_keys = _matching_rule_keys(rules, urls)
        block_cascade = BloomCascade.build(
            rules.where("blocks").select("key"), rules.select("key")
        )
        if blocklist is not None:
            blocklist_rules = _validate_rules(
                blocklist.selectExpr("'block' AS verdict", "host", "'' AS path")
            )
            is_blocklisted = size(_matching_rule_keys(blocklist_rules, urls)) > 0

    def precedence(key: Column) -> Column:
        return struct(
            length(key), length(substring_index(key, "/", 1)), key.alias("key")
        )

    urls_with_rule = urls.withColumn(
        "rule", array_max(transform(matching_keys, precedence))["key"]
    )
    rule_verdict = when(block_cascade.contains(col("rule")), "block").otherwise("allow")
    fallback_verdict = when(is_blocklisted, "block").otherwise(default)
    return urls_with_rule.withColumn(
        "verdict", when(isnull("rule"), fallback_verdict).otherwise(rule_verdict)
    )


def _validate_rules(rules: DataFrame) -> DataFrame:
    """Validate rules and deduplicate them by ``key``, with a ``blocks`` flag, host label count and path length."""
    host = _lower_ascii("host")
    path = coalesce("path", lit(""))
    n_labels = size(split(host, r"\."))
    n_chars = length(path)
    is_well_formed = (
        col("verdict").isin("allow", "block")
        & host.rlike("^[^/]+$")
        & ((path == "") | path.startswith("/"))
    )
    key = when(
        is_well_formed & (n_labels <= MAX_RULE_LABELS) & (n_chars <= MAX_RULE_PATH),
        concat(host, path),
    )
    key = key.otherwise(
        raise_error(concat_ws(" ", lit("Malformed rule:"), "verdict", "host", "path"))
    )
    rules_by_key = rules.groupBy(
        key.alias("key"), n_labels.alias("n_labels"), n_chars.alias("n_chars")
    )
    return materialize(rules_by_key.agg(expr("bool_or(verdict = 'block') AS blocks")))


def _matching_rule_keys(rules: DataFrame, urls: DataFrame) -> Column:
    """Return an array column of the rule keys that match ``host`` and ``path``, valid for any row of ``urls``.

    Each URL is truncated to every (label count, path length) pair found in ``rules``. The resulting candidate keys of
    all URLs form the cascade's universe.
    """

    def build_candidate_key(lengths: Column) -> Column:
        domain = call_function("substring_index", col("host"), lit("."), -lengths[0])
        return concat(domain, left("path", lengths[1]))

    rule_lengths = rules.select("n_labels", "n_chars").distinct().collect()
    candidate_keys = transform(
        from_json(lit(json.dumps(rule_lengths)), "array<array<int>>"),
        build_candidate_key,
    )
    cascade = BloomCascade.build(
        rules.select("key"), urls.select(explode(candidate_keys).alias("key"))
    )
    return F.filter(candidate_keys, lambda key: cascade.contains(key))
