"""Operators for the author table, article-author links and per-author metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, raise_error, try_add

from gleanery.functions.text import normalize_name
from gleanery.operators.keys import count_per_key, top_n_per_key
from gleanery.operators.sets import compute_union_sizes
from gleanery.operators.skew import skew_join
from gleanery.scratch import materialize

# New names are hashed into this many interleaved id sequences, so tasks can assign ids independently.
ID_SERIES = 4096
# 2**14 registers per sketch give a standard error of 0.8%.
SKETCH_BITS = 14


def explode_authors(records: DataFrame) -> DataFrame:
    """Return one ``(pmid, authorname)`` row per distinct author name in each record."""
    return records.selectExpr("pmid", "explode(array_distinct(authors)) AS authorname")


def distinct_authors(records: DataFrame) -> DataFrame:
    """Return the distinct ``authorname`` values in the records. Authors are identified by exact string match."""
    return records.selectExpr("explode(authors) AS authorname").distinct()


def create_new_authors(
    names: DataFrame, authors: DataFrame, publications: DataFrame
) -> DataFrame:
    """Assign an id above all existing ids to each of the distinct ``names`` missing from ``authors``."""
    return assign_author_ids(
        names.join(authors, "authorname", "left_anti"),
        get_max_author_id(authors, publications),
    )


def get_max_author_id(authors: DataFrame, publications: DataFrame) -> int:
    """Return the highest author id in either table.

    Orphaned ids in ``publications`` are included, or a new author could be linked to another author's articles.
    That table is filtered to ids above the maximum in ``authors``, so file statistics let the scan skip most links.
    """
    max_id = 0
    for table in (authors, publications):
        max_id = (
            table.where(col("authorid") > max_id).agg(F.max("authorid")).first()[0]
            or max_id
        )
    return max_id


def assign_author_ids(new_names: DataFrame, max_id: int) -> DataFrame:
    """Assign each distinct ``authorname`` an ``authorid`` greater than ``max_id``."""
    bucketed = new_names.selectExpr(
        "authorname", f"pmod(xxhash64(authorname), {ID_SERIES}) AS series"
    )
    offset = expr(
        f"(row_number() OVER (PARTITION BY series ORDER BY authorname) - 1) * {ID_SERIES}L + series + 1"
    )
    authorid = coalesce(
        try_add(lit(max_id), "offset"), raise_error("No author ids are left.")
    )
    return bucketed.withColumn("offset", offset).select(
        authorid.alias("authorid"), "authorname"
    )


def assert_unique_ids(authors: DataFrame) -> DataFrame:
    """Return ``authors`` with a lazy assertion that fails on evaluation if any id has more than one name."""
    with_counts = authors.selectExpr(
        "*", "count(*) OVER (PARTITION BY authorid) AS n_names"
    )
    check = "assert_true(n_names = 1, 'Several names have the author id ' || authorid) IS NULL"
    return with_counts.where(check).drop("n_names")


def link_authors(records: DataFrame, authors: DataFrame) -> DataFrame:
    """Return ``pmid``, ``authorname`` and ``authorid`` for each name in a record that has a match in ``authors``."""
    return skew_join(explode_authors(records), authors, ["authorname"]).select(
        "pmid", "authorname", "authorid"
    )


def merge_author_variants(authors: DataFrame, publications: DataFrame) -> DataFrame:
    """Map each author to the most published of the authors whose names differ only in spacing, case or accents."""
    links = publications.distinct()
    with_counts = authors.join(
        count_per_key(links, ["authorid"], "n_own"), "authorid", "left"
    )
    keyed = materialize(
        with_counts.withColumn("name_key", normalize_name("authorname"))
    )
    groups = keyed.groupBy("name_key").agg(
        expr("min(struct(-coalesce(n_own, 0), authorid, authorname)) AS canonical"),
        expr("int(count(*)) AS n_variants"),
    )
    pmid_counts = (
        skew_join(links, keyed, ["authorid"])
        .groupBy("name_key")
        .agg(expr("count(DISTINCT pmid) AS n"))
    )
    return skew_join(
        keyed, groups.join(pmid_counts, "name_key", "left"), ["name_key"]
    ).selectExpr(
        "authorid",
        "name_key",
        "canonical.authorid AS canonical_id",
        "canonical.authorname AS canonical_name",
        "n_variants",
        "coalesce(n, 0) AS n_articles",
    )


def compute_author_productivity(
    authors: DataFrame, publications: DataFrame, queue: DataFrame
) -> DataFrame:
    """Compute each author's fractional credit and counts of articles, solo articles, co-authors and search terms."""
    pairs = publications.distinct()
    articles = count_per_key(pairs, ["pmid"], "size").join(
        queue.select("pmid", "term"), "pmid", "left"
    )
    links = materialize(skew_join(pairs, articles, ["pmid"]))
    author_stats = links.groupBy("authorid").agg(
        expr("count(*) AS n_articles"),
        expr("count_if(size = 1) AS n_solo"),
        expr("sum(1 / size) AS credit"),
        expr("count(DISTINCT term) AS n_terms"),
    )
    coauthor_counts = compute_union_sizes(
        links.selectExpr("authorid AS owner", "pmid AS set", "size"),
        links.selectExpr("pmid AS set", "authorid AS member"),
    ).selectExpr("owner AS authorid", "n_members - 1 AS n_coauthors")
    profiles = authors.join(
        author_stats.join(coauthor_counts, "authorid"), "authorid", "left"
    ).fillna(0)
    return profiles.select(
        "authorid",
        "authorname",
        "n_articles",
        "n_solo",
        "credit",
        "n_coauthors",
        "n_terms",
    )


def top_authors_per_term(
    queue: DataFrame, publications: DataFrame, authors: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top ``n`` known authors by article count for each search term."""
    links = skew_join(publications.distinct(), queue.select("pmid", "term"), ["pmid"])
    author_counts = skew_join(
        count_per_key(links, ["term", "authorid"], "n_articles"), authors, ["authorid"]
    )
    top_authors = top_n_per_key(
        author_counts, ["term"], [desc("n_articles"), "authorname", "authorid"], n
    )
    return top_authors.select("term", "rank", "authorid", "authorname", "n_articles")


def estimate_reach(queue: DataFrame, publications: DataFrame) -> DataFrame:
    """Estimate distinct article and author counts with HyperLogLog, per search term and overall."""
    per_term = (
        skew_join(publications, queue.select("pmid", "term"), ["pmid"])
        .groupBy("term")
        .agg(
            expr("count(*) AS n_links"),
            expr(f"hll_sketch_agg(xxhash64(pmid), {SKETCH_BITS}) AS articles"),
            expr(f"hll_sketch_agg(authorid, {SKETCH_BITS}) AS authors"),
        )
    )
    overall = per_term.selectExpr(
        "'all' AS scope",
        "'' AS term",
        "coalesce(sum(n_links), 0) AS n_links",
        "hll_union_agg(articles, true) AS articles",
        "hll_union_agg(authors, true) AS authors",
    )
    return overall.unionByName(per_term.selectExpr("'term' AS scope", "*")).selectExpr(
        "scope",
        "term",
        "n_links",
        "hll_sketch_estimate(articles) AS approx_articles",
        "hll_sketch_estimate(authors) AS approx_authors",
    )
