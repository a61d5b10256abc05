"""Graph analytics on the co-author network.

Only :func:`build_coauthor_pairs` enumerates author pairs, since they are its output. The other operators propagate
values over the bipartite author-article graph, so an article's cost is linear in its author count, not quadratic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, monotonically_increasing_id

from gleanery.operators.graph import breadth_first_search, connected_components
from gleanery.operators.keys import count_per_key
from gleanery.operators.sets import generate_member_pairs
from gleanery.operators.skew import broadcast_if_small, skew_join, repartition_by_keys
from gleanery.scratch import materialize, materialize_counted, materialize_with_metrics

LINKS_PER_SHARD = 50_000
ITERATIONS_PER_CHECKPOINT = 4


def build_coauthor_pairs(publications: DataFrame) -> DataFrame:
    """Return author pairs that share an article. An article with k authors adds 1 / (k - 1) to their ``strength``."""
    pairs = generate_member_pairs(
        publications.selectExpr("pmid AS set", "authorid AS member").distinct()
    )
    return pairs.groupBy(expr("a AS author_a"), expr("b AS author_b")).agg(
        expr("count(*) AS n_articles"), expr("sum(1 / (size - 1)) AS strength")
    )


def find_coauthor_components(publications: DataFrame) -> DataFrame:
    """Return each author's connected ``component``, identified by its minimum author id, and the component's size."""
    links = publications.select("pmid", "authorid").distinct()
    # Linking every author to the article's minimum author id gives the same components as linking all pairs.
    edges = materialize(
        skew_join(
            links, links.groupBy("pmid").agg(expr("min(authorid) AS b")), ["pmid"]
        ).drop("pmid")
    )
    labels = connected_components(edges.selectExpr("authorid AS a", "b"))

    article_counts = edges.groupBy(expr("authorid AS node")).agg(
        expr("count_if(authorid = b) AS n_led")
    )
    members = materialize(
        labels.join(article_counts, "node").selectExpr(
            "node AS authorid", "component AS label", "n_led"
        )
    )
    components = members.groupBy("label").agg(
        expr("min(authorid) AS component"),
        expr("count(*) AS n_authors"),
        expr("sum(n_led) AS n_articles"),
    )
    return skew_join(members, components, ["label"]).select(
        "authorid", "component", "n_authors", "n_articles"
    )


def compute_collaboration_distance(publications: DataFrame) -> DataFrame:
    """Compute each author's ``distance`` from the most published author.

    ``via`` is the minimum id among the co-authors one hop closer.
    """
    links = materialize(publications.selectExpr("pmid", "authorid AS node").distinct())
    authors = count_per_key(links, ["node"], "n_articles")

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        articles = (
            links.join(frontier, "node", "left_semi")
            .groupBy("pmid")
            .agg(expr("min(node) AS via"))
        )
        return skew_join(links, articles, ["pmid"]).select("node", "via")

    visited = breadth_first_search(
        authors.orderBy(desc("n_articles"), "node").limit(1), expand_frontier
    )
    return authors.join(visited, "node", "left").selectExpr(
        "node AS authorid", "hops AS distance", "via"
    )


def compute_author_pagerank(
    publications: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Compute each author's PageRank ``score`` for a random walk on the bipartite author-article graph."""
    authorships = publications.select("pmid", "authorid").distinct()
    # Assign surrogate keys to articles once, so that the repeated joins compare integers.
    indexed_articles = count_per_key(authorships, ["pmid"], "degree").withColumn(
        "article", monotonically_increasing_id()
    )
    articles, article_metrics = materialize_with_metrics(
        indexed_articles, max_degree=F.max("degree")
    )
    authors, author_metrics = materialize_with_metrics(
        count_per_key(authorships, ["authorid"], "degree"),
        max_degree=F.max("degree"),
        n=count("*"),
    )
    links = materialize(
        skew_join(authorships, articles, ["pmid"]).select("article", "authorid")
    )

    def get_shard_size(metrics: dict) -> int | None:
        return (
            links_per_shard if (metrics["max_degree"] or 0) > links_per_shard else None
        )

    with (
        _mass_propagation_step(
            links, authors, "authorid", "article", get_shard_size(author_metrics)
        ) as to_articles,
        _mass_propagation_step(
            links, articles, "article", "authorid", get_shard_size(article_metrics)
        ) as to_authors,
    ):
        # Masses have a mean of 1 and are normalized by the author count only at the end.
        masses = authors.selectExpr("authorid", "1D AS mass")
        for iteration in range(1, iterations + 1):
            propagated = to_authors(to_articles(masses))
            masses = propagated.selectExpr(
                "authorid", f"1 - {damping}D + {damping}D * mass AS mass"
            )
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                masses = materialize(masses)
    scores = masses.join(authors, "authorid")
    return scores.selectExpr(
        "authorid", f"mass / {author_metrics['n']} AS score", "degree AS n_articles"
    )


@contextmanager
def _mass_propagation_step(
    links: DataFrame, degrees: DataFrame, giver: str, taker: str, shard_size: int | None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that splits each source node's ``mass`` evenly among its destination nodes.

    ``giver`` and ``taker`` name the source and destination columns of ``links``. The links are partitioned once and
    cached, so each step shuffles only the masses. If ``shard_size`` is set, the links of any source with a higher
    degree are salted into shards, and its mass is replicated to each shard.
    """
    join_keys, edges = [giver], skew_join(
        links, degrees.select(giver, "degree"), [giver]
    )
    if shard_size:
        n_shards_sql = f"ceil(degree / {shard_size:d})"
        join_keys, edges = [giver, "shard"], edges.selectExpr(
            "*", f"pmod(xxhash64({taker}), {n_shards_sql}) AS shard"
        )
        hot_keys, n_hot_keys = materialize_counted(
            degrees.selectExpr(giver, f"{n_shards_sql} AS n_shards").where(
                "n_shards > 1"
            )
        )
    edges = repartition_by_keys(edges, *join_keys).persist(StorageLevel.MEMORY_AND_DISK)

    def propagate(masses: DataFrame) -> DataFrame:
        if shard_size:
            masses = masses.join(
                broadcast_if_small(hot_keys, n_hot_keys), giver, "left"
            ).selectExpr(
                giver,
                "mass",
                "explode(sequence(0, coalesce(n_shards, 1) - 1)) AS shard",
            )
        contributions = edges.join(masses.hint("shuffle_hash"), join_keys)
        return contributions.groupBy(taker).agg(expr("sum(mass / degree) AS mass"))

    try:
        yield propagate
    finally:
        edges.unpersist()
