"""Community detection in the co-author network, using label propagation to optimize modularity.

Based on Barber and Clark, "Detecting network communities by propagating labels under constraints" (2009). Labels
propagate from authors to articles and back over the bipartite graph, so a community never spans disconnected authors
and author pairs are never materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gleanery.operators.keys import count_per_key
from gleanery.operators.skew import skew_join
from gleanery.scratch import materialize, materialize_counted


def detect_author_communities(publications: DataFrame) -> DataFrame:
    """Return each author's ``community``, identified by its smallest author id, and its size as ``n_members``.

    Iterates until modularity stops improving.
    """
    pairs = publications.select("pmid", "authorid").distinct()
    coauthored_articles = count_per_key(pairs, ["pmid"], "size").where("size > 1")
    links, n_links = materialize_counted(
        skew_join(pairs, coauthored_articles, ["pmid"])
    )

    labels = count_per_key(links, ["authorid"], "degree").selectExpr(
        "*", "authorid AS label"
    )
    candidate_labels, best_modularity = labels, -1.0
    while n_links:
        labelled = materialize(_with_community_stats(links, candidate_labels))
        modularity = _modularity(labelled, n_links)
        if modularity <= best_modularity:
            break
        labels = labelled.select("authorid", "label").distinct()
        best_modularity = modularity
        candidate_labels = _update_communities(labelled, n_links)

    all_authors = pairs.select("authorid").distinct().join(labels, "authorid", "left")
    members = all_authors.selectExpr("authorid", "coalesce(label, authorid) AS label")
    communities = members.groupBy("label").agg(
        expr("min(authorid) AS community"), expr("count(*) AS n_members")
    )
    return skew_join(members, communities, ["label"]).select(
        "authorid", "community", "n_members"
    )


def _with_community_stats(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the author's ``degree`` and ``label`` to each link, along with the label's total degree as ``volume``."""
    volumes = labels.groupBy("label").agg(expr("sum(degree) AS volume"))
    return skew_join(links, skew_join(labels, volumes, ["label"]), ["authorid"])


def _modularity(labelled: DataFrame, n_links: int) -> float:
    """Compute modularity, with each link contributing a total co-author edge weight of 1.

    The result is rounded so that floating-point noise is not mistaken for an improvement.
    """
    counts = count_per_key(labelled, ["pmid", "size", "label", "volume"], "n")
    return round(
        counts.agg(
            expr(f"sum(n * ((n - 1) / (size - 1) - volume / {n_links}))")
        ).first()[0]
        / n_links,
        9,
    )


def _update_communities(labelled: DataFrame, n_links: int) -> DataFrame:
    """Pick one candidate community per article, then assign each author the candidate with the best modularity gain."""
    # Pick the community whose author count on the article most exceeds its expected count. Near ties go to the larger.
    counts = count_per_key(labelled, ["pmid", "size", "label", "volume"], "n")
    excess = f"rint(10 * (n - size * (volume / {n_links})))"
    candidates = counts.groupBy("pmid").agg(
        expr(f"max(struct({excess}, volume, label, n)) AS offer")
    )

    weights = (
        skew_join(labelled, candidates, ["pmid"])
        .groupBy(
            "authorid",
            "degree",
            "label",
            expr("offer.label AS group"),
            expr("offer.volume AS volume"),
        )
        .agg(expr("sum((offer.n - int(offer.label = label)) / (size - 1)) AS weight"))
    )
    gain = f"float(weight - degree * ((volume - if(group = label, degree, 0)) / {n_links}))"
    selected = weights.groupBy("authorid", "degree", "label").agg(
        expr(f"max(struct({gain}, group)).group AS group")
    )
    return materialize(selected.selectExpr("authorid", "degree", "group AS label"))
