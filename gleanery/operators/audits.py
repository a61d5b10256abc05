"""Data quality checks for the stored tables, which have no database-enforced constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lower, regexp_replace

from gleanery.functions.text import NON_WHITESPACE_REGEX, is_digits, strip_text
from gleanery.operators.articles import ARTICLE_FIELDS
from gleanery.operators.keys import count_per_key, union_records
from gleanery.operators.skew import skew_join

# Maps each rule to a SQL expression over the per-pmid aggregates that gives the number of violating rows.
AUDIT_RULES = {
    "pmid_not_digits": "if(is_digits, 0, queued)",
    "flagged_not_stored": "if(stored = 0, flagged, 0)",
    "stored_not_queued": "if(queued = 0, stored, 0)",
    "article_without_link": "if(links = 0, titled, 0)",
    "repeated_article": "stored - 1",
    "link_without_article": "if(stored = 0, links, 0)",
    "link_without_author": "nameless_links",
    "repeated_link": "links - pairs",
}


def audit_store(
    queue: DataFrame, articles: DataFrame, authors: DataFrame, publications: DataFrame
) -> DataFrame:
    """Count the rows that violate each of ``AUDIT_RULES`` per ``pmid``. All rules share one aggregation by pmid."""
    link_counts = count_per_key(publications, ["pmid", "authorid"], "links")
    link_counts = skew_join(
        link_counts,
        authors.selectExpr("authorid", "true AS named"),
        ["authorid"],
        "left",
    )
    counts = union_records(
        queue.selectExpr("pmid", "1 AS queued", "int(ranyn) AS flagged"),
        articles.selectExpr("pmid", "1 AS stored", "int(title IS NOT NULL) AS titled"),
        link_counts.selectExpr(
            "pmid", "links", "1 AS pairs", "if(named, 0, links) AS nameless_links"
        ),
    )
    totals = counts.groupBy("pmid").agg(
        is_digits("pmid").alias("is_digits"),
        *(
            expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in counts.columns
            if name != "pmid"
        ),
    )
    stack_args = ", ".join(
        f"'{rule}', {count_expr}" for rule, count_expr in AUDIT_RULES.items()
    )
    violations = totals.selectExpr(
        "pmid", f"stack({len(AUDIT_RULES)}, {stack_args}) AS (rule, n_rows)"
    ).where("n_rows > 0")
    return violations.select("rule", "pmid", "n_rows")


def audit_identifiers(articles: DataFrame) -> DataFrame:
    """Classify each stored identifier as ``doi``, ``empty`` or ``other``, and count the articles per DOI."""
    normalized_id = strip_text(regexp_replace(lower(strip_text("joi")), r"\Adoi:", ""))
    identifiers = (
        articles.where("joi IS NOT NULL")
        .select("pmid", "joi", normalized_id.alias("cleaned"))
        .distinct()
    )
    dois = identifiers.where(
        col("cleaned").rlike(rf"\A10\.[0-9]{{4,9}}/{NON_WHITESPACE_REGEX}+\z")
    )
    doi_counts = dois.groupBy("cleaned").agg(expr("count(DISTINCT pmid) AS n_articles"))
    return skew_join(identifiers, doi_counts, ["cleaned"], "left").selectExpr(
        "pmid",
        "joi",
        "CASE WHEN n_articles > 0 THEN 'doi' WHEN cleaned = '' THEN 'empty' ELSE 'other' END AS kind",
        "if(n_articles > 0, cleaned, NULL) AS doi",
        "n_articles",
    )


def count_duplicates(articles: DataFrame, publications: DataFrame) -> DataFrame:
    """Count the rows, distinct versions, distinct links and duplicate links of each stored ``pmid``."""
    row_hash = f"unhex(sha2(to_json(array({', '.join(ARTICLE_FIELDS)})), 256))"
    article_counts = articles.groupBy("pmid").agg(
        expr("count(*) AS n_rows"), expr(f"count(DISTINCT {row_hash}) AS n_versions")
    )
    link_counts = publications.groupBy("pmid").agg(
        expr("count(DISTINCT authorid) AS n_links"),
        expr("count(*) - count(DISTINCT authorid) AS links_removed"),
    )
    return article_counts.join(link_counts, "pmid", "left").fillna(0)
