"""Build search URLs from terms and extract article ids from result pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, explode, expr, lit, struct

from gleanery.functions import urls
from gleanery.functions.text import has_content
from gleanery.operators.elements import with_texts
from gleanery.operators.fetches import apply_fetch_policy
from gleanery.operators.glossary import ENTRY_ORDER
from gleanery.operators.keys import count_per_key, first_per_key
from gleanery.operators.sets import find_overlapping_sets
from gleanery.operators.skew import skew_join
from gleanery.sites import DEFAULT_SITE, Site

HIT_ORDER = ("seq", "pos")
DISCOVERY_ORDER = ("term_order", "page", *HIT_ORDER)


def build_search_urls(
    terms: DataFrame,
    pattern: urls.AddressPattern = DEFAULT_SITE.addresses,
    page_numbers: Sequence[int] = (1,),
) -> DataFrame:
    """Return one row per term and result ``page``. ``url`` escapes only spaces; ``safe_url`` is fully URL-encoded."""
    return terms.withColumn("page", explode(lit(list(page_numbers)))).withColumns(
        {
            "url": urls.search_url("term", col("page"), pattern, "spaces"),
            "safe_url": urls.search_url("term", col("page"), pattern, "full"),
        }
    )


def extract_search_hits(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return one row per hit per result page row, with the article's ``pmid`` and ``url`` and the source search."""
    result_pages = apply_fetch_policy(pages, "skip").where(
        col("url").contains(site.addresses.term_marker)
    )
    searches = with_texts(result_pages, hits=site.article_id).withColumns(
        {
            "searched": urls.encoded_term_from_url("url", site.addresses),
            "term": urls.term_from_url("url", site.addresses, site.escaping),
            "page": urls.page_from_url("url", site.addresses),
        }
    )
    hits = searches.selectExpr(
        "seq",
        "fetched_at",
        "searched",
        "term",
        "page",
        "posexplode(hits) AS (pos, pmid)",
    )
    return hits.withColumn("url", urls.article_url("pmid", site.addresses))


def extract_hits_for_terms(
    entries: DataFrame, pages: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the search hits for the terms in glossary ``entries``, including the ``DISCOVERY_ORDER`` columns."""
    terms = entries.select(
        urls.encode_term("term", site.escaping).alias("searched"),
        "term",
        struct(*ENTRY_ORDER).alias("term_order"),
    )
    hits = extract_search_hits(pages, site).drop("term")
    return skew_join(
        hits, first_per_key(terms, ["searched"], ["term_order"]), ["searched"]
    )


def compute_search_coverage(
    terms: DataFrame, pages: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Report each term's request count, successfully fetched result pages, pagination gaps and next page to fetch."""
    requests = pages.select(
        "seq",
        "status",
        urls.encoded_term_from_url("url", site.addresses).alias("searched"),
        urls.page_from_url("url", site.addresses).alias("page"),
    )
    requests = requests.where("searched IS NOT NULL AND page >= 1").distinct()

    # The first missing page is either page 1 or follows a requested page, so only those candidates are checked.
    candidate_pages = requests.selectExpr(
        "searched",
        "stack(3, page, 1, status <=> 200, page + 1, 0, false, 1, 0, false) AS (page, n_fetches, covered)",
    )
    page_stats = candidate_pages.groupBy("searched", "page").agg(
        expr("sum(n_fetches) AS n_fetches"), expr("bool_or(covered) AS covered")
    )
    coverage = page_stats.groupBy("searched").agg(
        expr("sum(n_fetches) AS n_fetches"),
        expr("int(count_if(covered)) AS n_pages"),
        expr("max(if(covered, page, 0)) AS last_page"),
        expr("min(if(covered, NULL, page)) AS next_page"),
    )
    encoded_terms = terms.select(
        "term", urls.encode_term("term", site.escaping).alias("searched")
    )
    return (
        encoded_terms.join(coverage, "searched", "left")
        .fillna({"n_fetches": 0, "n_pages": 0, "last_page": 0, "next_page": 1})
        .selectExpr(
            "term",
            "n_fetches",
            "n_pages",
            "last_page",
            "last_page - n_pages AS n_gaps",
            "next_page",
        )
    )


def compute_term_funnel(
    hits: DataFrame, queue: DataFrame, articles: DataFrame
) -> DataFrame:
    """Count each term's articles by funnel stage: found, queued, attributed to the term, stored, with abstract."""
    hit_counts = count_per_key(
        hits.select(*HIT_ORDER, "term", "pmid").distinct(), ["term", "pmid"], "n_hits"
    )
    stored_articles = articles.groupBy("pmid").agg(
        bool_or(has_content("abstract")).alias("has_abstract")
    )
    article_status = queue.selectExpr("pmid", "term AS credited_to").join(
        stored_articles, "pmid", "full"
    )
    return (
        skew_join(hit_counts, article_status, ["pmid"], "left")
        .groupBy("term")
        .agg(
            expr("sum(n_hits) AS n_hits"),
            expr("count(*) AS n_found"),
            expr("count(credited_to) AS n_queued"),
            expr("count_if(credited_to = term) AS n_credited"),
            expr("count(has_abstract) AS n_stored"),
            expr("count_if(has_abstract) AS n_with_abstract"),
        )
    )


def compute_term_overlap(hits: DataFrame) -> DataFrame:
    """Return the pairs of terms that share at least two results, with their Jaccard similarity."""
    return find_overlapping_sets(
        hits.selectExpr("term AS set", "pmid AS member")
    ).selectExpr(
        "set_a AS term_a",
        "set_b AS term_b",
        "n_shared",
        "n_a",
        "n_b",
        "n_shared / (n_a + n_b - n_shared) AS jaccard",
    )
