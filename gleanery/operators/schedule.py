"""Crawl cycle scheduling: which URLs are due, and when each may be requested."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, element_at, expr, lit

from gleanery.functions.outcomes import is_ok
from gleanery.functions.urls import host_from_url, search_url
from gleanery.operators.keys import union_records
from gleanery.operators.ordering import add_row_numbers
from gleanery.sites import DEFAULT_SITE, Site

SEED_KINDS = ("glossary", "codes")
URL_KINDS = (*SEED_KINDS, "search", "article")


def get_due_urls(
    seeds: DataFrame, terms: DataFrame, pending: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return ``url`` and ``kind`` for seeds, each term's first result page and pending articles. URLs may repeat."""
    return union_records(
        seeds.where(col("kind").isin(*SEED_KINDS)).select("url", "kind"),
        terms.select(
            search_url("term", lit(1), site.addresses, site.escaping).alias("url"),
            expr("'search' kind"),
        ),
        pending.selectExpr("url", "'article' AS kind"),
    )


def schedule_crawl_cycle(
    due_urls: DataFrame,
    fetch_tables: Iterable[DataFrame],
    per_second: int = 5,
    cycle_seconds: int = 3600,
) -> DataFrame:
    """Deduplicate URLs, keeping the kind listed first in ``URL_KINDS``, and schedule them per ``host``.

    ``position`` is the 1-based order within a host: URLs never fetched successfully come first, then the rest by
    ``last_fetched_at`` (the latest status 200), with ties broken by URL. ``start_second`` rate-limits each host to
    ``per_second`` requests, and ``fits`` indicates whether it falls within the cycle. One host may have nearly all
    URLs, so row numbering is distributed across tasks.
    """
    if per_second < 1:
        raise ValueError("A host gets at least one request a second.")
    ranked_urls = due_urls.select(
        "url",
        array_position(lit(list(URL_KINDS)), col("kind")).cast("int").alias("rank"),
    )
    successful_fetches = (
        pages.where(is_ok()).select("url", "fetched_at") for pages in fetch_tables
    )
    # Union and aggregate instead of joining, so partial aggregation collapses hot URLs before the shuffle.
    grouped = union_records(ranked_urls, *successful_fetches).groupBy("url")
    unique_urls = grouped.agg(
        F.min("rank").alias("rank"), F.max("fetched_at").alias("last_fetched_at")
    ).where("rank > 0")
    kind = element_at(lit(list(URL_KINDS)), col("rank"))
    with_host = unique_urls.select(
        "url", kind.alias("kind"), host_from_url("url").alias("host"), "last_fetched_at"
    )
    start_second_sql = f"(position + {per_second - 1:d}) div {per_second:d}"
    return add_row_numbers(
        with_host, ["host"], ["last_fetched_at", "url"], "position"
    ).selectExpr(
        *with_host.columns,
        "position",
        f"{start_second_sql} AS start_second",
        f"{start_second_sql} <= {cycle_seconds:d} AS fits",
    )
