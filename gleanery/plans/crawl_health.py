"""Crawl monitoring queries: failures, scheduling and search effectiveness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gleanery.operators import monitoring, schedule, search
from gleanery.operators.queue import get_pending_articles
from gleanery.plans.inputs import read_fetch_tables
from gleanery.sources.parquet import read_table, read_tables


def crawl_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each glossary and code crawl run with its time range, fetch counts and first failed page."""
    return monitoring.build_run_report(
        read_fetch_tables(spark, folder, ["glossary_pages", "code_pages"])
    )


def retry_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the article URLs to retry after a transient failure, with their next retry time."""
    return monitoring.build_retry_backlog(read_table(spark, folder, "article_pages"))


def plan_crawl_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule the next crawl of seed, search and pending article URLs.

    URLs are deduplicated, ordered stalest first and rate-limited to five requests per second per host.
    """
    pending_articles = get_pending_articles(
        *read_tables(spark, folder, "article_queue", "articles")
    )
    due_urls = schedule.get_due_urls(
        *read_tables(spark, folder, "crawl_seeds", "healthterms"), pending_articles
    )
    plan = schedule.schedule_crawl_cycle(
        due_urls,
        read_fetch_tables(spark, folder).values(),
        per_second=5,
        cycle_seconds=3600,
    )
    return plan.withColumnRenamed("fits", "within_hour")


def request_rate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each host's hourly peak request rate with the limit of five requests per second."""
    return monitoring.compute_request_rates(read_fetch_tables(spark, folder))


def fetch_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Detect periods of consecutive transient failures per host, with their recovery times."""
    return monitoring.detect_outages(read_fetch_tables(spark, folder))


def approx_page_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily page size quantiles, for capacity planning and spotting truncated or oversized responses."""
    return monitoring.compute_page_size_quantiles(read_fetch_tables(spark, folder))


def selector_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily selector miss rate on article pages. A spike suggests a site redesign."""
    return monitoring.detect_selector_drift(read_table(spark, folder, "article_pages"))


def search_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report pagination coverage for each stored term and the next result page to request."""
    return search.compute_search_coverage(
        *read_tables(spark, folder, "healthterms", "search_pages")
    )


def search_term_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each search term's funnel from hits to queued articles to stored abstracts."""
    pages, queue, articles = read_tables(
        spark, folder, "search_pages", "article_queue", "articles"
    )
    return search.compute_term_funnel(
        search.extract_search_hits(pages), queue, articles
    )


def search_term_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find search terms with overlapping results, which indicate likely synonyms and redundant requests."""
    return search.compute_term_overlap(
        search.extract_search_hits(read_table(spark, folder, "search_pages"))
    )
