"""Individual load steps, for previewing what a load would do before running it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gleanery.jobs.articles import select_loadable_requests
from gleanery.operators import authors, codes, fetches, keys, keywords, queue
from gleanery.operators.articles import extract_articles
from gleanery.plans.inputs import read_abstracts, read_fetch_tables, read_stop_words
from gleanery.schemas import FETCH_TABLES
from gleanery.sources import tables
from gleanery.sources.parquet import read_table, read_tables


def _read_article_records(spark: SparkSession, folder: str) -> DataFrame:
    return extract_articles(read_table(spark, folder, "article_pages"))


def scan_where(spark: SparkSession, folder: str) -> DataFrame:
    """Return the queue rows flagged as not done, pushing the filter down to the file reader."""
    return tables.scan_where(read_table(spark, folder, "article_queue"), "ranyn", False)


def pending_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the queue rows that are neither flagged as done nor already stored."""
    return queue.get_pending_articles(
        *read_tables(spark, folder, "article_queue", "articles")
    )


def next_batch(spark: SparkSession, folder: str, batch_size: int = 100) -> DataFrame:
    """Return the pending articles that a single-batch load would process next. Each has a non-transient response."""
    queue_df, pages_df, articles_df = read_tables(
        spark, folder, "article_queue", "article_pages", "articles"
    )
    return select_loadable_requests(
        queue.filter_open_requests(queue_df), pages_df, articles_df, batch_size
    ).select(queue_df.columns)


def apply_fetch_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article fetch with a flag for whether its body is passed to the parser."""
    fetches_df = fetches.apply_fetch_policy(
        read_table(spark, folder, "article_pages"), "keep"
    )
    return fetches_df.selectExpr(
        "seq", "url", "status", "html IS NOT NULL AS is_parsed"
    ).distinct()


def first_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of the first request for each article URL."""
    pages_df = read_table(spark, folder, "article_pages").select(
        "url", "seq", "status", "fetched_at"
    )
    return keys.first_per_key(pages_df, ["url"], ["seq"])


def new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the articles that were requested but never queued."""
    pages_df, queue_df = read_tables(spark, folder, "article_pages", "article_queue")
    return keys.filter_new_rows(
        pages_df.select("pmid", "url").distinct(), queue_df, ["pmid"]
    )


def union_records(spark: SparkSession, folder: str) -> DataFrame:
    """Union the requests from all four fetch tables, including ``run_id`` and ``pmid`` where present."""
    source_dfs = (
        read_table(spark, folder, name).selectExpr(f"'{name}' AS source", "*")
        for name in FETCH_TABLES
    )
    return (
        keys.union_records(*source_dfs)
        .select("source", "seq", "run_id", "pmid", "url", "status")
        .distinct()
    )


def request_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Format the request log as plain-text lines."""
    return fetches.format_log_lines(
        fetches.request_log(read_fetch_tables(spark, folder))
    )


def distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct author names across all fetched article pages."""
    return authors.distinct_authors(_read_article_records(spark, folder))


def author_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the author table with all names from the fetched pages added. Existing authors keep their IDs."""
    existing_authors_df, links_df = read_tables(
        spark, folder, "authors", "publications"
    )
    new_authors_df = authors.create_new_authors(
        distinct_authors(spark, folder), existing_authors_df, links_df
    )
    return existing_authors_df.selectExpr("*", "false AS is_new").unionByName(
        new_authors_df.selectExpr("*", "true AS is_new")
    )


def link_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Link all fetched articles to the authors that are already stored."""
    return authors.link_authors(
        _read_article_records(spark, folder), read_table(spark, folder, "authors")
    ).distinct()


def keyword_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Return every occurrence of each abstract's key phrases, for highlighting."""
    settings = keywords.KeywordSettings(read_stop_words(spark, folder))
    return keywords.keyword_occurrences(
        read_abstracts(spark, folder), settings
    ).withColumnRenamed("doc_id", "pmid")


def crawl_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top two levels of each code book crawl, with each entry's parent, plus any failed pages."""
    return codes.build_code_hierarchy(read_table(spark, folder, "code_pages"))
