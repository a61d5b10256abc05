"""Queries that extract raw records from pages, before load-time filtering, and track changes across fetches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from gleanery.functions.markup import Selector
from gleanery.functions.urls import AddressPattern, term_from_url
from gleanery.operators import articles, codes, elements, glossary, search
from gleanery.sites import DEFAULT_SITE
from gleanery.sources.parquet import read_table, read_tables

PAGE_SELECTORS = {
    "title": Selector("h1", first=True),
    "ad": Selector("div.ad"),
    "paragraph": Selector("p", inside="article"),
    "link": Selector("li", containing="a"),
}


def select_elements(
    spark: SparkSession, folder: str, selectors: Mapping[str, Selector] = PAGE_SELECTORS
) -> DataFrame:
    """Extract matching elements from arbitrary web pages: titles, ads, paragraphs and links by default."""
    matches = elements.select_elements(
        read_table(spark, folder, "pages").select("page_id", "html"), selectors
    )
    return matches.selectExpr(
        "page_id", "selector", "pos", "text", "child_href AS href"
    )


def resolve_page_links(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each link on the code pages to its target URL and flag whether it was crawled."""
    return codes.resolve_page_links(read_table(spark, folder, "code_pages"))


def extract_glossary(spark: SparkSession, folder: str) -> DataFrame:
    """Extract every term and definition from the glossary pages, with its position."""
    entries = glossary.extract_glossary(read_table(spark, folder, "glossary_pages"))
    return entries.select("seq", "pos", "url", "term", "definition").distinct()


def extract_code_links(spark: SparkSession, folder: str) -> DataFrame:
    """Extract every code, link and description from the code pages, at all hierarchy levels."""
    entries = codes.extract_code_links(read_table(spark, folder, "code_pages"))
    return entries.select(
        "seq", "pos", "run_id", "code", "url", "description"
    ).distinct()


def extract_search_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Extract every search hit with its term, result page and position. The queue keeps only the first term."""
    hits = search.extract_search_hits(read_table(spark, folder, "search_pages"))
    return hits.select("seq", "pos", "pmid", "url", "term", "page").distinct()


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the title, authors, identifier and abstract from every article page fetch."""
    records = articles.extract_articles(read_table(spark, folder, "article_pages"))
    return records.select(
        "seq", "pmid", "website_url", "title", "authors", "joi", "abstract"
    ).distinct()


def build_search_urls(
    spark: SparkSession,
    folder: str,
    pattern: AddressPattern = DEFAULT_SITE.addresses,
    pages: Sequence[int] = (1,),
) -> DataFrame:
    """Build plain and fully URL-encoded search URLs for each stored term, and parse the term back from the plain URL."""
    urls = search.build_search_urls(
        read_table(spark, folder, "healthterms"), pattern, pages
    )
    return urls.select(
        "term", "url", "safe_url", term_from_url("url", pattern).alias("recovered_term")
    )


def first_search_terms(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Return the search terms and URLs for the first ``n`` entries of each complete glossary run."""
    entries = glossary.complete_run_entries(read_table(spark, folder, "glossary_pages"))
    return search.build_search_urls(glossary.first_terms(entries, n)).select(
        "run_id", "rank", "term", "url"
    )


def glossary_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validity interval of each definition version. The stored glossary keeps only the first version."""
    return glossary.definition_history(read_table(spark, folder, "glossary_pages"))


def code_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the codes added, removed or reworded on each page between its first and latest scrape."""
    return codes.find_code_changes(read_table(spark, folder, "code_pages"))


def article_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find changes to each article's title, abstract, identifier or authors between fetches."""
    return articles.find_article_revisions(read_table(spark, folder, "article_pages"))


def crawl_code_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full hierarchy of each code book. The code load keeps only two levels, without parent references."""
    return codes.build_code_tree(read_table(spark, folder, "code_pages"))


def code_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    """Build the closure table of the code hierarchy, so that a single join can roll counts up to any level."""
    return codes.build_code_closure(crawl_code_tree(spark, folder))


def follow_similar_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Find articles that are reachable through "similar article" links but were not queued by any search."""
    return articles.follow_similar_articles(
        *read_tables(spark, folder, "article_queue", "article_pages")
    )
