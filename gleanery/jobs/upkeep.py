"""Maintenance jobs that rewrite Parquet tables.

Readers see the old rows until a rewrite completes, and batch loads and streams can run concurrently.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gleanery.operators.articles import (
    fullest_versions,
    build_lake_records,
    upsert_latest_articles,
)
from gleanery.operators.keys import last_per_key
from gleanery.operators.queue import flag_stored_articles
from gleanery.schemas import FETCH_TABLES, HARVEST_TABLES, LOG_TABLES, STREAM_TABLES
from gleanery.session import run_concurrently
from gleanery.sites import DEFAULT_SITE, Site
from gleanery.sources.parquet import ParquetStore, ParquetTable, read_tables
from gleanery.streaming.monitors import (
    current_discovery_lag,
    current_fetch_health,
    deduplicate_discovery_events,
)

# Readers that return the rows to retain for tables in which later rows supersede earlier ones.
_CURRENT_ROW_READERS = {
    "article_keywords": lambda store: last_per_key(
        store.read("article_keywords"), ["pmid"], ["revision"]
    ),
    "article_sightings": lambda store: deduplicate_discovery_events(
        store.read("article_sightings")
    ),
    "discovery_lag": current_discovery_lag,
    "fetch_health": current_fetch_health,
}


def _rewrite_table(
    table: ParquetTable,
    transform: Callable[[DataFrame], DataFrame],
    remarks: Sequence[str] = (),
) -> DataFrame:
    """Rewrite ``table``. Unbucketed tables are sorted by key or first column, so lookups can skip most files."""
    if table.schema.lookups:
        return table.rewrite(transform, remarks)
    sort_columns = table.schema.keys or list(table.schema.columns)[:1]
    return table.rewrite(lambda df: transform(df).orderBy(*sort_columns), remarks)


def mark_queue_done(articles: DataFrame, store: ParquetStore) -> DataFrame:
    """Mark the queue rows of the stored ``articles`` as done. Returns the queue with a ``changed`` column."""
    return _rewrite_table(
        store.table("article_queue"),
        lambda queue: flag_stored_articles(queue, articles),
        remarks=["changed"],
    )


def compact_articles(store: ParquetStore) -> DataFrame:
    """Keep the most complete version of each article and deduplicate publication links. Returns the articles."""
    rewrites = [
        lambda: _rewrite_table(store.table("articles"), fullest_versions),
        lambda: _rewrite_table(
            store.table("publications"), lambda links: links.distinct()
        ),
    ]
    return run_concurrently(store.spark, rewrites)[0]


def compact_store(store: ParquetStore) -> None:
    """Compact the articles, update the queue, and merge the versions of every other table, dropping superseded rows.

    A lookup reads one bucket per version. Streams compact their own small versions; this job compacts the rest.
    """
    if store.table("articles").versions():
        mark_queue_done(compact_articles(store), store)
    for name in (*FETCH_TABLES, *HARVEST_TABLES, *LOG_TABLES, *STREAM_TABLES):
        if len(store.table(name).versions()) > 1:
            _compact_table(store, name)


def _compact_table(store: ParquetStore, name: str) -> None:
    _rewrite_table(
        store.table(name),
        lambda df: (
            _CURRENT_ROW_READERS[name](store) if name in _CURRENT_ROW_READERS else df
        ),
    )


def refresh_articles(
    pages: DataFrame, store: ParquetStore, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Upsert each article from its latest valid page. Returns the articles with the ``action`` taken on each."""
    articles = store.table("articles")
    return articles.rewrite(
        lambda stored: upsert_latest_articles(stored, pages, site),
        remarks=["action"],
        adds_keys=True,
    )


def export_article_lake(
    spark: SparkSession, store_folder: str, lake_folder: str
) -> DataFrame:
    """Overwrite the ``article_lake`` table in ``lake_folder`` with one record per article, and return the records."""
    tables = read_tables(
        spark,
        store_folder,
        "articles",
        "article_queue",
        "healthterms",
        "authors",
        "publications",
    )
    return (
        ParquetStore(spark, lake_folder)
        .table("article_lake")
        .replace(build_lake_records(*tables))
    )
