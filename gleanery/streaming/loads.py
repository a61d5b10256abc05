"""Structured Streaming versions of the batch loads.

Keys must be unique across the full history, which watermark-based deduplication cannot guarantee, so the target
table serves as the state. Each micro-batch runs the batch load, which inserts only rows missing from the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gleanery.jobs.articles import load_articles
from gleanery.jobs.discovery import load_codes, load_glossary, queue_search_hits
from gleanery.sites import DEFAULT_SITE, Site
from gleanery.sources.tables import Store
from gleanery.streaming.files import start_micro_batch_load


def stream_glossary(
    pages: DataFrame,
    store: Store,
    checkpoint: str,
    every: str | None = None,
    site: Site = DEFAULT_SITE,
) -> StreamingQuery:
    """Insert new glossary terms as complete scrape runs arrive."""
    return start_micro_batch_load(
        pages, lambda batch: load_glossary(batch, store, site), store, checkpoint, every
    )


def stream_codes(
    pages: DataFrame,
    store: Store,
    checkpoint: str,
    every: str | None = None,
    site: Site = DEFAULT_SITE,
) -> StreamingQuery:
    """Insert new condition codes as complete code book crawls arrive."""
    return start_micro_batch_load(
        pages, lambda batch: load_codes(batch, store, site), store, checkpoint, every
    )


def stream_discovery(
    pages: DataFrame,
    store: Store,
    checkpoint: str,
    every: str | None = None,
    site: Site = DEFAULT_SITE,
) -> StreamingQuery:
    """Enqueue newly discovered articles as search result pages arrive."""
    return start_micro_batch_load(
        pages,
        lambda batch: queue_search_hits(batch, store, site),
        store,
        checkpoint,
        every,
    )


def stream_articles(
    pages: DataFrame,
    store: Store,
    checkpoint: str,
    every: str | None = None,
    site: Site = DEFAULT_SITE,
) -> StreamingQuery:
    """Load pending articles as their pages arrive.

    The queue is re-read for every micro-batch, so it may grow while the stream runs. Each micro-batch looks up only
    its own URLs, articles, author names and author-article links, so it reads only the matching buckets of a Parquet
    store, or the matching rows of a database.
    """

    def load_batch(batch: DataFrame) -> None:
        load_articles(
            store.table("article_queue").lookup(batch, ["url"]), batch, store, site
        )

    return start_micro_batch_load(pages, load_batch, store, checkpoint, every)
