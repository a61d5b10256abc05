"""Load queued articles into the ``authors``, ``publications`` and ``articles`` tables.

No transaction spans the three tables. Instead, ``articles`` is written last, because a row there marks an article as
done, and each write inserts only missing rows. To recover from an interrupted load, rerun it.

Loads can run concurrently. Each write skips keys that another load has stored by commit time, and links are built
from the stored ids, so each name has one id regardless of which load inserted it. Stored tables are only accessed by
key lookup, so the cost of a load is roughly proportional to its batch size.

``pages`` can be any DataFrame of fetches. If it is passed as a store table instead, it is also accessed by key lookup
on the pending URLs, so the pages of previously loaded articles add no cost.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gleanery.operators.articles import (
    select_answered_requests,
    parse_responses,
    project_articles,
)
from gleanery.operators.authors import (
    explode_authors,
    distinct_authors,
    link_authors,
    assign_author_ids,
    assert_unique_ids,
)
from gleanery.operators.keys import count_per_key, filter_new_rows
from gleanery.operators.queue import get_next_batch, filter_open_requests
from gleanery.operators.skew import skew_join
from gleanery.scratch import materialize
from gleanery.sites import DEFAULT_SITE, Site
from gleanery.sources.tables import IdAllocation, Store, Table

Pages = Table | DataFrame


class ArticleLoadResult(NamedTuple):
    """The parsed ``records`` with their queue columns, and the rows that the load inserted into each table."""

    records: DataFrame
    authors: DataFrame
    links: DataFrame
    articles: DataFrame


def store_authors(records: DataFrame, store: Store) -> DataFrame:
    """Insert new author names. Existing names keep their ids, and new ids are table-generated where supported.

    Otherwise, new ids start above the maximum in both ``authors`` and ``publications``, so that a new author cannot
    pick up another author's orphaned links.
    """
    authors = store.table("authors")
    names = distinct_authors(records)
    if "authorid" in authors.generated:
        return authors.lookup(
            authors.append_unseen(names, ["authorname"]), ["authorname"]
        )
    max_id = max(
        authors.highest("authorid") or 0,
        store.table("publications").highest("authorid") or 0,
        0,
    )
    return authors.append_unseen(
        assign_author_ids(names, max_id),
        ["authorname"],
        IdAllocation("authorid", max_id),
    )


def store_links(records: DataFrame, store: Store) -> DataFrame:
    """Insert missing author links. Fails if one of their ids maps to two names in an externally populated table."""
    authors = store.table("authors")
    publications = store.table("publications")
    matched_authors = authors.lookup(distinct_authors(records), ["authorname"])
    links = link_authors(
        records, assert_unique_ids(authors.near(matched_authors, ["authorid"]))
    )
    return publications.append_unseen(links, publications.schema.keys)


def store_articles(records: DataFrame, store: Store) -> DataFrame:
    """Insert articles that are not yet in the table."""
    return store.table("articles").append_unseen(project_articles(records), ["pmid"])


WRITES = (store_authors, store_links, store_articles)


def select_loadable_requests(
    requests: DataFrame,
    pages: DataFrame,
    articles: DataFrame,
    batch_size: int | None = None,
) -> DataFrame:
    """Return the requests that have a response and are not already in ``articles``.

    ``batch_size`` counts only requests with a response, so a repeatedly failing article cannot block the queue.
    """
    loadable_requests = filter_new_rows(
        select_answered_requests(requests, pages), articles, ["pmid"]
    )
    return (
        loadable_requests
        if batch_size is None
        else get_next_batch(loadable_requests, batch_size)
    )


def read_records(
    requests: DataFrame,
    pages: Pages,
    store: Store,
    site: Site = DEFAULT_SITE,
    batch_size: int | None = None,
) -> DataFrame:
    """Parse the pages for :func:`select_loadable_requests` and materialize the result for reuse by all ``WRITES``."""
    existing_pmids = store.table("articles").near(requests, ["pmid"], columns=["pmid"])
    if isinstance(pages, Table):
        requests = materialize(filter_new_rows(requests, existing_pmids, ["pmid"]))
        existing_pmids = existing_pmids.limit(0)
        pages = pages.near(requests, ["url"])
    loadable_requests = select_loadable_requests(
        requests, pages, existing_pmids, batch_size
    )
    return materialize(parse_responses(loadable_requests, pages, site))


def store_records(records: DataFrame, store: Store) -> ArticleLoadResult:
    """Run all ``WRITES`` on the output of :func:`read_records`. Safe even if the store has changed since the read."""
    return ArticleLoadResult(records, *(write(records, store) for write in WRITES))


def load_articles(
    queue: DataFrame,
    pages: Pages,
    store: Store,
    site: Site = DEFAULT_SITE,
    batch_size: int | None = None,
) -> ArticleLoadResult:
    """Load the pending articles whose pages have landed, optionally limited to the first ``batch_size``.

    An article whose page is permanently unavailable is stored with null fields so that it is not requested again.
    An article with only transient failures stays pending.
    """
    return store_records(
        read_records(filter_open_requests(queue), pages, store, site, batch_size), store
    )


def backfill_articles(
    queue: DataFrame, pages: Pages, store: Store, site: Site = DEFAULT_SITE
) -> ArticleLoadResult:
    """Load every queued article missing from the store, even if it is flagged as done."""
    return store_records(read_records(queue, pages, store, site), store)


def look_up_authors(records: DataFrame, store: Store) -> DataFrame:
    """Return the stored id and publication counts for each author name in ``records``, using read-only key lookups.

    ``n_pending`` counts the records with the name. ``authorid`` is its lowest stored id, or null. ``n_links`` counts
    that id's rows in ``publications``, including duplicates, and ``n_articles`` counts its distinct articles.
    """
    name_counts = materialize(
        count_per_key(explode_authors(records), ["authorname"], "n_pending")
    )
    matched_authors = store.table("authors").lookup(name_counts, ["authorname"])
    author_ids = materialize(
        matched_authors.groupBy("authorname").agg(F.min("authorid").alias("authorid"))
    )
    links_by_author = (
        store.table("publications").lookup(author_ids, ["authorid"]).groupBy("authorid")
    )
    link_counts = links_by_author.agg(
        expr("count(*) AS n_links"), expr("count(DISTINCT pmid) AS n_articles")
    )
    author_stats = name_counts.join(
        skew_join(author_ids, link_counts, ["authorid"], "left"), "authorname", "left"
    )
    return author_stats.fillna(0, ["n_links", "n_articles"]).select(
        "authorname", "authorid", "n_pending", *link_counts.columns[1:]
    )
