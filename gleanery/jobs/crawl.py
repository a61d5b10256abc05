"""Crawl job: build requests from seeds, search terms and the queue, and append the responses to the fetch tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, explode, expr, lit

from gleanery.functions.outcomes import is_failed, is_transient
from gleanery.functions.urls import search_url
from gleanery.jobs.articles import load_articles
from gleanery.jobs.discovery import run_discovery
from gleanery.operators.codes import extract_code_links
from gleanery.operators.fetches import summarize_fetch_history
from gleanery.operators.glossary import ENTRY_ORDER, complete_run_entries, first_terms
from gleanery.operators.keys import first_per_key, last_per_key, filter_new_rows
from gleanery.operators.ordering import add_row_numbers
from gleanery.operators.queue import get_pending_articles
from gleanery.operators.skew import skew_join
from gleanery.scratch import materialize, materialize_counted
from gleanery.sites import LIVE_SITE, Site
from gleanery.sources.tables import Store
from gleanery.sources.web import fetch_pages

PageSource = Callable[[DataFrame], DataFrame]
"""Adds the response to each request row: ``fetch_pages`` from the web, or ``attach_pages`` from a stored crawl."""

_SEARCH_ORDER = (*ENTRY_ORDER, "page")


@dataclass(frozen=True)
class Crawler:
    """Fetches pages from ``source`` and appends them to the fetch tables of ``archive``.

    Each fetch method returns the rows it stored. ``seq`` and ``run_id`` continue from their existing maximums.
    Responses are committed every ``requests_per_commit`` requests, so a failure repeats at most that many.
    Non-transient search responses are reused for ``search_max_age``, so a restart skips completed searches.
    Likewise, a dictionary or code book resumes the latest run with the same start URL, if it began within
    ``run_max_age`` and has no failed fetches. A run with a failure is never loaded, so a new run is started instead.
    """

    archive: Store
    source: PageSource = fetch_pages
    site: Site = LIVE_SITE
    requests_per_commit: int = 5000
    search_max_age: timedelta = timedelta(0)
    run_max_age: timedelta = timedelta(0)

    def glossaries(self, seeds: DataFrame) -> DataFrame:
        """Fetch each dictionary as one run. ``seeds`` has a zero-based ``dictionary`` index, ``page`` and ``url``."""
        start_pages = first_per_key(seeds, ["dictionary"], ["page", "url"])
        runs = self._with_runs(
            "glossary_pages", start_pages, col("dictionary") + 1
        ).select("dictionary", "run_id")
        return self._land_in_runs(
            "glossary_pages", seeds.join(runs, "dictionary"), ["run_id", "page", "url"]
        )

    def code_books(self, indexes: DataFrame, depth: int = 2) -> DataFrame:
        """Crawl each index ``url`` breadth-first as one run, fetching each page at most once per run."""
        books = add_row_numbers(indexes.select("url").distinct(), [], ["url"], "book")
        runs = self._with_runs("code_pages", books, col("book"))
        frontier = fetched = self._land_in_runs("code_pages", runs, ["run_id"])
        for _ in range(depth - 1):
            links = extract_code_links(frontier, self.site).where("url IS NOT NULL")
            positioned_links = links.selectExpr(
                "run_id", "url", "struct(seq, pos) AS at"
            )
            links = first_per_key(positioned_links, ["run_id", "url"], ["at"])
            frontier = self._land_in_runs(
                "code_pages", filter_new_rows(links, fetched, ["run_id", "url"]), ["at"]
            )
            if frontier.isEmpty():
                break
            fetched = fetched.unionByName(frontier)
        return fetched

    def searches(
        self, entries: DataFrame, result_pages: Sequence[int] = (1,)
    ) -> DataFrame:
        """Fetch the ``result_pages`` for each distinct term in the glossary ``entries``.

        Reused responses are also returned, but are not appended again, so the archive holds each request once.
        """
        terms = first_per_key(
            entries.select("term", *ENTRY_ORDER), ["term"], ENTRY_ORDER
        )
        url = search_url("term", col("page"), self.site.addresses, self.site.escaping)
        requests = terms.withColumn(
            "page", explode(lit(sorted(set(result_pages))))
        ).withColumn("url", url)
        if not self.search_max_age:
            return self._land("search_pages", requests, _SEARCH_ORDER)

        is_recent = col("fetched_at") > lit(datetime.now(UTC) - self.search_max_age)
        cached_responses = self.archive.read("search_pages").where(
            is_recent & ~is_transient()
        )
        return self._land_missing(
            "search_pages", requests, _SEARCH_ORDER, cached_responses, ["url"]
        )

    def articles(self, pending: DataFrame, batch_size: int | None = None) -> DataFrame:
        """Fetch the queue rows that have no non-transient response in the archive, up to ``batch_size`` if given.

        Rows with the fewest attempts go first, so articles that keep failing do not starve the rest.
        """
        unanswered = (
            self.article_history(pending)
            .where("NOT answered")
            .select("pmid", "url", "n_attempts")
        )
        batch = (
            unanswered
            if batch_size is None
            else unanswered.orderBy("n_attempts", "pmid").limit(batch_size)
        )
        return self._land("article_pages", batch, ["pmid", "url"])

    def article_history(self, pending: DataFrame) -> DataFrame:
        """Return each distinct ``pmid`` and ``url`` in ``pending`` with its :func:`summarize_fetch_history` columns.

        Nothing is fetched, and only these URLs are looked up. A URL not in the archive has no attempts or last fetch.
        """
        requests = materialize(pending.select("pmid", "url").distinct())
        fetches = self.archive.table("article_pages").near(
            requests, ["url"], columns=["url", "seq", "status"]
        )
        history = summarize_fetch_history(
            skew_join(fetches, requests.select("url").distinct(), ["url"], "left_semi")
        )
        with_history = requests.join(history, "url", "left").fillna(
            {"n_attempts": 0, "answered": False}
        )
        return with_history.select("pmid", *history.columns)

    def _highest(self, table_name: str, column: str) -> int:
        return self.archive.table(table_name).highest(column) or 0

    def _with_runs(
        self, table_name: str, start_pages: DataFrame, run_offset: Column
    ) -> DataFrame:
        """Add a ``run_id`` to each start ``url``: that of a resumable run, or else the maximum plus ``run_offset``."""
        new_run_id = run_offset + self._highest(table_name, "run_id")
        if not self.run_max_age:
            return start_pages.withColumn("run_id", new_run_id)
        runs = (
            self.archive.read(table_name)
            .groupBy("run_id")
            .agg(
                expr("min(struct(seq, url, fetched_at)) AS first"),
                bool_or(is_failed()).alias("failed"),
            )
        )
        latest = last_per_key(
            runs.select("run_id", "failed", "first.*"), ["url"], ["run_id"]
        )
        resumable = latest.where(
            ~col("failed")
            & (col("fetched_at") > lit(datetime.now(UTC) - self.run_max_age))
        )
        resumed = start_pages.join(resumable.select("url", "run_id"), "url", "left")
        return materialize(resumed.withColumn("run_id", coalesce("run_id", new_run_id)))

    def _land_in_runs(
        self, table_name: str, requests: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        if not self.run_max_age:
            return self._land(table_name, requests, order_by)
        return self._land_missing(
            table_name,
            materialize(requests),
            order_by,
            self.archive.read(table_name),
            ["run_id", "url"],
        )

    def _land_missing(
        self,
        table_name: str,
        requests: DataFrame,
        order_by: Sequence[str],
        cached_responses: DataFrame,
        keys: list[str],
    ) -> DataFrame:
        """Return responses for all ``requests``, fetching only those whose ``keys`` are not in ``cached_responses``."""
        reused = materialize(cached_responses.join(requests, keys, "left_semi"))
        return self._land(
            table_name, filter_new_rows(requests, reused, keys), order_by
        ).unionByName(reused)

    def _land(
        self, table_name: str, requests: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        table = self.archive.table(table_name)
        max_seq = self._highest(table_name, "seq")
        numbered = add_row_numbers(requests, [], order_by, "number").withColumn(
            "seq", col("number") + max_seq
        )
        pending, n_pending = materialize_counted(
            numbered.select(*(c for c in table.schema.columns if c in numbered.columns))
        )
        for start in range(
            max_seq + 1, max_seq + 1 + max(n_pending, 1), self.requests_per_commit
        ):
            table.append(
                self.source(
                    pending.where(
                        col("seq").between(start, start + self.requests_per_commit - 1)
                    )
                )
            )
        return table.read().where(col("seq").between(max_seq + 1, max_seq + n_pending))


def crawl_and_load(
    crawler: Crawler,
    glossary_seeds: DataFrame,
    code_indexes: DataFrame,
    store: Store,
    terms_per_run: int | None = None,
    result_pages: Sequence[int] = (1,),
    batch_size: int | None = None,
) -> None:
    """Crawl from the seed URLs and load ``store``. Every page is archived before parsing, so it can be replayed."""
    site = crawler.site
    glossary_pages = crawler.glossaries(glossary_seeds)
    entries = complete_run_entries(glossary_pages, site)
    search_entries = (
        entries if terms_per_run is None else first_terms(entries, terms_per_run)
    )
    search_pages = crawler.searches(search_entries, result_pages)
    run_discovery(
        glossary_pages, crawler.code_books(code_indexes), search_pages, store, site
    )

    queue = store.read("article_queue")
    crawler.articles(get_pending_articles(queue, store.read("articles")), batch_size)
    load_articles(queue, crawler.archive.table("article_pages"), store, site)
