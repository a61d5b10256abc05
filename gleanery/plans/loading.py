"""Queries that run the load jobs against a scratch copy of the stored tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gleanery.jobs import articles as article_jobs
from gleanery.jobs import discovery, harvest
from gleanery.operators.authors import link_authors
from gleanery.operators.glossary import complete_run_entries
from gleanery.operators.keys import union_records
from gleanery.operators.queue import filter_open_requests
from gleanery.operators.skew import skew_join
from gleanery.scratch import materialize
from gleanery.session import run_concurrently
from gleanery.sources.parquet import read_table, read_tables, create_scratch_store
from gleanery.sources.trial import trial_copy

DISCOVERY_TABLES = ("healthterms", "condition_codes", "article_queue")
ARTICLE_TABLES = ("articles", "authors", "publications")


def load_glossary(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new terms from all complete scrapes and return the glossary, with ``is_new`` flagging inserted rows."""
    store = create_scratch_store(spark).copy_from(folder, "healthterms")
    return discovery.load_glossary(
        read_table(spark, folder, "glossary_pages"), store
    ).contents()


def load_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new codes from the top two levels of all complete crawls and return the code table."""
    store = create_scratch_store(spark).copy_from(folder, "condition_codes")
    return discovery.load_codes(
        read_table(spark, folder, "code_pages"), store
    ).contents()


def discover_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Enqueue new articles found by searches for the scraped glossary terms and return the queue."""
    store = create_scratch_store(spark).copy_from(folder, "article_queue")
    glossary_pages, search_pages = read_tables(
        spark, folder, "glossary_pages", "search_pages"
    )
    return discovery.discover_articles(
        complete_run_entries(glossary_pages), search_pages, store
    ).contents()


def append_search_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Append all search hits without deduplicating by key and return the queue, keeping every term per article."""
    queue = (
        create_scratch_store(spark)
        .copy_from(folder, "article_queue")
        .table("article_queue")
    )
    existing = queue.read()
    appended = discovery.append_search_hits(
        read_table(spark, folder, "search_pages"), queue
    )
    return existing.selectExpr("*", "false AS is_new").unionByName(
        appended.selectExpr("*", "true AS is_new")
    )


def hourly_discovery(spark: SparkSession, folder: str, n_cycles: int = 2) -> DataFrame:
    """Report row counts before and after each discovery cycle over the same pages. Reruns should add no rows."""
    store = create_scratch_store(spark).copy_from(folder, *DISCOVERY_TABLES)
    cycle_reports = []
    for cycle in range(1, n_cycles + 1):
        snapshots = {name: store.read(name) for name in DISCOVERY_TABLES}
        harvest.discovery_cycle(folder, store)
        cycle_reports.append(
            harvest.growth_since(snapshots, store).withColumn("cycle", lit(cycle))
        )
    return union_records(*cycle_reports).select(
        "cycle", "table_name", "rows_before", "rows_added", "rows_after"
    )


def load_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Process the queue and return the inserted articles. Authors and article-author links are also written."""
    store = create_scratch_store(spark).copy_from(folder, *ARTICLE_TABLES)
    return article_jobs.load_articles(
        *read_tables(spark, folder, "article_queue", "article_pages"), store
    ).articles


def load_article_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the author names and IDs of each newly loaded article, flagging new authors and links."""
    store = create_scratch_store(spark).copy_from(folder, *ARTICLE_TABLES)
    result = article_jobs.load_articles(
        *read_tables(spark, folder, "article_queue", "article_pages"), store
    )
    article_authors = link_authors(result.records, store.read("authors"))
    article_authors = skew_join(
        article_authors,
        result.authors.selectExpr("authorid", "true AS new_author"),
        ["authorid"],
        "left",
    )
    article_authors = article_authors.join(
        result.links.selectExpr("*", "true AS new_link"), ["pmid", "authorid"], "left"
    )
    return article_authors.select(
        "pmid", "authorname", "authorid", "new_author", "new_link"
    ).fillna(False)


def backfill_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Load the whole queue regardless of ``ranyn`` and return the inserted articles with that flag and an author count."""
    store = create_scratch_store(spark).copy_from(folder, *ARTICLE_TABLES)
    result = article_jobs.backfill_articles(
        *read_tables(spark, folder, "article_queue", "article_pages"), store
    )
    details = result.records.selectExpr(
        "pmid", "ranyn", "size(array_distinct(authors)) AS n_authors"
    )
    return result.articles.join(details, "pmid")


def resume_article_load(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate failure recovery: interrupt the article load between writes, rerun it, and report row counts."""
    queue, pages = read_tables(spark, folder, "article_queue", "article_pages")

    def simulate_recovery(stop_after: int) -> DataFrame:
        store = create_scratch_store(spark).copy_from(folder, *ARTICLE_TABLES)
        snapshots = {name: store.read(name) for name in ARTICLE_TABLES}
        records = article_jobs.read_records(filter_open_requests(queue), pages, store)
        for write in article_jobs.WRITES[:stop_after]:
            write(records, store)
        article_jobs.load_articles(queue, pages, store)
        return harvest.growth_since(snapshots, store).withColumn(
            "stop_after", lit(stop_after)
        )

    reports = run_concurrently(
        spark,
        [
            partial(simulate_recovery, stop_after)
            for stop_after in range(1, len(article_jobs.WRITES))
        ],
    )
    return union_records(*reports).selectExpr(
        "stop_after", "table_name", "rows_after AS n_rows", "rows_added", "n_keys"
    )


def load_articles_in_batches(
    spark: SparkSession, folder: str, n_batches: int = 3
) -> DataFrame:
    """Process the whole queue in ``n_batches`` batches and return the inserted articles with their ``batch`` number.

    Each batch reads page bodies only from the archive files that contain its articles.
    """
    store = create_scratch_store(spark).copy_from(folder, *ARTICLE_TABLES)
    queue, pages = read_tables(spark, folder, "article_queue", "article_pages")
    n_loadable = article_jobs.select_loadable_requests(
        filter_open_requests(queue), pages, store.read("articles")
    ).count()
    load_batch = partial(
        article_jobs.load_articles,
        queue,
        pages,
        store,
        batch_size=-(-n_loadable // n_batches),
    )
    return union_records(
        *(
            load_batch().articles.withColumn("batch", lit(batch))
            for batch in range(1, n_batches + 1)
        )
    )


def load_articles_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Process the queue, looking up pages through the store's archive index, and return the inserted articles.

    Archive files with no fetch of a pending URL are skipped entirely, even when selecting which fetch to use.
    """
    store = create_scratch_store(spark).copy_from(
        folder, "article_pages", *ARTICLE_TABLES
    )
    queue = read_table(spark, folder, "article_queue")
    return article_jobs.load_articles(
        queue, store.table("article_pages"), store
    ).articles


def overlapping_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Run the article load and the backfill concurrently against one store and return the inserted rows.

    Both select their articles before either writes, so their inserts largely overlap. The final state still matches
    that of the backfill alone. The store is a database if one is configured in the environment.
    """
    queue, pages = read_tables(spark, folder, "article_queue", "article_pages")
    with trial_copy(spark, folder, *ARTICLE_TABLES) as store:
        read_tasks = [
            partial(article_jobs.read_records, requests, pages, store)
            for requests in (filter_open_requests(queue), queue)
        ]
        record_batches = run_concurrently(spark, read_tasks)
        run_concurrently(
            spark,
            [
                partial(article_jobs.store_records, records, store)
                for records in record_batches
            ],
        )

        input_tables = {
            name: read_table(spark, folder, name).drop("abstract")
            for name in ARTICLE_TABLES
        }
        inserted = {
            name: store.read(name).select(df.columns).exceptAll(df)
            for name, df in input_tables.items()
        }
        inserted["publications"] = skew_join(
            inserted["publications"], store.read("authors"), ["authorid"]
        )
        inserted_rows = union_records(
            *(df.withColumn("table_name", lit(name)) for name, df in inserted.items())
        )
        report = inserted_rows.fillna("", ["pmid", "authorname"]).select(
            "table_name", "pmid", "authorname", "authorid", "title"
        )
        return materialize(report)


def load_request_log(spark: SparkSession, folder: str) -> DataFrame:
    """Log the outcome of every request and return the request log table."""
    store = create_scratch_store(spark)
    harvest.log_requests(folder, store)
    return store.read("request_log")


def harvest_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Build a store from raw pages only and return the authors of each discovered article."""
    store = create_scratch_store(spark)
    harvest.harvest(folder, store)
    return harvest.who_wrote_what(store)
