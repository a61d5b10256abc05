"""Plans for reading, writing, maintaining and auditing tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit, when

from gleanery.jobs import articles as article_jobs
from gleanery.jobs import discovery, harvest, ingest, upkeep
from gleanery.jobs.crawl import Crawler
from gleanery.operators import audits
from gleanery.operators.articles import parse_responses
from gleanery.operators.keys import union_records
from gleanery.operators.queue import (
    assign_batches,
    filter_open_requests,
    get_pending_articles,
)
from gleanery.operators.skew import skew_join
from gleanery.schemas import HARVEST_TABLES
from gleanery.scratch import materialize, new_scratch_path
from gleanery.sources import tables
from gleanery.sources.archive import attach_pages
from gleanery.sources.jdbc import scan_table
from gleanery.sources.landing import write_json_lines
from gleanery.sources.parquet import (
    open_archive,
    read_table,
    read_tables,
    create_scratch_store,
)
from gleanery.sources.trial import trial_store, trial_table


def pending_article_batches(
    spark: SparkSession, folder: str, batch_size: int = 100
) -> DataFrame:
    """Split the pending articles into numbered batches in ``pmid`` order."""
    pending_df = get_pending_articles(
        *read_tables(spark, folder, "article_queue", "articles")
    )
    return assign_batches(pending_df.drop("ranyn"), batch_size)


def attach_stored_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the response to each queued request, served from the crawl archive instead of the web."""
    queue_df = read_table(spark, folder, "article_queue")
    archive = open_archive(spark, folder, "article_pages")
    return attach_pages(queue_df.select("pmid", "url"), archive).selectExpr(
        "pmid",
        "url",
        "found",
        "seq",
        "status",
        "error",
        "fetched_at",
        "length(html) AS html_length",
    )


def replay_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article request with its original status and the response replayed from a store's archive.

    An article that keeps failing is retried repeatedly, so many requests join to the same page.
    """
    archive = (
        create_scratch_store(spark)
        .copy_from(folder, "article_pages")
        .table("article_pages")
    )
    requests_df = (
        archive.read()
        .selectExpr("seq AS request_seq", "url", "status AS first_status")
        .distinct()
    )
    return attach_pages(requests_df, archive.read_shelved()).selectExpr(
        *requests_df.columns,
        "seq AS served_seq",
        "status",
        "length(html) AS html_length",
    )


def pending_fetch_history(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each pending article's attempt count and latest outcome in the archive index.

    Articles marked ``answered`` are ready to load; the rest still need to be crawled.
    """
    crawler = Crawler(create_scratch_store(spark).copy_from(folder, "article_pages"))
    return crawler.article_history(
        get_pending_articles(*read_tables(spark, folder, "article_queue", "articles"))
    )


def ingest_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the article fetches as JSON files, ingest them, and return each record's validation result."""
    landing_path = new_scratch_path(spark, "landing")
    write_json_lines(
        read_table(spark, folder, "article_pages"), landing_path, min_files=4
    )
    result = ingest.ingest_landed_files(landing_path, create_scratch_store(spark))
    output_exprs = (
        "seq",
        "pmid",
        "status",
        "error",
        "fetched_at",
        "length(html) AS html_length",
        "copies",
        "verdict",
    )
    return result.accepted.selectExpr(*output_exprs).unionByName(
        result.quarantined.selectExpr(*output_exprs)
    )


def database_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Load the queue into a new database table in two overlapping batches, then scan all rows and pending rows."""
    queue_df = read_table(spark, folder, "article_queue")
    with trial_table(spark, "article_queue") as table:
        for batch_df in (queue_df.where("ranyn"), queue_df):
            tables.insert_if_absent(batch_df, table)
        pending_df = tables.scan_where(table, "ranyn", False).selectExpr(
            "'pending' AS scan", "*"
        )
        return materialize(
            table.read().selectExpr("'all' AS scan", "*").unionByName(pending_df)
        )


def append_hits_to_database(spark: SparkSession, folder: str) -> DataFrame:
    """Append all search hits twice to a database queue with no primary key, and count the copies of each row."""
    with trial_store(
        spark, {"article_queue": read_table(spark, folder, "article_queue")}
    ) as store:
        queue_table = store.table("article_queue")
        for _ in range(2):
            discovery.append_search_hits(
                read_table(spark, folder, "search_pages"), queue_table
            )
        count_exprs = expr("count(*) AS n_rows"), expr(
            "count_if(NOT ranyn) AS n_pending"
        )
        return materialize(
            queue_table.read().groupBy("pmid", "url", "term").agg(*count_exprs)
        )


def harvest_into_database(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full harvest against database tables with externally defined schemas and read back the inserted rows.

    ``item`` is a row's first string column and ``fields`` holds the rest. Author and link rows show the author's ID
    and name.
    """
    initial_dfs = {name: read_table(spark, folder, name) for name in HARVEST_TABLES}
    with trial_store(spark, initial_dfs) as store:
        harvest.harvest(folder, store)
        inserted_dfs = {
            name: store.read(name).exceptAll(df) for name, df in initial_dfs.items()
        }
        inserted_dfs["publications"] = skew_join(
            inserted_dfs["publications"], store.read("authors"), ["authorid"]
        )

        def add_summary_columns(name: str) -> DataFrame:
            string_cols = [
                column
                for column, dtype in inserted_dfs[name].dtypes
                if dtype == "string" and column != "authorname"
            ]
            item = col(string_cols[0]) if string_cols else lit("")
            fields = array(*string_cols[1:]).cast("array<string>")
            return inserted_dfs[name].withColumns(
                {"table_name": lit(name), "item": item, "fields": fields}
            )

        summary_df = union_records(*map(add_summary_columns, inserted_dfs)).fillna(
            {"authorname": ""}
        )
        return materialize(
            summary_df.select(
                "table_name", "item", "authorname", "authorid", "fields", "ranyn"
            )
        )


def _parse_pending_articles(spark: SparkSession, folder: str) -> DataFrame:
    queue_df, pages_df, articles_df = read_tables(
        spark, folder, "article_queue", "article_pages", "articles"
    )
    return parse_responses(
        article_jobs.select_loadable_requests(
            filter_open_requests(queue_df), pages_df, articles_df
        ),
        pages_df,
    )


def lookup_authors_in_database(spark: SparkSession, folder: str) -> DataFrame:
    """Query a database by key for the ID and existing links of each author on the pending articles' pages."""
    initial_dfs = {
        name: read_table(spark, folder, name) for name in ("authors", "publications")
    }
    with trial_store(spark, initial_dfs, indexed=True) as store:
        return article_jobs.look_up_authors(
            _parse_pending_articles(spark, folder), store
        )


def lookup_authors_in_store(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`lookup_authors_in_database`, but query a Parquet store, reading only the buckets for the keys."""
    store = create_scratch_store(spark).copy_from(folder, "authors", "publications")
    return article_jobs.look_up_authors(_parse_pending_articles(spark, folder), store)


def scan_database_in_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Read all links from a database table, with one connection per range of the indexed string column ``pmid``."""
    with trial_store(
        spark, {"publications": read_table(spark, folder, "publications")}, indexed=True
    ) as store:
        links_df = scan_table(
            spark, store.database, store.names["publications"], split_by="pmid"
        )
        return materialize(links_df.toDF(*map(str.lower, links_df.columns)))


def scan_database_where(spark: SparkSession, folder: str) -> DataFrame:
    """Return the queue rows for the most frequent search term, pushing the string filter down to the database.

    Ties go to the term that sorts first.
    """
    queue_df = read_table(spark, folder, "article_queue")
    top_term = (
        queue_df.groupBy("term")
        .count()
        .agg(expr("min_by(term, struct(-count, term))"))
        .first()[0]
    )
    with trial_store(spark, {"article_queue": queue_df}) as store:
        return materialize(
            tables.scan_where(store.table("article_queue"), "term", top_term)
        )


def insert_if_absent(
    spark: SparkSession,
    folder: str,
    second_batch_start: datetime = datetime(2024, 3, 15, tzinfo=UTC),
) -> DataFrame:
    """Load the first fetch per article and status into a ledger in two batches. All null-status fetches are kept."""
    batch_col = (
        when(col("fetched_at") < second_batch_start, 1).otherwise(2).alias("batch")
    )
    fetches_df = (
        read_table(spark, folder, "article_pages")
        .select("seq", "pmid", "status", "fetched_at", batch_col)
        .distinct()
    )
    ledger = create_scratch_store(spark).table("outcome_ledger")
    for batch_number in (1, 2):
        tables.insert_if_absent(
            fetches_df.where(f"batch = {batch_number}"),
            ledger,
            keys=["pmid", "status"],
            order_by=["seq"],
        )
    return ledger.read()


def export_article_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Export denormalized article records to a lake table, so consumers do not need to join the store's tables."""
    return upkeep.export_article_lake(spark, folder, new_scratch_path(spark, "lake"))


def mark_queue_done(spark: SparkSession, folder: str) -> DataFrame:
    """Flag every queue row whose article is stored as done, and return the queue."""
    store = create_scratch_store(spark).copy_from(folder, "article_queue")
    return upkeep.mark_queue_done(read_table(spark, folder, "articles"), store)


def compact_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the articles and links, and return the articles with their duplicate counts."""
    duplicate_counts_df = audits.count_duplicates(
        *read_tables(spark, folder, "articles", "publications")
    )
    store = create_scratch_store(spark).copy_from(folder, "articles", "publications")
    return upkeep.compact_articles(store).join(duplicate_counts_df, "pmid")


def refresh_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the articles after merging in each one's latest valid page to repair failures and apply corrections."""
    store = create_scratch_store(spark).copy_from(folder, "articles")
    return upkeep.refresh_articles(read_table(spark, folder, "article_pages"), store)


def audit_store(spark: SparkSession, folder: str) -> DataFrame:
    """Report all key and referential integrity violations across the queue, articles, authors and publications."""
    return audits.audit_store(
        *read_tables(
            spark, folder, "article_queue", "articles", "authors", "publications"
        )
    )


def audit_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Report which scraped identifiers are valid DOIs and how many articles share each."""
    return audits.audit_identifiers(read_table(spark, folder, "articles"))
