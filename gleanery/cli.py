"""Command-line interface. Each command runs as one Spark application and can be launched by any scheduler."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from gleanery.functions.urls import AddressPattern
from gleanery.jobs import articles, crawl, harvest, ingest, upkeep
from gleanery.operators import schedule
from gleanery.operators.queue import get_pending_articles
from gleanery.plans import get_all_queries
from gleanery.schemas import FETCH_TABLES, HARVEST_TABLES
from gleanery.session import start_session
from gleanery.sites import DEFAULT_SITE, LIVE_SITE, Site
from gleanery.sources.database import DatabaseStore
from gleanery.sources.jdbc import Database, scan_table
from gleanery.sources.parquet import ParquetStore, open_archive, read_table, read_tables
from gleanery.sources.tables import Store
from gleanery.streaming import loads
from gleanery.streaming.files import read_landing_stream

STREAM_LOADERS = {
    "glossary_pages": loads.stream_glossary,
    "code_pages": loads.stream_codes,
    "search_pages": loads.stream_discovery,
    "article_pages": loads.stream_articles,
}


def _create_store(spark: SparkSession, args: Namespace) -> Store:
    if args.store:
        return ParquetStore(spark, args.store)
    log_store = ParquetStore(spark, args.logs) if args.logs else None
    return DatabaseStore(
        spark, Database.from_environment(), dict(args.named), log_store
    )


def _create_site(args: Namespace) -> Site:
    return Site(addresses=AddressPattern(args.site), escaping=args.escaping)


def run_crawl(spark: SparkSession, args: Namespace) -> None:
    """Crawl and load dictionaries, code books, search results and articles."""
    seeds = [
        (dictionary_id, page, url)
        for dictionary_id, urls in enumerate(args.glossary)
        for page, url in enumerate(urls)
    ]
    crawler = crawl.Crawler(
        ParquetStore(spark, args.pages),
        site=_create_site(args),
        search_max_age=timedelta(minutes=args.reuse_searches),
        run_max_age=timedelta(minutes=args.resume_runs),
    )
    crawl.crawl_and_load(
        crawler,
        spark.createDataFrame(seeds, "dictionary int, page int, url string"),
        spark.createDataFrame([(url,) for url in args.code_index], "url string"),
        _create_store(spark, args),
        terms_per_run=args.terms,
        result_pages=range(1, args.result_pages + 1),
        batch_size=args.batch_size,
    )


def run_plan(spark: SparkSession, args: Namespace) -> None:
    """Plan the next crawl from the crawl_seeds table in the pages directory, the stored glossary and the queue."""
    store = _create_store(spark, args)
    seeds = read_table(spark, args.pages, "crawl_seeds")
    pending = get_pending_articles(store.read("article_queue"), store.read("articles"))
    due_urls = schedule.get_due_urls(
        seeds, store.read("healthterms"), pending, _create_site(args)
    )
    schedule.schedule_crawl_cycle(
        due_urls, read_tables(spark, args.pages, *FETCH_TABLES), args.per_second
    ).write.parquet(args.out)


def run_discover(spark: SparkSession, args: Namespace) -> None:
    """Load the glossary, the codes and the queue from landed pages. Meant to run hourly."""
    harvest.discovery_cycle(args.pages, _create_store(spark, args), _create_site(args))


def run_articles(spark: SparkSession, args: Namespace) -> None:
    """Load the pending articles, their authors and links from landed pages."""
    store = _create_store(spark, args)
    pages = open_archive(spark, args.pages, "article_pages")
    articles.load_articles(
        store.read("article_queue"), pages, store, _create_site(args), args.batch_size
    )


def run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Load every queued article missing from the store, regardless of its done flag."""
    store = _create_store(spark, args)
    pages = open_archive(spark, args.pages, "article_pages")
    articles.backfill_articles(
        store.read("article_queue"), pages, store, _create_site(args)
    )


def run_harvest(spark: SparkSession, args: Namespace) -> None:
    """Run discover and then articles."""
    harvest.harvest(args.pages, _create_store(spark, args), _create_site(args))


def run_log(spark: SparkSession, args: Namespace) -> None:
    """Record the outcome of every request that has not been logged yet."""
    harvest.log_requests(args.pages, _create_store(spark, args))


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Stream one page type from the landing directory into the store."""
    pages = read_landing_stream(spark, args.landing, args.table)
    STREAM_LOADERS[args.table](
        pages,
        _create_store(spark, args),
        args.checkpoint,
        args.every,
        _create_site(args),
    ).awaitTermination()


def run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest article fetches from JSON files, quarantining invalid records."""
    ingest.ingest_landed_files(args.landing, ParquetStore(spark, args.pages))


def run_adopt(spark: SparkSession, args: Namespace) -> None:
    """Bootstrap a store from existing Parquet copies of its six tables, or an archive from the four fetch tables."""
    ParquetStore(spark, args.store).copy_from(
        args.tables, *(FETCH_TABLES if args.fetches else HARVEST_TABLES)
    )


def run_import(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a stored table with an external table from the database configured by DB_URL or DB_HOST."""
    source_df = scan_table(
        spark, Database.from_environment(), args.source, args.split_by
    )
    ParquetStore(spark, args.store).table(args.table).replace(source_df)


def run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Update the stored articles from their latest pages."""
    pages = read_table(spark, args.pages, "article_pages")
    upkeep.refresh_articles(pages, ParquetStore(spark, args.store), _create_site(args))


def run_tidy(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate articles and links, mark completed queue rows as done, and compact every table."""
    upkeep.compact_store(ParquetStore(spark, args.store))


def run_export(spark: SparkSession, args: Namespace) -> None:
    """Export one denormalized record per article."""
    upkeep.export_article_lake(spark, args.store, args.lake)


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined, read-only query on a directory of tables."""
    result = get_all_queries()[args.name](spark, args.tables)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=60)


def _folder_option_parser(name: str, help_text: str) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(name, required=True, metavar="FOLDER", help=help_text)
    return parser


def _site_options_parser(default: Site) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--site",
        default=default.addresses.base,
        metavar="URL",
        help="the literature site",
    )
    parser.add_argument(
        "--escaping",
        default=default.escaping,
        choices=("spaces", "full"),
        help="of search terms",
    )
    return parser


def build_parser() -> ArgumentParser:
    pages = _folder_option_parser("--pages", "the fetch tables")
    parquet_store = _folder_option_parser("--store", "the stored tables")
    landing = _folder_option_parser("--landing", "where files land")
    tables = _folder_option_parser("--tables", "the tables to read")

    any_store = ArgumentParser(add_help=False)
    store_group = any_store.add_mutually_exclusive_group(required=True)
    store_group.add_argument("--store", metavar="FOLDER", help="the stored tables")
    store_group.add_argument(
        "--database",
        action="store_true",
        help="store in the database named by DB_URL or DB_HOST",
    )
    any_store.add_argument(
        "--logs",
        metavar="FOLDER",
        help="keep the logs here, and add no table to the database",
    )
    any_store.add_argument(
        "--named",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "NAME"),
        help="its name in the database",
    )
    site = _site_options_parser(DEFAULT_SITE)
    batch = ArgumentParser(add_help=False)
    batch.add_argument(
        "--batch-size",
        type=int,
        metavar="N",
        help="take only the next N pending articles",
    )

    parser = ArgumentParser(prog="gleanery", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    parents_by_handler = {
        run_crawl: [pages, any_store, _site_options_parser(LIVE_SITE), batch],
        run_plan: [
            pages,
            any_store,
            site,
            _folder_option_parser("--out", "a new folder for the plan"),
        ],
        run_discover: [pages, any_store, site],
        run_articles: [pages, any_store, site, batch],
        run_backfill: [pages, any_store, site],
        run_harvest: [pages, any_store, site],
        run_log: [pages, any_store],
        run_stream: [
            landing,
            any_store,
            _folder_option_parser("--checkpoint", "the stream's progress"),
            site,
        ],
        run_ingest: [landing, pages],
        run_adopt: [tables, parquet_store],
        run_import: [parquet_store],
        run_refresh: [pages, parquet_store, site],
        run_tidy: [parquet_store],
        run_export: [
            parquet_store,
            _folder_option_parser("--lake", "where the export goes"),
        ],
        run_query: [tables],
    }
    parsers = {}
    for handler, parents in parents_by_handler.items():
        name = handler.__name__.removeprefix("run_")
        summary = inspect.getdoc(handler)
        parsers[handler] = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        parsers[handler].set_defaults(run=handler)

    seed_kwargs = {"metavar": "URL", "default": [], "action": "append"}
    parsers[run_crawl].add_argument(
        "--glossary",
        nargs="+",
        help="the pages of one dictionary; may repeat",
        **seed_kwargs,
    )
    parsers[run_crawl].add_argument(
        "--code-index",
        help="the index page of one code book; may repeat",
        **seed_kwargs,
    )
    parsers[run_crawl].add_argument(
        "--terms",
        type=int,
        metavar="N",
        help="search only a dictionary's first N terms",
    )
    parsers[run_crawl].add_argument(
        "--result-pages",
        type=int,
        default=1,
        metavar="N",
        help="pages to fetch per term",
    )
    parsers[run_crawl].add_argument(
        "--reuse-searches",
        type=float,
        default=0,
        metavar="MINUTES",
        help="repeat no search answered this recently",
    )
    parsers[run_crawl].add_argument(
        "--resume-runs",
        type=float,
        default=0,
        metavar="MINUTES",
        help="finish dictionaries and books begun so lately",
    )
    parsers[run_plan].add_argument(
        "--per-second", type=int, default=5, metavar="N", help="requests to one host"
    )
    parsers[run_adopt].add_argument(
        "--fetches", action="store_true", help="copy the fetch tables instead"
    )
    parsers[run_stream].add_argument("table", choices=STREAM_LOADERS)
    parsers[run_stream].add_argument(
        "--every", metavar="INTERVAL", help="such as '1 hour'; else stop when caught up"
    )
    parsers[run_import].add_argument("table", choices=HARVEST_TABLES)
    parsers[run_import].add_argument(
        "--source", required=True, metavar="TABLE", help="its name in the database"
    )
    parsers[run_import].add_argument(
        "--split-by", metavar="COLUMN", help="read in ranges of this, not of its key"
    )
    parsers[run_query].add_argument(
        "name", choices=get_all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    parsers[run_query].add_argument(
        "--out",
        metavar="FOLDER",
        help="a new folder for the result; else show some rows",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s %(message)s")
    args.run(SparkSession.getActiveSession() or start_session(), args)
