"""Plans that replay stored rows through each streaming job in several batches, restarting it between batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from gleanery.operators.keys import filter_new_rows
from gleanery.operators.keywords import KeywordSettings
from gleanery.plans.inputs import read_fetch_tables, read_stop_words
from gleanery.plans.loading import ARTICLE_TABLES
from gleanery.sources.parquet import read_table, create_scratch_store
from gleanery.sources.tables import Store
from gleanery.streaming import keywords, loads, monitors
from gleanery.streaming.replay import replay

StreamingJob = Callable[[DataFrame, Store, str], StreamingQuery]


def _replay_source(
    folder: str, source: str, order_by: str | None, job: StreamingJob, store: Store
) -> None:
    source_dfs = {source: read_table(store.spark, folder, source)}
    replay(
        store.spark,
        source_dfs,
        lambda streams, checkpoint: job(streams[source], store, checkpoint),
        order_by,
    )


def _replay_and_flag_new_rows(
    spark: SparkSession,
    folder: str,
    source: str,
    order_by: str,
    job: StreamingJob,
    target: str,
) -> DataFrame:
    store = create_scratch_store(spark).copy_from(folder, target)
    keys = list(store.table(target).schema.keys)
    existing_keys_df = store.read(target).select(*keys, lit(False).alias("is_new"))
    _replay_source(folder, source, order_by, job, store)
    return (
        store.read(target).join(existing_keys_df, keys, "left").fillna({"is_new": True})
    )


def stream_glossary(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the scrape runs in order and return the resulting glossary."""
    return _replay_and_flag_new_rows(
        spark, folder, "glossary_pages", "run_id", loads.stream_glossary, "healthterms"
    )


def stream_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the code book crawls in order and return the resulting code table."""
    return _replay_and_flag_new_rows(
        spark, folder, "code_pages", "run_id", loads.stream_codes, "condition_codes"
    )


def stream_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the search result pages in request order and return the resulting queue."""
    return _replay_and_flag_new_rows(
        spark, folder, "search_pages", "seq", loads.stream_discovery, "article_queue"
    )


def stream_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the article pages in request order and return the new articles with their final link counts."""
    store = create_scratch_store(spark).copy_from(
        folder, "article_queue", *ARTICLE_TABLES
    )
    existing_df = store.read("articles")
    _replay_source(folder, "article_pages", "seq", loads.stream_articles, store)
    link_counts_df = (
        store.read("publications")
        .groupBy("pmid")
        .agg(expr("count(DISTINCT authorid) AS n_links"))
    )
    return (
        filter_new_rows(store.read("articles"), existing_df, ["pmid"])
        .join(link_counts_df, "pmid", "left")
        .fillna({"n_links": 0})
    )


def stream_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the article versions in arbitrary order and return each article's key phrases."""
    store = create_scratch_store(spark)
    settings = KeywordSettings(read_stop_words(spark, folder))
    _replay_source(
        folder,
        "articles",
        None,
        lambda *args: keywords.stream_keywords(*args, settings),
        store,
    )
    return keywords.read_latest_keywords(store)


def stream_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the search and article requests in arbitrary order and return their hourly outcome counts."""
    store = create_scratch_store(spark)
    fetch_dfs = read_fetch_tables(spark, folder, ["search_pages", "article_pages"])
    replay(
        spark,
        fetch_dfs,
        lambda streams, checkpoint: monitors.stream_fetch_health(
            streams, store, checkpoint
        ),
    )
    return monitors.current_fetch_health(store)


def stream_discovery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lag between discovering each article and fetching its page, regardless of which stream is ahead."""
    store = create_scratch_store(spark)

    def start_query(streams: dict[str, DataFrame], checkpoint: str) -> StreamingQuery:
        return monitors.stream_discovery_lag(
            streams["search_pages"], streams["article_pages"], store, checkpoint
        )

    replay(
        spark,
        read_fetch_tables(spark, folder, ["search_pages", "article_pages"]),
        start_query,
    )
    return monitors.current_discovery_lag(store)
