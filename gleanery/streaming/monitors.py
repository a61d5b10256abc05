"""Streaming crawl metrics. No watermark is used, so late data is never dropped.

Each micro-batch appends updated values for the affected keys. The values are monotonic, so readers take the maximum
or minimum per key, and reprocessing a micro-batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from gleanery.functions.times import MICROS_PER_HOUR, floor_time
from gleanery.operators.fetches import apply_fetch_policy
from gleanery.operators.keys import union_records
from gleanery.operators.search import extract_search_hits
from gleanery.operators.skew import skew_join
from gleanery.scratch import materialize
from gleanery.sites import DEFAULT_SITE, Site
from gleanery.sources.tables import Store, filter_absent_rows
from gleanery.streaming.files import start_micro_batch_load

_OUTCOME_CONDITIONS = {
    "n_info": "status = 200",
    "n_warning": "status != 200",
    "n_error": "status IS NULL",
    "n_throttled": "status = 429",
}


def stream_fetch_health(
    streams: Mapping[str, DataFrame],
    store: Store,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Count request outcomes per hour for each named stream.

    Fetches are deduplicated against the ``seen_fetches`` table, so the stream itself is stateless. Each micro-batch
    recomputes the counts for the affected hours from that table, which is written sorted by hour.
    """
    hour = unix_seconds(floor_time("fetched_at", MICROS_PER_HOUR)).alias("hour")
    tagged_streams = (
        pages.select(hour, lit(name).alias("source"), "seq", "status")
        for name, pages in streams.items()
    )
    return start_micro_batch_load(
        union_records(*tagged_streams),
        lambda batch: _append_outcome_counts(batch, store),
        store,
        checkpoint,
        every,
    )


def _append_outcome_counts(batch: DataFrame, store: Store) -> None:
    seen_table = store.table("seen_fetches")
    fetches = materialize(batch.distinct())
    group_keys = ["hour", "source"]
    seen_table.append(
        filter_absent_rows(seen_table, fetches).sortWithinPartitions(
            *seen_table.schema.keys
        )
    )
    affected = skew_join(
        seen_table.near(fetches, group_keys),
        fetches.select(*group_keys).distinct(),
        group_keys,
        "left_semi",
    )
    count_exprs = (
        expr(f"count_if({condition}) AS {name}")
        for name, condition in _OUTCOME_CONDITIONS.items()
    )
    hourly_counts = affected.groupBy(
        "source", timestamp_seconds("hour").alias("hour")
    ).agg(*count_exprs)
    store.table("fetch_health").append(hourly_counts)


def current_fetch_health(store: Store) -> DataFrame:
    """Return the current outcome counts and ``failure_rate`` for each ``source`` and ``hour``."""
    hourly_counts = (
        store.read("fetch_health")
        .groupBy("source", "hour")
        .agg(*(F.max(name).alias(name) for name in _OUTCOME_CONDITIONS))
    )
    return hourly_counts.selectExpr(
        "*", "(n_warning + n_error) / (n_info + n_warning + n_error) AS failure_rate"
    )


def stream_discovery_lag(
    search_pages: DataFrame,
    article_pages: DataFrame,
    store: Store,
    checkpoint: str,
    every: str | None = None,
    site: Site = DEFAULT_SITE,
) -> StreamingQuery:
    """Match each article's first search hit to the first fetch of its page at or after that time.

    A late-arriving hit can make any earlier fetch the correct match, so all fetches are retained. They are stored in
    a table rather than in keyed state, where a hot key (an article that is refetched indefinitely) would overload
    one task.
    """
    hits = extract_search_hits(search_pages, site).selectExpr(
        "pmid", "fetched_at AS found_at"
    )
    fetches = apply_fetch_policy(article_pages, "skip").selectExpr(
        "pmid", "fetched_at AS loaded_at"
    )
    return start_micro_batch_load(
        union_records(hits, fetches),
        lambda batch: _match_hits_to_fetches(batch, store),
        store,
        checkpoint,
        every,
    )


def deduplicate_discovery_events(events: DataFrame) -> DataFrame:
    """Keep only the events needed for matching: each article's first search hit and its distinct fetch times."""
    return events.groupBy("pmid", "loaded_at").agg(expr("min(found_at) AS found_at"))


def _match_hits_to_fetches(events: DataFrame, store: Store) -> None:
    events_table = store.table("article_sightings")
    new_events = events_table.append(deduplicate_discovery_events(events))
    candidate_rows = events_table.near(new_events, ["pmid"])
    history = skew_join(
        candidate_rows, new_events.select("pmid").distinct(), ["pmid"], "left_semi"
    )
    first_hits = (
        history.groupBy("pmid")
        .agg(expr("min(found_at) AS found_at"))
        .where("found_at IS NOT NULL")
    )
    first_fetch_agg = expr(
        "min(if(loaded_at >= found_at, loaded_at, NULL)) AS loaded_at"
    )
    matched = (
        skew_join(history.drop("found_at"), first_hits, ["pmid"])
        .groupBy("pmid", "found_at")
        .agg(first_fetch_agg)
    )
    store.table("discovery_lag").append(matched)


def current_discovery_lag(store: Store) -> DataFrame:
    """Return the current ``found_at``, ``loaded_at`` and ``lag_seconds`` for each article with a search hit."""
    min_exprs = (F.min(name).alias(name) for name in ("found_at", "loaded_at"))
    lags = store.read("discovery_lag").groupBy("pmid").agg(*min_exprs)
    return lags.selectExpr(
        "*",
        "(unix_micros(loaded_at) - unix_micros(found_at)) div 1000000 AS lag_seconds",
    )
