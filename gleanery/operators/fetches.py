"""Operators for any fetch table: error policies, handling of repeated fetches, and the request log."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    bool_or,
    col,
    concat_ws,
    count,
    format_string,
    lit,
    max_by,
    regexp_replace,
    when,
)

from gleanery.functions.outcomes import is_failed, is_ok, is_transient
from gleanery.functions.times import MICROS_PER_SECOND, floor_time, format_log_time
from gleanery.operators.bloom import might_contain
from gleanery.operators.keys import first_per_key, union_records


def apply_fetch_policy(
    pages: DataFrame, on_error: Literal["fail", "skip", "keep"]
) -> DataFrame:
    """Handle unsuccessful fetches before parsing, since error pages can look like valid ones.

    ``fail`` raises on a fetch with no response or a status of 400 or above. ``skip`` drops every fetch whose
    status is not 200. ``keep`` retains those rows but sets their ``html`` to null.
    """
    if on_error == "skip":
        return pages.where(is_ok())
    if on_error == "keep":
        return pages.withColumn("html", when(is_ok(), col("html")))
    if on_error == "fail":
        message = format_string(
            "Fetching %s failed: status %s, error %s", "url", "status", "error"
        )
        return pages.where(assert_true(~is_failed(), message).isNull())
    raise ValueError(f"Unknown policy {on_error!r}.")


def prefilter_fetches(pages: DataFrame, lookup_df: DataFrame, n_keys: int) -> DataFrame:
    """Use a Bloom filter to keep the pages whose ``seq`` is in ``lookup_df``, which has at most ``n_keys`` rows.

    The filter runs at scan time, so no page bodies are shuffled. Duplicates and a few false positives remain: parse
    the pages, then apply an exact join to the narrow records.
    """
    return pages.where(might_contain(lookup_df, n_keys, ["seq"]))


def union_fetch_tables(
    tables: Mapping[str, DataFrame], *columns: Column | str
) -> DataFrame:
    """Union fetch tables into distinct rows of ``source`` (the table name), ``seq`` and ``columns``."""
    tagged_dfs = (
        pages.select(lit(name).alias("source"), "seq", *columns)
        for name, pages in tables.items()
    )
    return union_records(*tagged_dfs).distinct()


def summarize_fetch_history(pages: DataFrame) -> DataFrame:
    """Summarize each ``url``: its distinct attempt count, whether any outcome was non-transient, and the last one."""
    attempts = pages.select("url", "seq", "status").distinct().groupBy("url")
    return attempts.agg(
        count("*").alias("n_attempts"),
        bool_or(~is_transient()).alias("answered"),
        F.max("seq").alias("last_seq"),
        max_by("status", "seq").alias("last_status"),
    )


def failed_runs(pages: DataFrame) -> DataFrame:
    """Return ``run_id``, ``url``, ``status`` and ``reason`` for the first failed fetch of each run that has one."""
    failures = pages.where(is_failed()).selectExpr(
        "run_id", "seq", "url", "status", "'failed' AS reason"
    )
    return first_per_key(failures, ["run_id"], ["seq"]).drop("seq")


def request_log(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build one log record per request: INFO for status 200, WARNING for any other status, ERROR for no response."""
    fetches = union_fetch_tables(
        tables,
        floor_time("fetched_at", MICROS_PER_SECOND).alias("timestamp"),
        "url",
        "status",
        "error",
    )
    return fetches.selectExpr(
        "source",
        "seq",
        "timestamp",
        "CASE WHEN status = 200 THEN 'INFO' WHEN status IS NULL THEN 'ERROR' ELSE 'WARNING' END AS level",
        # Downstream log consumers match on these three message formats.
        """CASE WHEN status = 200 THEN 'URL fetched successfully: ' || url
                WHEN status IS NOT NULL THEN 'Failed to fetch URL: ' || url || ', Status code: ' || status
                ELSE 'Error fetching URL: ' || url || ', ' || coalesce(error, '') END AS message""",
        "'root' AS logger_name",
        "'fetch_' || source AS module",
        "if(status IS NULL, error, NULL) AS exception",
    )


def format_log_lines(log: DataFrame) -> DataFrame:
    """Format each :func:`request_log` record as a single line, for tools that consume plain-text logs."""
    line = concat_ws(" ", format_log_time("timestamp"), "level", "module", "message")
    return log.select("source", "seq", regexp_replace(line, r"\R", " ").alias("line"))
