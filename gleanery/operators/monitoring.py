"""Crawl monitoring: run reports, retries, request rates, outages, page sizes and selector drift."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    length,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from gleanery.functions.outcomes import is_failed, is_transient
from gleanery.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    floor_time,
    to_utc_date,
)
from gleanery.functions.urls import host_from_url
from gleanery.operators.articles import extract_articles
from gleanery.operators.fetches import union_fetch_tables, apply_fetch_policy
from gleanery.operators.keys import count_per_key
from gleanery.operators.ordering import OrderedScan, add_row_numbers
from gleanery.operators.skew import skew_join
from gleanery.sites import DEFAULT_SITE, Site


def build_run_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize each run of each table: start URL, time range, fetch counts and first failure."""
    fetches = union_fetch_tables(
        tables, "run_id", "url", "status", "fetched_at", is_failed().alias("failed")
    )
    return fetches.groupBy("source", "run_id").agg(
        expr("min_by(url, seq) AS start_url"),
        expr("min(fetched_at) AS started_at"),
        expr("max(fetched_at) AS ended_at"),
        expr("count(*) AS n_fetches"),
        expr("count(DISTINCT url) AS n_urls"),
        expr("count_if(failed) AS n_failed"),
        expr("min_by(url, if(failed, seq, NULL)) AS failed_url"),
        expr("min_by(status, if(failed, seq, NULL)) AS failed_status"),
    )


def build_retry_backlog(pages: DataFrame, max_wait_minutes: int = 120) -> DataFrame:
    """Return URLs whose latest request failed transiently. Backoff starts at one minute and doubles per failure."""
    fetches = pages.select(
        "url", "seq", "status", "fetched_at", is_transient().alias("transient")
    ).distinct()
    url_stats = fetches.groupBy("url").agg(
        expr("count(*) AS n_attempts"),
        expr("max(if(transient, NULL, seq)) AS last_answer"),
    )
    trailing_failures = skew_join(fetches, url_stats, ["url"]).where(
        "last_answer IS NULL OR seq > last_answer"
    )
    backlog = trailing_failures.groupBy("url", "n_attempts").agg(
        expr("count(*) AS n_failures"),
        expr("max_by(status, seq) AS last_status"),
        expr("max_by(fetched_at, seq) AS last_fetched_at"),
    )
    backoff_sql = f"bigint(least(pow(2, n_failures - 1), {max_wait_minutes:d})) * {MICROS_PER_MINUTE}"
    return backlog.selectExpr(
        "*",
        f"timestamp_micros(unix_micros(last_fetched_at) + {backoff_sql}) AS retry_at",
    )


def compute_request_rates(
    tables: Mapping[str, DataFrame], rate_limit: int = 5
) -> DataFrame:
    """Compute the peak requests per second and the number of requests over ``rate_limit``, per host and hour."""
    fetches = union_fetch_tables(
        tables,
        host_from_url("url").alias("host"),
        unix_micros("fetched_at").alias("at"),
    )
    timestamp_counts = count_per_key(fetches, ["host", "at"], "n")

    # Partition by host and minute. Each bucket also gets a copy of the preceding second, which counts toward the
    # sliding window but is excluded from the output.
    minute_sql = f"at - pmod(at, {MICROS_PER_MINUTE})"
    overlap_minute_sql = f"at + {MICROS_PER_SECOND} - pmod(at + {MICROS_PER_SECOND}, {MICROS_PER_MINUTE})"
    bucketed = timestamp_counts.selectExpr(
        "*",
        f"explode(array_distinct(array({minute_sql}, {overlap_minute_sql}))) AS minute",
    )
    minute_window = Window.partitionBy("host", "minute").orderBy("at")
    running_total, lagged_total = (
        F.sum("n").over(minute_window.rangeBetween(Window.unboundedPreceding, end))
        for end in (0, -MICROS_PER_SECOND)
    )
    rates = bucketed.withColumn(
        "rate", running_total - coalesce(lagged_total, lit(0))
    ).where("at >= minute")
    return rates.groupBy(
        "host", floor_time(timestamp_micros("at"), MICROS_PER_HOUR).alias("hour")
    ).agg(
        expr("sum(n) AS n_fetches"),
        expr("max(rate) AS peak_rate"),
        expr(f"sum(if(rate > {rate_limit:d}, n, 0)) AS n_over"),
    )


def detect_outages(tables: Mapping[str, DataFrame], min_fetches: int = 3) -> DataFrame:
    """Find streaks of at least ``min_fetches`` consecutive transient failures per host."""
    fetches = union_fetch_tables(
        tables,
        host_from_url("url").alias("host"),
        "url",
        "fetched_at",
        is_transient().alias("transient"),
    )
    host_scan = OrderedScan(["host"], ["fetched_at", "source", "seq"])
    with_response_count = host_scan.with_running_sum(
        host_scan.slice(fetches), "n_answers", expr("int(NOT transient)")
    )

    # Gaps and islands: a streak's failures and the response that ends it have the same number of preceding
    # non-transient responses.
    streaks = with_response_count.groupBy(
        "host", expr("n_answers - int(NOT transient) AS stretch")
    ).agg(
        expr("min(fetched_at) AS started_at"),
        expr("max(if(transient, fetched_at, NULL)) AS ended_at"),
        expr("count_if(transient) AS n_fetches"),
        expr("count(DISTINCT if(transient, url, NULL)) AS n_urls"),
        expr("max(if(transient, NULL, fetched_at)) AS recovered_at"),
    )
    outages = add_row_numbers(
        streaks.where(f"n_fetches >= {min_fetches:d}"), ["host"], ["stretch"], "outage"
    )
    return outages.select(
        "host",
        "outage",
        "started_at",
        "ended_at",
        "n_fetches",
        "n_urls",
        "recovered_at",
    )


def compute_page_size_quantiles(
    tables: Mapping[str, DataFrame], accuracy: int = 2000
) -> DataFrame:
    """Compute daily page length quantiles per table, with a relative rank error of at most ``1 / accuracy``."""
    successful_pages = {
        name: apply_fetch_policy(pages, "skip").where("html IS NOT NULL")
        for name, pages in tables.items()
    }
    sizes = union_fetch_tables(
        successful_pages,
        to_utc_date("fetched_at").alias("day"),
        length("html").alias("size"),
    )
    daily_stats = sizes.groupBy("source", "day").agg(
        expr("count(*) AS n_pages"),
        expr("min(size) AS min_size"),
        expr("max(size) AS max_size"),
        percentile_approx("size", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return daily_stats.selectExpr(
        "* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def detect_selector_drift(
    pages: DataFrame,
    site: Site = DEFAULT_SITE,
    baseline_days: int = 7,
    tolerance: Fraction = Fraction(3, 2),
) -> DataFrame:
    """Count the article pages on which each selector matched nothing, per day.

    ``alert`` is set when the missing-abstract rate exceeds ``tolerance`` times that of the previous ``baseline_days``.
    """
    miss_conditions = {
        "no_title": "title = ''",
        "no_authors": "size(authors) = 0",
        "no_joi": "joi = ''",
        "no_abstract": "abstract = ''",
    }
    records = extract_articles(apply_fetch_policy(pages, "skip"), site).withColumn(
        "day", to_utc_date("fetched_at")
    )
    flags = records.selectExpr(
        "seq",
        "day",
        *(f"{condition} AS {name}" for name, condition in miss_conditions.items()),
    ).distinct()
    daily_counts = flags.groupBy("day").agg(
        expr("count(*) AS n_pages"),
        *(expr(f"count_if({name}) AS {name}") for name in miss_conditions),
    )

    # Replicate each day's counts to the later days whose baseline window includes it.
    replicated = daily_counts.selectExpr(
        "*", f"explode(sequence(0, {baseline_days:d})) AS age"
    )
    with_baseline = replicated.groupBy(expr("date_add(day, age) AS day")).agg(
        *(
            expr(f"sum(if(age = 0, {name}, NULL)) AS {name}")
            for name in ("n_pages", *miss_conditions)
        ),
        expr("sum(if(age > 0, n_pages, NULL)) AS pages_before"),
        expr("sum(if(age > 0, no_abstract, NULL)) AS missed_before"),
    )
    alert_condition = (
        f"CAST(no_abstract AS DECIMAL(19)) * pages_before * {tolerance.denominator}"
        f" > CAST(missed_before AS DECIMAL(19)) * n_pages * {tolerance.numerator}"
    )
    return with_baseline.where("n_pages IS NOT NULL").selectExpr(
        "day",
        "n_pages",
        *miss_conditions,
        "no_abstract / n_pages AS miss_rate",
        "missed_before / pages_before AS baseline_rate",
        f"({alert_condition}) IS TRUE AS alert",
    )
