"""The work queue of articles discovered by searches. The ``ranyn`` flag is true for completed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gleanery.operators.keys import filter_new_rows
from gleanery.operators.ordering import add_row_numbers


def filter_open_requests(queue: DataFrame) -> DataFrame:
    """Return queue rows whose ``ranyn`` flag is false. Rows with a null flag are excluded."""
    return queue.where("ranyn = false")


def get_pending_articles(queue: DataFrame, articles: DataFrame) -> DataFrame:
    """Return queue rows still to be loaded. The flag may be stale, so stored articles also count as completed."""
    return filter_new_rows(filter_open_requests(queue), articles, ["pmid"])


def assign_batches(pending: DataFrame, batch_size: int) -> DataFrame:
    """Assign each row a ``batch`` and a ``position`` within it, both 1-based, in ``pmid`` order."""
    if batch_size < 1:
        raise ValueError("A batch holds at least one row.")
    return add_row_numbers(pending, [], ["pmid"], "number").selectExpr(
        *pending.columns,
        f"(number - 1) div {batch_size:d} + 1 AS batch",
        f"int((number - 1) % {batch_size:d} + 1) AS position",
    )


def get_next_batch(pending: DataFrame, batch_size: int) -> DataFrame:
    """Return the rows in the first batch of :func:`assign_batches`, without a full sort."""
    return pending.orderBy("pmid").limit(batch_size)


def flag_stored_articles(queue: DataFrame, articles: DataFrame) -> DataFrame:
    """Set ``ranyn`` on the queue rows of stored articles. ``changed`` marks the rows that were updated."""
    stored_ids = articles.selectExpr("pmid", "true AS is_stored").distinct()
    return queue.join(stored_ids, "pmid", "left").selectExpr(
        "pmid",
        "url",
        "term",
        "coalesce(is_stored, ranyn) AS ranyn",
        "is_stored IS TRUE AND ranyn IS NOT TRUE AS changed",
    )
