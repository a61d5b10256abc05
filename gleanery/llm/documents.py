"""Input schema for the document operators. Only ``doc_id`` and ``text`` are required, and both are nullable.

Ids need not be unique, so a document is keyed by its id and a hash of its text. Other columns are either ignored
or nested in a single struct, where their names cannot collide with an operator's own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gleanery.operators.skew import ensure_min_parallelism

IDENTITY_EXPRS = (
    f"coalesce(bigint(doc_id), {2**63 - 1}L) AS doc",
    "xxhash64(text) AS text_hash",
)
"""Two non-null columns that identify and order documents: by id (nulls last), then by text hash."""

TEXT_EXPR = "make_valid_utf8(coalesce(text, '')) AS text"
"""The normalized text: null becomes an empty string, and invalid UTF-8 bytes become U+FFFD."""


def select_texts(documents: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, ``extra_exprs`` and ``TEXT_EXPR``, with enough partitions to use every core."""
    return ensure_min_parallelism(
        documents.selectExpr("bigint(doc_id) AS doc_id", *extra_exprs, TEXT_EXPR)
    )


def nest_rows(documents: DataFrame) -> DataFrame:
    """Select ``IDENTITY_EXPRS`` and nest all input columns in a ``row`` struct."""
    return documents.selectExpr(*IDENTITY_EXPRS, "struct(*) AS row")
