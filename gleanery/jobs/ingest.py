"""Ingest article fetch records from JSON files."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from gleanery.functions.outcomes import is_ok
from gleanery.functions.text import has_content, is_digits
from gleanery.operators.bloom import deduplicate_with_counts, might_contain
from gleanery.operators.keys import filter_new_rows
from gleanery.scratch import materialize, materialize_counted
from gleanery.session import run_concurrently
from gleanery.sources.landing import read_json_lines
from gleanery.sources.parquet import ParquetStore
from gleanery.sources.tables import Table


class IngestResult(NamedTuple):
    """The records appended to each table, with their ``verdict`` and the number of ``copies`` in the input."""

    accepted: DataFrame
    quarantined: DataFrame


def validate_records(records: DataFrame) -> DataFrame:
    """Add ``verdict``: the first validation rule that the record fails, or ``accepted`` if it can be loaded."""
    verdict = (
        when(col("bad_line").isNotNull(), "malformed")
        .when(~is_digits("pmid"), "bad_pmid")
        .when(col("status").isNull(), "no_answer")
        .when(is_ok() & ~has_content("html"), "empty_body")
        .otherwise("accepted")
    )
    return records.withColumn("verdict", verdict)


def ingest_landed_files(folder: str, store: ParquetStore) -> IngestResult:
    """Append valid records in ``folder`` to ``article_pages`` and the rest to ``quarantine``, skipping duplicates."""
    pages = store.table("article_pages")
    quarantine = store.table("quarantine")
    validated = validate_records(read_json_lines(store.spark, folder, pages.schema))
    staged = materialize(
        validated.selectExpr(
            "*", "coalesce(sha2(bad_line, 256), string(seq)) AS record_key"
        )
    )
    records = deduplicate_with_counts(staged, "record_key")

    accepted = _filter_new_records(records, staged, "verdict = 'accepted'", pages)
    rejected = _filter_new_records(records, staged, "verdict != 'accepted'", quarantine)
    writes = [
        lambda: pages.append(accepted, remarks=["copies", "verdict"]),
        lambda: quarantine.append(rejected),
    ]
    return IngestResult(*run_concurrently(store.spark, writes))


def _filter_new_records(
    records: DataFrame, staged: DataFrame, condition: str, table: Table
) -> DataFrame:
    """Return matching records not yet in ``table``. Keys are compared first to avoid shuffling new page bodies."""
    keys = list(table.schema.keys)
    records = records.where(condition)
    incoming_keys = staged.where(condition).select(*keys).distinct()
    existing_keys, n_existing = materialize_counted(
        table.near(incoming_keys, keys, columns=keys).join(incoming_keys, keys)
    )
    if not n_existing:
        return records
    might_exist = might_contain(existing_keys, n_existing, keys)
    return records.where(~might_exist).unionByName(
        filter_new_rows(records.where(might_exist), existing_keys, keys)
    )
