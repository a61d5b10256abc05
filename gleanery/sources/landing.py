"""Support for the formats in which external crawlers deliver fetches: JSON Lines files and raw response bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, length

from gleanery.functions.charsets import decode_body
from gleanery.schemas import TableSchema

# Spark's default format would truncate timestamps to milliseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json_lines(df: DataFrame, folder: str, min_files: int = 1) -> None:
    """Write ``df`` to a new directory as JSON Lines, in at least ``min_files`` files if there are enough rows."""
    rows_per_file = max(df.count() // min_files, 1) if min_files > 1 else 0
    df.write.option("maxRecordsPerFile", rows_per_file).json(
        folder, timestampFormat=_TIMESTAMP_FORMAT
    )


def read_json_lines(spark: SparkSession, folder: str, schema: TableSchema) -> DataFrame:
    """Read the JSON Lines files in ``folder``, returning one row per non-blank line.

    ``bad_line`` is null for valid records. It holds the raw line if that line is not a JSON object, has a value of
    the wrong type or is missing a required field.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_unreadable"}
    record = from_json("value", f"{schema.ddl}, _unreadable string", options)
    # Expand the struct with a generator so downstream filters don't re-parse the JSON for each field they reference.
    parsed_df = (
        spark.read.text(folder)
        .where("trim(value) != ''")
        .select("value", inline(array(record)))
    )
    is_invalid = " OR ".join(
        ["_unreadable IS NOT NULL", *(f"`{name}` IS NULL" for name in schema.required)]
    )
    return parsed_df.selectExpr(
        *schema.columns, f"if({is_invalid}, value, NULL) AS bad_line"
    )


def decode_pages(pages: DataFrame) -> DataFrame:
    """Replace the binary ``body`` column with the decoded ``html``, the ``charset`` used and its size, ``n_bytes``."""
    decoded_df = pages.withColumns(
        {"n_bytes": length("body"), "body": decode_body("body")}
    )
    return decoded_df.selectExpr("* EXCEPT (body)", "body.*")
