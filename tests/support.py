"""Test helpers for creating small DataFrames, reading tables without Spark, and comparing rows."""

import math
from collections import Counter, namedtuple
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.schemas import TABLES

SPARK_ERRORS = (Py4JJavaError, PySparkException)


def execute(store, statement):
    with store.database.connect(store.spark) as connection:
        connection.execute(statement)


def create_df(spark, schema, rows):
    """Create a DataFrame from row tuples. ``schema`` is a table name or a DDL schema string."""
    struct = StructType.fromDDL(TABLES[schema].ddl if schema in TABLES else schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_rows(source):
    """Collect a DataFrame or Arrow table as named tuples, converting timestamps to UTC."""
    table = source.toArrow() if isinstance(source, DataFrame) else source
    row_type = namedtuple("Row", table.column_names, rename=True)
    columns = [
        [
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    ]
    return [row_type(*values) for values in zip(*columns)]


class ParquetTables:
    """A directory of Parquet tables, each exposed as an attribute holding a lazily loaded list of rows."""

    def __init__(self, data_dir):
        self.folder = str(data_dir)

    def __getattr__(self, name):
        if name not in TABLES:
            raise AttributeError(name)
        setattr(
            self, name, collect_rows(pq.read_table(f"{self.folder}/{name}.parquet"))
        )
        return getattr(self, name)

    def sql(self, statement):
        with duckdb.connect() as connection:
            for path in Path(self.folder).glob("*.parquet"):
                connection.read_parquet(str(path)).create_view(path.stem)
            return pa.table(connection.sql(statement).arrow())


def _to_hashable(row):
    return tuple(tuple(value) if isinstance(value, list) else value for value in row)


def _sort_key(row):
    return [repr(value) for value in row if not isinstance(value, float)], repr(row)


def _values_match(value, wanted):
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows, including duplicates, in any order. Floats are compared with a tolerance."""
    actual, expected = (
        Counter(
            map(
                _to_hashable,
                collect_rows(rows) if isinstance(rows, (DataFrame, pa.Table)) else rows,
            )
        )
        for rows in (actual, expected)
    )
    actual, expected = (
        sorted(diff.elements(), key=_sort_key)
        for diff in (actual - expected, expected - actual)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"surplus {actual[len(expected) :][:3]}, missing {expected[len(actual) :][:3]}"
