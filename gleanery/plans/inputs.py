"""Input readers shared by the query modules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from gleanery.operators.articles import select_abstract_texts
from gleanery.operators.keywords import stop_word_list
from gleanery.schemas import FETCH_TABLES
from gleanery.sources.parquet import ParquetStore, read_table


def read_fetch_tables(
    spark: SparkSession, folder: str, names: Iterable[str] = FETCH_TABLES
) -> dict[str, DataFrame]:
    """Read the fetch tables into a dict keyed by table name."""
    return {name: read_table(spark, folder, name) for name in names}


def read_abstracts(spark: SparkSession, folder: str) -> DataFrame:
    """Read each article's longest stored abstract as a document."""
    return select_abstract_texts(read_table(spark, folder, "articles"))


def read_stop_words(spark: SparkSession, folder: str) -> tuple[str, ...]:
    """Read the ``stop_words`` table, falling back to Spark's default English list if it does not exist."""
    if not ParquetStore(spark, folder).table("stop_words").folder.exists():
        return tuple(StopWordsRemover.loadDefaultStopWords("english"))
    return stop_word_list(read_table(spark, folder, "stop_words"))
