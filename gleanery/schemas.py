"""Explicit schemas and keys for every table. Reads never rely on schema inference."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TableSchema:
    """A table's column types, unique key enforced by loads, non-nullable columns and SQL defaults.

    ``lookups`` are the columns that small batches use to look up rows. A store buckets or indexes the table by each.
    """

    columns: Mapping[str, str]
    keys: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    lookups: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = ", ".join(
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.columns.items()
        )
        return spark.sql(f"SELECT {null_exprs} LIMIT 0")

    def conform(self, df: DataFrame, also: Sequence[str] = ()) -> DataFrame:
        """Cast ``df`` to this schema by column name. Missing optional columns get their default, or null."""
        column_exprs = {**self.defaults, **{name: f"`{name}`" for name in df.columns}}
        missing = [name for name in self.required if name not in column_exprs]
        if missing:
            raise ValueError(f"The rows lack the required columns {missing}.")
        casts = (
            f"CAST({column_exprs.get(name, 'NULL')} AS {dtype}) AS `{name}`"
            for name, dtype in self.columns.items()
        )
        return df.selectExpr(*casts, *also)

    def with_key_types(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Cast the ``keys`` columns of ``df`` to the table's types, since key hashes depend on the data type."""
        return df.withColumns({key: df[key].cast(self.columns[key]) for key in keys})


RESPONSE_COLUMNS = {
    "status": "int",
    "html": "string",
    "error": "string",
    "fetched_at": "timestamp",
}


def _build_fetch_schema(**request_columns: str) -> TableSchema:
    return TableSchema(
        {"seq": "bigint", **request_columns, "url": "string", **RESPONSE_COLUMNS},
        keys=("seq",),
        required=("seq", *request_columns, "url", "fetched_at"),
    )


# One row per request. Rows with the same seq are exact duplicates.
FETCH_TABLES = {
    "glossary_pages": _build_fetch_schema(run_id="bigint"),
    "code_pages": _build_fetch_schema(run_id="bigint"),
    "search_pages": _build_fetch_schema(),
    "article_pages": _build_fetch_schema(pmid="string"),
}

# Tables that the load jobs build from the fetched pages.
HARVEST_TABLES = {
    "healthterms": TableSchema(
        {"term": "string", "definition": "string"},
        keys=("term",),
        required=("term", "definition"),
        lookups=("term",),
    ),
    "condition_codes": TableSchema(
        {"code": "string", "url": "string", "description": "string"},
        keys=("code",),
        required=("code", "description"),
        lookups=("code",),
    ),
    "article_queue": TableSchema(
        {"pmid": "string", "url": "string", "term": "string", "ranyn": "boolean"},
        keys=("pmid",),
        required=("pmid", "url", "term"),
        defaults={"ranyn": "false"},
        lookups=("pmid", "url"),
    ),
    "articles": TableSchema(
        {
            "pmid": "string",
            "title": "string",
            "website_url": "string",
            "abstract": "string",
            "joi": "string",
        },
        keys=("pmid",),
        required=("pmid", "website_url"),
        lookups=("pmid",),
    ),
    "authors": TableSchema(
        {"authorid": "bigint", "authorname": "string"},
        keys=("authorname",),
        required=("authorid", "authorname"),
        lookups=("authorname", "authorid"),
    ),
    "publications": TableSchema(
        {"pmid": "string", "authorid": "bigint"},
        keys=("pmid", "authorid"),
        required=("pmid", "authorid"),
        lookups=("pmid", "authorid"),
    ),
}

# Operational logs written by the jobs.
LOG_TABLES = {
    "request_log": TableSchema(
        {
            "source": "string",
            "seq": "bigint",
            "timestamp": "timestamp",
            "level": "string",
            "message": "string",
            "logger_name": "string",
            "module": "string",
            "exception": "string",
        },
        keys=("source", "seq"),
        required=("source", "seq"),
    ),
    "failed_runs": TableSchema(
        {
            "source": "string",
            "run_id": "bigint",
            "url": "string",
            "status": "int",
            "reason": "string",
        },
        keys=("source", "run_id"),
        required=("source", "run_id"),
    ),
    "quarantine": TableSchema(
        {
            "record_key": "string",
            **FETCH_TABLES["article_pages"].columns,
            "bad_line": "string",
            "copies": "bigint",
            "verdict": "string",
        },
        keys=("record_key",),
        required=("record_key",),
    ),
    "outcome_ledger": TableSchema(
        {
            "seq": "bigint",
            "pmid": "string",
            "status": "int",
            "fetched_at": "timestamp",
            "batch": "int",
        },
        keys=("pmid", "status"),
        required=("seq", "pmid"),
    ),
}

# Append-only streaming outputs. Later rows update earlier ones; read them through the views in gleanery.streaming.
STREAM_TABLES = {
    "article_keywords": TableSchema(
        {
            "pmid": "string",
            "revision": "int",
            "abstract": "string",
            "phrases": "array<struct<keywords: string, n_occurrences: int, score: double, rank: int>>",
        },
        lookups=("pmid",),
    ),
    "fetch_health": TableSchema(
        {
            "source": "string",
            "hour": "timestamp",
            "n_info": "bigint",
            "n_warning": "bigint",
            "n_error": "bigint",
            "n_throttled": "bigint",
        }
    ),
    # The hour is in epoch seconds because Parquet files have no statistics for Spark's default timestamp encoding.
    "seen_fetches": TableSchema(
        {"hour": "bigint", "source": "string", "seq": "bigint", "status": "int"},
        keys=("hour", "source", "seq"),
        required=("hour", "source", "seq"),
    ),
    "article_sightings": TableSchema(
        {"pmid": "string", "found_at": "timestamp", "loaded_at": "timestamp"},
        lookups=("pmid",),
    ),
    "discovery_lag": TableSchema(
        {"pmid": "string", "found_at": "timestamp", "loaded_at": "timestamp"}
    ),
}

# The lake export and the read-only input tables.
OTHER_TABLES = {
    "article_lake": TableSchema(
        {
            "pmid": "string",
            "title": "string",
            "abstract": "string",
            "joi": "string",
            "term": "string",
            "definition": "string",
            "authors": "array<string>",
        },
        keys=("pmid",),
        required=("pmid",),
    ),
    "crawl_seeds": TableSchema(
        {"seed_id": "bigint", "kind": "string", "url": "string"}
    ),
    "stop_words": TableSchema({"word": "string"}),
    "pages": TableSchema({"page_id": "bigint", "url": "string", "html": "string"}),
    "documents": TableSchema({"doc_id": "bigint", "text": "string"}),
}

TABLES = {
    **FETCH_TABLES,
    **HARVEST_TABLES,
    **LOG_TABLES,
    **STREAM_TABLES,
    **OTHER_TABLES,
}
