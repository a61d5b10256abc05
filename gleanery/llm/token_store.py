"""ORC storage for token ids, sorted by ascending ``doc_id``.

A store is a directory with two ORC tables. ``documents`` has one file per shard, each covering a ``doc_id`` range. ORC
stores the token ids as one run-length encoded integer stream per stripe, and any task can read any stripe. Each stripe
has a row index with min/max statistics and a Bloom filter on ``doc_id``, so a point lookup skips nearly all data.
``shards`` has one row per file and is written last; a store without it is incomplete.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from gleanery.llm.arrays import counts_to_offsets
from gleanery.llm.documents import IDENTITY_EXPRS, TEXT_EXPR
from gleanery.llm.tokens import TOKEN_ID_DTYPE, Encoder
from gleanery.llm.words import text_slices
from gleanery.operators.skew import broadcast_if_small
from gleanery.session import broadcast_with_code

_DOCUMENTS_SCHEMA = "doc_id bigint, offset bigint, n_tokens bigint, ids array<int>"
_SHARDS_SCHEMA = "shard int, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint, start bigint"


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = 32 * 2**20,
    index_stride: int = 1000,
) -> None:
    """Encode each text with the tokenizer at ``tokenizer_path``, append ``end_id``, and write a new store at ``path``.

    Null or empty text encodes to just ``end_id``, and no text is truncated. All rows are stored, including duplicates.
    Null ids sort last, and texts with the same id are ordered by hash. Other columns are ignored. Empty input produces
    an empty store. The row index has one entry per ``index_stride`` documents, which ORC requires to be at least 1000.
    """
    spark = documents.sparkSession
    encoder = broadcast_with_code(spark, Encoder(tokenizer_path, end_id))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_offset = 0
        for batch in text_slices(batches):
            ids, counts = encoder.value.encode(batch["text"])
            bounds = counts_to_offsets(counts)
            id_lists = pa.ListArray.from_arrays(
                pa.array(bounds, pa.int32()), ids.view("<i4")
            )
            offsets = base_offset + bounds[:-1]
            base_offset = base_offset + len(ids)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "offset": offsets,
                    "n_tokens": counts,
                    "ids": id_lists,
                }
            )

    texts = documents.selectExpr(*IDENTITY_EXPRS, "bigint(doc_id) AS doc_id", TEXT_EXPR)
    sorted_df = texts.repartitionByRange("doc", "text_hash").sortWithinPartitions(
        "doc", "text_hash"
    )
    encoded_df = sorted_df.select("doc_id", "text").mapInArrow(
        encode_batches, _DOCUMENTS_SCHEMA
    )
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": index_stride,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded_df.withColumn("shard", spark_partition_id()).write.options(
        **orc_options
    ).orc(f"{path}/documents")

    by_shard = _read_documents(spark, path).groupBy("shard")
    shard_stats = by_shard.agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_stats.withColumn("start", start_offset).write.orc(f"{path}/shards")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes, and column pruning skips ``ids`` when it is unused.
    """
    shards = (
        spark.read.schema(_SHARDS_SCHEMA).orc(f"{path}/shards").select("shard", "start")
    )
    joined_df = _read_documents(spark, path).join(
        broadcast_if_small(shards, shards.count()), "shard"
    )
    return joined_df.selectExpr("doc_id", "start + offset AS start", "n_tokens", "ids")


def with_checksums(df: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, the CRC-32 of the ids encoded as little-endian unsigned 32-bit integers."""

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bounds = (
                batch["ids"].values.to_numpy().view(TOKEN_ID_DTYPE),
                batch["ids"].offsets.to_pylist(),
            )
            checksums = pa.array(
                [zlib.crc32(ids[start:end]) for start, end in pairwise(bounds)],
                pa.int64(),
            )
            yield batch.drop_columns("ids").append_column("ids_crc32", checksums)

    return df.mapInArrow(
        compute_checksums, f"{df.drop('ids').schema.toDDL()}, ids_crc32 bigint"
    )


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_DOCUMENTS_SCHEMA}, shard int").orc(f"{path}/documents")
