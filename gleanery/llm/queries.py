"""Queries that run each operator with its default settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    get,
    lit,
    sha2,
    size,
    transform,
)

from gleanery.llm.embedding_duplicates import find_embedding_duplicates
from gleanery.llm.line_dedup import dedup_lines
from gleanery.llm.mixing import assign_cyclic_weights, plan_mix
from gleanery.llm.near_duplicates import find_near_duplicates
from gleanery.llm.packing import pack_documents
from gleanery.llm.personal_data import find_personal_data
from gleanery.llm.quality import evaluate_quality, fit_language_profiles
from gleanery.llm.token_counts import count_tokens
from gleanery.llm.token_store import read_token_store, with_checksums, write_token_store
from gleanery.llm.tokens import resolve_tokenizer_path
from gleanery.llm.toxicity import fit_severity, score_toxicity
from gleanery.llm.url_filter import apply_url_rules, create_rules_df
from gleanery.llm.whitening import fit_whitening, identity_error, quantize, whiten
from gleanery.scratch import new_scratch_path

COUNTED_PII_KINDS = ("email", "ip", "card", "phone")
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document email, IP, card and phone counts, a digest of those spans, and all PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_personal_data(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in COUNTED_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*COUNTED_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size("spans").cast("bigint").alias("n_spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document and report which lines were removed."""
    return dedup_lines(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "row.doc_id",
        "text",
        "bigint(size(removed_lines)) AS n_removed_lines",
        "removed_lines",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its corpus-fitted language profile, and whether it is kept."""
    documents = read_corpus(spark, data_dir).select("doc_id", "lang", "text")
    return evaluate_quality(documents, fit_language_profiles(documents)).selectExpr(
        "row.doc_id", "* EXCEPT (row)"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is the kept representative."""
    return find_near_duplicates(read_corpus(spark, data_dir)).select(
        "doc_id", "class_id", "class_size", "kept"
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, connected component, and whether it is the kept representative."""
    return find_embedding_duplicates(read_corpus(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity from 0 to 2, using a model trained on binary toxicity ``labels``."""
    documents = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    model = fit_severity(
        documents, labels.selectExpr("doc_id", "toxic AS grade"), split_into=2
    )
    return score_toxicity(documents, model)


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Pack ``documents`` into 4,096-token sequences and return each piece with its checksum and token ids."""
    pieces = pack_documents(
        documents, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=4096
    )
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return packed_pieces(read_corpus(spark, data_dir)).drop("ids")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``. Pages that match no rule are allowed."""
    return apply_url_rules(
        read_corpus(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a scratch token store, then read back each one's offset, length and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_token_store(
        read_corpus(spark, data_dir),
        path,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
    )
    return with_checksums(read_token_store(spark, path))


def plan_default_mix(documents: DataFrame) -> DataFrame:
    """Plan a data mix 1.5 times the size of the corpus, with source weights cycling through 5, 2 and 1."""
    return plan_mix(
        documents, assign_cyclic_weights(documents, (5, 2, 1)), share=1.5, max_copies=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix takes from each document, with its source's size and target."""
    plan = plan_default_mix(read_corpus(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def token_count_report(
    spark: SparkSession, data_dir: str, limit: int = 512
) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds ``limit`` tokens, and its splice metrics."""
    counts = count_tokens(
        read_corpus(spark, data_dir), resolve_tokenizer_path("byte_bpe_50k.json")
    )
    over_limit_expr = f"n_tokens > {limit:d} AS over_limit"
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", over_limit_expr, "n_splices", "n_widenings"
    )


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten embeddings quantized in steps of 1/64, returning one row per valid embedding and top-32 component.

    ``explained`` is the component's explained variance ratio, and ``identity_error`` measures how far the covariance of
    all whitened vectors is from the identity. ``deviation`` is null if it overflows 64 bits, which takes about 50
    million unit vectors; :func:`gleanery.llm.whitening.whiten` returns it with 38 digits of precision.
    """
    quantized_df = quantize(
        read_corpus(spark, data_dir, "embeddings"), scale=64, zero_point=1_000_000
    )
    whitening = fit_whitening(quantized_df, n_components=32)
    whitened_df = whiten(quantized_df, whitening)
    exploded_df = whitened_df.selectExpr(
        "vec_id", "try_cast(deviation AS bigint) AS deviation", "posexplode(whitened)"
    )
    return exploded_df.select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(whitening.n).cast("bigint").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(lit(whitening.explained).cast("array<double>"), col("pos")).alias(
            "explained"
        ),
        lit(identity_error(whitened_df)).cast("double").alias("identity_error"),
    )
