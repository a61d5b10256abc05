"""Five-stage pipeline from raw documents to packed training sequences. Each stage is materialized as Parquet.

A stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the last
preserve the input columns. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from gleanery.llm.line_dedup import drop_repeated_lines
from gleanery.llm.mixing import mix_documents
from gleanery.llm.near_duplicates import drop_near_duplicates
from gleanery.llm.quality import QualityRules, drop_low_quality
from gleanery.llm.queries import packed_pieces, read_corpus, plan_default_mix
from gleanery.scratch import materialize_with_cleanup, scratch_scope
from gleanery.session import start_session
from gleanery.sources.folders import Folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or atypical of their language, including null and empty texts."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, then drop documents that fall below the minimum word count.

    Null ids sort last. Null and empty texts pass through unchanged, and long texts are compared without truncation.
    """
    return drop_repeated_lines(docs, min_words_left=QualityRules().min_words)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and deduplicate identical rows.

    Long texts are compared without truncation. Null, empty and blank texts form one cluster, of which one row is kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times so that every source, including null, meets its target. Copies keep the id.

    Null and empty texts have no words and are never sampled. Documents are never truncated.
    """
    return mix_documents(docs, plan_default_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, treating copies independently, and pack the resulting chunks of token ids into sequences.

    A null or empty text yields one chunk containing only the EOS token. A text longer than a sequence is split.
    """
    return packed_pieces(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the directory ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs, _ = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, out: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage's output under ``out``.

    A rerun skips completed stages. An interrupted stage is retried in a new directory, next to its partial output.
    """
    docs = read_corpus(spark, sf_dir)
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        attempt_paths = (
            f"{out}/{stage_number}_{name}" + (f"_retry{n}" if n else "")
            for n in count()
        )
        path = next(
            path
            for path in attempt_paths
            if _is_complete(spark, path) or not Folder(spark, path).exists()
        )
        if not _is_complete(spark, path):
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _is_complete(spark: SparkSession, path: str) -> bool:
    return Folder(spark, f"{path}/_SUCCESS").exists()


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument(
        "out",
        help="the folder for the stages' tables; give the same one to resume a run",
    )
    args = parser.parse_args()
    run_with_checkpoints(start_session(), args.tables, args.out)
