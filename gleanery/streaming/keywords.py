"""Incremental keyword extraction for streaming article abstracts.

``article_keywords`` is append-only. When a better abstract arrives for an article, a new revision is appended as
one row with the text and all its key phrases. Readers select the latest revision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from gleanery.operators.articles import select_abstract_texts
from gleanery.operators.keywords import KeywordSettings, score_keywords
from gleanery.scratch import materialize
from gleanery.sources.parquet import ParquetStore
from gleanery.streaming.files import start_micro_batch_load


def update_keywords(
    articles: DataFrame, store: ParquetStore, settings: KeywordSettings
) -> DataFrame:
    """Score keywords for new or updated ``articles``, then append and return the new revisions.

    An abstract supersedes the last one scored if it is longer, or has the same length and sorts after it.
    """
    table = store.table("article_keywords")
    incoming = select_abstract_texts(articles, keep_blank=True)
    candidate_rows = table.near(articles, ["pmid"])
    existing = candidate_rows.withColumnRenamed("pmid", "doc_id").join(
        incoming, "doc_id", "left_semi"
    )
    latest = existing.groupBy("doc_id").agg(
        expr("max(revision) AS revision"),
        expr("max_by(abstract, revision) AS abstract"),
    )
    changed = incoming.join(latest, "doc_id", "left").where(
        "revision IS NULL OR length(text) > length(abstract) OR (length(text) = length(abstract) AND text > abstract)"
    )
    # A micro-batch exposes no input files, so materialize the texts to determine how many tasks scoring needs.
    changed = materialize(changed)
    phrases_agg = expr(
        "collect_list(struct(keywords, n_occurrences, score, rank)) AS phrases"
    )
    revisions = changed.join(
        score_keywords(changed, settings).groupBy("doc_id").agg(phrases_agg),
        "doc_id",
        "left",
    )
    return table.append(
        revisions.selectExpr(
            "doc_id AS pmid",
            "coalesce(revision, 0) + 1 AS revision",
            "text AS abstract",
            "phrases",
        )
    )


def stream_keywords(
    articles: DataFrame,
    store: ParquetStore,
    checkpoint: str,
    settings: KeywordSettings,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates keywords as article rows arrive. Rows may arrive out of order."""
    return start_micro_batch_load(
        articles,
        lambda batch: update_keywords(batch, store, settings),
        store,
        checkpoint,
        every,
    )


def read_latest_keywords(store: ParquetStore) -> DataFrame:
    """Return ``pmid``, ``keywords``, ``n_occurrences``, ``score`` and ``rank`` from each article's latest revision."""
    latest = (
        store.read("article_keywords")
        .groupBy("pmid")
        .agg(expr("max_by(phrases, revision) AS phrases"))
    )
    return latest.selectExpr("pmid", "inline(phrases)")
