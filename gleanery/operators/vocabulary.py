"""Corpus-level keyword and phrase statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    lit,
    when,
)

from gleanery.operators.keys import count_per_key, top_n_per_key
from gleanery.operators.keywords import KeywordSettings, words_in_context
from gleanery.operators.skew import skew_join
from gleanery.scratch import materialize

# Pre-aggregate partial sketches into this many groups so that no single task has to merge them all.
NUM_SKETCH_GROUPS = 64


def aggregate_corpus_keywords(
    keywords: DataFrame, terms: DataFrame, min_articles: int = 2
) -> DataFrame:
    """Aggregate the keywords extracted from at least ``min_articles`` articles.

    Keywords where ``in_glossary`` is false are candidates for new search terms.
    """
    keyword_stats = keywords.groupBy("keywords").agg(
        expr("count(*) AS n_articles"),
        expr("sum(n_occurrences) AS n_occurrences"),
        expr("min(score) AS best_score"),
        expr("avg(rank) AS mean_rank"),
    )
    glossary_terms = terms.selectExpr(
        "lower(term) AS keywords", "true AS in_glossary"
    ).distinct()
    return (
        keyword_stats.where(f"n_articles >= {min_articles:d}")
        .join(glossary_terms, "keywords", "left")
        .fillna(False)
    )


def top_keywords_per_term(
    keywords: DataFrame, queue: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` keywords for each search term, ranked by article count.

    Per-term article totals come from the same aggregation, so the counts are read once and need no materialization.
    """
    term_keywords = keywords.join(
        queue.where("term IS NOT NULL").selectExpr("pmid AS doc_id", "term"), "doc_id"
    )
    # Each article has exactly one rank-1 keyword, so emitting a null sentinel with it yields the term's article total.
    # The sentinel row sorts first within each term.
    with_sentinels = term_keywords.selectExpr(
        "term",
        "explode(if(rank = 1, array(keywords, NULL), array(keywords))) AS keywords",
    )
    counts = count_per_key(with_sentinels, ["term", "keywords"], "n_articles")
    top_keywords = top_n_per_key(
        counts, ["term"], [desc("n_articles"), asc_nulls_first("keywords")], n + 1
    )
    share_expr = "n_articles / max(n_articles) OVER (PARTITION BY term) AS share"
    return top_keywords.selectExpr(
        "term", "rank - 1 AS rank", "keywords", "n_articles", share_expr
    ).where("rank > 0")


def compute_keyword_cooccurrence(
    keywords: DataFrame, top_k: int = 10, min_articles: int = 3
) -> DataFrame:
    """Compute co-occurrence counts and pointwise mutual information (PMI) for each article's ``top_k`` keywords.

    Pairs are generated from a bounded list per article, so their number grows linearly with the article count.
    """
    top_keywords = keywords.where(f"rank <= {top_k:d}")
    keyword_lists = materialize(
        top_keywords.groupBy("doc_id").agg(
            expr("sort_array(collect_list(keywords)) AS phrases")
        )
    )
    keyword_counts = count_per_key(
        keyword_lists.selectExpr("explode(phrases) AS keywords"), ["keywords"], "n"
    )
    pairs = keyword_lists.selectExpr(
        "phrases", "posexplode(phrases) AS (pos, keywords_a)"
    ).selectExpr(
        "keywords_a", f"explode(slice(phrases, pos + 2, {top_k:d})) AS keywords_b"
    )
    pair_counts = count_per_key(pairs, ["keywords_a", "keywords_b"], "n_both").where(
        f"n_both >= {min_articles:d}"
    )
    for side in "ab":
        frequent_keywords = keyword_counts.where(f"n >= {min_articles:d}").toDF(
            f"keywords_{side}", f"n_{side}"
        )
        pair_counts = skew_join(pair_counts, frequent_keywords, [f"keywords_{side}"])
    return pair_counts.withColumn(
        "n_all", keyword_lists.selectExpr("count(*)").scalar()
    ).selectExpr(
        "keywords_a",
        "keywords_b",
        "n_both",
        "n_a",
        "n_b",
        "ln(double(n_both) * n_all / (double(n_a) * n_b)) AS pmi",
    )


def find_frequent_phrases(
    docs: DataFrame, settings: KeywordSettings, inverse_support: int = 20_000
) -> DataFrame:
    """Find phrases with at least ``1 / inverse_support`` of all phrase occurrences, using a frequent-items sketch.

    There are no false negatives, and the count error is less than half the support threshold. Tasks exchange
    fixed-size sketches, so the long tail of rare phrases is never shuffled.
    """
    word_cols = [
        col("word"),
        *(col(f"after_{offset}") for offset in range(1, settings.max_words)),
    ]
    ngram_cols = [
        when(
            last_word.isNotNull() & ~last_word.isin(*settings.stop_words),
            concat_ws(" ", *word_cols[:n_words]),
        )
        for n_words, last_word in enumerate(word_cols, 1)
        if n_words >= settings.min_words
    ]
    start_words = words_in_context(
        docs, settings, n_before=0, n_after=settings.max_words - 1
    ).where("NOT is_stop")
    phrases = start_words.select(explode(array(*ngram_cols)).alias("phrase")).where(
        "phrase IS NOT NULL"
    )

    # A frequent-items sketch tracking k items has a maximum error of 2.625 / k of the total count.
    max_items_tracked = 6 * inverse_support
    partial_sketches = (
        phrases.selectExpr(
            "phrase", f"spark_partition_id() % {NUM_SKETCH_GROUPS} AS part"
        )
        .groupBy("part")
        .agg(
            expr(f"approx_top_k_accumulate(phrase, {max_items_tracked:d}) AS sketch"),
            expr("count(*) AS n"),
        )
    )
    # Group by a constant so that empty input yields no rows; an empty set of sketches cannot be combined.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked:d}) AS sketch"),
        expr("sum(n) AS total"),
    )
    counts = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {2 * inverse_support:d}))", "total"
    )
    return counts.toDF("phrase", "approx_count", "total").where(
        f"approx_count * {inverse_support:d} >= total"
    )
