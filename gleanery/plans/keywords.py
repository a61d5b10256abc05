"""Sentence splitting, tokenization and keyword extraction queries. Each article's longest stored abstract is used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gleanery.operators import keywords, segments, vocabulary
from gleanery.operators.keyword_stage import KeywordExtractor
from gleanery.operators.keywords import KeywordSettings
from gleanery.plans.inputs import read_abstracts, read_stop_words
from gleanery.sources.parquet import read_table


def _select_with_pmid(df: DataFrame, *columns: str) -> DataFrame:
    return df.selectExpr("doc_id AS pmid", *columns)


def _score_abstract_keywords(
    spark: SparkSession, folder: str, top_k: int = 30
) -> DataFrame:
    settings = KeywordSettings(read_stop_words(spark, folder), top_k=top_k)
    return keywords.score_keywords(read_abstracts(spark, folder), settings)


def split_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Split each abstract into sentences with character offsets."""
    return _select_with_pmid(
        segments.split_sentences(read_abstracts(spark, folder)),
        "sentence",
        "begin",
        "end",
        "text",
    )


def tokenize_abstracts(spark: SparkSession, folder: str) -> DataFrame:
    """Split each abstract into tokens with sentence indexes and character offsets."""
    return _select_with_pmid(
        segments.tokenize(read_abstracts(spark, folder)),
        "pos",
        "sentence",
        "token",
        "begin",
        "end",
    )


def score_words(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each abstract's word-level features and scores, which are the inputs to keyword scoring."""
    word_scores = keywords.score_words(
        read_abstracts(spark, folder), KeywordSettings(read_stop_words(spark, folder))
    )
    return _select_with_pmid(word_scores, "word", *keywords.WORD_FEATURES)


def score_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 30 keywords for each abstract."""
    return _select_with_pmid(
        _score_abstract_keywords(spark, folder),
        "keywords",
        "n_occurrences",
        "score",
        "rank",
    )


def keyword_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 100 keyword occurrences in each abstract, ordered by sentence and then by best score."""
    settings = KeywordSettings(read_stop_words(spark, folder))
    report = keywords.keyword_report(
        keywords.keyword_occurrences(read_abstracts(spark, folder), settings)
    )
    return _select_with_pmid(
        report, "position", "keywords", "begin", "end", "score", "sentence"
    )


def document_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the top 10 two- or three-word keywords from each long document, using the reusable pipeline stage."""
    extractor = KeywordExtractor(
        idCol="doc_id",
        textCol="text",
        minWords=2,
        maxWords=3,
        topK=10,
        stopWords=read_stop_words(spark, folder),
    )
    return extractor.transform(read_table(spark, folder, "documents"))


def corpus_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the keywords shared by multiple articles and flag those that are in the glossary."""
    return vocabulary.aggregate_corpus_keywords(
        _score_abstract_keywords(spark, folder),
        read_table(spark, folder, "healthterms"),
    )


def keywords_per_search_term(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 most common keywords among the articles found by each search term."""
    return vocabulary.top_keywords_per_term(
        _score_abstract_keywords(spark, folder),
        read_table(spark, folder, "article_queue"),
    )


def keyword_cooccurrence(
    spark: SparkSession, folder: str, top_k: int = 10
) -> DataFrame:
    """Compute co-occurrence counts and pointwise mutual information for each abstract's ``top_k`` keywords."""
    return vocabulary.compute_keyword_cooccurrence(
        _score_abstract_keywords(spark, folder, top_k=top_k), top_k
    )


def approx_frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent two- or three-word phrases in the corpus, with approximate counts of bounded error."""
    settings = KeywordSettings(read_stop_words(spark, folder), min_words=2, max_words=3)
    return vocabulary.find_frequent_phrases(read_abstracts(spark, folder), settings)
