"""Extract article records from fetched pages, and deduplicate and merge article versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, min_by, struct

from gleanery.functions.outcomes import is_ok, is_transient
from gleanery.functions.text import (
    default_if_missing,
    has_content,
    join_paragraphs,
    strip_text,
)
from gleanery.operators.elements import with_texts
from gleanery.operators.fetches import apply_fetch_policy
from gleanery.operators.graph import make_edge_step, breadth_first_search
from gleanery.operators.keys import first_per_key, last_per_key
from gleanery.operators.ordering import OrderedScan
from gleanery.operators.pruning import FILE_HASH_COL, FetchSelection, with_file_hash
from gleanery.operators.skew import skew_join
from gleanery.scratch import materialize
from gleanery.sites import DEFAULT_SITE, Site

ARTICLE_FIELDS = ("title", "website_url", "abstract", "joi")


def extract_articles(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Replace each page's ``html`` with ``title``, ``authors``, ``joi`` (its first identifier) and ``abstract``.

    Fields are empty if missing from the page and null if the fetch failed. Author names are kept verbatim,
    including duplicates. ``url`` is renamed to ``website_url``.
    """
    parsed = with_texts(
        apply_fetch_policy(pages, "keep"),
        title=site.title,
        authors=site.author,
        joi=site.identifier,
        abstract=site.abstract_paragraph,
    )
    fields = {
        "title": default_if_missing(strip_text(get("title", 0)), is_ok()),
        "joi": default_if_missing(strip_text(get("joi", 0)), is_ok()),
        "abstract": default_if_missing(join_paragraphs("abstract"), is_ok()),
    }
    return parsed.withColumns(fields).withColumnRenamed("url", "website_url")


def project_articles(records: DataFrame) -> DataFrame:
    """Select the columns stored in the ``articles`` table."""
    return records.select("pmid", *ARTICLE_FIELDS)


def select_answered_requests(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one queue row per ``pmid`` whose ``url`` has a non-transient response.

    Each row includes the ``seq`` and file hash of the earliest such response.
    """
    non_transient = with_file_hash(pages).where(~is_transient())
    first_responses = non_transient.groupBy("url").agg(
        F.min("seq").alias("seq"), min_by(FILE_HASH_COL, "seq").alias(FILE_HASH_COL)
    )
    return first_per_key(
        skew_join(requests, first_responses, ["url"]), ["pmid"], ["seq"]
    )


def parse_responses(
    answered_requests: DataFrame, pages: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Join each row of :func:`select_answered_requests` to the record parsed from its page.

    Response bodies are read only from the files that contain those pages, and very few other pages are parsed.
    """
    selection = FetchSelection.of(answered_requests)
    non_transient = (
        with_file_hash(pages)
        .where(~is_transient())
        .select(FILE_HASH_COL, "seq", "url", "status", "html")
    )
    records = selection.parse(
        non_transient, lambda selected_pages: extract_articles(selected_pages, site)
    )
    return selection.rows.join(records.dropDuplicates(["seq"]), "seq").drop(
        FILE_HASH_COL, "seq", "url", "status"
    )


def extract_titled_records(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Extract records from fetches that returned a valid article page, meaning one with a non-empty title."""
    return extract_articles(apply_fetch_policy(pages, "skip"), site).where(
        "title != ''"
    )


def fullest_versions(articles: DataFrame) -> DataFrame:
    """Deduplicate by ``pmid``, keeping the row with the longest abstract. Ties go to the greatest field values."""
    longest_version = expr(
        "max(struct(length(abstract), abstract, title, joi, website_url)) AS kept"
    )
    return (
        articles.groupBy("pmid")
        .agg(longest_version)
        .select("pmid", *(f"kept.{name}" for name in ARTICLE_FIELDS))
    )


def select_abstract_texts(articles: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Return ``doc_id`` (the pmid) and ``text`` (the longest stored abstract) for each article.

    Null abstracts are always dropped. Blank ones are dropped unless ``keep_blank`` is set.
    """
    longest_abstract = expr("max(struct(length(abstract), abstract)).abstract AS text")
    texts = (
        articles.where("abstract IS NOT NULL")
        .groupBy(expr("pmid AS doc_id"))
        .agg(longest_abstract)
    )
    return texts if keep_blank else texts.where(has_content("text"))


def upsert_latest_articles(
    articles: DataFrame, pages: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Upsert the record from each article's latest valid page, falling back to the stored version.

    ``action`` is ``inserted``, ``updated``, ``unchanged``, or ``kept`` if no valid page was fetched.
    """
    struct_expr = f"struct({', '.join(ARTICLE_FIELDS)})"
    stored = fullest_versions(articles).selectExpr("pmid", f"{struct_expr} AS stored")
    fetched = extract_titled_records(pages, site).selectExpr(
        "pmid", "seq", f"{struct_expr} AS fetched"
    )
    merged = stored.join(
        last_per_key(fetched, ["pmid"], ["seq"]), "pmid", "full"
    ).selectExpr(
        "pmid",
        "coalesce(fetched, stored) AS kept",
        """CASE WHEN stored IS NULL THEN 'inserted'
                WHEN fetched IS NULL THEN 'kept'
                WHEN stored = fetched THEN 'unchanged'
                ELSE 'updated' END AS action""",
    )
    return merged.select("pmid", "kept.*", "action")


def find_article_revisions(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return the fetches in which an article differs from its previous fetch, with a change flag per field."""
    # Hash the long fields so that ordering the fetches does not shuffle whole abstracts.
    content_expr = """struct(title, joi, unhex(sha2(abstract, 256)) AS abstract,
                        unhex(sha2(to_json(array_sort(array_distinct(authors))), 256)) AS authors) AS content"""
    records = (
        extract_titled_records(pages, site)
        .selectExpr("seq", "pmid", "fetched_at", content_expr)
        .distinct()
    )
    article_scan = OrderedScan(["pmid"], ["seq"])
    with_previous = article_scan.with_previous(
        article_scan.slice(records), "before", struct("seq", "content")
    )
    change_flags = (
        f"content.{name} != before.content.{name} AS {name}_changed"
        for name in ("title", "abstract", "joi", "authors")
    )
    changed = with_previous.where("content != before.content")
    return changed.selectExpr(
        "seq", "pmid", "before.seq AS previous_seq", "fetched_at", *change_flags
    )


def follow_similar_articles(
    queue: DataFrame, pages: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the unqueued articles reachable from queued ones through "similar article" links."""
    parsed = with_texts(apply_fetch_policy(pages, "skip"), similar=site.article_id)
    edges = materialize(
        parsed.selectExpr("pmid AS source", "explode(similar) AS target").distinct()
    )
    reachable = breadth_first_search(
        queue.selectExpr("pmid AS node"),
        make_edge_step(edges.withColumn("via", col("source"))),
    )
    return reachable.where("hops > 0").selectExpr("node AS pmid", "hops", "via")


def build_lake_records(
    articles: DataFrame,
    queue: DataFrame,
    terms: DataFrame,
    authors: DataFrame,
    publications: DataFrame,
) -> DataFrame:
    """Build one denormalized record per article, with its fields, search term, term definition and authors."""
    author_names = skew_join(publications.distinct(), authors, ["authorid"])
    authors_by_article = author_names.groupBy("pmid").agg(
        expr("sort_array(collect_set(authorname)) AS authors")
    )
    # Join definitions to the narrow queue rows first, so that abstracts are shuffled only by pmid.
    search_terms = skew_join(queue.select("pmid", "term"), terms, ["term"], "left")
    records = (
        fullest_versions(articles)
        .join(search_terms, "pmid", "left")
        .join(authors_by_article, "pmid", "left")
    )
    return records.selectExpr(
        "pmid",
        "title",
        "abstract",
        "joi",
        "term",
        "definition",
        "coalesce(authors, array()) AS authors",
    )
