"""Extract condition codes from the linked pages of a code book.

A run is one crawl of a book. Within a run, only the first fetch of each URL is used, and the run's earliest fetch is
the book's index page.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, when

from gleanery.functions.markup import Selector
from gleanery.functions.outcomes import is_failed
from gleanery.functions.text import remove_periods, strip_text
from gleanery.functions.urls import resolve_link, strip_fragment
from gleanery.operators.elements import with_elements
from gleanery.operators.fetches import apply_fetch_policy, prefilter_fetches
from gleanery.operators.graph import (
    make_edge_step,
    build_ancestor_closure,
    breadth_first_search,
)
from gleanery.operators.keys import (
    count_per_key,
    first_per_key,
    filter_new_rows,
    union_records,
)
from gleanery.operators.skew import skew_join
from gleanery.scratch import materialize, materialize_counted
from gleanery.sites import DEFAULT_SITE, Site

LISTING_ORDER = ("run_id", "root_pos", "child_pos")
_ENTRY_COLUMNS = ("code", "url", "description")


class CodeListing(NamedTuple):
    """Entries from the top two levels of each complete run, and the failure reason for each incomplete run."""

    entries: DataFrame
    failed_runs: DataFrame


def extract_code_links(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Extract ``code``, absolute ``url``, ``description`` and position for each linked list item in each page row."""
    parsed = with_elements(pages.where(~is_failed()), items=site.code_entry)
    items = parsed.selectExpr(
        "run_id", "seq", "url AS page_url", "posexplode(items) AS (pos, item)"
    )
    return items.withColumns(
        {
            "code": strip_text("item.child_text"),
            "url": resolve_link(col("page_url"), col("item.child_href")),
            "description": strip_text("item.text"),
        }
    ).drop("item")


def _get_first_fetches(pages: DataFrame) -> DataFrame:
    return pages.groupBy("run_id", "url").agg(
        expr("min(seq) AS target"), expr("min_by(status, seq) AS status")
    )


def _get_index_fetches(pages: DataFrame) -> DataFrame:
    return first_per_key(
        pages.select("run_id", "seq", "url", "status"), ["run_id"], ["seq"]
    )


def _extract_top_two_levels(
    pages: DataFrame, site: Site
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each run's index fetch, its root entries with their ``target`` fetches, and those pages' child entries.

    The child entries have periods removed from their descriptions, and may include entries from other pages that pass
    the Bloom filter. Deeper pages are otherwise not parsed.
    """
    indexes, n_runs = materialize_counted(_get_index_fetches(pages))
    entries = extract_code_links(prefilter_fetches(pages, indexes, n_runs), site).join(
        indexes, "seq", "left_semi"
    )
    with_targets = skew_join(
        entries.drop("seq", "page_url"),
        _get_first_fetches(pages),
        ["run_id", "url"],
        "left",
    )
    roots, n_roots = materialize_counted(with_targets)
    children = extract_code_links(
        prefilter_fetches(pages, roots.selectExpr("target AS seq"), n_roots), site
    )
    return (
        indexes,
        roots,
        children.withColumn("description", remove_periods("description")),
    )


def list_codes(pages: DataFrame, site: Site = DEFAULT_SITE) -> CodeListing:
    """List the entries to load from the top two levels of complete runs. ``LISTING_ORDER`` defines their order.

    A run is complete if its index and every page that the index links to were fetched successfully.
    """
    indexes, roots, children = _extract_top_two_levels(pages, site)
    required_pages = indexes.selectExpr(
        "run_id", "-1 AS pos", "url", "seq AS target", "status"
    ).unionByName(
        roots.where("url IS NOT NULL").select(
            "run_id", "pos", "url", "target", "status"
        )
    )
    failed_runs = first_per_key(
        required_pages.where(is_failed()), ["run_id"], ["pos"]
    ).selectExpr(
        "run_id", "url", "status", "if(target IS NULL, 'missing', 'failed') AS reason"
    )

    # List a page linked from several index entries under the first only; deduplication would drop the later rows.
    parents = (
        roots.where("target IS NOT NULL")
        .groupBy(expr("target AS seq"))
        .agg(expr("min(pos) AS root_pos"))
    )
    listing = roots.selectExpr(
        "run_id", "pos AS root_pos", "-1 AS child_pos", *_ENTRY_COLUMNS
    ).unionByName(
        children.join(parents, "seq").selectExpr(
            "run_id", "root_pos", "pos AS child_pos", *_ENTRY_COLUMNS
        )
    )
    return CodeListing(
        skew_join(listing, failed_runs, ["run_id"], "left_anti"), failed_runs
    )


def build_code_hierarchy(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return the top two levels of every run. In ``LISTING_ORDER``, each index entry is followed by its children.

    ``book`` is the index URL. ``page`` is the fetch outcome of an index entry's page: ``arrived``, ``failed`` (see
    ``page_status``) or ``missing``. An index with no entries gets a row at depth 0 with its own fetch outcome.
    """
    indexes, roots, children = _extract_top_two_levels(pages, site)
    outcome = (
        when(isnull("target"), "missing")
        .when(is_failed(), "failed")
        .otherwise("arrived")
    )
    page_cols = {
        "page": when(isnotnull("url"), outcome),
        "page_status": col("status"),
        "child_pos": lit(-1),
    }
    empty_indexes = filter_new_rows(indexes, roots, ["run_id"]).selectExpr(
        "*", "seq AS target", "-1 AS root_pos", "0 AS depth"
    )
    roots = roots.distinct().withColumnRenamed("pos", "root_pos")
    parents = roots.selectExpr("target AS seq", "root_pos", "code AS parent_code")
    listing = union_records(
        empty_indexes.withColumns(page_cols),
        roots.withColumns({**page_cols, "depth": lit(1)}),
        skew_join(children.distinct(), parents, ["seq"]).selectExpr(
            "*", "pos AS child_pos", "2 AS depth"
        ),
    )
    with_book = skew_join(
        listing, indexes.selectExpr("run_id", "url AS book"), ["run_id"]
    )
    return with_book.select(
        "book",
        *LISTING_ORDER,
        "depth",
        "parent_code",
        *_ENTRY_COLUMNS,
        "page",
        "page_status",
    )


def build_code_tree(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return the ``depth`` and ``parent_code`` of every code reachable from a run's index, at any depth.

    If a code is listed on several pages (``n_pages``), its parent is the smallest parent code on any shortest path.
    """
    first_fetches = _get_first_fetches(pages).drop("status")
    entries = skew_join(
        extract_code_links(pages, site), first_fetches, ["run_id", "url"], "left"
    )
    # A page's node id is the seq of its first fetch, so later fetches of the same URL are never visited.
    links = materialize(
        entries.selectExpr(
            "run_id", "seq AS source", "target", "code AS via"
        ).distinct()
    )
    visited = breadth_first_search(
        _get_index_fetches(pages).selectExpr("seq AS node"), make_edge_step(links)
    )

    occurrences = links.selectExpr("run_id", "via AS code", "source AS node").join(
        visited, "node"
    )
    per_code = occurrences.groupBy("run_id", "code").agg(
        expr("min(struct(hops, via)) AS nearest"),
        expr("int(count(DISTINCT node)) AS n_pages"),
    )
    return per_code.selectExpr(
        "run_id",
        "code",
        "nearest.hops + 1 AS depth",
        "nearest.via AS parent_code",
        "n_pages",
    )


def build_code_closure(tree: DataFrame) -> DataFrame:
    """Build the closure table for :func:`build_code_tree`, pairing each code with itself and all its ancestors."""
    paths = build_ancestor_closure(
        tree.selectExpr("run_id", "code AS node", "parent_code AS parent"),
        scope=["run_id"],
    )
    sizes = count_per_key(paths, ["run_id", "ancestor"], "subtree_size")
    return skew_join(paths, sizes, ["run_id", "ancestor"]).selectExpr(
        "run_id", "node AS code", "ancestor", "distance", "is_root", "subtree_size"
    )


def find_code_changes(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Find the codes added, removed or reworded between each page's first and last fetches that contain codes."""
    entries = materialize(
        extract_code_links(pages, site).select(
            "page_url", "seq", "pos", "code", "description"
        )
    )
    bounds = entries.groupBy("page_url").agg(
        expr("min(seq) AS earliest"), expr("max(seq) AS latest")
    )
    snapshots = skew_join(
        entries, bounds.where("earliest < latest"), ["page_url"]
    ).where("seq IN (earliest, latest)")
    compared = snapshots.groupBy("page_url", "code").agg(
        expr("min_by(description, if(seq = earliest, pos, NULL)) AS old_description"),
        expr("min_by(description, if(seq = latest, pos, NULL)) AS new_description"),
    )
    return compared.where(
        "old_description IS DISTINCT FROM new_description"
    ).selectExpr(
        "page_url",
        "code",
        """CASE WHEN old_description IS NULL THEN 'added'
                WHEN new_description IS NULL THEN 'removed'
                ELSE 'reworded' END AS change""",
        "old_description",
        "new_description",
    )


def resolve_page_links(pages: DataFrame) -> DataFrame:
    """Resolve each anchor to an absolute ``target``, and report whether the same run fetched it and its status."""
    parsed = with_elements(apply_fetch_policy(pages, "skip"), anchors=Selector("a"))
    deduped = parsed.selectExpr(
        "seq", "run_id", "url", "anchors.href AS hrefs"
    ).distinct()
    anchors = deduped.selectExpr(
        "seq", "run_id", "url", "posexplode(hrefs) AS (pos, href)"
    )
    links = anchors.withColumn("target", resolve_link(col("url"), col("href")))
    fetched = _get_first_fetches(pages).selectExpr(
        "run_id", "url", "true AS reached", "status AS target_status"
    )
    matched = skew_join(
        links.withColumn("url", strip_fragment("target")),
        fetched,
        ["run_id", "url"],
        "left",
    )
    return matched.selectExpr(
        "seq",
        "pos",
        "href",
        "target",
        "reached IS NOT NULL AS reached",
        "target_status",
    )
