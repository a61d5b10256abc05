"""Extract HTML elements from a table of pages. In a large crawl, bodies are parsed in the scan stage, then dropped."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, posexplode, struct

from gleanery.functions.markup import Selector, find_elements
from gleanery.operators.skew import ensure_min_parallelism


def _parse_pages(
    pages: DataFrame, selectors: Mapping[str, Selector], text_only: bool = False
) -> DataFrame:
    return ensure_min_parallelism(pages).withColumn(
        "html", find_elements("html", selectors, text_only)
    )


def with_elements(pages: DataFrame, **selectors: Selector) -> DataFrame:
    """Replace ``html`` with one array column of matches per selector, named after its keyword argument."""
    return _parse_pages(pages, selectors).selectExpr("* EXCEPT (html)", "html.*")


def with_texts(pages: DataFrame, **selectors: Selector) -> DataFrame:
    """Like :func:`with_elements`, but return only the text of each match."""
    return _parse_pages(pages, selectors, text_only=True).selectExpr(
        "* EXCEPT (html)", "html.*"
    )


def select_elements(pages: DataFrame, selectors: Mapping[str, Selector]) -> DataFrame:
    """Return one row per page, selector and match.

    The output has every input column except ``html``, followed by ``selector``, ``pos`` (zero-based, in document
    order), ``text``, ``href``, ``child_text`` and ``child_href``.
    """
    other_cols = [name for name in pages.columns if name != "html"]
    structs = [
        struct(lit(name).alias("selector"), col("html")[name].alias("matches"))
        for name in selectors
    ]
    by_selector = _parse_pages(pages, selectors).select(
        *other_cols, inline(array(*structs))
    )
    matches = by_selector.select(
        *other_cols, "selector", posexplode("matches").alias("pos", "match")
    )
    return matches.select(*other_cols, "selector", "pos", "match.*")
