"""Column expressions that build, parse and resolve URLs. All run in the JVM, without Python UDFs."""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    try_url_decode,
    url_encode,
    when,
)

Escaping = Literal["spaces", "full"]

_SCHEME_REGEX = r"[A-Za-z][A-Za-z0-9+.\-]*:"
_ORIGIN_REGEX = rf"(?:{_SCHEME_REGEX})?+(?://[^/?#]*+)?+"
_URL_PARTS_REGEX = rf"(?s)\A({_ORIGIN_REGEX})([^?#]*)(.*)"


@dataclass(frozen=True)
class AddressPattern:
    """Search URLs are ``base + term_marker + term + page_marker + page``; article URLs are ``base + id + "/"``."""

    base: str
    term_marker: str = "?term="
    page_marker: str = "&page="


def _replace(text: Column | str, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def encode_term(term: Column | str, escaping: Escaping = "spaces") -> Column:
    """Percent-encode only spaces or, with ``"full"``, every byte outside the RFC 3986 unreserved set."""
    if escaping == "spaces":
        return _replace(term, " ", "%20")
    if escaping != "full":
        raise ValueError(f"Unknown escaping {escaping!r}.")
    encoded = url_encode(term)
    for form_style, uri_style in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = _replace(encoded, form_style, uri_style)
    return encoded


def search_url(
    term: Column | str,
    page: Column,
    pattern: AddressPattern,
    escaping: Escaping = "spaces",
) -> Column:
    """Build the URL of one page of search results for a term."""
    prefix = lit(pattern.base + pattern.term_marker)
    return concat(
        prefix,
        encode_term(term, escaping),
        lit(pattern.page_marker),
        page.cast("string"),
    )


def article_url(pmid: Column | str, pattern: AddressPattern) -> Column:
    """Build the URL of an article page. The id is used as scraped, including any padding."""
    return concat(lit(pattern.base), pmid, lit("/"))


def term_from_url(
    url: Column | str, pattern: AddressPattern, escaping: Escaping = "spaces"
) -> Column:
    """Extract and decode the search term from any URL containing the term marker, with or without a page number."""
    term_regex = rf"(?s){re.escape(pattern.term_marker)}(.*?)(?:{re.escape(pattern.page_marker)}|\z)"
    encoded = regexp_extract(url, term_regex, 1)
    return (
        try_url_decode(encoded) if escaping == "full" else _replace(encoded, "%20", " ")
    )


def page_from_url(url: Column | str, pattern: AddressPattern) -> Column:
    """Extract the result page number from the end of the URL, or null if there is none."""
    return regexp_extract(
        url, rf"{re.escape(pattern.page_marker)}([0-9]{{1,9}})\z", 1
    ).try_cast("int")


def encoded_term_from_url(url: Column | str, pattern: AddressPattern) -> Column:
    """Extract the search term without decoding it. Return null unless the URL matches the pattern exactly."""
    prefix = re.escape(pattern.base + pattern.term_marker)
    url_regex = rf"(?s)\A{prefix}(.*){re.escape(pattern.page_marker)}[0-9]{{1,9}}\z"
    return get(regexp_extract_all(url, lit(url_regex), 1), 0)


def host_from_url(url: Column | str) -> Column:
    """Extract the lowercase authority from the URL, or an empty string if it has none."""
    return lower(regexp_extract(url, "://([^/?#]*)", 1))


def strip_fragment(url: Column | str) -> Column:
    """Remove the URL fragment (from the first ``#`` onwards), which is never sent to the server."""
    return substring_index(url, "#", 1)


def resolve_link(base: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base`` to an absolute URL, per RFC 3986 section 5.2. Nulls are preserved."""
    origin = regexp_extract(base, rf"\A{_ORIGIN_REGEX}", 0)
    base_dir = regexp_extract(base, rf"\A{_ORIGIN_REGEX}([^?#]*/)", 1)
    base_dir_or_root = when((base_dir == "") & origin.contains("//"), "/").otherwise(
        base_dir
    )
    prefix = (
        when(href.rlike(rf"\A{_SCHEME_REGEX}"), "")
        .when(href.startswith("//"), regexp_extract(base, rf"\A{_SCHEME_REGEX}", 0))
        .when(href.startswith("/"), origin)
        .otherwise(concat(origin, base_dir_or_root))
    )
    # Transforming a one-element array binds the concatenated URL to a lambda variable, so it is evaluated only once.
    normalized_url = transform(array(concat(prefix, href)), _remove_dot_segments)[0]
    return (
        when(strip_fragment(href) == "", concat(strip_fragment(base), href))
        .when(
            href.startswith("?"),
            concat(substring_index(strip_fragment(base), "?", 1), href),
        )
        .otherwise(normalized_url)
    )


def _remove_dot_segments(url: Column) -> Column:
    origin, path, suffix = (
        regexp_extract(url, _URL_PARTS_REGEX, group) for group in (1, 2, 3)
    )
    segments = split(regexp_replace(path, r"(/\.\.?)\z", "$1/"), "(?=/)")

    def merge_segment(acc: Column, segment: Column) -> Column:
        parent_path = regexp_replace(acc, r"/?[^/]*\z", "")
        return (
            when(segment == "/.", acc)
            .when(segment == "/..", parent_path)
            .otherwise(concat(acc, segment))
        )

    return when(
        url.contains("/."),
        concat(origin, aggregate(segments, lit(""), merge_segment), suffix),
    ).otherwise(url)
