"""Extract elements from malformed HTML, for which Spark has no built-in function.

An unclosed element contains everything after it. An end tag closes all elements up to the nearest matching open tag
and is ignored if there is none. The contents of comments, scripts and styles are skipped.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Mapping
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

MATCH_FIELDS = ("text", "href", "child_text", "child_href")

# Void elements in the HTML standard, which have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES_REGEX = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)[^>=]*+)*+"""
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_UNQUOTED_LAST_VALUE_PATTERN = re.compile(r"""=\s*[^\s"']+\Z""", re.ASCII)
# Every alternative can terminate at end of input, so truncated pages are still parsed in linear time.
_MARKUP_PATTERN = re.compile(
    rf"""<(?: (?i: script(?=[\s/>]) [^<]*+ (?:<(?!/script\s*>)[^<]*+)*+ [^>]*+
                 | style(?=[\s/>]) [^<]*+ (?:<(?!/style\s*>)[^<]*+)*+ [^>]*+ )
            | (/?[A-Za-z][^\s/>]*+) ({_ATTRIBUTES_REGEX})
            | !-- .*? (?:--(?=>)|\Z)
            | [!?/] [^>]*+
         ) >?""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)


class Selector(NamedTuple):
    """Specifies which elements to extract from a page.

    Patterns have the form ``tag``, ``tag.class`` or ``.class``. A single-word class matches any of the element's
    classes; a multi-word class must match its entire class list, in order.
    """

    pattern: str
    inside: str | None = None
    """Search only within the first element that matches this pattern."""
    containing: str | None = None
    """Require a descendant that matches this pattern; the first match supplies ``child_text`` and ``child_href``."""
    first: bool = False


def _unescape_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects numeric character references with thousands of digits. One such page must not fail the job.
        return text


def _parse_attributes(raw: str) -> dict[str, str]:
    return {
        name.lower(): _unescape_entities("".join(value))
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw)
    }


def find_tag_attributes(html: str, tag: str) -> list[dict[str, str]]:
    """Return the attributes of each element with the lowercase name ``tag``, in document order."""
    return [
        _parse_attributes(match[2])
        for match in _MARKUP_PATTERN.finditer(html)
        if (match[1] or "").lower() == tag
    ]


class _ParsedPage:
    """An HTML body tokenized into tags and text. Elements are identified by the index of their start tag."""

    def __init__(
        self,
        html: str,
        parse_attributes: Callable[[str], dict[str, str]] = _parse_attributes,
    ):
        tokens = _MARKUP_PATTERN.split(html)
        self.tags = [tag and tag.lower() for tag in tokens[1::3]]
        self.raw_attributes = tokens[2::3]
        self.text_after = tokens[3::3]
        self.parse_attributes = parse_attributes
        self.classes = [
            (index, parse_attributes(raw).get("class", "").split())
            for index, raw in enumerate(self.raw_attributes)
            if raw and "class" in raw.lower()
        ]
        self.ends: dict[int, int] = {}

    def texts(self, selector: Selector) -> list[str]:
        return [self._text(element) for element, _ in self._select(selector)]

    def matches(self, selector: Selector) -> list[tuple]:
        return [
            (*self._describe(element), *self._describe(child))
            for element, child in self._select(selector)
        ]

    def _select(self, selector: Selector) -> list[tuple[int, int | None]]:
        elements = self._find(selector.pattern)
        if selector.inside:
            spans = [
                range(container + 1, self._end(container))
                for container in self._find(selector.inside)[:1]
            ]
            elements = [
                element for span in spans for element in elements if element in span
            ]
        if selector.containing:
            children = [*self._find(selector.containing), len(self.tags)]
            candidates = (
                (element, children[bisect_right(children, element)])
                for element in elements
            )
            matches = [
                (element, child)
                for element, child in candidates
                if child < self._end(element)
            ]
        else:
            matches = [(element, None) for element in elements]
        return matches[:1] if selector.first else matches

    def _find(self, pattern: str) -> list[int]:
        tag_name, _, class_name = pattern.partition(".")
        tag_name = tag_name.lower()
        if not class_name:
            return [index for index, tag in enumerate(self.tags) if tag == tag_name]
        class_matches = [
            index
            for index, classes in self.classes
            if class_name in classes or class_name == " ".join(classes)
        ]
        return [
            index
            for index in class_matches
            if self.tags[index] == (tag_name or self.tags[index].lstrip("/"))
        ]

    def _describe(self, element: int | None) -> tuple[str | None, str | None]:
        if element is None:
            return None, None
        return self._text(element), self.parse_attributes(
            self.raw_attributes[element]
        ).get("href")

    def _text(self, element: int) -> str:
        text_nodes = self.text_after[element : self._end(element)]
        text = "".join(text_nodes)
        return "".join(map(_unescape_entities, text_nodes)) if "&" in text else text

    def _end(self, element: int) -> int:
        if element not in self.ends:
            self._pair_tags(only=element)
        return self.ends[element]

    def _pair_tags(self, only: int | None = None) -> None:
        """Record each element's end index, for the whole page or just the ``only`` subtree if its tags are balanced."""
        tags = self.tags
        ends = self.ends
        stack = []
        open_counts = {}
        for index in range(only or 0, len(tags)):
            tag, raw = tags[index], self.raw_attributes[index]
            if not tag:
                continue
            if tag[0] == "/":
                tag_name, closed_tag = tag[1:], None
                if only is not None and not open_counts.get(tag_name):
                    return self._pair_tags()
                while closed_tag != tag_name and open_counts.get(tag_name):
                    start = stack.pop()
                    ends[start], closed_tag = index, tags[start]
                    open_counts[closed_tag] -= 1
            elif tag in _VOID_TAGS or (
                raw[-1:] == "/" and not _UNQUOTED_LAST_VALUE_PATTERN.search(raw)
            ):
                ends[index] = index
            else:
                stack.append(index)
                open_counts[tag] = open_counts.get(tag, 0) + 1
            if only is not None and not stack:
                break
        for start in stack:
            ends[start] = len(tags)


def find_elements(
    html: Column | str, selectors: Mapping[str, Selector], text_only: bool = False
) -> Column:
    """Return a struct with one array of matches per named selector, in document order. Each body is parsed once.

    Each match is a struct of ``MATCH_FIELDS``, or just its text if ``text_only`` is set.
    """
    if text_only:
        extract, arrow_match_type, spark_match_type = (
            _ParsedPage.texts,
            pa.string(),
            StringType(),
        )
    else:
        extract, arrow_match_type = _ParsedPage.matches, pa.struct(
            [(field, pa.string()) for field in MATCH_FIELDS]
        )
        spark_match_type = StructType(
            [StructField(field, StringType()) for field in MATCH_FIELDS]
        )
    arrow_type = pa.struct([(name, pa.list_(arrow_match_type)) for name in selectors])
    spark_type = StructType(
        [StructField(name, ArrayType(spark_match_type)) for name in selectors]
    )
    selector_values = tuple(selectors.values())

    def parse_pages(bodies: pa.Array) -> pa.Array:
        # Cache parsed attributes, since pages from the same site share many identical start tags.
        parse_attributes = lru_cache(maxsize=4096)(_parse_attributes)
        pages = (_ParsedPage(body.as_py() or "", parse_attributes) for body in bodies)
        return pa.array(
            [
                tuple(extract(page, selector) for selector in selector_values)
                for page in pages
            ],
            arrow_type,
        )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it in every pushed-down filter.
    return arrow_udf(parse_pages, spark_type).asNondeterministic()(
        make_valid_utf8(html)
    )
