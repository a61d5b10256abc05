"""Site-specific configuration for the jobs. Pass a different :class:`Site` to harvest another site."""

from __future__ import annotations

from dataclasses import dataclass

from gleanery.functions.markup import Selector
from gleanery.functions.urls import AddressPattern, Escaping


@dataclass(frozen=True)
class Site:
    """A site's URL pattern and the HTML selectors for each extracted field."""

    addresses: AddressPattern = AddressPattern("https://papers.example/")
    escaping: Escaping = "spaces"
    """How terms are encoded in search URLs. Only ``"full"`` escapes ``&`` and ``#`` so that they reach the server."""
    glossary_entry: Selector = Selector("p", inside="div.max-w-md-lg mx-auto")
    glossary_navigation: tuple[str, ...] = ("Browse dictionary by letter",)
    code_entry: Selector = Selector("li", containing="a.identifier")
    article_id: Selector = Selector(".docsum-pmid")
    title: Selector = Selector("h1.heading-title", first=True)
    author: Selector = Selector("a.full-name")
    identifier: Selector = Selector("a.id-link", first=True)
    abstract_paragraph: Selector = Selector("p", inside="div.abstract-content selected")


DEFAULT_SITE = Site()
LIVE_SITE = Site(escaping="full")
