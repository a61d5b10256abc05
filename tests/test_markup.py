"""Tests for element selection on malformed HTML. All pages are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.functions.markup import Selector, _ParsedPage
from gleanery.operators.elements import select_elements
from tests.expected.markup import tree
from tests.support import assert_same_rows, create_df

FRAGMENTS = [
    *(
        "<p>",
        "</p>",
        "<P >",
        "<li>",
        "</LI>",
        "<ul>",
        "</ul>",
        "<b>",
        "</b>",
        "</a>",
        "</div>",
        "<div/>",
    ),
    *("<br>", "<br/>", "</br>", '<img alt="a > b" class="x">', "<!DOCTYPE html>"),
    *(
        '<div class="x y">',
        "<div class='y x'>",
        "<DIV CLASS=x>",
        '<div class=" x\ty ">',
        '<div class="X" id="x">',
    ),
    *(
        "<a href=/a/>",
        '<a class="x" href="?a&amp;b">',
        "<a class=x>",
        '<a data-class="x" href>',
        '<a class="&#120;">',
    ),
    *("<!-- <p>no</p> -->", "<script>'<li></p>'</script>", "<STYLE>p>a{}</STYLE>"),
    *("text ", "1 < 2 ", "&lt;p&gt;", "&eacute;&#x3b2;&nbsp;", "a & b", "\n"),
]


@pytest.mark.parametrize(
    ("html", "selector", "texts"),
    [
        ("<p>a: 1<p>b: 2</p>", Selector("p"), ["a: 1b: 2", "b: 2"]),
        ("<div><p>a<b>b</div>c</p>", Selector("p"), ["ab"]),
        ("<p>a</i>b</p>", Selector("p"), ["ab"]),
        ("<p>a<!-- <p>x --><script>'</p>'</script>b</p>", Selector("p"), ["ab"]),
        ("<p>&am<b>p;</b> &amp;lt;</p>", Selector("p"), ["&amp; &lt;"]),
        ("<p>cut <!-- never closed <p>", Selector("p"), ["cut "]),
        ('<p>cut <a href="x', Selector("p"), ["cut "]),
        ('<div class="b a"><p>no</p></div>', Selector("p", inside="div.a b"), []),
        (
            '<i class="x a">1</i><b class="a-b">2</b><b class=a>3</b>',
            Selector(".a"),
            ["1", "3"],
        ),
        ("<div></div><div><p>second</p></div>", Selector("p", inside="div"), []),
        (
            "<li>no</li><a>after</a><li><b><a>deep</a></b></li>",
            Selector("li", containing="a"),
            ["deep"],
        ),
        ("<h1>a</h1><h1>b</h1>", Selector("h1", first=True), ["a"]),
        ("<scripted>kept</scripted>", Selector("scripted"), ["kept"]),
    ],
)
def test_extracts_text_of_matching_elements(html, selector, texts):
    assert _ParsedPage(html).texts(selector) == texts


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_selection_matches_standard_parser_on_malformed_html(html):
    page, root = _ParsedPage(html), tree(html)
    items = [
        (item, item.first("a", "x")) for item in root.all("li") if item.all("a", "x")
    ]
    assert page.texts(Selector(".x")) == [element.text for element in root.all(css="x")]
    assert page.texts(Selector("p", inside="div.x y")) == [
        p.text for p in root.first("div", "x y").all("p")
    ]
    assert page.matches(Selector("li", containing="a.x")) == [
        (li.text, None, a.text, a.href) for li, a in items
    ]
    assert page.matches(Selector("a")) == [
        (a.text, a.href, None, None) for a in root.all("a")
    ]


@pytest.mark.parametrize(
    "fragment", ["<a ", '<a b="', "<!--", "<script ", "<b></i>", "<"]
)
def test_parses_pathological_html_in_linear_time(fragment):
    start_time = time.process_time()
    assert len(_ParsedPage("<p>" + fragment * 100_000).texts(Selector("p"))) == 1
    assert time.process_time() - start_time < 5


def test_applies_every_selector_to_every_page(spark):
    pages_df = create_df(
        spark,
        "id int, html string",
        [(1, "<a href=x>1</a><li>2<a>3</a>"), (2, None), (3, "")],
    )
    assert_same_rows(
        select_elements(
            pages_df,
            {"any link": Selector("a"), "item": Selector("li", containing="a")},
        ),
        [
            (1, "any link", 0, "1", "x", None, None),
            (1, "any link", 1, "3", None, None, None),
            (1, "item", 0, "23", None, "3", None),
        ],
    )


def test_handles_invalid_utf8_and_oversized_character_references(spark):
    oversized_char_ref = "&#" + "9" * 5000
    pages_df = create_df(
        spark,
        "body binary",
        [(b"<p>\xff</p>",), (f"<p>{oversized_char_ref}".encode(),)],
    )
    elements_df = select_elements(
        pages_df.selectExpr("string(body) AS html"), {"p": Selector("p")}
    )
    assert_same_rows(
        elements_df.select("text"),
        [("\N{REPLACEMENT CHARACTER}",), (oversized_char_ref,)],
    )
