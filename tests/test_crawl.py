"""Test fetching and crawling against mock web pages."""

import io
from contextlib import nullcontext
from datetime import timedelta
from functools import partial

import pytest
import requests
from requests.adapters import HTTPAdapter
from gleanery.functions.charsets import decode_page
from gleanery.jobs.crawl import Crawler, crawl_and_load
from gleanery.sources.archive import attach_pages
from gleanery.sources.landing import decode_pages
from gleanery.sources.web import HttpTransport, fetch_pages
from tests.awkward import (
    CODE_BOOK_URL,
    SITE_URL,
    article,
    render_code_list,
    dictionary,
    render_search_hits,
)
from tests.expected.helpers import group_by
from tests.support import assert_same_rows, create_df, collect_rows

MOCK_PAGES = {
    "https://words.example/a": dictionary("a b: first", "D&amp;C: second"),
    "https://words.example/b": dictionary("never searched: third"),
    f"{CODE_BOOK_URL}all": render_code_list(
        ("A", "/a/", "First."),
        ("A again", "a/", "Same page."),
        ("Top", "all", "Itself."),
    ),
    f"{CODE_BOOK_URL}a/": render_code_list(("A.1", "deeper", "Sub.")),
    f"{SITE_URL}?term=a%20b&page=1": render_search_hits("1", "2"),
    f"{SITE_URL}?term=D%26C&page=2": render_search_hits("2", "3", "4"),
    f"{SITE_URL}1/": article("One", ["Ada Li"]),
    f"{SITE_URL}3/": article("Three", ["Ada Li", "Bo Ek"]),
}


def make_mock_transport(pages_by_url):
    def get(url):
        if url.endswith("/4/"):
            raise TimeoutError("too slow")
        return (200, pages_by_url[url]) if url in pages_by_url else (404, "")

    return lambda: nullcontext(get)


def test_records_responses_and_errors_and_replays_them_identically(spark):
    queue_df = create_df(
        spark,
        "seq bigint, url string",
        [(1, f"{SITE_URL}1/"), (2, f"{SITE_URL}2/"), (4, f"{SITE_URL}4/")],
    )
    fetched_df = fetch_pages(queue_df, make_mock_transport(MOCK_PAGES), pause_s=0)
    assert_same_rows(
        fetched_df.select("seq", "status", "html", "error"),
        [
            (1, 200, MOCK_PAGES[f"{SITE_URL}1/"], None),
            (2, 404, "", None),
            (4, None, None, "TimeoutError: too slow"),
        ],
    )
    assert_same_rows(
        attach_pages(queue_df, fetched_df).drop("found").select(fetched_df.columns),
        fetched_df,
    )


def test_rate_limits_each_host_to_five_requests_per_second(spark):
    hosts = ("a.example", "A.example", "b.example")
    request_rows = [
        (host.lower(), f"https://{host}/{n}") for host in hosts for n in range(8)
    ]
    fetched = collect_rows(
        fetch_pages(
            create_df(spark, "host string, url string", request_rows),
            make_mock_transport({}),
        )
    )
    assert len(fetched) == len(request_rows)
    for rows in group_by(fetched, "host").values():
        timestamps = sorted(row.fetched_at for row in rows)
        assert all(
            later - earlier >= timedelta(seconds=1)
            for earlier, later in zip(timestamps, timestamps[5:])
        )


def test_requests_use_configured_headers_and_timeout(monkeypatch):
    captured = {}

    def mock_send(adapter, request, timeout, **kwargs):
        captured.update(request.headers, timeout=timeout)
        response = requests.Response()
        response.status_code, response.raw = 203, io.BytesIO(
            "<meta charset=latin1>Zoë".encode("latin-1")
        )
        return response

    monkeypatch.setattr(HTTPAdapter, "send", mock_send)
    with HttpTransport({"User-Agent": "test"}, timeout_s=2)() as get:
        assert get(SITE_URL) == (203, "<meta charset=latin1>Zoë")
    assert (captured["User-Agent"], captured["timeout"]) == ("test", 2)


def test_failing_article_does_not_block_queue(spark, store):
    crawler = Crawler(
        store,
        partial(fetch_pages, transport=make_mock_transport(MOCK_PAGES), pause_s=0),
    )
    pending_df = create_df(
        spark,
        "pmid string, url string",
        [(pmid, f"{SITE_URL}{pmid}/") for pmid in "45"],
    )
    for expected in ((1, "4", None), (2, "5", 404)):
        assert_same_rows(
            crawler.articles(pending_df, batch_size=1).select("seq", "pmid", "status"),
            [expected],
        )


def test_restart_does_not_refetch_committed_pages(spark, store):
    requested_pmids = []

    def flaky_source(requests_df):
        if len(requested_pmids) == 2:
            requested_pmids.append(None)
            raise ConnectionError("The application stops here.")
        requested_pmids.extend(sorted(row.pmid for row in collect_rows(requests_df)))
        return fetch_pages(requests_df, make_mock_transport(MOCK_PAGES), pause_s=0)

    crawler = Crawler(store, flaky_source, requests_per_commit=2)
    pending_df = create_df(
        spark,
        "pmid string, url string",
        [(pmid, f"{SITE_URL}{pmid}/") for pmid in "12356"],
    )
    with pytest.raises(ConnectionError):
        crawler.articles(pending_df)
    crawler.articles(pending_df)
    assert requested_pmids == ["1", "2", None, "3", "5", "6"]
    assert_same_rows(
        store.read("article_pages").select("seq", "pmid"), enumerate("12356", 1)
    )


def test_restart_refetches_only_expired_or_transiently_failed_searches(spark, store):
    entries_df = create_df(
        spark, "pos int, term string", [*enumerate("abc")]
    ).selectExpr("*", "1L AS run_id", "1L AS seq")

    def search(term_filter, status_by_url, max_age):
        source = partial(
            fetch_pages,
            transport=lambda: nullcontext(
                lambda url: (status_by_url[url], render_search_hits("1"))
            ),
            pause_s=0,
        )
        return (
            Crawler(store, source, search_max_age=max_age)
            .searches(entries_df.where(term_filter))
            .select("seq", "url")
        )

    url_a, url_b, url_c = (f"{SITE_URL}?term={term}&page=1" for term in "abc")
    search("term < 'c'", {url_a: 200, url_b: 503}, timedelta(hours=1))
    assert_same_rows(
        search("true", {url_b: 200, url_c: 200}, timedelta(hours=1)),
        [(1, url_a), (3, url_b), (4, url_c)],
    )
    assert_same_rows(
        search("term = 'a'", {url_a: 200}, timedelta(microseconds=1)), [(5, url_a)]
    )
    assert_same_rows(
        store.read("search_pages").select("seq", "status"),
        enumerate([200, 503, 200, 200, 200], 1),
    )


@pytest.mark.parametrize("table", ["glossary_pages", "code_pages"])
def test_restart_resumes_interrupted_run(spark, store, table):
    index_url, first_url, second_url = urls = [
        f"{CODE_BOOK_URL}{page}" for page in ("all", "b", "a")
    ]
    pages_by_url = {
        index_url: render_code_list(("B", "b", "One."), ("A", "a", "Two.")),
        first_url: "",
        second_url: "",
    }
    requested_urls = []

    def flaky_source(requests_df):
        if len(requested_urls) == 2:
            requested_urls.append(None)
            raise ConnectionError("The application stops here.")
        requested_urls.extend(row.url for row in collect_rows(requests_df))
        return fetch_pages(requests_df, make_mock_transport(pages_by_url), pause_s=0)

    crawler = Crawler(
        store, flaky_source, requests_per_commit=1, run_max_age=timedelta(hours=1)
    )
    seeds_df = create_df(spark, "page int, url string", [*enumerate(urls)]).selectExpr(
        "*", "0 AS dictionary"
    )

    def crawl():
        return (
            crawler.glossaries(seeds_df)
            if table == "glossary_pages"
            else crawler.code_books(seeds_df.where("page = 0"))
        )

    with pytest.raises(ConnectionError):
        crawl()
    for pages_df in (crawl(), store.read(table)):
        assert_same_rows(
            pages_df.select("seq", "run_id", "url"),
            [(1, 1, index_url), (2, 1, first_url), (3, 1, second_url)],
        )
    assert requested_urls == [index_url, first_url, None, second_url]


def test_starts_new_run_after_failed_or_expired_run(spark, store):
    seeds_df = create_df(
        spark,
        "dictionary int, page int, url string",
        [(0, 0, "https://words.example/a")],
    )
    for pages_by_url, max_age in (
        ({}, timedelta(hours=1)),
        (MOCK_PAGES, timedelta(hours=1)),
        (MOCK_PAGES, timedelta(microseconds=1)),
    ):
        source = partial(
            fetch_pages, transport=make_mock_transport(pages_by_url), pause_s=0
        )
        Crawler(store, source, run_max_age=max_age).glossaries(seeds_df)
    assert_same_rows(
        store.read("glossary_pages").select("run_id", "status"),
        [(1, 404), (2, 200), (3, 200)],
    )


@pytest.mark.parametrize(
    ("markup", "header", "charset", "sign"),
    [
        ("", "", "utf-8", "\N{REPLACEMENT CHARACTER}"),
        ("", "text/html; charset=cp1252", "windows-1252", "¤"),
        (
            "<META CharSet='ISO-8859-1'><meta charset=iso-8859-15>",
            "text/html; charset=utf-8",
            "iso-8859-1",
            "¤",
        ),
        (
            '<meta a=b><meta content="text/html; charset=ISO-8859-15" http-equiv=content-type>',
            "",
            "iso-8859-15",
            "€",
        ),
        (
            "<!-- <meta charset=latin1> --><meta content='charset=latin1'><meta charset=l9>",
            "",
            "iso-8859-15",
            "€",
        ),
        (
            "<meta charset=nonsense><meta charset=latin1>",
            "",
            "utf-8",
            "\N{REPLACEMENT CHARACTER}",
        ),
        ("<meta charset=utf-16>", "", "utf-8", "\N{REPLACEMENT CHARACTER}"),
        ("<meta charset=unicode_escape>", "", "utf-8", "\N{REPLACEMENT CHARACTER}"),
    ],
)
def test_first_declared_charset_takes_precedence(markup, header, charset, sign):
    assert decode_page(markup.encode() + b"\xa4", header) == (charset, markup + sign)


def test_landed_pages_use_same_charset_detection(spark):
    landed_df = create_df(
        spark,
        "seq int, body binary",
        [(1, "é".encode()), (2, b"<meta charset=l1>\xe9"), (3, None)],
    )
    expected = [
        (1, 2, "utf-8", "é"),
        (2, 18, "iso-8859-1", "<meta charset=l1>é"),
        (3, None, None, None),
    ]
    assert_same_rows(decode_pages(landed_df), expected)
