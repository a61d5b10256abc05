"""Tests for restarts, duplicates and late data in the streaming jobs. All pages are synthetic."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from gleanery.jobs import articles
from gleanery.sources import tables
from gleanery.streaming import loads, monitors
from gleanery.streaming.files import read_landing_stream
from tests.awkward import SITE_URL, article, at, render_search_hits, write_tables
from tests.support import assert_same_rows, create_df, collect_rows


class LandingZone:
    """A landing directory for one table, with a stream that reads from it."""

    def __init__(self, spark, root, name):
        self.name = name
        self.folder = root / name
        self.numbers = count()
        self.folder.mkdir()
        self.stream = read_landing_stream(spark, str(self.folder), name)

    def deliver(self, *rows):
        batch_dir = self.folder / str(next(self.numbers))
        batch_dir.mkdir()
        write_tables(batch_dir, {self.name: rows})


@pytest.fixture
def landing(spark, tmp_path):
    return lambda name: LandingZone(spark, tmp_path, name)


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


def make_article_page(seq, pmid, status=200, names=(), seconds=0):
    return (
        seq,
        pmid,
        f"{SITE_URL}{pmid}/",
        status,
        article(f"Fetch {seq}", names),
        None,
        at(seconds),
    )


def make_search_page(seq, term, pmids, seconds=0):
    return (
        seq,
        f"{SITE_URL}?term={term}&page=1",
        200,
        render_search_hits(*pmids),
        None,
        at(seconds),
    )


def test_restart_after_partial_write_does_not_lose_or_duplicate_rows(
    spark, store, landing, checkpoint, monkeypatch
):
    def failing_write(records, store):
        raise OSError("the disk is full")

    store.table("article_queue").append(
        create_df(
            spark, "article_queue", [(n, f"{SITE_URL}{n}/", "t", False) for n in "12"]
        )
    )
    article_zone = landing("article_pages")
    article_zone.deliver(
        make_article_page(1, "1", names=["Ada Li"]),
        make_article_page(2, "2", status=503),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the disk is full"
    ):
        patch.setattr(articles, "WRITES", (*articles.WRITES[:2], failing_write))
        loads.stream_articles(article_zone.stream, store, checkpoint).awaitTermination()
    (author,) = collect_rows(store.read("authors"))
    assert store.read("articles").isEmpty()

    article_zone.deliver(
        make_article_page(3, "2", names=["Ada Li"]),
        make_article_page(4, "1", names=["Too Late"]),
    )
    loads.stream_articles(article_zone.stream, store, checkpoint).awaitTermination()
    assert_same_rows(
        store.read("articles").select("pmid", "title"),
        [("1", "Fetch 1"), ("2", "Fetch 3")],
    )
    assert_same_rows(store.read("authors"), [author])
    assert_same_rows(
        store.read("publications"), [("1", author.authorid), ("2", author.authorid)]
    )


def test_fetch_health_deduplicates_across_batches_and_counts_late_rows_by_event_time(
    store, landing, checkpoint
):
    article_zone = landing("article_pages")
    month_seconds = 30 * 24 * 3600
    duplicate_page = make_article_page(1, "1")
    for rows in (
        [duplicate_page, make_article_page(2, "1", None, seconds=month_seconds)],
        [duplicate_page, make_article_page(3, "1", 429)],
    ):
        article_zone.deliver(*rows)
        monitors.stream_fetch_health(
            {"pages": article_zone.stream}, store, checkpoint
        ).awaitTermination()
    assert_same_rows(
        monitors.current_fetch_health(store),
        [
            ("pages", at(-3599), 1, 1, 0, 1, 0.5),
            ("pages", at(month_seconds - 3599), 0, 0, 1, 0, 1.0),
        ],
    )


def test_discovery_lag_matches_late_search_hit_to_earlier_fetch(
    store, landing, checkpoint
):
    search_zone = landing("search_pages")
    article_zone = landing("article_pages")
    article_zone.deliver(
        make_article_page(1, "1", seconds=10), make_article_page(2, "1", seconds=30)
    )
    for found_seconds, loaded_at, lag in ((40, None, None), (7.5, at(10), 2)):
        search_zone.deliver(
            make_search_page(int(found_seconds), "a", ["1"], seconds=found_seconds)
        )
        monitors.stream_discovery_lag(
            search_zone.stream, article_zone.stream, store, checkpoint
        ).awaitTermination()
        assert_same_rows(
            monitors.current_discovery_lag(store),
            [("1", at(found_seconds), loaded_at, lag)],
        )
