"""Tests that use scan metrics to verify pruning when small jobs read large tables. All data is synthetic."""

import json
import re
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter

from gleanery.jobs import articles
from gleanery.jobs.crawl import Crawler
from gleanery.operators import pruning
from gleanery.operators.pruning import FILE_HASH_COL, FetchSelection
from gleanery.sources import archive, parquet
from gleanery.sources.archive import attach_pages
from gleanery.sources.folders import Folder
from gleanery.sources.parquet import ParquetStore, open_archive
from gleanery.sources.tables import insert_if_absent, scan_where
from gleanery.streaming import loads
from gleanery.streaming.files import read_landing_stream
from tests.awkward import SITE_URL, article, at
from tests.support import assert_same_rows, execute, create_df, collect_rows
from tests.test_physical_plans import steps

N_ARTICLES = 2000


class Scan(NamedTuple):
    source: str
    columns: str
    n_files: int
    n_rows: int


def collect_scan_metrics(df, plan_substring=""):
    """Execute ``df`` if its plan contains ``plan_substring`` and yield metrics for each Parquet or JDBC scan."""
    execution = df.select("*")._jdf.queryExecution()
    if plan_substring not in execution.executedPlan().toString():
        return
    execution.toRdd().count()
    leaves = execution.executedPlan().collectLeaves()
    for node in map(leaves.apply, range(leaves.size())):
        if (
            is_file_scan := node.nodeName().startswith("Scan parquet")
        ) or node.nodeName().startswith("Scan JDBC"):
            source = (
                node.relation().location().rootPaths().mkString(" ")
                if is_file_scan
                else node.nodeName()
            )
            n_files = node.metrics().apply("numFiles").value() if is_file_scan else 0
            yield Scan(
                source,
                node.output().mkString(" "),
                n_files,
                node.metrics().apply("numOutputRows").value(),
            )


@pytest.fixture
def watch(configure, monkeypatch):
    """Return a function that starts recording scan metrics for Parquet writes whose plan contains a substring.

    The function returns the list to which the metrics are appended.
    """
    original_write = DataFrameWriter.parquet
    scans = []

    def start_recording(plan_substring):
        def instrumented_write(writer, path):
            scans.extend(collect_scan_metrics(writer._df, plan_substring))
            original_write(writer, path)

        configure(
            {
                "spark.sql.adaptive.enabled": "false",
                "spark.sql.maxMetadataStringLength": "1000",
            }
        )
        monkeypatch.setattr(DataFrameWriter, "parquet", instrumented_write)
        return scans

    return start_recording


def pmid(number):
    return f"{number:05d}"


def page(number, names=()):
    return (
        10 * number,
        pmid(number),
        f"{SITE_URL}{pmid(number)}/",
        200,
        article(f"Title {number}", names),
        None,
        at(number),
    )


def create_queue_df(spark, numbers):
    return create_df(
        spark,
        "article_queue",
        [
            (pmid(number), f"{SITE_URL}{pmid(number)}/", "t", False)
            for number in numbers
        ],
    )


@pytest.fixture(scope="module")
def plain_archive(spark, tmp_path_factory):
    """Return an unindexed archive of 20 Parquet files with 100 consecutive pages each."""
    path = str(tmp_path_factory.mktemp("crawl") / "pages")
    pages_df = create_df(spark, "article_pages", map(page, range(N_ARTICLES)))
    pages_df.coalesce(1).write.option("maxRecordsPerFile", 100).parquet(path)
    return spark.read.parquet(path)


def test_batch_load_reads_html_only_from_matching_files(
    spark, store, plain_archive, watch
):
    scans = watch("html")
    queued_numbers = [*range(250, 300), *range(1400, N_ARTICLES)]
    result = articles.load_articles(
        create_queue_df(spark, queued_numbers), plain_archive, store, batch_size=100
    )
    assert_same_rows(
        result.articles.select("title"),
        [(f"Title {number}",) for number in queued_numbers[:100]],
    )
    assert [
        (scan.n_files, scan.n_rows) for scan in scans if "html" in scan.columns
    ] == [(2, 200)]


def test_reads_only_matching_row_ranges_within_store_file(spark, store, watch):
    store.table("article_pages").append(
        create_df(spark, "article_pages", map(page, range(1000))).coalesce(1)
    )
    scans = watch("html")
    assert (
        articles.read_records(
            create_queue_df(spark, [3, 700]), store.read("article_pages"), store
        ).count()
        == 2
    )
    assert [
        (scan.n_files, scan.n_rows) for scan in scans if "html" in scan.columns
    ] == [(1, 2 * 128)]


@pytest.fixture(scope="module", params=[N_ARTICLES // 4, N_ARTICLES])
def indexed_archive(request, spark, tmp_path_factory):
    """Return a store with 5 or 20 files of 100 pages each, in a directory whose name requires escaping."""
    archive_store = ParquetStore(
        spark, tmp_path_factory.mktemp("crawl") / "kept 100%", bucket_bytes=1000
    )
    pages_df = create_df(spark, "article_pages", map(page, range(request.param))).hint(
        "broadcast"
    )
    ordered_df = (
        spark.range(0, 10 * request.param, 10, request.param // 100)
        .toDF("seq")
        .join(pages_df, "seq")
    )
    archive_store.table("article_pages").append(ordered_df)
    assert len(archive_store.read("article_pages").inputFiles()) == request.param // 100
    return archive_store


def test_load_scan_size_is_independent_of_indexed_archive_size(
    spark, store, indexed_archive, watch
):
    loaded_numbers = [number for number in range(N_ARTICLES) if number not in (3, 410)]
    store.table("articles").append(
        create_df(
            spark,
            "articles",
            [(pmid(number), "t", "u", "a", "j") for number in loaded_numbers],
        )
    )
    scans = watch("article_pages.parquet")
    result = articles.load_articles(
        create_queue_df(spark, range(N_ARTICLES)),
        indexed_archive.table("article_pages"),
        store,
    )
    assert_same_rows(result.articles.select("title"), [("Title 3",), ("Title 410",)])
    page_scans = [scan for scan in scans if "article_pages.parquet" in scan.source]
    assert [
        (scan.source.count("part-"), scan.n_files, scan.n_rows) for scan in page_scans
    ] == [(2, 2, 200)] * 2


def test_lookup_reads_only_matching_index_buckets(spark, indexed_archive, monkeypatch):
    table = indexed_archive.table("article_pages")
    scanned_paths = []
    original_scan = table._scan
    monkeypatch.setattr(
        table,
        "_scan",
        lambda paths, *columns: scanned_paths.append(paths)
        or original_scan(paths, *columns),
    )
    keys_df = create_df(
        spark,
        "url string",
        [(page(7)[2],), (page(7)[2],), (None,), (f"{SITE_URL}never/",)],
    )
    assert_same_rows(table.lookup(keys_df, ["url"]), [page(7)])
    index_paths, page_paths = scanned_paths
    assert (
        len(index_paths) <= 3
        and all("by_url/key_bucket=" in path for path in index_paths)
        and len(page_paths) == 1
    )
    assert table.lookup(keys_df.limit(0), ["url"]).isEmpty()


def test_attach_pages_reads_only_matching_files_for_small_batch(
    spark, indexed_archive, watch
):
    scans = watch("article_pages.parquet")
    responses_df = attach_pages(
        create_queue_df(spark, [5, 5, 250, N_ARTICLES]),
        indexed_archive.table("article_pages"),
    )
    expected = [
        *[(pmid(5), page(5)[4])] * 2,
        (pmid(250), page(250)[4]),
        (pmid(N_ARTICLES), None),
    ]
    assert_same_rows(responses_df.select("pmid", "html"), expected)
    assert [
        scan.n_files
        for scan in (*scans, *collect_scan_metrics(responses_df))
        if "article_pages.parquet" in scan.source
    ] == [2, 2]


def test_lookup_finds_all_urls_when_max_listed_files_is_exceeded(
    spark, indexed_archive, monkeypatch
):
    monkeypatch.setattr(parquet, "MAX_LISTED_FILES", 2)
    matched_df = indexed_archive.table("article_pages").lookup(
        create_queue_df(spark, range(0, 500, 50)), ["url"]
    )
    assert_same_rows(matched_df, map(page, range(0, 500, 50)))


def test_url_history_spans_indexed_and_unindexed_versions(spark, store):
    def make_attempt(number, seq, status):
        return seq, *page(number)[1:3], status, *page(number)[4:]

    table = store.table("article_pages")
    table.append(create_df(spark, "article_pages", [make_attempt(1, 1, 200)]))
    table.replace(
        create_df(
            spark, "article_pages", [make_attempt(1, 2, 503), make_attempt(2, 3, 200)]
        )
    )
    table.append(
        create_df(
            spark,
            "article_pages",
            [
                make_attempt(1, 4, None),
                make_attempt(1, 4, None),
                make_attempt(2, 5, 429),
            ],
        )
    )
    unindexed_folder = Folder(spark, table.versions()[0].path)
    metadata = json.loads(unindexed_folder.read_text("_version.json"))
    del metadata["n_index_buckets"]
    unindexed_folder.write_text("_version.json", json.dumps(metadata))

    history_df = Crawler(ParquetStore(spark, store.folder)).article_history(
        create_queue_df(spark, [1, 1, 2, 3])
    )
    expected = [
        (pmid(1), 2, False, 4, None),
        (pmid(2), 2, True, 5, 429),
        (pmid(3), 0, False, None, None),
    ]
    assert_same_rows(history_df.drop("url"), expected)


def test_ranges_cover_all_selected_fetches_and_exclude_largest_gaps(spark, monkeypatch):
    def compute_ranges(*seqs):
        return FetchSelection.of(
            create_df(
                spark, f"seq bigint, {FILE_HASH_COL} bigint", [(seq, 0) for seq in seqs]
            )
        ).ranges()

    monkeypatch.setattr(pruning, "MAX_RANGES", 3)
    assert compute_ranges(-9, -7, 50, 51, 60, None, 900, 900) == [
        (-9, -7),
        (50, 60),
        (900, 900),
    ]
    assert (
        compute_ranges(-(2**63), 2**63 - 1) == [(-(2**63),) * 2, (2**63 - 1,) * 2]
        and compute_ranges(None) == []
    )


def test_load_exceeding_filter_limit_is_split_into_pruned_batches(
    spark, store, plain_archive, watch, monkeypatch
):
    monkeypatch.setattr(pruning, "FETCHES_PER_WAVE", 250)
    scans = watch("html")
    queued_numbers = range(0, N_ARTICLES, 3)
    records_df = articles.read_records(
        create_queue_df(spark, queued_numbers), plain_archive, store
    )
    assert_same_rows(
        records_df.select("title"), [(f"Title {number}",) for number in queued_numbers]
    )
    file_counts = [scan.n_files for scan in scans if "html" in scan.columns]
    assert len(file_counts) == 3 and sum(file_counts) <= 22


@pytest.mark.parametrize("kept_in", ["store", "plain files", "no files"])
def test_bucketed_join_avoids_shuffling_html_when_broadcast_is_disabled(
    spark, store, configure, plain_archive, capsys, kept_in
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    if kept_in == "store":
        for predicate in ("seq < 9000", "seq >= 8000"):
            store.table("article_pages").append(plain_archive.where(predicate))
    pages = (
        open_archive(spark, store.folder, "article_pages")
        if kept_in == "store"
        else plain_archive
    )
    pages = pages.union(pages) if kept_in == "no files" else pages

    responses_df = attach_pages(
        create_queue_df(spark, range(0, N_ARTICLES + 1, 4)).select("pmid", "url"), pages
    )
    expected_matches = [
        (*row[1:3], row[0], *row[3:], True)
        for row in map(page, range(0, N_ARTICLES, 4))
    ]
    assert_same_rows(
        responses_df,
        [
            *expected_matches,
            (*page(N_ARTICLES)[1:3], None, 404, None, None, None, False),
        ],
    )
    responses_df.explain("formatted")
    plan = capsys.readouterr().out
    assert steps(plan, "Exchange") and not any(
        "html" in exchange for exchange in steps(plan, "Exchange")
    )
    assert "Bucketed: true" in plan and "Broadcast" not in plan
    (html_scan,) = (
        scan for scan in collect_scan_metrics(responses_df) if "html" in scan.columns
    )
    assert (store.folder in html_scan.source) == (kept_in == "store")
    assert not spark.catalog.listTables(pattern="gleanery*")


def test_attach_pages_handles_skewed_bucket_and_ignores_replaced_version(
    spark, store, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(archive, "MAX_REQUESTS_PER_SHELF", 50)
    table = store.table("article_pages")
    for n_buckets, write, number in (
        (3, table.append, 9),
        (3, table.replace, 1),
        (5, table.append, 2),
    ):
        configure({"spark.sql.shuffle.partitions": str(n_buckets)})
        write(create_df(spark, "article_pages", [page(number)] * 2))
    responses_df = attach_pages(
        create_queue_df(spark, [*[1] * 500, 2, 9]), table.read_shelved()
    )
    expected = [(pmid(1), page(1)[4])] * 500 + [(pmid(2), page(2)[4]), (pmid(9), None)]
    assert_same_rows(responses_df.select("pmid", "html"), expected)


def build_stored_tables(spark):
    """Return DataFrames by table name: a full queue, with the even-numbered articles loaded, each with a unique author."""
    loaded_numbers = range(0, N_ARTICLES, 2)
    return {
        "article_queue": create_queue_df(spark, range(N_ARTICLES)),
        "articles": create_df(
            spark,
            "articles",
            [(pmid(number), "t", "u", "a", "j") for number in loaded_numbers],
        ),
        "authors": create_df(
            spark, "authors", [(number, f"Name {number}") for number in loaded_numbers]
        ),
        "publications": create_df(
            spark, "publications", [(pmid(number), number) for number in loaded_numbers]
        ),
    }


def stream_small_batch(spark, store, base_dir):
    pages = [page(1, ["Name 1998"]), page(1000), page(1999, ["Name 0", "Newcomer"])]
    create_df(spark, "article_pages", pages).write.save(f"{base_dir}/landing")
    stream = read_landing_stream(spark, f"{base_dir}/landing", "article_pages")
    loads.stream_articles(stream, store, f"{base_dir}/checkpoint").awaitTermination()
    inserted_df = store.read("publications").exceptAll(
        build_stored_tables(spark)["publications"]
    )
    article_authors_df = inserted_df.join(store.read("authors"), "authorid").join(
        store.read("articles"), "pmid"
    )
    expected = [
        ("Title 1", "Name 1998"),
        ("Title 1999", "Name 0"),
        ("Title 1999", "Newcomer"),
    ]
    assert_same_rows(article_authors_df.select("title", "authorname"), expected)


def test_micro_batch_with_wide_key_range_reads_only_matching_buckets(
    spark, tmp_path, watch
):
    store = ParquetStore(spark, tmp_path / "store", bucket_bytes=1000)
    for table_name, df in build_stored_tables(spark).items():
        store.table(table_name).append(df)
        assert store.table(table_name).versions()[0].n_buckets >= 16
    scans = watch("00000001.version")
    stream_small_batch(spark, store, tmp_path)

    large_table_scans = [scan for scan in scans if "00000001.version" in scan.source]
    assert {
        re.search(r"(\w+)\.parquet", scan.source)[1] for scan in large_table_scans
    } == build_stored_tables(spark).keys()
    assert all(
        1 <= scan.source.count("key_bucket=") <= 3
        and scan.n_files <= 4
        and scan.n_rows < 300
        for scan in large_table_scans
    )
    author_df = scan_where(store.table("authors"), "authorid", 8)
    assert (
        collect_rows(author_df) == [(8, "Name 8")]
        and sum("00000001.version" in path for path in author_df.inputFiles()) == 1
    )
