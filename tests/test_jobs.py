"""Test job guarantees such as idempotency and error handling. All pages and malformed lines are synthetic."""

import json
import shutil

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from gleanery.jobs import articles, ingest
from gleanery.operators.authors import create_new_authors
from gleanery.operators.fetches import apply_fetch_policy
from gleanery.plans import steps
from gleanery.sources.parquet import read_table, read_tables
from tests.expected import loads
from tests.support import assert_same_rows, create_df, collect_rows

SPARK_ERRORS = (Py4JJavaError, PySparkException)


def contents(store, table_names):
    return {
        name: sorted(collect_rows(store.read(name)), key=repr) for name in table_names
    }


def test_next_batch_matches_articles_added_by_limited_load(
    spark, store, awkward_tables
):
    store.copy_from(awkward_tables.folder, "articles")
    queue_df, pages_df = read_tables(
        spark, awkward_tables.folder, "article_queue", "article_pages"
    )
    result = articles.load_articles(queue_df, pages_df, store, batch_size=3)
    assert_same_rows(
        steps.next_batch(spark, awkward_tables.folder, 3).select("pmid"),
        result.articles.select("pmid"),
    )
    assert result.articles.count() == 3


def test_duplicate_author_id_fails_without_storing_links(spark, store):
    store.table("authors").append(
        create_df(spark, "authors", [(1, "Ada Li"), (1, "Bo Ek")])
    )
    with pytest.raises(SPARK_ERRORS, match="Several names have the author id 1"):
        articles.store_links(
            create_df(spark, "pmid string, authors array<string>", [("1", ["Ada Li"])]),
            store,
        )
    assert store.read("publications").isEmpty()


def test_author_id_overflow_raises(spark):
    names_df = create_df(spark, "authorname string", [("New",)])
    links_df = create_df(spark, "publications", [("1", 2**63 - 1)])
    with pytest.raises(SPARK_ERRORS, match="No author ids are left"):
        create_new_authors(
            names_df, create_df(spark, "authors", []), links_df
        ).collect()


def test_malformed_lines_are_quarantined_once(store, tmp_path):
    record = {"seq": 1, "pmid": "1", "url": "u", "status": 200, "html": "x"}
    valid_line = json.dumps({**record, "fetched_at": "2024-03-01T00:00:00.000001Z"})
    malformed_lines = [
        "no JSON",
        "no JSON",
        valid_line[:30],
        valid_line.replace("200", '"fine"'),
        '{"seq": 2}',
    ]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "part.json").write_text(
        "\n".join([valid_line, *malformed_lines, valid_line])
    )
    for _ in range(2):
        ingest.ingest_landed_files(str(tmp_path / "landing"), store)

    assert [
        (row.seq, row.fetched_at.microsecond)
        for row in collect_rows(store.read("article_pages"))
    ] == [(1, 1)]
    assert_same_rows(
        store.read("quarantine").select("bad_line", "copies", "verdict"),
        {(line, malformed_lines.count(line), "malformed") for line in malformed_lines},
    )


def test_fail_policy_error_identifies_failed_page(spark, awkward_tables):
    pages_df = read_table(spark, awkward_tables.folder, "glossary_pages")
    assert apply_fetch_policy(pages_df.where("run_id = 1"), "fail").count() == 4
    with pytest.raises(SPARK_ERRORS, match="b#terms failed: status 503"):
        apply_fetch_policy(pages_df.where("status IS NOT NULL"), "fail").count()
