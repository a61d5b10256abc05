"""Serve requests from a crawl archive instead of the web, moving the requests to avoid shuffling page bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from gleanery.operators.bloom import might_contain
from gleanery.operators.keys import count_per_key, last_per_key, union_records
from gleanery.operators.pruning import FILE_HASH_COL, FetchSelection, with_file_hash
from gleanery.operators.skew import (
    fits_broadcast_threshold,
    get_shuffle_partitions,
    skew_join,
)
from gleanery.schemas import RESPONSE_COLUMNS
from gleanery.scratch import materialize, materialize_counted, new_scratch_path
from gleanery.sources.folders import is_file_scan
from gleanery.sources.parquet import FetchTable
from gleanery.sources.shelves import (
    PLACE,
    SHELF,
    ROWS_PER_SHARD,
    assign_shards,
    read_shards,
    write_shelves,
)

MAX_REQUESTS_PER_SHELF = 4 * ROWS_PER_SHARD


def attach_pages(requests_df: DataFrame, archive: FetchTable | DataFrame) -> DataFrame:
    """Join each request to the latest fetch of its ``url`` in ``archive``: an offline :func:`fetch_pages`.

    A URL that was never fetched gets status 404 with ``found`` set to false. Requests without a ``seq`` column
    inherit it from the archived fetch. One archived row is selected per request using only the narrow columns, so
    duplicates never fan out the join, and bodies are read only from files that contain selected rows.

    Small request sets are broadcast; if the archive is a store table, its index also prunes the files to scan. Large
    sets are shuffled to match that table's buckets. For any other archive, the selected pages are first bucketed by
    the tasks that read them, so copy a crawl into a store if it is replayed often.
    """
    if isinstance(archive, FetchTable):
        requests_df = materialize(requests_df)
        archive = (
            archive.near(requests_df, ["url"])
            if fits_broadcast_threshold(requests_df)
            else archive.read_shelved()
        )
    pages_df = _with_storage_location(archive)
    latest_df = last_per_key(
        pages_df.select("url", "fetched_at", "seq", FILE_HASH_COL, SHELF, PLACE),
        ["url"],
        ["fetched_at", "seq"],
    )
    keyed_requests_df = requests_df.selectExpr("url", "struct(*) AS request")
    selection = FetchSelection.of(
        skew_join(
            keyed_requests_df, latest_df.drop("fetched_at"), ["url"], "left"
        ).drop("url")
    )

    matched_df = selection.rows.where("seq IS NOT NULL").drop(FILE_HASH_COL)
    candidates_df = selection.surroundings(pages_df).select(
        SHELF, PLACE, "seq", *RESPONSE_COLUMNS
    )
    if fits_broadcast_threshold(matched_df) or not selection.n_fetches:
        joined_df = candidates_df.drop("seq").join(
            broadcast(matched_df), [SHELF, PLACE]
        )
    else:
        bucketed_df = (
            candidates_df
            if SHELF in archive.columns
            else _bucket_pages(candidates_df, matched_df, selection.n_fetches)
        )
        joined_df = _join_bucketed_pages(bucketed_df.drop("seq"), matched_df)

    responses_df = union_records(
        joined_df, selection.rows.where("seq IS NULL").withColumn("status", lit(404))
    )
    inherited_cols = [] if "seq" in requests_df.columns else ["seq"]
    return responses_df.selectExpr(
        "request.*", *inherited_cols, *RESPONSE_COLUMNS, "seq IS NOT NULL AS found"
    )


def _with_storage_location(archive_df: DataFrame) -> DataFrame:
    """Add the file hash (``FILE_HASH_COL``), shard (``SHELF``) and position (``PLACE``) of each fetch.

    For unbucketed files, a row's position is derived from its row index.
    """
    if SHELF in archive_df.columns:
        return with_file_hash(archive_df)
    scan_df = with_file_hash(
        archive_df if is_file_scan(archive_df) else materialize(archive_df)
    )
    return assign_shards(scan_df, col(FILE_HASH_COL), col("_metadata.row_index"))


def _bucket_pages(pages: DataFrame, matched_df: DataFrame, n_matched: int) -> DataFrame:
    spark = pages.sparkSession
    n_buckets = get_shuffle_partitions(pages)
    path = new_scratch_path(spark, "shelves")
    write_shelves(
        pages.where(might_contain(matched_df, n_matched, ["seq"])), path, n_buckets
    )
    return read_shards(spark, path, pages.schema.toNullable().toDDL(), n_buckets)


def _join_bucketed_pages(pages: DataFrame, matched_df: DataFrame) -> DataFrame:
    """Join bucketed pages to their requests using a shuffle hash join, with the requests as the build side.

    A shard containing a heavily requested URL would overload its task. The few pages in such skewed shards go
    through a regular join instead, which Spark can split across tasks.
    """
    skewed_shards_df = count_per_key(matched_df, [SHELF], "n_requests").where(
        col("n_requests") > MAX_REQUESTS_PER_SHELF
    )
    skewed_shards_df, n_skewed = materialize_counted(skewed_shards_df)
    is_skewed = (
        might_contain(skewed_shards_df, n_skewed, [SHELF]) if n_skewed else lit(False)
    )
    # Compare positions by subtraction: plain equality would make Spark require both sides partitioned by them too.
    join_condition = expr(
        f"page.{SHELF} = asking.{SHELF} AND page.{PLACE} - asking.{PLACE} = 0"
    )
    non_skewed_df = pages.alias("page").join(
        matched_df.where(~is_skewed).hint("shuffle_hash").alias("asking"),
        join_condition,
    )
    skewed_df = skew_join(
        matched_df.where(is_skewed), pages.where(is_skewed), [SHELF, PLACE]
    )
    return union_records(
        *(
            df.select("request", "seq", *RESPONSE_COLUMNS)
            for df in (non_skewed_df, skewed_df)
        )
    )
