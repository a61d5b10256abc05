"""Remove lines whose word set is similar to that of an earlier line, using an exact set-similarity join.

The words of each line are sorted by ascending frequency, which allows prefix, positional and length filtering: two
similar lines must share a word early enough in both prefixes and be of similar size (Xiao, Wang, Lin and Yu,
"Efficient similarity joins for near duplicate detection", 2008). A parity bitmap gives a lower bound on their
symmetric difference (Sandes, Teodoro and Melo, "Bitmap filter", 2017). The filters produce no false negatives, and
candidate pairs are verified against the actual words.

One earlier match is enough to mark a line as a duplicate. Each line therefore stops after a few candidates and widens
its search only if they all fail verification, until no candidates remain. A million near duplicates of a line thus
cost about a million comparisons.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    isnull,
    length,
    lit,
    posexplode,
    sequence,
    split,
    transform,
    when,
)

from gleanery.llm.arrays import (
    counts_to_offsets,
    unique_per_list,
    from_binary,
    parent_indices,
    ranges,
    find_run_starts,
    mix64,
    to_binary,
)
from gleanery.llm.documents import IDENTITY_EXPRS, nest_rows
from gleanery.llm.expressions import let
from gleanery.llm.tiles import Columns, columns_to_numpy, map_tiles
from gleanery.llm.words import WORD_REGEX, TokenizedTexts, text_slices
from gleanery.operators.bloom import might_contain
from gleanery.operators.skew import (
    ensure_min_parallelism,
    get_shuffle_partitions,
    skew_join,
)
from gleanery.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_counted,
    materialize_with_metrics,
)

# Number of hash slots for word counts. Any word order gives the same matches, so collisions only affect performance.
N_SLOTS = 2**22
POSTINGS_PER_TILE = 200_000
PAIRS_PER_STEP = 2**19
# Small slices let the allocator reuse the working arrays instead of requesting new pages from the OS.
SLICE_BYTES = 2**17
FIRST_REACH, REACH_GROWTH = 2, 32

_PROBES, _TARGET = 1, 2
_SLOT_COUNT_DTYPE = np.dtype([("slot", "<u4"), ("count", "<f4")])
_POSTING_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("line", "<i8"),
        ("bitmap", "<u8", 2),
        ("word", "<u4"),
        ("size", "<i4"),
        ("position", "<i4"),
    ]
    + [("roles", "u1")]
)
# Lines are keyed by (``doc``, ``line``). ``line`` packs half the text hash (for duplicate ids) and the line number.
_TEXT_TAG_TEMPLATE = "shiftleft(shiftright({}, 32), 32)"


def dedup_lines(
    documents: DataFrame, threshold: float = 0.8, min_words: int = 1
) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least ``threshold`` with an earlier line's.

    Lines are split on ``\\n`` and ordered by ``doc_id``, then by position. The earlier line may be in the same
    document and may itself be removed. Blank lines and lines with fewer than ``min_words`` words are always kept.

    Returns one row per input row, with the original columns in the ``row`` struct, the remaining ``text`` and the
    zero-based line numbers in ``removed_lines``. Null text stays null, and texts and lines are never truncated. Null
    ids sort last, and texts that share an id are ordered by hash. Rows with the same id and text are treated as one
    document and get the same result. Empty input returns no rows.
    """
    ratio = Fraction(threshold).limit_denominator(10_000)
    if not 0 < ratio <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    keyed = ensure_min_parallelism(documents.selectExpr(*IDENTITY_EXPRS, "text"))
    texts = keyed.selectExpr(
        "doc", f"{_TEXT_TAG_TEMPLATE.format('text_hash')} AS tag", "text"
    )

    def find_removed_lines() -> DataFrame:
        removed = _find_duplicate_lines(texts, ratio, max(min_words, 1)).withColumn(
            "tag", expr(_TEXT_TAG_TEMPLATE.format("line"))
        )
        return removed.groupBy("doc", "tag").agg(
            expr("sort_array(collect_set(int(line - tag))) AS removed_lines")
        )

    def join_remaining_lines(lines):
        kept_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), "removed_lines"
        )
        return array_join(transform(kept_indices, lambda index: lines[index]), "\n")

    removed, _ = materialize_with_cleanup(documents.sparkSession, find_removed_lines)
    rows = nest_rows(documents).withColumn(
        "tag", expr(_TEXT_TAG_TEMPLATE.format("text_hash"))
    )
    text = when(isnull("removed_lines"), col("row.text")).otherwise(
        let(split("row.text", "\n"), join_remaining_lines)
    )
    return rows.join(removed.hint("shuffle_hash"), ["doc", "tag"], "left").select(
        "row",
        text.alias("text"),
        coalesce("removed_lines", array()).alias("removed_lines"),
    )


def drop_repeated_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    min_words: int = 1,
    min_words_left: int = 1,
) -> DataFrame:
    """Apply :func:`dedup_lines` and drop documents that it reduces to fewer than ``min_words_left`` words.

    Documents with no removed lines are always kept. ``n_chars`` is recomputed if present.
    """
    deduped = dedup_lines(documents, threshold, min_words)
    row = col("row").withField("text", col("text"))
    if "n_chars" in documents.columns:
        row = row.withField(
            "n_chars", length("text").cast(documents.schema["n_chars"].dataType)
        )
    is_too_short = (F.size("removed_lines") > 0) & ~col("text").rlike(
        rf"\A(?>\s*{WORD_REGEX}){{{min_words_left:d}}}"
    )
    return deduped.where(~is_too_short).select(row.alias("row")).select("row.*")


def _find_duplicate_lines(
    texts: DataFrame, ratio: Fraction, min_words: int
) -> DataFrame:
    """Return the ``doc`` and ``line`` keys of all lines that match an earlier line."""
    word_sets, *duplicate_dfs = _split_exact_duplicates(
        _build_word_sets(texts, ratio, min_words)
    )
    n_targets = _count_words(word_sets.select("prefix"), _iter_prefix_hashes)
    n_probes = np.where(n_targets > 1, n_targets, 0)
    sets_with_roles = word_sets.withColumn("roles", lit(_PROBES | _TARGET))
    reach = FIRST_REACH
    while True:
        candidates = map_tiles(
            _build_postings(sets_with_roles, n_probes, n_targets, reach),
            partial(_generate_candidates, ratio=ratio, reach=reach),
            "doc bigint, line bigint, match_doc bigint, match_line bigint, unfinished boolean",
        )
        is_unresolved = expr("unfinished AND NOT matched")
        results, metrics = materialize_with_metrics(
            _verify_candidates(candidates, texts, ratio), n_open=count_if(is_unresolved)
        )
        duplicate_dfs.append(results.where("matched").select("doc", "line"))
        if not metrics["n_open"]:
            return reduce(DataFrame.union, duplicate_dfs)

        unresolved = results.where(is_unresolved)
        probes = word_sets.where(
            might_contain(unresolved, metrics["n_open"], ["doc", "line"])
        )
        probes = materialize(probes.join(unresolved, ["doc", "line"], "left_semi"))
        n_probes = _count_words(probes.select("prefix"), _iter_prefix_hashes)
        sets_with_roles = probes.withColumn("roles", lit(_PROBES)).unionByName(
            word_sets.withColumn("roles", lit(_TARGET))
        )
        reach *= REACH_GROWTH


def _slots(word_hashes: np.ndarray) -> np.ndarray:
    return word_hashes.view(np.int64) & N_SLOTS - 1


def _iter_word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        TokenizedTexts(chunk["text"]).hashes
        for chunk in text_slices(batches, SLICE_BYTES)
    )


def _iter_prefix_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (from_binary(batch["prefix"], np.uint64)[0] for batch in batches)


def _count_words(
    df: DataFrame,
    iter_hashes: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
) -> np.ndarray:
    """Count the words of ``df`` per hash slot. Counts are pre-aggregated per task, then merged by page of slots."""

    def encode_pages(counts: np.ndarray) -> pa.RecordBatch:
        used_slots = np.flatnonzero(counts > 0)
        pages, sizes = np.unique(used_slots // 2**13, return_counts=True)
        slot_counts = np.rec.fromarrays(
            [used_slots, counts[used_slots]], _SLOT_COUNT_DTYPE
        )
        return pa.record_batch(
            {"page": pages, "tallies": to_binary(np.asarray(slot_counts), sizes)}
        )

    def sum_pages(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(N_SLOTS)
        for batch in batches:
            slot_counts = from_binary(batch["tallies"], _SLOT_COUNT_DTYPE)[0]
            for chunk in np.array_split(slot_counts, len(slot_counts) // 2**18 + 1):
                np.add.at(
                    counts,
                    chunk["slot"].astype(np.int64),
                    chunk["count"].astype(np.float64),
                )
        return counts

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_SLOTS, np.uint32)
        for word_hashes in iter_hashes(batches):
            np.add.at(counts, _slots(word_hashes), np.uint32(1))
        yield encode_pages(counts)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield encode_pages(sum_pages(batches))

    schema = "page bigint, tallies binary"
    return sum_pages(
        df.mapInArrow(count_partition, schema)
        .repartition("page")
        .mapInArrow(merge_counts, schema)
        .toArrow()
        .to_batches()
    )


def _build_word_sets(texts: DataFrame, ratio: Fraction, min_words: int) -> DataFrame:
    """Compute each line's distinct word count, word set ``digest`` and ``bitmap``, and ``prefix`` of rarest words."""
    counts = _count_words(texts.select("text"), _iter_word_hashes)
    log_frequencies = texts.sparkSession.sparkContext.broadcast(
        np.minimum(2 * np.log2(counts + 1), 63).astype(np.uint8)
    )

    def compute_line_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_slices(batches, SLICE_BYTES):
            words = TokenizedTexts(chunk["text"])
            ranked_hashes = (
                log_frequencies.value[_slots(words.hashes)].astype(np.uint64) << 58
                | words.hashes & 2**58 - 1
            )
            unique_hashes, _, sizes = unique_per_list(ranked_hashes, words.per_line)
            lines = np.flatnonzero(sizes)
            sizes, starts = sizes[lines], counts_to_offsets(sizes)[lines]
            bits = np.uint64(1) << (unique_hashes >> 32 & 63)
            all_bits, upper_bits = (
                np.bitwise_xor.reduceat(masks, starts)
                for masks in (bits, bits * (unique_hashes & 1))
            )
            n_prefix = (
                sizes * (ratio.denominator - ratio.numerator) // ratio.denominator + 1
            )
            docs, tags = (
                column[parent_indices(words.lines_per_text)[lines]]
                for column in columns_to_numpy(chunk, "doc", "tag")
            )
            features = {
                "digest": np.add.reduceat(mix64(unique_hashes), starts).view(np.int64),
                "doc": docs,
                "line": tags + ranges(0, words.lines_per_text)[lines],
                "size": sizes,
                "bitmap": to_binary(
                    np.column_stack([all_bits ^ upper_bits, upper_bits]),
                    np.full(len(lines), 2),
                ),
                "prefix": to_binary(unique_hashes[ranges(starts, n_prefix)], n_prefix),
            }
            yield pa.record_batch(features).filter(
                pa.array(words.per_line[lines] >= min_words)
            )

    schema = "digest bigint, doc bigint, line bigint, size bigint, bitmap binary, prefix binary"
    # Hashes don't benefit from compression or dictionary encoding.
    return materialize(
        texts.mapInArrow(compute_line_features, schema),
        compression="none",
        **{"parquet.enable.dictionary": "false"},
    )


def _split_exact_duplicates(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first line with each word set, and the keys of its later duplicates. Unique lines skip the shuffle."""
    repeated, n_repeated = materialize_counted(
        lines.groupBy("digest").count().where("count > 1")
    )
    maybe_duplicate = might_contain(repeated, n_repeated, ["digest"])
    set_keys = ["digest", "size", "bitmap"]
    first_lines = materialize(
        lines.where(maybe_duplicate)
        .groupBy(*set_keys)
        .agg(expr("min(struct(doc, line, prefix)) AS first"))
    )
    duplicates = (
        lines.where(maybe_duplicate)
        .join(first_lines, set_keys)
        .where("struct(doc, line) > struct(first.doc, first.line)")
    )
    word_sets = lines.where(~maybe_duplicate).unionByName(
        first_lines.select(*set_keys, "first.*")
    )
    return word_sets.drop("digest"), duplicates.select("doc", "line")


def _build_postings(
    word_sets: DataFrame, n_probes: np.ndarray, n_targets: np.ndarray, reach: int
) -> DataFrame:
    """Build postings for all probed prefix words, packed by ``tile``, given the posting counts per slot.

    A tile is normally a hash bucket of many words. The targets of a skewed bucket are split into blocks. Each probe is
    sent to at most ``reach`` blocks, and the tile is flagged ``partial`` if the bucket has more. Blocks that receive
    too many probes are replicated.
    """
    n_targets = np.where(n_probes > 0, n_targets, 0)
    n_buckets = min(
        N_SLOTS,
        4
        * max(
            get_shuffle_partitions(word_sets), int(n_targets.sum()) // POSTINGS_PER_TILE
        ),
    )
    probe_load, target_load = (
        np.bincount(np.arange(N_SLOTS) % n_buckets, n) for n in (n_probes, n_targets)
    )
    n_blocks = (target_load // POSTINGS_PER_TILE).astype(np.int64) + 1
    n_replicas = (
        probe_load * np.minimum(reach / n_blocks, 1) // POSTINGS_PER_TILE
    ).astype(np.int64) + 1
    layout = word_sets.sparkSession.sparkContext.broadcast(
        (n_probes > 0, n_blocks, n_replicas)
    )

    def pack_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_probed, n_blocks, n_replicas = layout.value
        for batch in batches:
            words, n_prefix = from_binary(batch["prefix"], np.uint64)
            probed_idx = np.flatnonzero(is_probed[_slots(words)])
            lines = np.zeros(len(batch), _POSTING_DTYPE)
            for name in ("doc", "line", "size", "roles"):
                lines[name] = batch[name].to_numpy()
            lines["bitmap"] = from_binary(batch["bitmap"], np.uint64)[0].reshape(-1, 2)
            postings = lines.take(parent_indices(n_prefix)[probed_idx])
            postings["word"], postings["position"] = (
                words[probed_idx] >> 24,
                ranges(0, n_prefix)[probed_idx],
            )

            postings, tiles = _assign_postings_to_tiles(
                postings,
                _slots(words[probed_idx]) % n_buckets,
                n_blocks,
                n_replicas,
                reach,
            )
            order = np.argsort(tiles)
            starts = find_run_starts(tiles[order])
            packed = to_binary(postings.take(order), np.diff(starts, append=len(order)))
            tiles = tiles[order[starts]]
            yield pa.record_batch(
                {
                    "tile": tiles,
                    "partial": n_blocks[tiles % n_buckets] > reach,
                    "postings": packed,
                }
            )

    return word_sets.mapInArrow(
        pack_postings, "tile bigint, partial boolean, postings binary"
    )


def _assign_postings_to_tiles(
    postings: np.ndarray,
    buckets: np.ndarray,
    n_blocks: np.ndarray,
    n_replicas: np.ndarray,
    reach: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fan out postings across their buckets' blocks and replicas, and return them with their tile ids."""
    block_counts = n_blocks[buckets]
    replica_counts = n_replicas[buckets]
    is_single_tile = block_counts * replica_counts == 1
    assigned = [postings.compress(is_single_tile)]
    tiles = [buckets[is_single_tile]]
    for role, fanout in (
        (_TARGET, replica_counts),
        (_PROBES, np.minimum(block_counts, reach)),
    ):
        selected = np.flatnonzero(~is_single_tile & (postings["roles"] & role > 0))
        offset = ranges(0, fanout[selected])
        selected = np.repeat(selected, fanout[selected])
        expanded = postings.take(selected)
        expanded["roles"] = role
        salt = (
            mix64(
                mix64(expanded["doc"].astype(np.uint64))
                + expanded["line"].astype(np.uint64)
            )
            >> 2
        ).view("i8")
        block = (salt + offset * (role == _PROBES)) % block_counts[selected]
        replica = (
            salt // block_counts[selected] + offset * (role == _TARGET)
        ) % replica_counts[selected]
        assigned.append(expanded)
        tiles.append(
            buckets[selected]
            + len(n_blocks) * (block * replica_counts[selected] + replica)
        )
    return np.concatenate(assigned), np.concatenate(tiles)


def _generate_candidates(
    tile: pa.RecordBatch, ratio: Fraction, reach: int
) -> Iterator[Columns]:
    """Yield about ``reach`` earlier lines per probe that pass all filters, likeliest matches first.

    A probe is flagged ``unfinished`` if it may have more candidates. In a partial tile, a probe without candidates is
    paired with itself to carry that flag.
    """
    postings = from_binary(tile["postings"], _POSTING_DTYPE)[0]
    keys = postings["word"].astype(np.int64) << 31 | postings["size"]
    order = np.argsort(keys)
    keys = keys[order]
    doc, line, bitmap, size, position, roles = (
        postings[name].take(order, axis=0)
        for name in ("doc", "line", "bitmap", "size", "position", "roles")
    )
    size = size.astype(np.int64)
    probes = np.flatnonzero(roles & _PROBES)
    targets = np.flatnonzero(roles & _TARGET)

    # Sets of sizes a and b match if overlap >= (a + b) * overlap_num / overlap_den, which bounds the sizes to scan.
    overlap_num = ratio.numerator
    overlap_den = ratio.numerator + ratio.denominator
    min_size = -(-size * overlap_num // ratio.denominator)
    max_size = np.minimum(
        (size - position) * overlap_den // overlap_num - size, 2**31 - 1
    )
    cursor = np.searchsorted(keys[targets], (keys - size + min_size)[probes])
    end = np.searchsorted(keys[targets], (keys - size + max_size)[probes], "right")
    n_found = np.zeros(len(probes), np.int64)
    is_partial = tile["partial"][0].as_py()
    scan_width = 4 * reach

    while len(active := np.flatnonzero((cursor < end) & (n_found < reach))):
        n_to_scan = np.minimum(
            end[active] - cursor[active],
            min(scan_width, PAIRS_PER_STEP // len(active) + 1),
        )
        probe_idx = np.repeat(active, n_to_scan)
        later = probes[probe_idx]
        earlier = targets[ranges(cursor[active], n_to_scan)]
        cursor[active] += n_to_scan
        scan_width = min(2 * scan_width, PAIRS_PER_STEP)

        is_earlier = (doc[earlier] < doc[later]) | (doc[earlier] == doc[later]) & (
            line[earlier] < line[later]
        )
        passed = np.flatnonzero(is_earlier & (size[later] <= max_size[earlier]))
        probe_idx = probe_idx[passed]
        later = later[passed]
        earlier = earlier[passed]
        hamming_distance = np.bitwise_count(
            bitmap.take(later, axis=0) ^ bitmap.take(earlier, axis=0)
        ).sum(1, dtype=np.int64)
        excess = hamming_distance * overlap_den - (size[later] + size[earlier]) * (
            overlap_den - 2 * overlap_num
        )
        passed = np.flatnonzero(excess <= 0)
        passed = passed[np.lexsort((excess[passed], probe_idx[passed]))]

        starts = find_run_starts(probe_idx[passed])
        n_passed = np.diff(starts, append=len(passed))
        n_found[probe_idx[passed[starts]]] += n_passed
        best = passed[ranges(starts, np.minimum(n_passed, reach))]
        unfinished = is_partial | (n_found[probe_idx[best]] >= reach)
        yield doc[later[best]], line[later[best]], doc[earlier[best]], line[
            earlier[best]
        ], unfinished
    if is_partial:
        unmatched = probes[n_found == 0]
        yield doc[unmatched], line[unmatched], doc[unmatched], line[unmatched], np.ones(
            len(unmatched), bool
        )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, ratio: Fraction
) -> DataFrame:
    """For each line with candidates, return whether any ``matched`` and whether its search is ``unfinished``."""
    unfinished = expr("bool_or(unfinished) AS unfinished")
    pairs, n_pairs = materialize_counted(
        candidates.groupBy("doc", "line", "match_doc", "match_line").agg(unfinished)
    )
    endpoints = pairs.selectExpr(
        "struct(*) AS pair",
        "inline(array(struct(doc, line), struct(match_doc AS doc, match_line AS line)))",
    )
    candidate_texts = texts.where(might_contain(endpoints, 2 * n_pairs, ["doc"]))
    lines = candidate_texts.select("doc", "tag", posexplode(split("text", "\n")))
    lines = lines.selectExpr("doc", "tag + pos AS line", "binary(col) AS text")
    lines = lines.where(
        might_contain(endpoints, 2 * n_pairs, ["doc", "line"])
    ).distinct()

    def are_similar(left: bytes, right: bytes) -> bool:
        a, b = set(left.split()), set(right.split())
        return (
            len(a & b) * (ratio.numerator + ratio.denominator)
            >= (len(a) + len(b)) * ratio.numerator
        )

    def compare_lines(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(are_similar, left.to_pylist(), right.to_pylist()), pa.bool_()
        )

    pair_texts = (
        skew_join(endpoints, lines, ["doc", "line"])
        .groupBy("pair")
        .agg(collect_list("text").alias("texts"))
    )
    similar = arrow_udf(compare_lines, "boolean")(col("texts")[0], col("texts")[1])
    matched = expr(
        "bool_or(similar AND (doc != match_doc OR line != match_line)) AS matched"
    )
    return (
        pair_texts.select("pair.*", similar.alias("similar"))
        .groupBy("doc", "line")
        .agg(matched, unfinished)
    )
