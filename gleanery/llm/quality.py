"""Quality filtering based on length and repetition heuristics and on each text's distance from its language profile.

Two histograms are computed per text: one over character classes and one over the language's most frequent words. Each
is compared with the language profile using the Jensen-Shannon distance, which is large for lists, all-caps text,
symbol noise and text without function words. Profiles are fitted on the corpus itself, so no word lists are needed.

Words are binned by frequency rank into bins of size 1, 2, 4 and so on, with a final bin for all other words. By Zipf's
law the rank bins have roughly equal mass, so even a short text populates them.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    row_number,
    xxhash64,
)

from gleanery.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    from_binary,
    parent_indices,
    mix64,
)
from gleanery.llm.documents import select_texts
from gleanery.llm.tiles import Columns, map_parts
from gleanery.llm.words import TokenizedTexts, plain, text_slices
from gleanery.operators.bloom import might_contain
from gleanery.operators.keys import union_records
from gleanery.operators.skew import ensure_min_parallelism, skew_join
from gleanery.scratch import materialize, materialize_with_cleanup, materialize_counted
from gleanery.session import broadcast_with_code

CHAR_CLASSES = (
    "small",
    "capital",
    "other letter",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "other sign",
    "unprintable",
)
SPACES, SYMBOLS, PUNCTUATION = " \t\n\v\f\r", "#*$%&|<>", ".,;:?!'\"()-"
REPEAT_WINDOW = 3
_HASHES_PER_FINGERPRINT = 8
_WORDS_PER_MERGE = 2**19

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, char_distance double, word_distance double"
)


@dataclass(frozen=True)
class LanguageProfile:
    """A language's distributions over ``CHAR_CLASSES`` and the bins of its common ``words``, from ``n_texts`` texts."""

    class_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray
    n_texts: float


class LanguageProfiles(NamedTuple):
    """In-memory profiles of the ``largest`` languages, plus a lookup table of JSON ``evidence`` for any other ``lang``."""

    largest: Mapping[str, LanguageProfile]
    others: DataFrame | None = None


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a text must meet to be kept.

    Short texts have more sampling noise, so a squared distance may exceed its squared threshold by an allowance
    divided by the text's character or word count. A text may approach one limit but not both: the two squared
    distances, as fractions of their limits, may average at most ``max_joint_share``.

    One outlier among ``n`` texts shifts their profile by about ``1 / n``, so the square of that is added to each
    limit. A language with only one or two texts therefore rejects none by distance, and the limits tighten as its
    sample size grows.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.15
    char_allowance: float = 16.0
    max_word_distance: float = 0.18
    word_allowance: float = 3.0
    max_joint_share: float = 0.75


def fit_language_profiles(
    documents: DataFrame,
    n_common: int = 31,
    min_words: int = 50,
    n_broadcast: int = 1000,
) -> LanguageProfiles:
    """Fit a profile for each ``lang`` from its texts of at least ``min_words`` words, with no minimum sample size.

    Texts are weighted equally, after removing exact and near duplicates so that they cannot dominate a profile.
    Character class frequencies are averaged in square-root space, which is robust to a minority of junk. Texts without
    a language get a profile, keyed by ``''``, only if no language has more texts. The ``n_broadcast`` largest profiles
    are broadcast and the rest are joined to their texts; the results are the same either way.
    """
    spark = documents.sparkSession
    texts = select_texts(documents, "coalesce(string(lang), '') AS lang").drop("doc_id")
    class_table_bc = spark.sparkContext.broadcast(_build_char_class_table())

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = []
        for batch in text_slices(batches):
            partial_sums.extend(
                _compute_item_shares(batch, class_table_bc.value, min_words)
            )
            if sum(map(len, partial_sums)) > _WORDS_PER_MERGE:
                yield from _sum_shares(partial_sums).to_batches()
                partial_sums = []
        yield from _sum_shares(partial_sums).to_batches() if partial_sums else ()

    def compute_language_stats() -> DataFrame:
        shares = _deduplicate_by_fingerprint(texts).mapInArrow(
            aggregate_partition, "lang string, item string, share double"
        )
        totals = shares.groupBy("lang", "item").agg(F.sum("share").alias("share"))
        rank_window = Window.partitionBy("lang", expr("item LIKE '#%'")).orderBy(
            desc(F.round("share", 6)), "item"
        )
        ranked = totals.withColumn("rank", row_number().over(rank_window))
        top_items = ranked.where(f"rank <= {max(n_common, len(CHAR_CLASSES) + 1)}")
        by_lang = top_items.where(f"rank <= {n_common} OR item LIKE '#%'").groupBy(
            "lang"
        )
        stats_json = expr(
            "to_json(sort_array(collect_list(struct(rank, item, share)))) AS evidence"
        )
        return by_lang.agg(
            expr("max(if(item = '#', share, 0)) AS n_texts"), stats_json
        ).where("n_texts > 0")

    stats_df, n_languages = materialize_with_cleanup(spark, compute_language_stats)
    top_rows = stats_df.orderBy(desc("n_texts"), "lang").limit(n_broadcast).collect()
    largest = {
        row.lang: _build_language_profile(row.evidence)
        for row in top_rows
        if row.lang or row is top_rows[0]
    }
    return LanguageProfiles(
        largest,
        (
            stats_df.where("lang != ''").drop("n_texts")
            if n_languages > n_broadcast
            else None
        ),
    )


def evaluate_quality(
    documents: DataFrame,
    profiles: LanguageProfiles,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each input row as the struct ``row``, followed by its counts, pass/fail flags and two distances.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters in
    ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    covered by trigrams that occur more than once. ``base_failed`` flags too few words or too many repeated words.

    A text that passes the base checks is ``kept`` if both distances from its language profile are within the limits,
    or if its language has no profile; it is never compared with another language's. A text with a null or empty
    ``lang`` is compared with the nearest broadcast profile. Distances are null when not computed. Null text is treated
    as empty, and texts are never truncated. Rows are evaluated independently, so duplicate rows and null ids are
    preserved, and empty input returns no rows.
    """
    lookups_bc = broadcast_with_code(
        documents.sparkSession, (_build_char_class_table(), dict(profiles.largest))
    )

    def compute_metrics(
        langs: pa.Array, texts: pa.Array, stats_json: pa.Array
    ) -> pa.Array:
        batches = text_slices(
            [pa.record_batch({"lang": langs, "text": texts, "evidence": stats_json})]
        )
        return pa.concat_arrays(
            [
                _compute_quality_metrics(batch, *lookups_bc.value, rules)
                for batch in batches
            ]
        )

    df = ensure_min_parallelism(
        documents.selectExpr("struct(*) AS row", "coalesce(string(lang), '') AS lang")
    )
    if profiles.others is None:
        df = df.withColumn("evidence", lit(None).cast("string"))
    else:
        is_broadcast = col("lang").isin("", *profiles.largest)
        df = union_records(
            df.where(is_broadcast),
            skew_join(df.where(~is_broadcast), profiles.others, ["lang"], "left"),
        )
    metrics = arrow_udf(compute_metrics, _METRICS_SCHEMA)(
        "lang", expr("make_valid_utf8(coalesce(row.text, ''))"), "evidence"
    )
    # Wrap the UDF in a generator so that pushdown of a filter on its output cannot make Spark evaluate it twice.
    return df.select("row", inline(array(metrics)))


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, using language profiles fitted on ``documents``."""
    profiles = fit_language_profiles(documents, min_words=rules.min_words)
    return evaluate_quality(documents, profiles, rules).where("kept").select("row.*")


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) between each row of ``counts`` and the ``reference`` distribution."""

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    observed = counts / counts.sum(axis=1, keepdims=True)
    return np.sqrt(
        np.maximum(
            entropy((observed + reference) / 2)
            - (entropy(observed) + entropy(reference)) / 2,
            0,
        )
    )


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to index in ``CHAR_CLASSES``."""
    by_category = {
        "Ll": "small",
        "Lu": "capital",
        "Lt": "capital",
        "L": "other letter",
        "M": "other letter",
    }
    by_category |= {
        "N": "digit",
        "P": "punctuation",
        "Z": "punctuation",
        "S": "other sign",
        "C": "unprintable",
    }

    @cache
    def get_class_index(category: str) -> int:
        return CHAR_CLASSES.index(by_category.get(category) or by_category[category[0]])

    table = np.fromiter(
        map(
            get_class_index,
            map(unicodedata.category, map(chr, range(sys.maxunicode + 1))),
        ),
        np.uint8,
    )
    table[:128][table[:128] == CHAR_CLASSES.index("punctuation")] = CHAR_CLASSES.index(
        "other sign"
    )
    for chars, name in (
        (SPACES, "space"),
        (SYMBOLS, "symbol"),
        (PUNCTUATION, "punctuation"),
    ):
        table[list(chars.encode())] = CHAR_CLASSES.index(name)
    return table


def _count_char_classes(texts: pa.Array, class_table: np.ndarray) -> np.ndarray:
    code_points = np.frombuffer(
        from_binary(texts, np.uint8)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    flat_idx = np.repeat(
        np.arange(len(texts)) * len(CHAR_CLASSES), pc.utf8_length(texts).to_numpy()
    )
    flat_idx += class_table.take(code_points)
    return np.bincount(flat_idx, minlength=len(texts) * len(CHAR_CLASSES)).reshape(
        -1, len(CHAR_CLASSES)
    )


def _compute_fingerprints(texts: pa.Array) -> np.ndarray:
    """Compute a MinHash fingerprint of each text's five-word shingles. All shorter texts share one fingerprint.

    Two texts collide with probability equal to their Jaccard similarity to the power of ``_HASHES_PER_FINGERPRINT``,
    so a shared passage alone is rarely enough.
    """
    words = TokenizedTexts(texts)
    fingerprints = np.zeros(len(texts), np.uint64)
    shingle_hashes, _ = words.window_hashes(5)
    n_shingles = np.maximum(words.per_text - 4, 0)
    doc_idx = np.flatnonzero(n_shingles)
    starts = counts_to_offsets(n_shingles)[doc_idx]
    for _ in range(_HASHES_PER_FINGERPRINT):
        shingle_hashes = mix64(shingle_hashes + GOLDEN_GAMMA)
        fingerprints[doc_idx] = fingerprints[
            doc_idx
        ] * GOLDEN_GAMMA + np.minimum.reduceat(shingle_hashes, starts)
    return fingerprints.view(np.int64)


def _deduplicate_by_fingerprint(texts: DataFrame) -> DataFrame:
    """Keep the text with the smallest digest for each fingerprint, while shuffling few of the other texts.

    A Bloom filter excludes all members of duplicate groups. A second Bloom filter recovers each group's representative
    and the first filter's false positives, and a semi join makes that recovery exact.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield batch["digest"].to_numpy(), _compute_fingerprints(batch["text"])

    hashed = texts.withColumn("digest", xxhash64("lang", "text"))
    fingerprints = materialize(
        map_parts(
            hashed.drop("lang"),
            text_slices,
            fingerprint_batch,
            "digest bigint, mark bigint",
        )
    )
    representatives = materialize(
        fingerprints.groupBy("mark").agg(
            F.min("digest").alias("digest"), count("*").alias("n_texts")
        )
    )
    duplicates = (
        skew_join(
            fingerprints, representatives.where("n_texts > 1"), ["mark"], "left_semi"
        )
        .select("digest")
        .distinct()
    )
    maybe_duplicate = might_contain(*materialize_counted(duplicates), ["digest"])

    to_recover, n_to_recover = materialize_counted(
        representatives.where(maybe_duplicate).select("digest")
    )
    recovered = (
        hashed.where(might_contain(to_recover, n_to_recover, ["digest"]))
        .distinct()
        .join(to_recover, "digest", "left_semi")
    )
    return hashed.where(~maybe_duplicate).unionByName(recovered).drop("digest")


def _compute_item_shares(
    batch: pa.RecordBatch, class_table: np.ndarray, min_words: int
) -> Iterator[pa.Table]:
    """Yield partial sums per language and ``item`` over the texts that meet the minimum word count.

    An ``item`` is a word, ``#`` for the text count, or ``#`` followed by a character class name.
    """
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(plain(batch["text"])))
    n_words = pc.list_value_length(words).to_numpy()
    langs = batch["lang"].dictionary_encode()
    class_counts = _count_char_classes(batch["text"], class_table)
    for lang_idx, lang in enumerate(langs.dictionary):
        doc_idx = np.flatnonzero(
            (langs.indices.to_numpy() == lang_idx) & (n_words >= max(min_words, 2))
        )
        sqrt_sums = np.sqrt(
            class_counts[doc_idx] / class_counts[doc_idx].sum(axis=1, keepdims=True)
        ).sum(axis=0)
        encoded = words.take(doc_idx).flatten().dictionary_encode()
        shares = np.bincount(
            encoded.indices.to_numpy(),
            np.repeat(1 / n_words[doc_idx], n_words[doc_idx]),
        )
        items = pa.concat_arrays(
            [
                pa.array(["#", *(f"#{name}" for name in CHAR_CLASSES)]),
                encoded.dictionary,
            ]
        )
        shares = np.concatenate([[len(doc_idx)], sqrt_sums, shares])
        yield pa.table(
            {"lang": pa.repeat(lang, len(items)), "item": items, "share": shares}
        )


def _sum_shares(tables: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(tables)
        .group_by(["lang", "item"], use_threads=False)
        .aggregate([("share", "sum")])
    )
    return sums.rename_columns({"share_sum": "share"})


def _build_language_profile(stats_json: str) -> LanguageProfile:
    shares = {entry["item"]: entry["share"] for entry in json.loads(stats_json)}
    class_weights = np.array([shares[f"#{name}"] for name in CHAR_CLASSES]) ** 2
    words = [item for item in shares if not item.startswith("#")]
    word_freqs = np.array([shares[word] for word in words]) / shares["#"]
    bin_freqs = np.bincount(
        _word_bins(len(words)), np.append(word_freqs, max(1 - word_freqs.sum(), 0))
    )
    return LanguageProfile(
        class_weights / class_weights.sum(), words, bin_freqs, shares["#"]
    )


def _word_bins(n_common: int) -> np.ndarray:
    """Return the bin index of each common word in rank order, followed by the out-of-vocabulary bin."""
    return np.array(
        [
            *(rank.bit_length() - 1 for rank in range(1, n_common + 1)),
            n_common.bit_length(),
        ]
    )


def _compute_quality_metrics(
    batch: pa.RecordBatch,
    class_table: np.ndarray,
    broadcast_profiles: dict[str, LanguageProfile],
    rules: QualityRules,
) -> pa.Array:
    words = TokenizedTexts(batch["text"])
    class_counts = _count_char_classes(batch["text"], class_table)
    n_words = words.per_text
    n_repeat_words = _count_repeated_words(words)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )

    normalized_words = TokenizedTexts(plain(batch["text"]))
    langs = batch["lang"].to_numpy(zero_copy_only=False)
    stats_by_lang = dict(zip(langs, batch["evidence"].to_pylist()))
    joined_profiles = {
        lang: _build_language_profile(stats_json)
        for lang, stats_json in stats_by_lang.items()
        if stats_json
    }
    missing_lang = langs == ""
    max_n_texts = max(
        (profile.n_texts for profile in broadcast_profiles.values()), default=1
    )
    profiles = joined_profiles | {
        lang: broadcast_profiles[lang]
        for lang in broadcast_profiles
        if lang in stats_by_lang or "" in stats_by_lang
    }
    # Each text's score against the nearest profile so far, normalized so that 1 is the rejection threshold.
    best_scores = np.full(len(batch), np.inf)
    distances = np.full((len(batch), 2), np.nan)
    for lang in profiles:
        doc_idx = np.flatnonzero(
            ((langs == lang) | missing_lang & (lang in broadcast_profiles))
            & ~base_failed
            & (n_words > 0)
        )
        uncertainty = (
            np.where(missing_lang[doc_idx], max_n_texts, profiles[lang].n_texts) ** -2.0
        )
        bin_counts = _count_common_words(
            normalized_words, doc_idx, profiles[lang].words
        )
        char_distance = jensen_shannon_distance(
            class_counts[doc_idx], profiles[lang].class_shares
        )
        word_distance = jensen_shannon_distance(bin_counts, profiles[lang].word_shares)
        limit_ratios = [
            char_distance**2
            / (
                rules.max_char_distance**2
                + rules.char_allowance / class_counts[doc_idx].sum(axis=1)
                + uncertainty
            ),
            word_distance**2
            / (
                rules.max_word_distance**2
                + rules.word_allowance / n_words[doc_idx]
                + uncertainty
            ),
        ]
        scores = np.max(
            [*limit_ratios, np.mean(limit_ratios, axis=0) / rules.max_joint_share],
            axis=0,
        )
        is_closer = scores < best_scores[doc_idx]
        best_scores[doc_idx[is_closer]], distances[doc_idx[is_closer]] = (
            scores[is_closer],
            np.column_stack([char_distance, word_distance])[is_closer],
        )

    metrics = {
        "n_words": n_words,
        "word_chars": class_counts.sum(axis=1)
        - class_counts[:, CHAR_CLASSES.index("space")],
        "n_symbols": class_counts[:, CHAR_CLASSES.index("symbol")],
        "n_dup_lines": pa.array(
            map(_count_repeated_lines, batch["text"].cast(pa.binary()).to_pylist()),
            pa.int64(),
        ),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & ((best_scores <= 1) | np.isinf(best_scores)),
        "char_distance": pa.array(distances[:, 0], from_pandas=True),
        "word_distance": pa.array(distances[:, 1], from_pandas=True),
    }
    return pa.record_batch(metrics).to_struct_array()


def _count_common_words(
    words: TokenizedTexts, doc_idx: np.ndarray, common_words: list[str]
) -> np.ndarray:
    """Count the words per bin for each selected text. A punctuation-only text counts as one out-of-vocabulary word."""
    hashes_by_doc = pa.LargeListArray.from_arrays(
        counts_to_offsets(words.per_text), words.hashes
    )
    vocab_idx = pc.index_in(
        hashes_by_doc.take(doc_idx).flatten(),
        pa.array(TokenizedTexts(pa.array(common_words, pa.string())).hashes),
    )
    bins = _word_bins(len(common_words))
    n_bins = bins[-1] + 1
    flat_idx = (
        parent_indices(words.per_text[doc_idx]) * n_bins
        + bins[vocab_idx.fill_null(len(common_words)).to_numpy()]
    )
    counts = np.bincount(flat_idx, minlength=len(doc_idx) * n_bins).reshape(-1, n_bins)
    counts[words.per_text[doc_idx] == 0, -1] = 1
    return counts


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    ngram_hashes, ngram_starts = words.window_hashes(REPEAT_WINDOW)
    doc_idx = parent_indices(words.per_text)
    repeated_starts = ngram_starts[
        pd.Index(
            ngram_hashes + doc_idx[ngram_starts].view(np.uint64) * GOLDEN_GAMMA
        ).duplicated(keep=False)
    ]
    is_repeated = np.zeros(len(doc_idx), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(doc_idx[is_repeated], minlength=len(words.per_text))


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
