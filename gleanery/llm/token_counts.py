"""Exact token counts for texts of any length, computed by splicing overlapping chunks.

A tokenizer needs on the order of a hundred bytes of memory per character and uses one core per text, so long texts are
encoded in chunks, with offsets. A chunk's first and last tokens may be wrong, so two chunks are spliced only at the end
of a window that is at least ``guard`` characters long, lies at least that far from both chunk edges, and in which both
chunks agree on every id, offset and word start. Such a boundary is stable for two reasons.

* Words are matched from left to right, and a match looks ahead fewer than ``guard`` characters. The left chunk's words
  are therefore correct up to the boundary. The right chunk either starts a word where the left does, or both are within
  the same run of one character class; either way its words are correct from the boundary on.
* A token sequence is the byte-pair encoding of a word if and only if every adjacent pair is the encoding of its own
  characters (Berglund and van der Merwe, 2023). The chunks share the token before the boundary, so every adjacent
  pair in the result is also adjacent in one chunk. Other model types are spliced only at word boundaries.

If no such window exists, the left chunk is re-encoded with a wider overlap, spanning whole chunks if necessary.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from gleanery.llm.arrays import counts_to_offsets
from gleanery.llm.documents import select_texts
from gleanery.llm.tokens import Encoder
from gleanery.llm.words import text_slices
from gleanery.operators.skew import repartition_by_keys
from gleanery.scratch import materialize, materialize_counted
from gleanery.session import broadcast_with_code

OVERLAP_GROWTH_FACTOR = 4
# Upper bound on how far a pre-tokenizer pattern looks beyond a match, excluding special tokens.
LOOKAHEAD = 8
_METRIC_COLUMNS = ("n_bytes", "n_tokens", "n_splices", "n_widenings")
_TOKEN_STATS_TYPE = pa.struct([(name, pa.int64()) for name in _METRIC_COLUMNS[1:]])
_SENTENCEPIECE_SPACE = "▁"

Encoding = tuple[Sequence[int], np.ndarray, np.ndarray]
"""Each token's id, its start and end in characters, and whether it is known to open a word."""


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking settings: a chunk starts every ``size`` characters and initially overlaps the next by ``overlap``.

    A task processes ``per_section`` chunks of one text at a time. None of these settings affects the token counts.
    """

    size: int = 8192
    overlap: int = 256
    per_section: int = 128

    def __post_init__(self):
        if min(self.size, self.overlap, self.per_section) < 1:
            raise ValueError("Sizes and overlaps are at least 1.")


class Chunk(NamedTuple):
    """The encoding of characters ``start`` to ``end``.

    Each row of ``tokens`` holds a token id, start and end offsets, and a word-start flag. ``edges`` holds the indices
    of the rows before which the encoding may be split.
    """

    start: int
    end: int
    tokens: np.ndarray
    edges: np.ndarray


class TokenStats(NamedTuple):
    n_tokens: int
    n_splices: int = 0
    n_widenings: int = 0


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``n_splices`` and ``n_widenings`` for each row.

    The count matches encoding the whole text with the ``tokenizers`` file (``.json``) or ``sentencepiece`` file
    (``.model``), without added special tokens, truncation or padding. Special token strings within a text follow the
    library's default behavior. Texts up to one section long are counted without a shuffle; the sections of longer ones
    are distributed across the cluster. A text whose sections cannot be spliced is recounted in a single task.

    Null text is treated as empty, with zero bytes and tokens. Invalid UTF-8 bytes count as U+FFFD. Duplicate rows and
    null ids pass through, other columns are ignored, and empty input returns no rows.
    """
    vocabulary = broadcast_with_code(
        documents.sparkSession, load_vocabulary(tokenizer_path)
    )
    texts = select_texts(documents)
    is_long = octet_length("text") > chunking.size * chunking.per_section
    long_texts, n_long = materialize_counted(
        texts.where(is_long).withColumn("row", monotonically_increasing_id())
    )
    if not n_long:
        return _count_unsplit_texts(texts, vocabulary, chunking)

    section_counts = _count_sections(
        repartition_by_keys(
            _split_into_sections(long_texts, chunking), "row", "section"
        ),
        vocabulary,
        chunking,
    )
    sums = (F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    totals = materialize(
        section_counts.groupBy("row", "doc_id").agg(
            *sums, expr("every(n_tokens IS NOT NULL) AS spliced")
        )
    )
    unspliced = long_texts.join(totals.where("NOT spliced"), "row", "left_semi").drop(
        "row"
    )
    unsplit_counts = _count_unsplit_texts(
        texts.where(~is_long).unionByName(unspliced), vocabulary, chunking
    )
    return unsplit_counts.unionByName(
        totals.where("spliced").select("doc_id", *_METRIC_COLUMNS)
    )


def _count_unsplit_texts(
    texts: DataFrame, vocabulary: Broadcast, chunking: ChunkingConfig
) -> DataFrame:
    sections = texts.selectExpr("*", "0 AS section", "true AS is_last")
    return _count_sections(sections, vocabulary, chunking).select(
        "doc_id", *_METRIC_COLUMNS
    )


def _split_into_sections(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Split texts into sections so that the last chunk of each section is also the first of the next."""
    step = chunking.size * chunking.per_section

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            text = record["text"][0].as_py()
            starts = range(0, max(len(text) - chunking.overlap, 1), step)
            for section, start in enumerate(starts):
                section_text = text[
                    start : start + step + chunking.size + chunking.overlap
                ]
                section_cols = {
                    "section": [section],
                    "is_last": [start == starts[-1]],
                    "text": [section_text],
                }
                yield pa.record_batch(
                    {"row": record["row"], "doc_id": record["doc_id"], **section_cols}
                )

    return texts.mapInArrow(
        split_batches,
        "row bigint, doc_id bigint, section bigint, is_last boolean, text string",
    )


def _count_sections(
    sections: DataFrame, vocabulary: Broadcast, chunking: ChunkingConfig
) -> DataFrame:
    """Replace each section's ``text`` with its contribution to the document's metrics."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            is_first = pc.equal(batch["section"], 0)
            stats = _compute_token_stats(batch, vocabulary.value, chunking)
            shared_text = pc.utf8_slice_codeunits(
                pc.if_else(is_first, "", batch["text"]),
                0,
                chunking.size + chunking.overlap,
            )
            n_bytes = pc.subtract(
                pc.binary_length(batch["text"]), pc.binary_length(shared_text)
            ).cast(pa.int64())
            passthrough = batch.drop_columns("text")
            yield pa.record_batch(
                [*passthrough.columns, n_bytes, *stats.flatten()],
                [*passthrough.column_names, *_METRIC_COLUMNS],
            )

    metrics_ddl = ", ".join(f"{name} bigint" for name in _METRIC_COLUMNS)
    return sections.mapInArrow(
        count_batches, f"{sections.drop('text').schema.toDDL()}, {metrics_ddl}"
    )


def _compute_token_stats(
    batch: pa.RecordBatch, vocabulary: Vocabulary, chunking: ChunkingConfig
) -> pa.StructArray:
    """Compute token stats per section. Single-chunk texts need no splicing or offsets, so they are batch-encoded."""
    is_whole_text = pc.and_(pc.equal(batch["section"], 0), batch["is_last"])
    is_single_chunk = pc.and_(
        is_whole_text,
        pc.less_equal(pc.utf8_length(batch["text"]), chunking.size + chunking.overlap),
    )
    single_chunk_stats = map(
        TokenStats, vocabulary.count(batch["text"].filter(is_single_chunk))
    )
    spliced_stats = (
        count_section_tokens(
            row["text"], row["section"] == 0, row["is_last"], vocabulary, chunking
        )
        for row in batch.filter(pc.invert(is_single_chunk)).to_pylist()
    )
    return pa.array(
        [
            next(single_chunk_stats if is_single else spliced_stats)
            for is_single in is_single_chunk.to_pylist()
        ],
        _TOKEN_STATS_TYPE,
    )


def count_section_tokens(
    text: str,
    is_first: bool,
    is_last: bool,
    vocabulary: Vocabulary,
    chunking: ChunkingConfig,
) -> TokenStats | None:
    """Count the tokens that the section ``text`` contributes to its document.

    Unless ``is_first`` is set, its first chunk has already been counted with the previous section. Returns ``None`` if
    the section cannot be spliced within its own bounds, which never happens for a whole document (both ``is_first``
    and ``is_last``).
    """
    chunk_len = chunking.size + chunking.overlap
    left = _encode_chunk(vocabulary, text, 0, chunk_len)
    n_splices = 0
    n_widenings = 0
    boundary = None
    n_tokens = len(left.tokens) if is_first else 0
    # The previous splice depends on this many leading tokens, so re-encoding with a wider overlap must not change them.
    n_fixed = 0 if is_first else np.count_nonzero(left.tokens[:, 1] < chunking.size)
    for start in range(chunking.size, len(text) - chunking.overlap, chunking.size):
        right = _encode_chunk(vocabulary, text, start, start + chunk_len)
        while (
            not (
                boundary := find_stable_boundary(
                    left, right, start + chunking.size, vocabulary.guard
                )
            )
            and left.end < right.end
        ):
            core_end = left.start + chunking.size
            widened = _encode_chunk(
                vocabulary,
                text,
                left.start,
                core_end + OVERLAP_GROWTH_FACTOR * (left.end - core_end),
            )
            if not np.array_equal(widened.tokens[:n_fixed], left.tokens[:n_fixed]):
                coarser_chunking = replace(
                    chunking,
                    size=OVERLAP_GROWTH_FACTOR * chunking.size,
                    overlap=OVERLAP_GROWTH_FACTOR * chunking.overlap,
                )
                return (
                    count_section_tokens(
                        text, is_first, is_last, vocabulary, coarser_chunking
                    )
                    if is_first and is_last
                    else None
                )
            n_tokens = n_tokens + len(widened.tokens) - len(left.tokens)
            n_widenings = n_widenings + 1
            left = widened
        if boundary:
            n_kept, n_fixed = boundary
            n_tokens += len(right.tokens) - n_fixed - (len(left.tokens) - n_kept)
            n_splices, left = n_splices + 1, right
    return TokenStats(n_tokens, n_splices, n_widenings) if boundary or is_last else None


def find_stable_boundary(
    left: Chunk, right: Chunk, max_offset: int, guard: int
) -> tuple[int, int] | None:
    """Return each chunk's token count before the first stable boundary up to ``max_offset``, or ``None``."""
    offsets, left_idx, right_idx = np.intersect1d(
        left.tokens[left.edges, 1], right.tokens[right.edges, 1], return_indices=True
    )
    is_safe = (offsets >= right.start + guard) & (
        offsets <= min(max_offset, left.end - guard)
    )
    offsets = offsets[is_safe]
    left_idx = left.edges[left_idx[is_safe]]
    right_idx = right.edges[right_idx[is_safe]]
    window_ends = np.searchsorted(offsets, offsets + guard)
    for start, end in enumerate(window_ends[window_ends < len(offsets)]):
        if np.array_equal(
            left.tokens[left_idx[start] : left_idx[end]],
            right.tokens[right_idx[start] : right_idx[end]],
        ):
            return int(left_idx[end]), int(right_idx[end])
    return None


def _encode_chunk(vocabulary: Vocabulary, text: str, start: int, end: int) -> Chunk:
    ids, offsets, is_word_start = vocabulary.encode(text[start:end])
    spans = start + offsets
    # Tokens that share the bytes of one character cannot be split apart.
    is_char_boundary = (spans[1:, 0] >= spans[:-1, 1]) & (spans[1:, 0] > spans[:-1, 0])
    edges = 1 + np.flatnonzero(
        is_char_boundary & (is_word_start[1:] | vocabulary.cuts_within_words)
    )
    return Chunk(
        start,
        min(end, len(text)),
        np.column_stack([np.array(ids, np.int64), spans, is_word_start]),
        edges,
    )


def _pairs(offsets: list[tuple[int, int]]) -> np.ndarray:
    return np.fromiter(
        chain.from_iterable(offsets), np.int64, 2 * len(offsets)
    ).reshape(-1, 2)


class JsonVocabulary:
    """Wraps a ``tokenizers`` JSON file, which is read at construction and parsed once per worker."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._remembering = Encoder(path, end_id=0)

    def count(self, texts: pa.Array) -> list[int]:
        """Return the token count of each short text. Cached words are not tokenized again."""
        return (self._remembering.encode(texts)[1] - 1).tolist() if len(texts) else []

    def encode(self, text: str) -> Encoding:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return (
            encoding.ids,
            _pairs(encoding.offsets),
            np.diff(encoding.word_ids, prepend=-1) != 0,
        )

    @cached_property
    def guard(self) -> int:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return LOOKAHEAD + max(
            (len(token.content) for token in added_tokens), default=0
        )

    @cached_property
    def cuts_within_words(self) -> bool:
        model = self._tokenizer.model
        return (
            isinstance(model, BPE)
            and not model.ignore_merges
            and self._tokenizer.normalizer is None
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Avoid oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class ByteLevelVocabulary(JsonVocabulary):
    """A plain byte-level BPE whose tokens concatenate to the input, so offsets can be derived from token lengths.

    Word starts need not be compared: the pre-tokenizer pattern determines them from fewer than ``LOOKAHEAD`` characters
    on either side.
    """

    @staticmethod
    def fits(tokenizer: Tokenizer) -> bool:
        model = tokenizer.model
        pre_tokenizer = tokenizer.pre_tokenizer
        if (
            not (isinstance(model, BPE) and isinstance(pre_tokenizer, ByteLevel))
            or tokenizer.normalizer is not None
        ):
            return False
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        has_match_options = any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        adds_affixes = (
            pre_tokenizer.add_prefix_space
            or model.end_of_word_suffix
            or model.continuing_subword_prefix
        )
        return not (has_match_options or adds_affixes) and None not in map(
            tokenizer.token_to_id, ByteLevel.alphabet()
        )

    def encode(self, text: str) -> Encoding:
        ids = self._remembering.encode(pa.array([text]))[0][:-1]
        byte_offsets = counts_to_offsets(self._n_bytes[ids])
        # In UTF-8, every byte starts a character except continuation bytes, which begin with the bits 10.
        cum_chars = np.cumsum(np.frombuffer(text.encode(), np.uint8) >> 6 != 0b10)
        return (
            ids,
            np.column_stack(
                [cum_chars[byte_offsets[:-1]] - 1, cum_chars[byte_offsets[1:] - 1]]
            ),
            np.zeros(len(ids), bool),
        )

    @cached_property
    def _n_bytes(self) -> np.ndarray:
        sizes = {id_: len(token) for token, id_ in self._tokenizer.get_vocab().items()}
        sizes |= {
            id_: len(token.content.encode())
            for id_, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        return np.array([sizes.get(id_, 0) for id_ in range(max(sizes) + 1)])


class SentencePieceVocabulary:
    """Wraps a ``sentencepiece`` model file with the same interface as :class:`JsonVocabulary`."""

    guard = 2 * LOOKAHEAD
    cuts_within_words = False

    def __init__(self, path: str):
        self._definition = Path(path).read_bytes()

    def count(self, texts: pa.Array) -> list[int]:
        return [len(self._processor.encode(text)) for text in texts.to_pylist()]

    def encode(self, text: str) -> Encoding:
        encoding = self._processor.encode(text, return_type="offset_mapping")
        adjacent_pieces = zip(["", *encoding["pieces"]], encoding["pieces"])
        is_word_start = (
            piece.startswith(_SENTENCEPIECE_SPACE)
            and not prev.endswith(_SENTENCEPIECE_SPACE)
            for prev, piece in adjacent_pieces
        )
        return (
            encoding["ids"],
            _pairs(encoding["offsets"]),
            np.fromiter(is_word_start, bool),
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)


Vocabulary = JsonVocabulary | SentencePieceVocabulary


def load_vocabulary(path: str) -> Vocabulary:
    if str(path).endswith(".model"):
        return SentencePieceVocabulary(path)
    return (
        ByteLevelVocabulary(path)
        if ByteLevelVocabulary.fits(Tokenizer.from_file(str(path)))
        else JsonVocabulary(path)
    )
