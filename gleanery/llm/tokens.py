"""Tokenization with the ``tokenizers`` library, using a word cache to avoid re-encoding repeated words.

A BPE tokenizer splits a text into words before applying any merges. Texts are therefore pre-tokenized at the same
boundaries, and each worker caches the ids of the pieces it has seen. The ids are identical to encoding whole texts.
"""

from __future__ import annotations

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gleanery.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    from_binary,
    ranges,
    mix64,
    to_binary,
)
from gleanery.llm.words import read_uint64_prefixes

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_REMEMBERED_WORDS = 3 * 2**19
MAX_CACHED_IDS = 2**23
MAX_CACHED_WORD_BYTES = 23
WORDS_PER_ENCODE_INPUT = 100

# Lookup table for the second-to-last UTF-8 byte of each non-ASCII whitespace character.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
_BYTE_LEVEL_SPACE = "Ġ"
_PROBE_TEXT = (
    "It's  a Trial, isn't it.\n\n\tÉté 12,5.\u00a0 \u3000 naïve... e.g. x.\r\n end "
)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts without special tokens and appends ``end_id`` to each.

    The tokenizer file is read at construction. Broadcast the encoder so that each worker reuses its word cache (at most
    100 MB) across tasks. If splitting a probe text into words changes its ids, the encoder falls back to tokenizing
    whole texts.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts. ``texts`` must not contain nulls."""
        words, word_offsets = (
            _pretokenize(texts)
            if self._encodes_words_alone
            else (texts, np.arange(len(texts) + 1))
        )
        dict_encoded = words.dictionary_encode()
        ids, starts, counts = self._memory.look_up(
            dict_encoded.dictionary, self._ask_about_words
        )
        indices = dict_encoded.indices.to_numpy().astype(np.int64)
        counts = counts[indices]
        bounds = counts_to_offsets(counts)[word_offsets]
        return (
            np.insert(ids[ranges(starts[indices], counts)], bounds[1:], self._end_id),
            np.diff(bounds) + 1,
        )

    def _ask_about_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words. Alphabetic words are concatenated, which halves their cost, then split at boundary tokens."""
        is_alpha = pc.and_(
            pc.starts_with(words, " "),
            pc.utf8_is_alpha(pc.utf8_slice_codeunits(words, 1)),
        )
        alpha_idx, other_idx = (
            np.flatnonzero(is_alpha.to_numpy(zero_copy_only=False) == flag)
            for flag in (True, False)
        )
        if not len(alpha_idx) or not self._encodes_words_alone:
            return self._ask_tokenizer(words)
        data, sizes = from_binary(words.take(alpha_idx), np.uint8)
        concatenated = to_binary(
            data,
            np.add.reduceat(sizes, np.arange(0, len(sizes), WORDS_PER_ENCODE_INPUT)),
        )
        alpha_ids, _ = self._ask_tokenizer(concatenated.view(pa.string()))
        is_word_start, is_word_end = self._word_edges
        starts = np.flatnonzero(
            is_word_start[alpha_ids] | np.roll(is_word_end[alpha_ids], 1)
        )
        if len(starts) != len(alpha_idx) or starts[0]:
            return self._ask_tokenizer(words)

        other_ids, other_counts = self._ask_tokenizer(words.take(other_idx))
        counts = np.concatenate([np.diff(starts, append=len(alpha_ids)), other_counts])
        order = np.argsort(np.concatenate([alpha_idx, other_idx]))
        return (
            np.concatenate([alpha_ids, other_ids])[
                ranges(counts_to_offsets(counts)[order], counts[order])
            ],
            counts[order],
        )

    def _ask_tokenizer(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE), np.fromiter(
            map(len, id_lists), np.int64
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Avoid oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _encodes_words_alone(self) -> bool:
        probe = pa.array([_PROBE_TEXT])
        return np.array_equal(
            self._ask_tokenizer(probe)[0],
            self._ask_tokenizer(_pretokenize(probe)[0])[0],
        )

    @cached_property
    def _word_edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Masks, indexed by id, of the tokens that start a word (leading space) or end one (end-of-word suffix)."""
        n_ids = max(self._tokenizer.get_vocab().values()) + 1
        tokens = [self._tokenizer.id_to_token(id_) or "" for id_ in range(n_ids)]
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if suffix:
            return np.zeros(len(tokens), bool), np.array(
                [token.endswith(suffix) for token in tokens]
            )
        return np.array(
            [token.startswith(_BYTE_LEVEL_SPACE) for token in tokens]
        ), np.zeros(len(tokens), bool)

    @cached_property
    def _memory(self) -> _WordCache:
        return _WordCache()


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of ASCII whitespace, and between a lowercase letter and a period or comma.

    Returns the pieces and an offsets array: the index of each text's first piece, followed by the total piece count.
    """
    data, sizes = from_binary(texts, np.uint8)
    is_space = (data == 32) | (data == 10)
    is_punct = (data == ord(".")) | (data == ord(","))
    is_lower = data - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & (data[:-1] > 32) | is_punct[1:] & is_lower[:-1]
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data > 127)) + 1
    is_boundary[after_multibyte[_IS_UNICODE_SPACE_BYTE[data[after_multibyte - 2]]]] = (
        False
    )
    text_bounds = counts_to_offsets(sizes)
    is_boundary[text_bounds] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1, buffers
    ), np.searchsorted(offsets, text_bounds)


class _WordCache:
    """Fixed-size cache of token ids for short words, keyed by their exact bytes. It is cleared when full."""

    SLOT_BITS = 22

    def __init__(self):
        self._slots = np.zeros(2**self.SLOT_BITS, np.int32)
        # An entry packs the word into three uint64s and the offset and count of its ids into a fourth.
        # Entry 0 is a sentinel that matches no word.
        self._entries = np.empty((MAX_REMEMBERED_WORDS, 4), np.uint64)
        self._entries[0] = 2**64 - 1
        self._ids = np.empty(MAX_CACHED_IDS, TOKEN_ID_DTYPE)
        self._n_entries, self._n_ids = 1, 0

    def look_up(
        self, words: pa.Array, encode
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat id array and each word's start and count within it. Cache misses are passed to ``encode``."""
        data, sizes = from_binary(words, np.uint8)
        padded = np.append(data, np.zeros(24, np.uint8))
        offsets = counts_to_offsets(sizes)[:-1]
        head, middle, tail = (
            read_uint64_prefixes(padded, offsets + skip, sizes - skip)
            for skip in (0, 8, 16)
        )
        tail |= sizes.view(np.uint64) << 56
        slots = (
            mix64(head + mix64(middle + tail * GOLDEN_GAMMA)) >> 64 - self.SLOT_BITS
        ).view(np.int64)
        entries = self._entries.take(self._slots[slots], axis=0)
        is_cacheable = sizes <= MAX_CACHED_WORD_BYTES
        is_hit = (
            is_cacheable
            & (entries[:, 0] == head)
            & (entries[:, 1] == middle)
            & (entries[:, 2] == tail)
        )

        packed_spans = entries[:, 3].view(np.int64)
        counts = np.where(is_hit, packed_spans & 0xFFFF, 0)
        cached_ids = self._ids[ranges(packed_spans >> 16, counts)]
        starts = counts_to_offsets(counts)[:-1]
        misses = np.flatnonzero(~is_hit)
        new_ids, counts[misses] = encode(words.take(misses))
        starts[misses] = len(cached_ids) + counts_to_offsets(counts[misses])[:-1]
        ids = np.concatenate([cached_ids, new_ids])

        misses = misses[is_cacheable[misses]]
        keys = [head[misses], middle[misses], tail[misses]]
        self._remember(
            slots[misses],
            keys,
            ids[ranges(starts[misses], counts[misses])],
            counts[misses],
        )
        return ids, starts, counts

    def _remember(
        self,
        slots: np.ndarray,
        keys: list[np.ndarray],
        ids: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        n_entries = self._n_entries + len(slots)
        n_ids = self._n_ids + len(ids)
        if n_entries > len(self._entries) or n_ids > len(self._ids):
            self._slots[:] = 0
            self._n_entries, self._n_ids = 1, 0
            return
        packed_spans = (self._n_ids + counts_to_offsets(counts)[:-1]) << 16 | counts
        self._entries[self._n_entries : n_entries] = np.column_stack(
            [*keys, packed_spans.view(np.uint64)]
        )
        self._ids[self._n_ids : n_ids] = ids
        self._slots[slots] = np.arange(self._n_entries, n_entries)
        self._n_entries, self._n_ids = n_entries, n_ids
