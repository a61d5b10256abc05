"""Compare chunked token counts with full-text tokenization. All test text is synthetic."""

import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE

from gleanery.llm.queries import token_count_report
from gleanery.llm.token_counts import (
    ByteLevelVocabulary,
    ChunkingConfig,
    count_section_tokens,
    count_tokens,
    load_vocabulary,
)
from gleanery.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    get_sample_dir,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_rows

BYTES, WORDS, PIECES = FILES = (
    "byte_bpe_50k.json",
    "word_bpe_49k.json",
    "piece_bpe_32k.model",
)
FRAGMENTS = [
    *"a ab the 's ' 'll 1 . = é é 中 😀 Σ <|endoftext|> <|end".split(),
    " ",
    "\n",
    " ",
    " word",
]
EDGE_CASE_TEXTS = [
    "b" + "a" * 3000 + " end",
    "x" + " " * 1501 + "<|endoftext|>" + "\n" * 1502 + "y",
    "<|endoftext|>" * 200,
    "'s'll're" * 400,
    "7" + "0" * 2500,
    "😀中" * 900,
    "".join(random.Random(1).choices("acgt", k=3000)),
    f"{generate_text(1, 150)} {'=' * 1001} {generate_text(2, 150)}",
]


@cache
def whole_count(name):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=resolve_tokenizer_path(name))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@cache
def vocabulary(name):
    return load_vocabulary(resolve_tokenizer_path(name))


def expected(rows, name=BYTES):
    return [
        (doc_id, len((text or "").encode()), whole_count(name)(text or ""))
        for doc_id, text, *_ in rows
    ]


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=300, deadline=None)
@given(
    repeats=st.lists(
        st.tuples(
            st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 45, 130])
        ),
        max_size=50,
    ),
    size=st.integers(30, 150),
    overlap=st.integers(1, 100),
)
def test_chunked_count_matches_full_text_count(name, repeats, size, overlap):
    text = "".join(fragment * n for fragment, n in repeats)
    assert count_section_tokens(
        text, True, True, vocabulary(name), ChunkingConfig(size, overlap)
    )[0] == whole_count(name)(text)
    assert vocabulary(name).count(pa.array([text, ""])) == [whole_count(name)(text), 0]


def test_offsets_derived_from_token_lengths_match_tokenizer():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTES))
    assert isinstance(vocabulary(BYTES), ByteLevelVocabulary) and not isinstance(
        vocabulary(WORDS), ByteLevelVocabulary
    )
    for text in [
        *EDGE_CASE_TEXTS,
        "",
        "".join(random.Random(2).choices(FRAGMENTS, k=20_000)),
    ]:
        (ids, offsets, _), reference = vocabulary(BYTES).encode(text), tokenizer.encode(
            text, add_special_tokens=False
        )
        assert (
            ids.tolist() == reference.ids
            and list(map(tuple, offsets.tolist())) == reference.offsets
        )


def test_prose_and_long_word_splice_without_widening_overlap():
    for text in (
        generate_text(1, 9000)[:50_000],
        "".join(random.Random(1).choices("acgt", k=50_000)),
    ):
        assert count_section_tokens(
            text, True, True, vocabulary(BYTES), ChunkingConfig()
        ) == (whole_count(BYTES)(text), 6, 0)


def test_overlap_widens_when_chunks_misalign_on_repeated_characters():
    text = f"{generate_text(1, 200)[:900]} {'=' * 700} {generate_text(2, 400)}"
    result = count_section_tokens(
        text, True, True, vocabulary(BYTES), ChunkingConfig(1000, 128)
    )
    assert result == (
        whole_count(BYTES)(text),
        len(range(1000, len(text) - 128, 1000)),
        2,
    )


def test_discards_splice_invalidated_by_wider_encoding(tmp_path):
    # Later letters merge first in this synthetic vocabulary, so every token depends on where its word ends.
    letters = [chr(0x4E00 + i) for i in range(1000)]
    merges = list(zip(letters, letters[1:]))[::-1]
    token_to_id = {
        token: i for i, token in enumerate([*letters, *map("".join, merges)])
    }
    Tokenizer(BPE(token_to_id, merges)).save(path := str(tmp_path / "chain.json"))
    chain_vocab = load_vocabulary(path)
    for n_letters in range(290, 1000, 37):
        result = count_section_tokens(
            "".join(letters[:n_letters]),
            True,
            True,
            chain_vocab,
            ChunkingConfig(100, 40),
        )
        assert result.n_tokens == (n_letters + 1) // 2


@pytest.mark.parametrize("name", FILES)
def test_sums_section_counts_across_tasks(spark, name):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(EDGE_CASE_TEXTS, 10),
        (None, EDGE_CASE_TEXTS[-2]),
        (None, EDGE_CASE_TEXTS[-2]),
        (30, "é" * 400),
    ]
    counts_df = count_tokens(
        documents(spark, rows),
        resolve_tokenizer_path(name),
        ChunkingConfig(200, 96, per_section=3),
    )
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens"), expected(rows, name)
    )


def test_counts_large_document_in_sections(spark):
    text = " ".join([generate_text(1, 5000)] * 40)
    (row,) = collect_rows(
        count_tokens(documents(spark, [(1, text)]), resolve_tokenizer_path(BYTES))
    )
    assert len(text) > ChunkingConfig().size * ChunkingConfig().per_section
    assert row == (*expected([(1, text)])[0], (len(text) - 257) // 8192, 0)


def test_invalid_utf8_counts_as_replacement_characters(spark):
    invalid_utf8_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert_same_rows(
        count_tokens(invalid_utf8_df, resolve_tokenizer_path(BYTES)),
        [(*expected([(1, "a�b")])[0], 0, 0)],
    )


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), resolve_tokenizer_path(BYTES)).isEmpty()


def test_report_covers_all_sample_documents(spark):
    report = collect_rows(token_count_report(spark, get_sample_dir()))
    assert_same_rows(
        [row[:4] for row in report],
        [(*row, row[2] > 512) for row in expected(read_sample_rows())],
    )
    assert any(row.n_splices for row in report)
