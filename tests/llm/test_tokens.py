"""Test the caching encoder, token store and sequence packing against full-text tokenization."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer, pre_tokenizers

from gleanery.llm import tokens
from gleanery.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
    plan_layouts,
)
from gleanery.llm.queries import packing_report, token_store_round_trip
from gleanery.llm.token_store import read_token_store, write_token_store
from gleanery.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    get_sample_dir,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_rows

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"


@cache
def tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name, text, eos_id):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def encode_all(encoder, texts):
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])]


@pytest.mark.parametrize("name", [BYTES, WORDS])
@pytest.mark.parametrize("room", [900, tokens.MAX_REMEMBERED_WORDS])
def test_cached_encoding_matches_full_text_encoding(name, room, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", room)
    rng = random.Random(2)
    encoder = Encoder(resolve_tokenizer_path(name), 7)
    fragments = [
        *"abs  \n\n..,,'\t\r1É😀Σİ\0\x1c\x85\xa0\u0301   \u3000",
        "'ll",
        "<|endoftext|>",
        "longer" * 4,
    ]
    for _ in range(12):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)
        ]
        assert encode_all(encoder, texts) == [
            reference_token_ids(name, text, 7) for text in texts
        ]
    assert encode_all(encoder, ["", ""]) == [[7], [7]]


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    prefix_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTES))
    prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    prefix_tokenizer.save(path := str(tmp_path / "prefixed.json"))
    assert encode_all(Encoder(path, 0), ["one, two.\nthree"]) == [
        [*prefix_tokenizer.encode("one, two.\nthree").ids, 0]
    ]


def test_store_round_trips_all_documents_in_order(spark):
    expected, start = [], 0
    for row in sorted(read_sample_rows()):
        ids = reference_token_ids(BYTES, row.text, 0)
        expected.append((row.doc_id, start, len(ids), zlib.crc32(packed(ids))))
        start += len(ids)
    assert_same_rows(token_store_round_trip(spark, get_sample_dir()), expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_stores_edge_case_rows_contiguously_with_null_ids_last(
    spark, configure, tmp_path, rows
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_token_store(
        documents(spark, rows), f"{tmp_path}/store", resolve_tokenizer_path(BYTES), 0
    )
    stored = collect_rows(read_token_store(spark, f"{tmp_path}/store").orderBy("start"))

    assert_same_rows(
        [(row.doc_id, row.ids) for row in stored],
        [(row[0], reference_token_ids(BYTES, row[1], 0)) for row in rows],
    )
    assert [row.doc_id for row in stored] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.start for row in stored] == np.cumsum(
        [0, *(row.n_tokens for row in stored)]
    )[:-1].tolist()


def test_orc_files_have_multiple_stripes_and_lookups_use_bloom_filters(spark, tmp_path):
    docs_df = spark.range(6000, numPartitions=2).selectExpr(
        "2 * id AS doc_id", "sha2(string(id), 512) AS text"
    )
    write_token_store(
        docs_df,
        f"{tmp_path}/store",
        resolve_tokenizer_path(BYTES),
        0,
        stripe_bytes=2**16,
    )
    assert all(
        orc.ORCFile(path).nstripes > 1
        for path in tmp_path.glob("store/documents/*.orc")
    )

    def count_scanned_rows(doc_id):
        lookup_df = spark.read.orc(f"{tmp_path}/store/documents").where(
            f"doc_id = {doc_id}"
        )
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(5000) <= 1000
    assert count_scanned_rows(5001) == 0


def test_does_not_overwrite_existing_store(spark, tmp_path):
    write_token_store(
        documents(spark, [(1, "a")]), str(tmp_path), resolve_tokenizer_path(BYTES), 0
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_store(
            documents(spark, [(2, "b")]),
            str(tmp_path),
            resolve_tokenizer_path(BYTES),
            0,
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 2, 3, 7, 10**12]), min_size=1, max_size=40)
)
def test_layouts_use_each_piece_once_within_capacity(counts):
    used_counts = Counter()
    for lengths, n_sequences in plan_layouts(np.array([0, *counts])):
        assert n_sequences > 0 and 0 < sum(
            length * n for length, n in lengths.items()
        ) <= len(counts)
        used_counts.update({length: n * n_sequences for length, n in lengths.items()})
    assert used_counts == Counter(dict(enumerate(counts, 1)))


def test_exact_complements_use_fewer_sequences_than_best_fit():
    lengths = Counter({51: 6, 27: 6, 26: 6, 23: 12})
    assert sum(n for _, n in best_fit_decreasing(lengths, 100)) == 11
    assert (
        sum(
            n
            for _, n in plan_layouts(
                np.bincount(list(lengths.elements()), minlength=101)
            )
        )
        == 9
    )


def test_falls_back_to_best_fit_when_complement_has_too_few_pieces():
    layouts = plan_layouts(np.bincount([12, 4, 5, 3, 11, 7], minlength=21))
    assert [sorted(lengths.elements()) for lengths, _ in layouts] == [
        [3, 5, 12],
        [7, 11],
        [4],
    ]


def test_packs_sample_into_minimum_number_of_sequences(spark):
    pieces = collect_rows(packing_report(spark, get_sample_dir()))
    expected = []
    for row in read_sample_rows():
        ids = reference_token_ids(WORDS, row.text, 1)
        for piece, start in enumerate(range(0, len(ids), 4096)):
            piece_ids = ids[start : start + 4096]
            expected.append(
                (
                    row.doc_id,
                    piece,
                    start,
                    len(piece_ids),
                    zlib.crc32(packed(piece_ids)),
                )
            )
    assert_same_rows([piece[:5] for piece in pieces], expected)

    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 4096
    assert len(sequence_lengths) == math.ceil(sum(sequence_lengths.values()) / 4096)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, [(1, generate_text(1, 5))] * 500, []])
def test_packs_edge_case_and_duplicate_rows_without_token_loss(spark, rows):
    pieces_df = pack_documents(
        documents(spark, rows), resolve_tokenizer_path(WORDS), 1, capacity=128
    )
    actual = []
    for sequence in collect_rows(assemble_sequences(pieces_df)):
        assert len(sequence.ids) <= 4 * 128
        actual += zip(
            sequence.doc_ids,
            map(
                packed,
                np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:]),
            ),
        )
    encoded_docs = [(row[0], reference_token_ids(WORDS, row[1], 1)) for row in rows]
    assert_same_rows(
        actual,
        [
            (doc_id, packed(ids[start : start + 128]))
            for doc_id, ids in encoded_docs
            for start in range(0, len(ids), 128)
        ],
    )
