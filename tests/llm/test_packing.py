"""Tests that sequence packing keeps all tokens, pads only the end and groups similar documents."""

import itertools
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, least, lit, struct
from tokenizers import Tokenizer

from playstrata.llm import jobs
from playstrata.llm.curve import hilbert_keys
from playstrata.llm.packing import assemble_sequences, pack_documents
from playstrata.llm.ranges import RangePartitioner, with_positions
from playstrata.llm.tokenization import Encoder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    needs_tokenizers,
    make_text,
)

pytestmark = needs_tokenizers


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(jobs.default_tokenizer_path())


def collect_in_sequence_order(pieces):
    return sorted(pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset))


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (8, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


@settings(deadline=None)
@given(
    st.text(st.characters(max_codepoint=0x52F) | st.sampled_from(" \n'st9中\U0001f600"))
)
def test_fast_encoder_matches_reference_tokenizer(encoder, encode, text):
    assert encoder(text).tolist() == encode(text)


def test_encodes_very_long_words_and_whitespace_runs(encoder, encode):
    for text in ("ab" * 100_000, "a" + " " * 300_000 + "b"):
        assert encoder(text).tolist() == encode(text)


def test_encoder_supports_other_tokenizer_types():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(path).encode("Some  TEXT.", add_special_tokens=False).ids
    )
    assert Encoder(path)("Some  TEXT.").tolist() == expected


def test_edge_case_documents_round_trip_through_packing(odd_docs, encode):
    pieces = pack_documents(
        odd_docs, jobs.default_tokenizer_path(), sequence_length=100
    )
    documents, global_offset = [], 0
    for piece in collect_in_sequence_order(pieces):
        assert divmod(global_offset, 100) == (piece.sequence_id, piece.offset)
        assert piece.offset + piece.length <= 100
        if piece.start == 0:
            documents.append((piece.doc_id, piece.doc_tokens, []))
        assert piece.start == len(documents[-1][2])
        documents[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
        global_offset += piece.length
    expected = [(doc_id, [*encode(text), 0]) for doc_id, text in EDGE_CASE_ROWS]
    assert sort_rows(documents) == sort_rows(
        (doc_id, len(ids), ids) for doc_id, ids in expected
    )

    sequences = sorted(assemble_sequences(pieces, 100, padding_id=7).collect())
    token_stream = [token for _, _, ids in documents for token in ids]
    packed_ids = np.frombuffer(b"".join(sequence.ids for sequence in sequences), "<u4")
    assert packed_ids.tolist() == token_stream + [7] * (-len(token_stream) % 100)
    assert {sum(sequence.lengths) for sequence in sequences[:-1]} == {100}


def test_clusters_documents_by_topic_regardless_of_partitioning(spark):
    topics = [
        " ".join(str(1000 * t + n) for n in range(0, 400, 7 + t)) for t in range(6)
    ]
    rows = [(n, f"{topics[n % 6]} " * 8 + make_text(n, 2)) for n in range(240)]
    pieces = collect_in_sequence_order(
        pack_documents(make_corpus(spark, rows), jobs.default_tokenizer_path())
    )
    topic_order = [piece.doc_id % 6 for piece in pieces if piece.start == 0]
    assert np.mean(np.diff(topic_order) == 0) > 0.85
    assert [piece.curve_key for piece in pieces] == sorted(
        piece.curve_key for piece in pieces
    )
    shuffled = make_corpus(spark, rows[::-1]).repartition(3)
    assert (
        collect_in_sequence_order(
            pack_documents(shuffled, jobs.default_tokenizer_path())
        )
        == pieces
    )


def test_skewed_keys_are_split_across_ranges_with_ordered_positions(spark):
    df = spark.range(30_000).withColumn("place", least(col("id") % 300, lit(200)))
    sort_key = struct("place", "id")
    range_sizes = (
        df.groupBy(RangePartitioner(df, sort_key).of(sort_key)).count().collect()
    )
    assert max(size for _, size in range_sizes) < 1500
    positions = with_positions(df, ["place", "id"], lit(2)).toArrow()
    sorted_positions = positions.sort_by([("place", "ascending"), ("id", "ascending")])
    assert sorted_positions["position"].to_pylist() == list(range(0, 60_000, 2))


def test_manifest_has_correct_checksum_for_every_piece(spark, sample_data, encode):
    docs = jobs.read_table(spark, sample_data, "documents").collect()
    token_ids = {doc.doc_id: np.array([*encode(doc.text), 0], "<u4") for doc in docs}
    pieces = jobs.packing_manifest(spark, sample_data).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )


def test_empty_input_returns_no_rows(no_docs):
    assert pack_documents(no_docs, jobs.default_tokenizer_path()).collect() == []
