import numpy as np
import pyarrow as pa
import pytest
from corpora import EDGE_CASE_TEXTS, collect_by_id, documents, collect_doc_ids, prose
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from seedcast.functions.arrow import get_byte_buffers
from seedcast.llm import jobs, piece_codec, words
from seedcast.llm.suffix_array import find_patterns
from seedcast.llm.vocabularies import PIECE_MODEL, read_vocabulary
from seedcast.operators.bounded import local_frame


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_vocabulary(None, PIECE_MODEL))


@pytest.fixture(scope="module")
def codec():
    return piece_codec.PieceCodec(read_vocabulary(None, PIECE_MODEL))


@given(
    st.text("a\x00", max_size=80),
    st.lists(st.text("a\x00", max_size=22), min_size=1, max_size=8),
    st.data(),
)
def test_suffix_array_matches_naive_search(text, patterns, data):
    patterns += [
        text[data.draw(st.integers(0, 40)) :][:length] for length in (8, 9, 12, 13, 30)
    ]
    terminated_bytes = np.frombuffer(text.encode() + b"\xff", np.uint8)
    matches = find_patterns(
        terminated_bytes, np.arange(len(text)), *get_byte_buffers(pa.array(patterns))
    )
    nonempty_patterns = [
        (pattern_id, pattern) for pattern_id, pattern in enumerate(patterns) if pattern
    ]
    expected = [
        (offset, pattern_id)
        for offset in range(len(text))
        for pattern_id, pattern in nonempty_patterns
        if text.startswith(pattern, offset)
    ]
    assert sorted(zip(*matches)) == expected


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8", exclude_characters="▁"))
        | st.text("  aeinrst-=\n"),
        min_size=1,
    )
)
def test_encoding_matches_sentencepiece_and_round_trips(codec, library, texts):
    ids = codec.encoder()(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert codec.decode(ids).to_pylist() == texts


def test_token_ids_are_stable_across_cache_resets(codec, library, monkeypatch):
    monkeypatch.setattr(words, "MEMO_BYTES", 3000)
    encode = codec.encoder()
    for text in (prose(seed % 4) for seed in range(9)):
        assert encode(pa.array([text])).to_pylist() == [library.encode(text)]


def test_edge_case_texts_round_trip(spark, library):
    texts = [*EDGE_CASE_TEXTS, "a ▁ mark▁"]
    encoded_df = piece_codec.encode(documents(spark, texts))
    rows = collect_by_id(encoded_df)
    decoded = collect_by_id(piece_codec.decode(encoded_df))
    assert [rows[i].ids for i in range(len(EDGE_CASE_TEXTS))] == library.encode(
        [text or "" for text in EDGE_CASE_TEXTS]
    )
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows.values())
    assert [decoded[i].text for i in range(len(texts))] == [
        text or "" for text in texts
    ]


def test_invalid_token_ids_decode_to_replacement_character(spark, library):
    word_id = library.piece_to_id("▁seed")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, word_id, 2],
        [word_id, None],
        [word_id, -5, 10**6],
        [word_id, lead_byte_id],
    ]
    decoded = collect_by_id(
        piece_codec.decode(
            local_frame(spark, enumerate(id_lists), "doc_id bigint, ids array<int>")
        )
    )
    assert [decoded[i].text for i in range(6)] == [
        "",
        "",
        "seed",
        "seed�",
        "seed��",
        "seed�",
    ]


def test_preserves_null_and_duplicate_ids_and_handles_empty_input(spark):
    assert collect_doc_ids(
        piece_codec.encode(documents(spark, [(1, "a"), (1, "a"), (None, "b")]))
    ) == [1, 1, None]
    assert piece_codec.decode(piece_codec.encode(documents(spark, []))).collect() == []


def test_job_matches_sentencepiece(spark, medium_dir, library):
    rows = collect_by_id(jobs.encode_pieces(spark, medium_dir))
    docs = jobs.read_table(spark, medium_dir, "documents").collect()
    assert {doc_id: row.ids for doc_id, row in rows.items()} == {
        doc.doc_id: library.encode(doc.text) for doc in docs
    }
