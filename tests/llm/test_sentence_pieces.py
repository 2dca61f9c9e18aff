"""Tests for BPE-dropout against sentencepiece and a reference encoder that applies one merge at a time."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shelfcast.llm import queries
from shelfcast.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from shelfcast.llm.texts import GOLDEN_RATIO_64, mix64
from shelfcast.llm.tokenizing import read_tokenizer, resolve_tokenizer_path
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.made_up_corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text

TEXT_STRATEGY = st.text(" \nthein.é日", max_size=90) | st.text(max_size=20)
TEXT_LIST_STRATEGY = st.lists(TEXT_STRATEGY, min_size=1, max_size=5)


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def model(path) -> PieceModel:
    return PieceModel(read_tokenizer(path))


@pytest.fixture(scope="module")
def library(path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def encode(model, texts, dropout, key=0) -> list[list[int]]:
    keys = np.full(len(texts), key, np.uint64)
    return model.encode(texts, keys, dropout).to_list_array().to_pylist()


def reference_dropout_encode(
    processor, text: str, key: int, dropout: float
) -> list[int]:
    symbols = list(enumerate(f" {text}".replace(" ", "▁")))
    while True:
        merge_candidates = []
        for index, (position, left) in enumerate(symbols[:-1]):
            piece_id = processor.piece_to_id(left + symbols[index + 1][1])
            state = (key + ((position << 32) + piece_id) * int(GOLDEN_RATIO_64)) % 2**64
            if piece_id and mix64(np.array([state], np.uint64))[0] / 2**64 >= dropout:
                merge_candidates.append(
                    (-processor.get_score(piece_id), index, position, piece_id)
                )
        if not merge_candidates:
            return [processor.piece_to_id(symbol) for _, symbol in symbols]
        _, index, position, piece_id = min(merge_candidates)
        symbols[index : index + 2] = [(position, processor.id_to_piece(piece_id))]


@settings(deadline=None)
@given(texts=TEXT_LIST_STRATEGY)
def test_ids_match_sentencepiece_without_dropout(model, library, texts):
    texts = [text.replace("▁", "") for text in texts]
    assert encode(model, texts, 0.0) == library.encode(texts)


@settings(deadline=None)
@given(texts=TEXT_LIST_STRATEGY, dropout=st.floats(0, 1))
def test_sentencepiece_decodes_losslessly_at_any_dropout_rate(
    model, library, texts, dropout
):
    assert [
        library.decode(ids) if ids else "" for ids in encode(model, texts, dropout)
    ] == texts


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_dropout_matches_reference_encoder(model, library, dropout):
    texts = [
        generate_text(1, 30),
        "internationalization   rocks",
        "abracadabra" * 12,
        "=" * 90,
    ]
    expected = [reference_dropout_encode(library, text, 77, dropout) for text in texts]
    assert encode(model, texts, dropout, key=77) == expected


def test_edge_case_texts_round_trip(docs, path, library):
    encoded_df = encode_pieces(docs(EDGE_CASE_TEXTS), path, dropout=0.3)
    decoded_df = decode_pieces(encoded_df.drop("text"), path).select(
        "doc_id", "text", "lossless"
    )
    assert collect_sorted_rows(decoded_df) == [
        (index, text or "", True) for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    for row in encode_pieces(docs(EDGE_CASE_TEXTS), path, dropout=0).collect():
        assert row.ids == library.encode(row.text or "") or "▁" in row.text


def test_pieces_vary_by_seed_and_document_but_not_by_partitioning(frame, path):
    rows = [(doc_id, generate_text(0, 100), "old") for doc_id in (None, 1, 2, 2)]
    df = frame(f"{DOCS_SCHEMA}, ids string", rows)
    baseline, repartitioned = (
        collect_sorted_rows(encode_pieces(input_df, path))
        for input_df in (df, df.repartition(3))
    )
    reseeded = collect_sorted_rows(encode_pieces(df, path, seed=1))
    assert (
        baseline == repartitioned
        and len({tuple(row[2]) for row in baseline + reseeded}) == 6
    )
    assert "Exchange" not in get_physical_plan(encode_pieces(df, path))


def test_decode_handles_invalid_ids(frame, path):
    # Deliberately invalid IDs: out of range, null, and a truncated UTF-8 sequence.
    rows = [(0, None), (1, [1, 272, 2]), (2, [272, 10**6, None]), (3, [3 + 0xC3])]
    decoded_rows = collect_sorted_rows(
        decode_pieces(frame("doc_id long, ids array<int>", rows), path).drop("ids")
    )
    assert [text for _, text in decoded_rows] == ["", "the", "the ⁇  ⁇ ", "�"]


def test_query_is_lossless_for_every_document(spark, sample_dir):
    lossless_df = queries.dropout_pieces(spark, sample_dir).filter(
        "lossless and n_pieces = size(ids)"
    )
    assert (
        lossless_df.count()
        == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )
