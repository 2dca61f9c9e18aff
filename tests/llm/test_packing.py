"""Tests that sequence packing places every token exactly once with little padding."""

import itertools
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.packing import (
    solve_subset_sum,
    pack_documents,
    build_padded_sequences,
    plan_windows,
)
from shelfcast.llm.queries import BYTE_TOKENIZER
from shelfcast.llm.tokenizing import resolve_tokenizer_path
from tests.comparing import collect_sorted_rows
from tests.llm.made_up_corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text


def pack(docs_df, **options):
    return pack_documents(docs_df, resolve_tokenizer_path(BYTE_TOKENIZER), 0, **options)


def validate_sequence_lengths(pieces, window: int) -> list[int]:
    """Assert that sequences fit the window with no gaps or overlaps, and return their lengths."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert (
        list(lengths) == list(range(len(lengths))) and max(lengths.values()) <= window
    )
    return list(lengths.values())


@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 5), max_size=4),
    st.integers(0, 60),
)
def test_subset_sum_matches_brute_force(length_counts, capacity):
    choices = itertools.product(*(range(count + 1) for count in length_counts.values()))
    best_total = max(
        total
        for choice in choices
        if (total := np.dot(choice, list(length_counts))) <= capacity
    )
    solution = solve_subset_sum(length_counts, capacity)
    assert sum(length * count for length, count in solution.items()) == best_total
    assert all(count <= length_counts[length] for length, count in solution.items())


def test_finds_optimal_packing_where_first_fit_does_not():
    runs, n_windows = plan_windows({5: 1, 4: 2, 3: 1, 2: 2}, 10, max_slack=9)
    assert n_windows == 2
    assert [(run.remainder, run.size, run.position) for run in runs] == [
        (5, 1, 0),
        (2, 1, 5),
        (3, 1, 7),
        (4, 2, 10),
        (2, 1, 18),
    ]


def test_plan_for_billions_of_documents_is_compact_with_little_padding():
    counts = np.random.default_rng(0).integers(10**6, 10**7, 1023).tolist()
    histogram = dict(zip(range(1, 1024), counts, strict=True)) | {600: 3 * 10**9}
    runs, n_windows = plan_windows(histogram, 1024, 10)
    assert len(runs) < 10_000 and sum(run.size for run in runs) == sum(
        histogram.values()
    )
    assert n_windows * 1024 < 1.001 * sum(length * n for length, n in histogram.items())


@pytest.mark.parametrize("max_slack", [0, 63])
def test_pieces_reconstruct_every_document(
    docs, library_ids, many_partitions, max_slack
):
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(seed, seed) for seed in range(80)]
        + [" a" * 39] * 50
        + [" a" * 63]
    )
    pieces = pack(docs(texts), window=64, max_slack=max_slack).collect()
    lengths = validate_sequence_lengths(pieces, 64)

    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces):
        assert (
            piece.start == len(tokens_by_doc[piece.doc_id])
            and len(piece.ids) == 4 * piece.length
        )
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert list(tokens_by_doc.values()) == [
        [*library_ids(BYTE_TOKENIZER, text), 0] for text in texts
    ]
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)
    if max_slack == 0:
        assert sum(length < 64 for length in lengths) <= 1
    else:
        assert all(piece.start % 64 == 0 for piece in pieces)


def test_null_and_duplicate_rows_are_packed_and_padded(frame):
    df = frame(
        f"{DOCS_SCHEMA}, ids string, row int",
        [(None, " a", "x", 1)] * 2 + [(3, None, "y", 1)],
    )
    (sequence,) = build_padded_sequences(
        pack(df, window=8, max_slack=7), 8, pad_id=70_000
    ).collect()
    assert sequence[:3] == (0, 5, [0, 2, 4])
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        257,
        0,
        257,
        0,
        0,
        *[70_000] * 3,
    ]


def test_empty_input_returns_no_pieces(docs):
    assert pack(docs([])).collect() == []


def test_query_packs_all_tokens_with_little_padding(spark, sample_dir, library_ids):
    rows = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet").select("doc_id", "text")
    )
    tokens_by_doc = {
        doc_id: np.array([*library_ids(BYTE_TOKENIZER, text), 0], "<u4")
        for doc_id, text in rows
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    lengths = validate_sequence_lengths(pieces, 1024)
    assert (
        sum(map(len, tokens_by_doc.values()))
        == sum(lengths)
        > 0.99 * 1024 * len(lengths)
    )
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
