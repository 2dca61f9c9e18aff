"""Tests that cached tokenization and vectorized BPE merging match the tokenizers library on full texts."""

import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.errors import MissingInputError
from shelfcast.llm import queries
from shelfcast.llm.pair_table import PairHashTable
from shelfcast.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from shelfcast.llm.token_counts import (
    VectorizedBpeMerger,
    count_tokens,
    merging_encoder,
)
from shelfcast.llm.tokenizing import (
    ChunkCache,
    library_encoder,
    read_tokenizer,
    resolve_tokenizer_path,
    build_word_boundaries,
)
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.made_up_corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text

FRAGMENTS = [
    *" \n\t\r\u00a0\u2028\x85'sdé\u0301ßΣ<|.1日",
    "  ",
    "the",
    "'re",
    "aa",
    "<|endoftext|>",
]


def load_tokenizer_spec(name: str) -> bytes:
    return read_tokenizer(resolve_tokenizer_path(name))


@pytest.mark.parametrize("build", [library_encoder, merging_encoder])
@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_ids_match_tokenizers_library(library_ids, build, name):
    encoder = build(load_tokenizer_spec(name))

    def assert_matches_library(texts):
        expected = [library_ids(name, text) for text in texts]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected
        assert encoder.count(pa.array(texts)).tolist() == [len(ids) for ids in expected]

    assert_matches_library(
        [text or "" for text in EDGE_CASE_TEXTS] + [generate_text(1, 3000)]
    )
    assert_matches_library(["ends in\n\n", "the next text"])
    words = np.random.default_rng(0).integers(0x41, 0x530, (20_000, 3))
    assert_matches_library([" ".join("".join(map(chr, word)) for word in words)])
    text_strategy = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map(
        "".join
    ) | st.text(max_size=20)
    settings(max_examples=300, deadline=None)(
        given(st.lists(text_strategy, min_size=1))(assert_matches_library)
    )()


def test_cache_eviction_does_not_change_results(library_ids):
    spec = load_tokenizer_spec(BYTE_TOKENIZER)
    cache = ChunkCache(
        VectorizedBpeMerger(spec).encode,
        build_word_boundaries(json.loads(spec)),
        max_bytes=500,
    )
    for text in (generate_text(seed, 200) for seed in range(5)):
        assert cache.encode(pa.array([text])).values.tolist() == library_ids(
            BYTE_TOKENIZER, text
        )


def test_texts_are_not_split_for_unsupported_pre_tokenizer():
    spec = json.loads(load_tokenizer_spec(BYTE_TOKENIZER))
    assert np.any(build_word_boundaries(spec)) and np.any(
        build_word_boundaries(json.loads(load_tokenizer_spec(WORD_TOKENIZER)))
    )
    spec["pre_tokenizer"]["add_prefix_space"] = True
    assert not np.any(build_word_boundaries(spec))


def test_pair_hash_table_returns_stored_value_or_default():
    left, right = np.random.default_rng(0).integers(0, 300, (2, 20_000))
    entries = {
        pair: index
        for index, pair in enumerate(zip(left[::2], right[::2], strict=True))
    }
    expected = [entries.get(pair, -7) for pair in zip(left, right, strict=True)]
    assert PairHashTable(entries, -7).get(left, right).tolist() == expected


def test_count_tokens_handles_edge_case_texts(docs, library_ids):
    counts_df = count_tokens(
        docs(EDGE_CASE_TEXTS), resolve_tokenizer_path(BYTE_TOKENIZER), limit=1
    ).drop("text")
    expected_counts = [
        len(library_ids(BYTE_TOKENIZER, text)) for text in EDGE_CASE_TEXTS
    ]
    assert collect_sorted_rows(counts_df) == [
        (
            index,
            len((text or "").encode()),
            expected_counts[index],
            expected_counts[index] > 1,
        )
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_count_tokens_overwrites_colliding_columns_and_keeps_duplicate_rows(frame):
    rows = [(None, "a b", "old", "x"), (None, "a b", "old", "x")]
    df = frame(f"{DOCS_SCHEMA}, n_tokens string, note string", rows)
    counts_df = count_tokens(df, resolve_tokenizer_path(BYTE_TOKENIZER))
    assert collect_sorted_rows(counts_df) == [(None, "a b", 2, "x", 3, False)] * 2
    assert "Exchange" not in get_physical_plan(counts_df)
    assert (
        count_tokens(df.limit(0), resolve_tokenizer_path(BYTE_TOKENIZER)).collect()
        == []
    )


def test_rejects_unsupported_or_missing_tokenizer(docs, tmp_path):
    spec = json.loads(load_tokenizer_spec(BYTE_TOKENIZER))
    spec["model"]["ignore_merges"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="not a plain"):
        count_tokens(docs(["a"]), str(tmp_path / "other.json"))
    with pytest.raises(MissingInputError):
        count_tokens(docs(["a"]), str(tmp_path / "missing.json"))


def test_query_counts_tokens_for_every_document(spark, sample_dir, library_ids):
    rows = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet").select("doc_id", "text")
    )
    expected_counts = {
        doc_id: len(library_ids(BYTE_TOKENIZER, text)) for doc_id, text in rows
    }
    assert collect_sorted_rows(queries.token_counts(spark, sample_dir)) == [
        (
            doc_id,
            len(text.encode()),
            expected_counts[doc_id],
            expected_counts[doc_id] > 512,
        )
        for doc_id, text in rows
    ]
