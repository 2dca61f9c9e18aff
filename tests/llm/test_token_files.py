"""Tests that token files store the corpus's token IDs losslessly, in order and compactly."""

import json
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.errors import MissingInputError
from shelfcast.llm import queries, stream_vbyte
from shelfcast.llm.queries import WORD_TOKENIZER
from shelfcast.llm.token_files import decode_file, read_token_files, write_token_files
from shelfcast.llm.tokenizing import resolve_tokenizer_path
from tests.comparing import collect_sorted_rows
from tests.llm.made_up_corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text


def write(docs_df, output_dir, **options) -> None:
    write_token_files(
        docs_df, str(output_dir), resolve_tokenizer_path(WORD_TOKENIZER), 2, **options
    )


def build_expected_rows(rows, library_ids) -> list[tuple]:
    expected, offset = [], 0
    for doc_id, text in rows:
        ids = [*library_ids(WORD_TOKENIZER, text), 2]
        expected.append((doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    return expected


def test_stream_vbyte_matches_known_encoding_and_rejects_truncated_data():
    control, data = stream_vbyte.encode(np.array([1, 256, 65_536, 2**32 - 1, 255]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [1, 0, 1, 0, 0, 1, 255, 255, 255, 255, 255]
    with pytest.raises(ValueError, match="control bytes"):
        stream_vbyte.decode(control, data[:-1], 5)


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 70_000)))
def test_stream_vbyte_round_trips(values):
    encoded = stream_vbyte.encode(np.array(values, np.uint32))
    assert stream_vbyte.decode(*encoded, len(values)).tolist() == values


@pytest.mark.usefixtures("many_partitions")
def test_files_round_trip_in_doc_id_order(
    spark, docs, library_ids, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfcast.llm.token_files.BLOCK_TOKENS", 200)
    texts = EDGE_CASE_TEXTS + [generate_text(seed, 60) for seed in range(60)]
    output_dir = tmp_path / "a corpus"
    write(docs(texts), output_dir, file_tokens=500)
    expected = build_expected_rows(enumerate(texts), library_ids)
    assert collect_sorted_rows(read_token_files(spark, str(output_dir))) == expected

    decoded_files = [
        list(decode_file(path.read_bytes()))
        for path in sorted(output_dir.glob("*.bin"))
    ]
    doc_ids_per_file = [
        [doc_id for _, ids, _ in blocks for doc_id in ids.to_pylist()]
        for blocks in decoded_files
    ]
    assert (
        sum(doc_ids_per_file, []) == [*range(len(texts))]
        and max(map(len, decoded_files)) > 1
    )
    for blocks, ids in zip(decoded_files, doc_ids_per_file, strict=True):
        assert len(ids) == 1 or sum(len(ranks.values) for *_, ranks in blocks) <= 500
    counts = Counter(
        np.frombuffer(b"".join(row[3] for row in expected), "<u4").tolist()
    )
    metadata = json.loads((output_dir / "dataset.json").read_text())
    assert metadata["ids_by_rank"] == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    assert (
        sum(path.stat().st_size for path in output_dir.glob("*.bin"))
        < 1.5 * metadata["n_tokens"]
    )


def test_rows_with_null_and_duplicate_ids_are_written(
    spark, frame, library_ids, tmp_path
):
    rows = [(None, "first"), (-4, None), (7, "twice"), (7, "twice")]
    write(
        frame(
            f"{DOCS_SCHEMA}, ids int, origin string", [(*row, 1, "x") for row in rows]
        ),
        tmp_path,
    )
    assert collect_sorted_rows(
        read_token_files(spark, str(tmp_path))
    ) == build_expected_rows(rows, library_ids)


def test_empty_corpus_round_trips(spark, docs, tmp_path):
    write(docs([]), tmp_path)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_rejects_overwrites_and_uncommitted_or_incomplete_datasets(
    spark, docs, tmp_path
):
    with pytest.raises(MissingInputError, match="finished"):
        read_token_files(spark, str(tmp_path))
    write(docs(["a"]), tmp_path)
    with pytest.raises(FileExistsError):
        write(docs(["b"]), tmp_path)
    (token_file,) = tmp_path.glob("*.bin")
    with pytest.raises(ValueError, match="whole token file"):
        list(decode_file(token_file.read_bytes()[:-1]))
    token_file.unlink()
    with pytest.raises(MissingInputError, match="0 of 1"):
        read_token_files(spark, str(tmp_path))


def test_query_indexes_every_document(spark, sample_dir, library_ids):
    rows = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet").select("doc_id", "text")
    )
    expected = [
        (*row[:3], zlib.crc32(row[3])) for row in build_expected_rows(rows, library_ids)
    ]
    assert collect_sorted_rows(queries.token_file_index(spark, sample_dir)) == expected
