"""Write a corpus as compact binary token files, and read them back.

Token ids are replaced by their frequency rank in the corpus, so the most common take one byte.
A dataset is a folder containing:

- ``tokens-<start>.bin``: consecutive documents; ``start`` is the token count of all earlier files;
- ``dataset.json``: a manifest with the rank-to-id mapping and the totals. It is written last, so
  a folder without it is incomplete.

A file is a sequence of blocks, each holding whole documents. The block layout is little-endian:
a header with the magic bytes, start offset, document count and body size (64 bits each); the
document ids and lengths (64 bits each) and a null flag per document id (one byte each); then the
control bytes and data bytes of all ranks, encoded with :mod:`stream_vbyte`.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import MissingInputError
from shelfcast.llm import stream_vbyte
from shelfcast.llm.manifests import read_manifest, write_manifest
from shelfcast.llm.ragged import RaggedArray, lengths_to_offsets, iter_chunk_ranges
from shelfcast.llm.tokenizing import ID_TYPE, tokenize
from shelfcast.runtime import filesystem
from shelfcast.runtime.bounded import collect_bounded

MAGIC = b"SHELFTK1"
MAX_TOKENS_PER_FILE = 2**25
BLOCK_TOKENS = 2**20
MAX_VOCABULARY = 2**21

_HEADER_FORMAT = "<8sqqq"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = MAX_TOKENS_PER_FILE,
) -> None:
    """Tokenize documents, append ``end_id`` to each and write them in ascending ``doc_id`` order.

    Null ids sort first, and duplicate ids are ordered by text hash. A null text produces only
    ``end_id``. Each file holds at most ``file_tokens`` tokens, or a single longer document. The
    folder must be empty and on a file system that pyarrow can open from every executor.
    """
    spark = docs.sparkSession
    if filesystem.list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    if not 0 <= end_id < MAX_VOCABULARY:
        raise ValueError(f"The end id must be between 0 and {MAX_VOCABULARY - 1}")
    output_dir = filesystem.ensure_directory(spark, folder)
    tokenized_df = tokenize(_sort_by_doc_id(docs), tokenizer_path, end_id)
    ids_by_rank = _ids_by_frequency(tokenized_df)
    ranks_by_id = np.zeros(max(ids_by_rank, default=0) + 1, ID_TYPE)
    ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))
    broadcast_ranks = spark.sparkContext.broadcast(ranks_by_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _blocks(batches, broadcast_ranks.value, min(BLOCK_TOKENS, file_tokens))
        for file_blocks in _group_blocks_into_files(blocks, file_tokens):
            start = file_blocks[0].start
            content = b"".join(block.content for block in file_blocks)
            _write_atomically(f"{output_dir}/tokens-{start:020d}.bin", content)
            n_documents = sum(block.n_documents for block in file_blocks)
            yield pa.record_batch(
                {"documents": [n_documents], "tokens": [file_blocks[-1].end - start]}
            )

    tokens_df = tokenized_df.select("doc_id", "before", "ids")
    file_stats_df = tokens_df.mapInArrow(write_partition, "documents long, tokens long")
    totals = (
        file_stats_df.agg(F.count("*"), F.sum("documents"), F.sum("tokens"))
        .fillna(0)
        .first()
    )
    summary = dict(zip(("n_files", "n_documents", "n_tokens"), totals, strict=True))
    write_manifest(
        spark, f"{folder}/dataset.json", summary | {"ids_by_rank": ids_by_rank}
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of packed little-endian unsigned 32-bit integers.
    """
    manifest = read_manifest(
        spark, f"{folder}/dataset.json", "a finished token data set"
    )
    files_df = spark.read.format("binaryFile").load(folder, pathGlobFilter="*.bin")
    n_files = files_df.count()
    if n_files != manifest["n_files"]:
        raise MissingInputError(
            f"{folder} holds {n_files} of {manifest['n_files']} token files"
        )
    ids_by_rank = spark.sparkContext.broadcast(
        np.array(manifest["ids_by_rank"], ID_TYPE)
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (
            file.as_buffer() for batch in batches for file in batch["content"]
        ):
            for start, doc_ids, ranks in decode_file(content):
                ids = RaggedArray(ids_by_rank.value[ranks.values], ranks.offsets)
                columns = [
                    doc_ids,
                    start + ids.offsets[:-1],
                    ids.lengths,
                    ids.to_binary(),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return files_df.select("content").mapInArrow(decode_partition, schema)


def encode_block(start: int, doc_ids: pa.Array, ranks: RaggedArray) -> bytes:
    """Serialize one block of a token file."""
    sections = (
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        ranks.lengths.astype("<i8"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        *stream_vbyte.encode(ranks.values),
    )
    body = b"".join(section.data for section in sections)
    return struct.pack(_HEADER_FORMAT, MAGIC, start, len(ranks), len(body)) + body


def decode_file(content) -> Iterator[tuple[int, pa.Array, RaggedArray]]:
    """Yield the start offset, document ids and per-document ranks of each block in a file."""
    remaining = np.frombuffer(content, np.uint8)
    while len(remaining):
        magic, start, n_docs, body_size = struct.unpack_from(_HEADER_FORMAT, remaining)
        body, remaining = np.split(
            remaining[struct.calcsize(_HEADER_FORMAT) :], [body_size]
        )
        if magic != MAGIC or len(body) != body_size:
            raise ValueError("Not a whole token file")
        doc_ids, lengths, is_null, encoded = np.split(
            body, [8 * n_docs, 16 * n_docs, 17 * n_docs]
        )
        offsets = lengths_to_offsets(lengths.view("<i8"))
        control, data = np.split(encoded, [stream_vbyte.num_control_bytes(offsets[-1])])
        ranks = RaggedArray(stream_vbyte.decode(control, data, offsets[-1]), offsets)
        yield start, pa.array(
            doc_ids.view("<i8").copy(), mask=is_null.view(bool)
        ), ranks


def _sort_by_doc_id(docs: DataFrame) -> DataFrame:
    """Sort by id. Text hash and input partition break ties, so a skewed id can span many tasks."""
    df = docs.select("doc_id", "text", F.spark_partition_id().alias("origin"))
    sort_keys = ["doc_id", F.xxhash64("text"), "origin"]
    return df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def _ids_by_frequency(tokenized_df: DataFrame) -> list[int]:
    """Return the corpus's token ids by descending frequency, breaking ties by ascending id."""

    def count_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(MAX_VOCABULARY, np.int64)
        for batch in batches:
            ids = RaggedArray.of_binary(batch["ids"], ID_TYPE).values
            for start in range(0, len(ids), BLOCK_TOKENS):
                counts = np.bincount(ids[start : start + BLOCK_TOKENS])
                totals[: len(counts)] += counts
        seen_ids = np.flatnonzero(totals)
        yield pa.record_batch({"id": seen_ids, "n": totals[seen_ids]})

    partial_counts_df = tokenized_df.select("ids").mapInArrow(
        count_token_ids, "id long, n long"
    )
    rows = collect_bounded(
        partial_counts_df.groupBy("id").agg(F.sum("n")), MAX_VOCABULARY, "token ids"
    )
    return [token_id for token_id, _ in sorted(rows, key=lambda row: (-row[1], row[0]))]


class _EncodedBlock(NamedTuple):
    start: int
    end: int
    n_documents: int
    content: bytes


def _blocks(
    batches: Iterable[pa.RecordBatch], ranks_by_id: np.ndarray, max_tokens: int
) -> Iterator[_EncodedBlock]:
    """Encode documents into blocks, splitting at ``max_tokens`` and at non-contiguous offsets."""
    for batch in batches:
        ids = RaggedArray.of_binary(batch["ids"], ID_TYPE)
        starts = batch["before"].to_numpy()
        run_boundaries = np.flatnonzero(np.diff(starts - ids.offsets[:-1])) + 1
        for run_start, run_end in pairwise([0, *run_boundaries.tolist(), len(starts)]):
            for low, high in iter_chunk_ranges(
                ids.offsets[run_start : run_end + 1], max_tokens
            ):
                block_ids = ids.slice(run_start + low, run_start + high)
                start = int(starts[run_start + low])
                block_ranks = RaggedArray(
                    ranks_by_id[block_ids.values], block_ids.offsets
                )
                content = encode_block(
                    start,
                    batch["doc_id"][run_start + low : run_start + high],
                    block_ranks,
                )
                yield _EncodedBlock(
                    start, start + len(block_ids.values), len(block_ids), content
                )


def _group_blocks_into_files(
    blocks: Iterable[_EncodedBlock], max_tokens: int
) -> Iterator[list[_EncodedBlock]]:
    """Group contiguous blocks into files of at most ``max_tokens`` tokens."""
    file_blocks: list[_EncodedBlock] = []
    for block in blocks:
        if file_blocks and (
            block.start != file_blocks[-1].end
            or block.end - file_blocks[0].start > max_tokens
        ):
            yield file_blocks
            file_blocks = []
        file_blocks.append(block)
    if file_blocks:
        yield file_blocks


def _write_atomically(uri: str, content: bytes) -> None:
    """Write via a temp file and rename. A retried task writes the same bytes to the same path."""
    fs, path = FileSystem.from_uri(quote(uri, safe="/:@").replace("s3a:", "s3:", 1))
    temp_path = f"{path}.{uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(content)
    fs.move(temp_path, path)
