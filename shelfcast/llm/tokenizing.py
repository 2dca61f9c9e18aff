"""Tokenize texts with a cache, so that each distinct word is tokenized only once.

Texts are split into chunks at positions where the tokenizer would start a new pre-token anyway.
Each worker caches the token ids of the chunks it has seen, so most of a text is encoded by lookup.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.errors import MissingInputError, SizeLimitError
from shelfcast.llm.frames import WorkerSingleton, materialize
from shelfcast.llm.ragged import RaggedArray, lengths_to_offsets, iter_chunk_ranges
from shelfcast.llm.texts import iter_text_slices
from shelfcast.runtime.bounded import collect_bounded, create_small_dataframe

ID_TYPE = np.dtype("<u4")
MAX_TOKENIZER_BYTES = 64 * 2**20
MAX_PARTITIONS = 2**21
CACHE_BYTES = 16 * 2**20
LOOKUP_BYTES = 8 * 2**20
CHUNKS_PER_STEP = 2**14

# UTF-8 lead bytes of every character that is, or may be, whitespace.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
# Pre-tokenizer config used by word-level BPE tokenizers. The pattern never matches whitespace.
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Normalizer steps that process the text on either side of whitespace independently.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file if it is small enough to broadcast. Executors need no local copy."""
    if not os.path.isfile(path):
        raise MissingInputError(f"Cannot find the tokenizer at {path}")
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise SizeLimitError(f"{path} is larger than {MAX_TOKENIZER_BYTES:,} bytes")
    return Path(path).read_bytes()


def tokenize(
    docs: DataFrame, tokenizer_path: str, end_id: int, unit: int = 1
) -> DataFrame:
    """Tokenize documents once and materialize them in a scratch table that records their order.

    ``ids`` holds the token ids from the tokenizers library, without added special tokens, followed
    by ``end_id``, packed as little-endian unsigned 32-bit integers; ``n_tokens`` is their count.
    ``row`` is unique and increases monotonically with input order, and ``before`` is the
    cumulative sum of ``n_tokens // unit`` over all preceding rows.
    """
    spark = docs.sparkSession
    encoder = WorkerSingleton(spark, library_encoder, read_tokenizer(tokenizer_path))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offsets = np.zeros(1, np.int64)
        for batch in batches:
            keys = batch.drop_columns("text")
            for texts in iter_text_slices(batch["text"], LOOKUP_BYTES):
                ids = encoder.get().encode(texts).ending_with(end_id)
                slice_keys = keys[: len(ids)]
                keys = keys[len(ids) :]
                offsets = offsets[-1] + lengths_to_offsets(ids.lengths // unit)
                columns = [
                    *slice_keys.columns,
                    ids.to_binary(),
                    ids.lengths,
                    offsets[:-1],
                ]
                yield pa.record_batch(
                    columns, [*slice_keys.column_names, "ids", "n_tokens", "before"]
                )

    indexed_df = docs.select(
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long"),
        "text",
    )
    schema = "part int, row long, doc_id long, ids binary, n_tokens long, before long"
    tokenized_df = materialize(
        indexed_df.mapInArrow(encode_partition, schema), "tokens"
    )
    totals_df = tokenized_df.groupBy("part").agg(F.expr(f"sum(n_tokens div {unit})"))
    partition_sizes = dict(
        sorted(collect_bounded(totals_df, MAX_PARTITIONS, "partitions of documents"))
    )
    starts = zip(
        partition_sizes,
        lengths_to_offsets(list(partition_sizes.values()))[:-1].tolist(),
        strict=True,
    )
    joined_df = tokenized_df.join(
        F.broadcast(create_small_dataframe(spark, starts, "part int, start long")),
        "part",
    )
    return joined_df.withColumn("before", F.col("start") + F.col("before")).drop(
        "part", "start"
    )


def library_encoder(spec: bytes) -> ChunkCache:
    """Build a chunk cache that encodes cache misses with the tokenizers library."""
    tokenizer = Tokenizer.from_buffer(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    settings = json.loads(spec)
    model = tokenizer.model
    fast_pretokenize = make_fast_pretokenizer(tokenizer, settings)

    def encode_chunk(chunk: str) -> list[int]:
        if word := fast_pretokenize(chunk):
            return [token.id for token in model.tokenize(word)]
        return tokenizer.encode(chunk, add_special_tokens=False).ids

    return ChunkCache(
        lambda chunks: RaggedArray.of_lists([*map(encode_chunk, chunks)]),
        build_word_boundaries(settings),
    )


def make_fast_pretokenizer(
    tokenizer: Tokenizer, spec: dict
) -> Callable[[str], str | None]:
    """Return a function mapping a plain word to its single pre-token, and other chunks to None.

    Latin, Greek and Cyrillic letters are normalized and byte-encoded the same way in any position.
    The mapping is therefore precomputed per letter, so plain words can skip the library's
    normalizer and regex patterns.
    """
    if not _splits_on_word_boundaries(spec):
        return lambda chunk: None

    def pretokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    pieces_by_letter = {letter: pretokenize(f"a{letter}a") for letter in _PLAIN_LETTERS}
    letter_map = {
        letter: pieces[0][1:-1]
        for letter, pieces in pieces_by_letter.items()
        if len(pieces) == 1
    }
    is_plain_word = re.compile(f" ?[{''.join(letter_map)}]+").fullmatch
    translation_table = str.maketrans(
        letter_map | {" ": pretokenize(" a")[0][:-1] or None}
    )
    return lambda chunk: (
        chunk.translate(translation_table) if is_plain_word(chunk) else None
    )


class WordBoundaries(NamedTuple):
    """Per-byte lookup tables: whether a split is allowed after whitespace or after a letter."""

    after_gap: np.ndarray
    after_letter: np.ndarray


def build_word_boundaries(spec: dict) -> WordBoundaries:
    """Build lookup tables that allow splits at word starts and at punctuation ending a word.

    Splitting is disabled unless it is known to be safe for the tokenizer, so other tokenizers
    receive whole texts. Splits never fall inside an added token or the whitespace before one.
    """
    boundaries = WordBoundaries(*np.zeros((2, 256), bool))
    if _splits_on_word_boundaries(spec):
        added_tokens = [token["content"].encode() for token in spec["added_tokens"]]
        boundaries.after_gap[:] = boundaries.after_letter[
            list(string.punctuation.encode())
        ] = True
        boundaries.after_gap[
            [*_WHITESPACE_LEAD_BYTES, *(token[0] for token in added_tokens)]
        ] = False
        boundaries.after_letter[list(b"".join(added_tokens))] = False
    return boundaries


def _splits_on_word_boundaries(spec: dict) -> bool:
    for token in spec["added_tokens"]:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        if (
            is_context_sensitive
            or token["content"].isalpha()
            or any(map(str.isspace, token["content"]))
        ):
            return False
    normalizer = spec["normalizer"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    *earlier_steps, last_step = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    if last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"]:
        return False
    if not earlier_steps:
        return not normalizer and last_step["use_regex"]
    normalizer_steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    is_local = all(step in _LOCAL_NORMALIZERS for step in normalizer_steps)
    return is_local and earlier_steps == [_WORD_SPLITTER] and not last_step["use_regex"]


class ChunkCache:
    """Cache of token ids by text chunk, bounded by the total byte size of the chunks."""

    def __init__(
        self,
        encode_fn: Callable[[list[str]], RaggedArray],
        boundaries: WordBoundaries,
        max_bytes: int = CACHE_BYTES,
    ):
        self._encode = encode_fn
        self._edges = boundaries
        self._max_bytes = max_bytes
        self._chunks = pa.array([], pa.binary())
        self._ids = RaggedArray.of_lists([], ID_TYPE)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        entries = self._look_up(texts)
        batches = (
            entries.slice(*span)
            for span in iter_chunk_ranges(entries.offsets, CHUNKS_PER_STEP)
        )
        return RaggedArray.concatenate(
            [self._ids.take(batch.values).join(batch.offsets) for batch in batches]
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        entries = self._look_up(texts)
        return entries.sums(self._ids.lengths.astype(np.int32)[entries.values])

    def _look_up(self, texts: pa.Array) -> RaggedArray:
        """Return the cache indices of each text's chunks, inserting any that are missing."""
        self._make_room()
        chunks, chunk_counts = zip(
            *(
                self._cut(RaggedArray.of_binary(part))
                for part in iter_text_slices(texts)
            )
        )
        dict_encoded = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
        # Hash the batch's few distinct chunks and probe with the cache, to keep hash tables small.
        matches = (
            pc.index_in(self._chunks, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        entries = np.full(len(dict_encoded.dictionary), -1, np.int32)
        entries[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(entries < 0)
        entries[misses] = len(self._chunks) + np.arange(len(misses))
        self._add(dict_encoded.dictionary.take(misses))
        return RaggedArray(
            entries[dict_encoded.indices.to_numpy()],
            lengths_to_offsets(np.concatenate(chunk_counts)),
        )

    def _add(self, chunks: pa.Array) -> None:
        strings = chunks.cast(pa.string())
        ids = [self._ids]
        for start in range(0, len(chunks), CHUNKS_PER_STEP):
            batch = strings[start : start + CHUNKS_PER_STEP]
            ids.append(self._encode(batch.to_numpy(zero_copy_only=False).tolist()))
        self._chunks, self._ids = pa.concat_arrays(
            [self._chunks, chunks]
        ), RaggedArray.concatenate(ids)

    def _cut(self, texts: RaggedArray) -> tuple[pa.Array, np.ndarray]:
        """Split into chunks: words with their leading space, trailing punctuation and newlines."""
        data = texts.values
        is_split = np.zeros(len(data) + 1, bool)
        is_split[texts.offsets] = True
        separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        separators = separators[
            self._edges.after_gap[data[separators + 1]] & ~is_split[separators + 1]
        ]
        is_split[separators] = is_split[
            separators[data[separators] == ord("\n")] + 1
        ] = True
        is_letter = (data | 0x20) - ord("a") < 26
        word_ends = (
            np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & ~is_split[1:-1]) + 1
        )
        is_split[word_ends[self._edges.after_letter[data[word_ends]]]] = True
        chunk_offsets = np.flatnonzero(is_split)
        return RaggedArray(data, chunk_offsets).to_binary(), np.diff(
            np.searchsorted(chunk_offsets, texts.offsets)
        )

    def _make_room(self) -> None:
        """Evict the newest entries when over the limit, as frequent words tend to appear first."""
        if self._chunks.nbytes > self._max_bytes:
            n_retained = len(self._chunks) // 2
            while (
                n_retained and self._chunks[:n_retained].nbytes > self._max_bytes // 2
            ):
                n_retained //= 2
            self._chunks, self._ids = self._chunks[:n_retained], self._ids.slice(
                0, n_retained
            )
