"""Count byte-pair encoding (BPE) tokens using vectorized merges.

A batch of pre-tokens is stored as one ragged array of symbols. In each iteration, every pre-token
merges all occurrences of its own lowest-ranked pair. The symbols left at the end are its tokens.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm.frames import WorkerSingleton, text_or_empty
from shelfcast.llm.pair_table import PairHashTable
from shelfcast.llm.ragged import RaggedArray, lengths_to_offsets
from shelfcast.llm.texts import code_points, map_characters, iter_text_slices
from shelfcast.llm.tokenizing import (
    ID_TYPE,
    LOOKUP_BYTES,
    ChunkCache,
    make_fast_pretokenizer,
    read_tokenizer,
    build_word_boundaries,
)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to every document, without a shuffle.

    Counts match the tokenizers library for a byte-level BPE tokenizer, excluding BOS and EOS
    tokens. A special token that appears in the text counts as one token. Null and empty texts
    have zero tokens.
    """
    spec = read_tokenizer(tokenizer_path)
    _validate_bpe_settings(json.loads(spec), tokenizer_path)
    encoder = WorkerSingleton(docs.sparkSession, merging_encoder, spec)

    @F.arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        slices = iter_text_slices(texts, LOOKUP_BYTES)
        return pa.array(
            np.concatenate([encoder.get().count(text_slice) for text_slice in slices])
        )

    n_bytes = F.octet_length(text_or_empty()).cast("long")
    counts_df = docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": count_tokens_udf("text")}
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def merging_encoder(spec: bytes) -> ChunkCache:
    """Build a chunk cache that encodes cache misses with :class:`VectorizedBpeMerger`."""
    return ChunkCache(
        VectorizedBpeMerger(spec).encode, build_word_boundaries(json.loads(spec))
    )


class VectorizedBpeMerger:
    """Applies BPE merges with NumPy. The tokenizers library only normalizes and pre-tokenizes."""

    def __init__(self, spec: bytes):
        settings = json.loads(spec)
        tokenizer = Tokenizer.from_buffer(spec)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._as_pre_token = make_fast_pretokenizer(tokenizer, settings)
        self._vocabulary = vocabulary = settings["model"]["vocab"]
        self._suffix = settings["model"]["end_of_word_suffix"] or ""
        self._added = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        merges = _parse_merges(settings)
        ranks = {
            (vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)
        }
        self._no_merge = len(merges)
        self._ranks = PairHashTable(ranks, self._no_merge)
        self._merged = np.array([vocabulary[a + b] for a, b in merges], ID_TYPE)

    def encode(self, texts: list[str]) -> RaggedArray:
        """Return the token ids of each text."""
        pre_tokenized = [self._pre_tokens(text) for text in texts]
        symbols = self._first_symbols(
            [token for pre_tokens in pre_tokenized for token in pre_tokens]
        )
        return self.merge(symbols).join(
            lengths_to_offsets([len(pre_tokens) for pre_tokens in pre_tokenized])
        )

    def merge(self, sequences: RaggedArray) -> RaggedArray:
        """Merge within each sequence until no mergeable pair remains. None may be empty."""
        symbols = sequences.values.copy()
        output_mask = np.ones(len(symbols), bool)
        # Merge rank of the pair starting at each symbol; a sequence's last symbol has no pair.
        ranks = np.full(len(symbols), self._no_merge, np.int32)
        ranks[:-1] = self._ranks.get(symbols[:-1], symbols[1:])
        ranks[sequences.offsets[1:] - 1] = self._no_merge
        active = RaggedArray(np.arange(len(symbols)), sequences.offsets)
        while len(active):
            min_ranks = np.minimum.reduceat(ranks, active.offsets[:-1])
            can_merge = min_ranks < self._no_merge
            active_mask = active.spread(can_merge)
            matches = _select_non_overlapping(
                np.flatnonzero(active_mask & (ranks == active.spread(min_ranks)))
            )
            symbols[active.values[matches]] = self._merged[ranks[matches]]
            output_mask[active.values[matches + 1]] = active_mask[matches + 1] = False

            ranks[matches] = -1
            lengths = active.sums(active_mask)[can_merge]
            active = RaggedArray(
                active.values[active_mask], lengths_to_offsets(lengths)
            )
            ranks = ranks[active_mask]
            changed = np.flatnonzero((ranks[:-1] < 0) | (ranks[1:] < 0))
            pairs = symbols[active.values[changed]], symbols[active.values[changed + 1]]
            ranks[changed] = self._ranks.get(*pairs)
            ranks[active.offsets[1:] - 1] = self._no_merge
        return RaggedArray(symbols, sequences.offsets).keep(output_mask)

    def _pre_tokens(self, text: str) -> list[str | int]:
        """Split text into byte-level pre-token strings, with added tokens given as their ids."""
        if word := self._as_pre_token(text):
            return [word]
        pre_tokens: list[str | int] = []
        for part in self._added_pattern.split(text):
            if part in self._added:
                pre_tokens.append(self._added[part])
            elif part:
                part = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                pre_tokens.extend(
                    piece for piece, _ in self._splitter.pre_tokenize_str(part)
                )
        return pre_tokens

    def _first_symbols(self, pre_tokens: list[str | int]) -> RaggedArray:
        """Return the initial symbols, one per byte. An added token is one unmergeable symbol."""
        added_ids = {
            index: token
            for index, token in enumerate(pre_tokens)
            if isinstance(token, int)
        }
        codepoints = code_points(
            ["?" if isinstance(token, int) else token for token in pre_tokens]
        )
        last_indices = codepoints.offsets[1:] - 1
        symbols = self._symbols_of(codepoints.values, "")
        symbols[last_indices] = self._symbols_of(
            codepoints.values[last_indices], self._suffix
        )
        symbols[last_indices[list(added_ids)]] = list(added_ids.values())
        return RaggedArray(symbols, codepoints.offsets)

    def _symbols_of(self, codepoints: np.ndarray, suffix: str) -> np.ndarray:
        return map_characters(
            codepoints, lambda char: self._vocabulary.get(char + suffix, 0), ID_TYPE
        )


def _select_non_overlapping(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (e.g. ``aaaa``), from the first."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_start = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_start) % 2 == 0]


def _parse_merges(settings: dict) -> list[list[str]]:
    raw_merges = settings["model"]["merges"]
    return [
        merge.split(" ") if isinstance(merge, str) else merge for merge in raw_merges
    ]


def _validate_bpe_settings(settings: dict, path: str) -> None:
    """Reject tokenizers whose output depends on anything other than merge order."""
    model = settings["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_flags = (
        "lstrip",
        "rstrip",
        "single_word",
        *(["normalized"] if settings["normalizer"] else []),
    )
    if (
        model["type"] != "BPE"
        or "ByteLevel" not in json.dumps(settings["pre_tokenizer"])
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in settings["added_tokens"]
            for flag in unsupported_flags
        )
        or len({a + b for a, b in _parse_merges(settings)}) < len(model["merges"])
    ):
        raise ValueError(f"{path} is not a plain byte-level byte-pair tokenizer")
