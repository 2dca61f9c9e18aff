"""Build the shingle sets of a corpus, with shared shingles sorted by ascending document frequency.

Distinct texts are hash-partitioned into blocks of bounded size. Each block pre-aggregates its
shingle counts and sends them to hash buckets as packed arrays. This limits skew: even a very common
shingle adds at most one entry per block to its bucket. Buckets return one byte per shingle: the
number of distinct texts that contain it, on a log scale.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import compute_num_groups, text_or_empty
from shelfcast.llm.ragged import RaggedArray, lengths_to_offsets
from shelfcast.llm.texts import value_counts, shingle_set, iter_text_slices, hash_words

BLOCK_BYTES = 8 * 2**20

_LEVELS_PER_DOUBLING = 4
_HALF_WORD_BITS = np.uint64(32)


def text_digest() -> Column:
    """Return the text's SHA-256 digest, the join key between documents and shingle sets."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def build_shingle_sets(
    docs: DataFrame, n_bytes: int, width: int, min_shared: Fraction
) -> DataFrame:
    """Return one row per distinct text: ``digest``, a unique ``node``, set ``size`` and ``shared``.

    ``shared`` holds the 64-bit hashes of the shingles that also occur in other texts, in a global
    order. It is empty if they make up less than ``min_shared`` of the set. Buckets count by a
    truncated hash, so collisions can only overestimate a shingle's frequency.
    """
    n_blocks = compute_num_groups(docs.sparkSession, n_bytes, BLOCK_BYTES)
    block_id = F.pmod(F.xxhash64(text_or_empty()), F.lit(n_blocks)).alias("block")

    def group_by_block() -> DataFrame:
        return (
            docs.groupBy(block_id)
            .agg(F.collect_set(text_or_empty()).alias("texts"))
            .groupBy("block")
        )

    def count_shingles(key: tuple, texts: pa.Table) -> pa.Table:
        shingles, counts = value_counts(
            _shingle_texts(_extract_texts(texts), width).values
        )
        buckets, sizes = value_counts(
            (shingles >> _HALF_WORD_BITS) * np.uint64(n_blocks) >> _HALF_WORD_BITS
        )
        columns = {
            "bucket": buckets.astype(np.int64),
            "asker": pa.repeat(key[0], len(buckets)),
            "shingles": RaggedArray(
                shingles.astype(np.uint32), lengths_to_offsets(sizes)
            ).to_binary(),
            "counts": RaggedArray(
                counts.astype(np.uint32), lengths_to_offsets(sizes)
            ).to_binary(),
        }
        return pa.table(columns)

    def build_block_sets(
        key: tuple, texts: pa.Table, frequencies: pa.Table
    ) -> pa.Table:
        levels = RaggedArray.of_binary(
            frequencies.sort_by("bucket")["levels"].combine_chunks()
        ).values
        return _build_set_rows(
            key[0].as_py(), _extract_texts(texts), levels, width, min_shared
        )

    partial_counts = group_by_block().applyInArrow(
        count_shingles, "bucket long, asker long, shingles binary, counts binary"
    )
    buckets = partial_counts.groupBy("bucket")
    frequencies = buckets.applyInArrow(
        _compute_frequency_levels, "bucket long, asker long, levels binary"
    )
    return (
        group_by_block()
        .cogroup(frequencies.groupBy("asker"))
        .applyInArrow(
            build_block_sets, "digest binary, node long, size long, shared array<long>"
        )
    )


def _extract_texts(block: pa.Table) -> pa.Array:
    return block["texts"].combine_chunks().flatten()


def _shingle_texts(texts: pa.Array, width: int) -> RaggedArray:
    sets = [
        shingle_set(words, width)
        for chunk in iter_text_slices(texts)
        for words in hash_words(chunk)
    ]
    return RaggedArray(
        np.concatenate(sets), lengths_to_offsets([len(shingles) for shingles in sets])
    )


def _compute_frequency_levels(questions: pa.Table) -> pa.Table:
    """Sum per-block counts into a log-scale level per shingle: 0 if it occurs in only one text."""
    shingles = RaggedArray.of_binary(questions["shingles"].combine_chunks(), np.uint32)
    counts = RaggedArray.of_binary(questions["counts"].combine_chunks(), np.uint32)
    inverse = np.unique(shingles.values, return_inverse=True)[1]
    levels = np.ceil(
        _LEVELS_PER_DOUBLING * np.log2(np.bincount(inverse, counts.values))
    )
    packed = RaggedArray(levels.astype(np.uint8)[inverse], shingles.offsets).to_binary()
    return questions.select(["bucket", "asker"]).append_column("levels", packed)


def _build_set_rows(
    block_id: int, texts: pa.Array, levels: np.ndarray, width: int, min_shared: Fraction
) -> pa.Table:
    """Build one row per text. ``levels`` must align with the block's sorted distinct shingles."""
    sets = _shingle_texts(texts, width)
    levels = levels[np.unique(sets.values, return_inverse=True)[1]]
    meets_min_shared = (
        sets.sums(levels > 0) * min_shared.denominator
        >= sets.lengths * min_shared.numerator
    )
    shared_mask = (levels > 0) & sets.spread(meets_min_shared)
    shared = sets.keep(shared_mask)
    frequency_order = np.lexsort(
        [levels[shared_mask], shared.spread(np.arange(len(shared)))]
    )
    shared = RaggedArray(shared.values[frequency_order].view(np.int64), shared.offsets)
    columns = {
        "digest": [
            hashlib.sha256(text).digest() for text in RaggedArray.of_binary(texts)
        ],
        "node": (block_id << 32) + np.arange(len(sets)),
        "size": sets.lengths,
        "shared": shared.to_list_array(),
    }
    return pa.table(columns)
