"""Batches of texts inside a task: bounded slices, code points, words and their hashes."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfcast.llm.ragged import RaggedArray, lengths_to_offsets, iter_chunk_ranges

SLICE_BYTES = 2**20

# Odd 64-bit multipliers: the golden ratio's, and the two of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Whole texts, nulls as empty, in slices that bound the memory of the work done on them."""
    texts = texts.fill_null("") if texts.null_count else texts
    for first, end in iter_chunk_ranges(
        lengths_to_offsets(pc.binary_length(texts).to_numpy()), max_bytes
    ):
        yield texts[first:end]
    # Workers outlive their tasks, and Arrow would otherwise keep what it has freed.
    pa.default_memory_pool().release_unused()


def code_points(texts: list[str]) -> RaggedArray:
    """Each text as its Unicode code points."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return RaggedArray(points, lengths_to_offsets([len(text) for text in texts]))


def map_characters(
    points: np.ndarray, function: Callable[[str], int], dtype
) -> np.ndarray:
    """Apply a function to every character, calling it once for each distinct one."""
    distinct = np.concatenate([np.arange(128), np.unique(points[points >= 128])])
    table = np.zeros(distinct[-1] + 1, dtype)
    table[distinct] = [function(chr(point)) for point in distinct]
    return table[points]


def hash_words(texts: pa.Array) -> RaggedArray:
    """A 64-bit hash of each word: a run without ASCII white space, with A-Z in lower case."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    coded = parts.flatten().dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary())
    indices = coded.indices.to_numpy()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    is_word = pc.binary_length(distinct).to_numpy() > 0
    words = RaggedArray(
        hashes[indices], lengths_to_offsets(parts.value_lengths().to_numpy())
    )
    return words.keep(is_word[indices])


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """The sorted, distinct hashes of all runs of ``width`` words; fewer words make one run."""
    width = min(width, len(words))
    count = len(words) - width + 1
    hashes = words[:count]
    for shift in range(1, width):
        hashes = hashes * GOLDEN_RATIO_64 + words[shift : shift + count]
    return value_counts(hashes)[0]


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    values = np.sort(values)
    is_edge = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_edge[1:-1])
    edges = np.flatnonzero(is_edge)
    return values[edges[:-1]], edges[1:] - edges[:-1]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that every bit of the result depends on every bit of the input."""
    values = (values ^ (values >> np.uint64(30))) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))
