"""Document-level text quality features for any language with whitespace-delimited words.

Counts are log-transformed and ratios use the arcsine square root transform to stabilize variance,
so that each feature is approximately normally distributed among similar documents.
"""

import unicodedata

import numpy as np
import pyarrow as pa

from shelfcast.llm.ragged import RaggedArray
from shelfcast.llm.texts import (
    code_points,
    value_counts,
    map_characters,
    shingle_set,
    iter_text_slices,
    hash_words,
)

COUNT_FEATURES = ("words", "word_length", "line_length")
RATIO_FEATURES = (
    "brevity",
    "upper_case",
    "digits",
    "stops",
    "commas",
    "symbols",
    "unreadable",
    "short_words",
    "repeated_words",
    "commonest_word",
    "stuttered_words",
    "repeated_phrases",
    "repeated_lines",
)
NAMES = COUNT_FEATURES + RATIO_FEATURES

_SHORT_WORD, _PHRASE = 3, 3
_LOWER, _UPPER, _DIGIT, _STOP, _COMMA, _SYMBOL, _UNREADABLE, _SPACE = _KINDS = range(8)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text and one column per feature in :data:`NAMES`. All values are finite."""
    rows = []
    for chunk in iter_text_slices(texts):
        strings = chunk.to_pylist()
        chars = code_points(strings)
        kinds = RaggedArray(
            map_characters(chars.values, _classify_char, np.uint8), chars.offsets
        )
        rows.extend(map(_compute_ratios, strings, kinds, hash_words(chunk)))
    counts, ratios = np.hsplit(
        np.array(rows).reshape(-1, len(NAMES)), [len(COUNT_FEATURES)]
    )
    return np.hstack([np.log1p(counts), np.arcsin(np.sqrt(ratios))])


def _compute_ratios(text: str, kinds: np.ndarray, words: np.ndarray) -> list[float]:
    kind_counts = np.bincount(kinds, minlength=len(_KINDS)).tolist()
    n_non_space = len(text) - kind_counts[_SPACE]
    n_words = len(words)
    run_boundaries = np.flatnonzero(
        np.diff(kinds <= _UPPER, prepend=False, append=False)
    )
    letter_run_lengths = run_boundaries[1::2] - run_boundaries[::2]
    word_counts = value_counts(words)[1]
    n_ngrams = max(n_words - _PHRASE + 1, min(n_words, 1))
    lines = [line for line in text.split("\n") if line.strip()]
    ratios = [
        (n_words, 1),
        (n_non_space, n_words),
        (n_words, len(lines)),
        (1, 1 + n_words),
        *((kind_counts[kind], n_non_space) for kind in range(_UPPER, _SPACE)),
        (np.count_nonzero(letter_run_lengths <= _SHORT_WORD), len(letter_run_lengths)),
        (n_words - len(word_counts), n_words),
        (word_counts.max(initial=0), n_words),
        (np.count_nonzero(words[1:] == words[:-1]), n_words),
        (n_ngrams - len(shingle_set(words, _PHRASE)), n_ngrams),
        (len(lines) - len(set(lines)), len(lines)),
    ]
    return [numerator / max(denominator, 1) for numerator, denominator in ratios]


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return _SPACE
    if category[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    if category[0] == "N":
        return _DIGIT
    if category[0] == "C" or character == "\N{REPLACEMENT CHARACTER}":
        return _UNREADABLE
    return (
        _STOP if character in ".?。" else _COMMA if character in ",;:、，" else _SYMBOL
    )
