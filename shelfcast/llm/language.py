"""Language identification with rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of a text, or of all texts in a language. Each
document is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.errors import SizeLimitError
from shelfcast.llm.frames import with_struct_fields
from shelfcast.llm.manifests import read_manifest, write_manifest
from shelfcast.llm.ragged import RaggedArray
from shelfcast.llm.texts import (
    code_points,
    value_counts,
    map_characters,
    iter_text_slices,
)
from shelfcast.runtime.bounded import collect_bounded

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
MAX_LANGUAGES = 256
MIN_SCORE = 0.2

_SPACE_CODE_POINT = ord(" ")
_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class LanguageProfiles:
    """The top ``size`` n-grams of each language, in descending order of frequency."""

    grams: dict[str, list[int]]
    size: int

    @classmethod
    def fit(
        cls, docs: DataFrame, size: int = LANGUAGE_PROFILE_SIZE
    ) -> LanguageProfiles:
        """Fit profiles on the full ``text`` of every document with a non-null ``lang``."""
        labelled = docs.select("lang", "text").dropna()
        partial_counts = labelled.mapInArrow(
            _count_ngrams, "lang string, gram long, n long"
        )
        counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        rank = F.row_number().over(
            Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
        )
        top_grams = counts.select("lang", rank.alias("rank"), "gram").filter(
            F.col("rank") <= size
        )
        grams: dict[str, list[int]] = {}
        for lang, _, gram in sorted(
            collect_bounded(top_grams, MAX_LANGUAGES * size, "profile entries")
        ):
            grams.setdefault(lang, []).append(gram)
        if len(grams) > MAX_LANGUAGES:
            raise SizeLimitError(f"Expected at most {MAX_LANGUAGES} languages")
        return cls(grams, size)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the profiles to a new JSON file for later use on unlabelled documents."""
        write_manifest(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageProfiles:
        """Load profiles written by :meth:`save`."""
        return cls(**read_manifest(spark, path, "language profiles"))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and a ``score`` from 0 (no shared n-grams) to 1 (identical ranks).

        Only the text column is read. Ties are broken by language name. Texts that are null or have
        no letters get ``und`` with score 0, as do all texts if the model has no languages.
        """
        return with_struct_fields(
            docs, self._prediction(docs.sparkSession), "lang_pred", "score"
        )

    def keep(
        self,
        docs: DataFrame,
        languages: list[str] | None = None,
        min_score: float = MIN_SCORE,
    ) -> DataFrame:
        """Filter to documents that match one of ``languages`` (default: any fitted language)."""
        prediction = self._prediction(docs.sparkSession)
        allowed = list(self.grams) if languages is None else languages
        return docs.filter(
            prediction["lang_pred"].isin(allowed) & (prediction["score"] >= min_score)
        )

    def _prediction(self, spark: SparkSession) -> Column:
        broadcast_profiles = spark.sparkContext.broadcast(
            {
                lang: np.array(grams, np.int64)
                for lang, grams in sorted(self.grams.items())
            }
        )
        size = self.size
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

        @F.arrow_udf("struct<lang_pred: string, score: double>")
        def identify_language(texts: pa.Array) -> pa.Array:
            index = _ProfileIndex(broadcast_profiles.value, size)
            predictions = [
                index.closest(chars)
                for chunk in iter_text_slices(texts)
                for chars in _normalize_texts(chunk)
            ]
            return pa.array(predictions, result_type)

        return identify_language("text")


class _ProfileIndex:
    """Inverted index from each n-gram to the languages that contain it and its rank in each."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int):
        self._names, self._size = list(profiles), size
        profile_grams = RaggedArray.of_lists(list(profiles.values()), np.int64)
        order = np.argsort(profile_grams.values, kind="stable")
        self._grams = profile_grams.values[order]
        self._languages = profile_grams.spread(np.arange(len(profile_grams)))[order]
        self._ranks = order - profile_grams.offsets[self._languages]

    def closest(self, chars: np.ndarray) -> tuple[str, float]:
        """Return the nearest language and its score. Missing n-grams get the maximum penalty."""
        grams, counts = value_counts(_grams(chars))
        if not len(grams) or not self._names:
            return UNDETERMINED, 0.0
        length = min(DOCUMENT_PROFILE_SIZE, self._size)
        profile = grams[np.argsort(-counts, kind="stable")[:length]]
        starts = np.searchsorted(self._grams, profile)
        n_matches = np.searchsorted(self._grams, profile, side="right") - starts
        doc_ranks = np.repeat(np.arange(len(profile)), n_matches)
        match_idx = (
            np.arange(len(doc_ranks))
            + (starts - np.cumsum(n_matches) + n_matches)[doc_ranks]
        )
        gram_scores = self._size - np.abs(self._ranks[match_idx] - doc_ranks)
        lang_scores = np.bincount(
            self._languages[match_idx], gram_scores, len(self._names)
        )
        best = int(lang_scores.argmax())
        return self._names[best], float(lang_scores[best]) / (self._size * len(profile))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-language n-gram counts for each batch."""
    for batch in batches:
        for lang in batch["lang"].unique():
            chunk_counts = [
                pa.table(
                    [*value_counts(_grams(_normalize_texts(chunk).values))],
                    ["gram", "n"],
                )
                for chunk in iter_text_slices(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
            ]
            sums = (
                pa.concat_tables(chunk_counts)
                .group_by("gram", False)
                .aggregate([("n", "sum")])
            )
            columns = {
                "lang": pa.repeat(lang, len(sums)),
                "gram": sums["gram"],
                "n": sums["n_sum"],
            }
            yield from pa.table(columns).to_batches()


def _normalize_texts(texts: pa.Array) -> RaggedArray:
    """Convert texts to code points of lowercase letters and marks, with spaces around each word."""
    padded = [
        f" {text} " if any(map(str.isalpha, text)) else "" for text in texts.to_pylist()
    ]
    chars = code_points(padded)
    return RaggedArray(
        map_characters(chars.values, _normalize_char, np.int64), chars.offsets
    )


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE_CODE_POINT
    )


def _grams(chars: np.ndarray) -> np.ndarray:
    """Return the character 1- to 3-grams of every space-padded word, each packed into 63 bits."""
    is_letter = chars != _SPACE_CODE_POINT
    bigrams = chars[:-1] << _CODE_POINT_BITS | chars[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | chars[2:]
    return np.concatenate(
        [
            chars[is_letter],
            bigrams[is_letter[:-1] | is_letter[1:]],
            trigrams[is_letter[1:-1]],
        ]
    )
