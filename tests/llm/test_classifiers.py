"""Tests for the language and quality classifiers: formulas, edge cases and holdout accuracy."""

import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.language import LanguageProfiles
from shelfcast.llm.quality import QualityModel, measure
from shelfcast.llm.text_statistics import COUNT_FEATURES, NAMES, compute_text_statistics
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.made_up_corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text

LABELS_SCHEMA = "doc_id long, quality int"
# Syllables used to generate text in each synthetic language.
SYLLABLES = {"aa": "ka lo mi ne su", "bb": "tra vel ön ir ush", "cc": "да не ко ли ж"}


@pytest.fixture(scope="module")
def larger_dir(sample_dir) -> str:
    return str(Path(sample_dir).with_name("sf0.01"))


def profile(text: str, size: int) -> dict[str, int]:
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del counts[" "]
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def test_language_predictions_match_out_of_place_distance(frame, docs):
    rows = [
        (lang, generate_text(n, 80, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(4)
    ]
    invalid_rows = [(None, "never learned"), ("dd", None), ("ee", "123")]
    model = LanguageProfiles.fit(
        frame("lang string, text string", rows + invalid_rows), size=40
    )
    lang_profiles = {
        k: profile(" ".join(text for lang, text in rows if lang == k), 40)
        for k in SYLLABLES
    }

    texts = [
        generate_text(9, n, syllables)
        for syllables in SYLLABLES.values()
        for n in (2, 200)
    ] + ["日本語"]
    for text, row in zip(
        texts, collect_sorted_rows(model.predict(docs(texts))), strict=True
    ):
        doc_profile = profile(text, 40)
        distance, lang = min(
            (
                sum(
                    abs(ranks[g] - rank) if g in ranks else 40
                    for g, rank in doc_profile.items()
                ),
                lang,
            )
            for lang, ranks in lang_profiles.items()
        )
        assert row[2:] == (lang, pytest.approx(1 - distance / (40 * len(doc_profile))))
    assert [
        row[0] for row in collect_sorted_rows(model.keep(docs(texts), ["aa", "cc"]))
    ] == [0, 1, 4, 5]


def test_language_is_undetermined_without_letters_or_training_data(frame):
    texts = [None, "", "12 ½ !?\u0301", "ka", "ka"]
    df = frame(
        f"{DOCS_SCHEMA}, lang string, score string",
        [(None, t, "aa", "x") for t in texts],
    )
    predictions_df = LanguageProfiles.fit(df).predict(df)
    assert [(row.lang_pred, row.score > 0) for row in predictions_df.collect()] == [
        *[("und", False)] * 3,
        *[("aa", True)] * 2,
    ]
    assert "Exchange" not in get_physical_plan(predictions_df)
    untrained_df = LanguageProfiles.fit(df.limit(0)).predict(df)
    assert collect_sorted_rows(
        untrained_df.select("lang_pred", "score").distinct()
    ) == [("und", 0.0)]


def test_text_statistics_match_hand_computed_values():
    (row,) = compute_text_statistics(pa.array(["Go go, go go.\nab$de 12\nab$de 12"]))
    raw_values = [
        *np.expm1(row[: len(COUNT_FEATURES)]),
        *np.sin(row[len(COUNT_FEATURES) :]) ** 2,
    ]
    assert dict(zip(NAMES, raw_values, strict=True)) == pytest.approx(
        {
            **{"words": 8, "word_length": 3, "line_length": 8 / 3, "brevity": 1 / 9},
            **{
                "upper_case": 1 / 24,
                "digits": 4 / 24,
                "stops": 1 / 24,
                "commas": 1 / 24,
            },
            **{
                "symbols": 2 / 24,
                "unreadable": 0,
                "short_words": 1,
                "repeated_words": 3 / 8,
            },
            **{"commonest_word": 2 / 8, "stuttered_words": 0, "repeated_phrases": 0},
            "repeated_lines": 1 / 3,
        }
    )


def test_quality_scores_match_regularized_discriminant_analysis(frame, docs):
    clean_texts = [generate_text(seed, 20 + seed) for seed in range(30)]
    texts = (
        clean_texts
        + [generate_text(seed, 30).replace(",", ",,") for seed in range(30, 50)]
        + EDGE_CASE_TEXTS
    )
    labels = [(index, int(index < 30)) for index in range(50)]
    ignored_labels = [(0, 1), (None, 0), (50, None), (51, 7), (10**6, 0)]
    model = QualityModel.fit(
        measure(docs(texts)), frame(LABELS_SCHEMA, labels + ignored_labels), 0.2, 0.5
    )

    features = compute_text_statistics(pa.array(texts))
    log_densities = []
    classes = (features[30:50], features[:30])
    variances = features[:50].var(axis=0)
    pooled_cov = sum(len(rows) * np.cov(rows.T, bias=True) for rows in classes) / 50
    for rows in classes:
        blended_cov = 0.8 * np.cov(rows.T, bias=True) + 0.2 * pooled_cov
        covariance = 0.5 * blended_cov + 0.5 * np.diag(
            np.where(variances > 1e-10, variances, 1)
        )
        centered = features - rows.mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        log_densities.append(
            np.log(len(rows) + 1) - (distances + np.linalg.slogdet(covariance)[1]) / 2
        )
    expected = np.exp(log_densities[1] - np.logaddexp(*log_densities))

    actual = collect_sorted_rows(model.predict(measure(docs(texts))))
    np.testing.assert_allclose([row[2] for row in actual], expected, atol=1e-7)
    assert [row[3] for row in actual] == (expected >= 0.3).tolist()
    assert ((0.05 < expected) & (expected < 0.95)).any()


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1)], 0.75)])
def test_quality_score_falls_back_to_prior_when_a_class_is_missing(
    frame, labels, score
):
    df = frame(
        f"{DOCS_SCHEMA}, score string, quality int",
        [(1, "a", "x", 0)] * 2 + [(None,) * 4],
    )
    scored_df = QualityModel.fit(measure(df), frame(LABELS_SCHEMA, labels)).predict(
        measure(df)
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 3)


def test_quality_model_is_accurate_on_holdout_without_label_leakage(
    spark, larger_dir, tmp_path
):
    scores_df = queries.quality_scores(spark, larger_dir)
    labels_df = spark.read.parquet(f"{larger_dir}/labels.parquet")
    rows = scores_df.join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) > 0.97
    )

    flipped_label = F.when(
        queries.is_quality_holdout(), 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{larger_dir}/documents.parquet")
    rescored_rows = collect_sorted_rows(queries.quality_scores(spark, str(tmp_path)))
    np.testing.assert_allclose(rescored_rows, collect_sorted_rows(scores_df), atol=1e-9)


def test_language_model_is_accurate_on_holdout_without_label_leakage(
    spark, larger_dir, tmp_path
):
    docs_df = spark.read.parquet(f"{larger_dir}/documents.parquet")
    masked_lang = F.when(queries.is_language_holdout(), "xx").otherwise(F.col("lang"))
    docs_df.withColumn("lang", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = (
        queries.predicted_languages(spark, str(tmp_path))
        .join(docs_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
    assert "xx" not in {row.lang_pred for row in rows}
