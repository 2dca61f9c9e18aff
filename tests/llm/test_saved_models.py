"""Tests that profiles, classifiers and indexes round-trip through save/load without overwriting files."""

import numpy as np
import pytest

from shelfcast.errors import MissingInputError
from shelfcast.llm import quality
from shelfcast.llm.language import LanguageProfiles
from shelfcast.llm.quality import QualityModel
from shelfcast.llm.search import VectorIndex
from shelfcast.llm.text_statistics import NAMES
from tests.comparing import collect_sorted_rows


def test_language_profiles_round_trip_losslessly_and_are_not_overwritten(
    spark, tmp_path
):
    profiles = LanguageProfiles({"aa": [2**62 + 1, 97], "ñ": [98]}, 10)
    path = f"{tmp_path}/p.json"
    profiles.save(spark, path)
    with pytest.raises(FileExistsError):
        LanguageProfiles({}, 10).save(spark, path)
    assert LanguageProfiles.load(spark, path) == profiles


def test_quality_model_round_trips_and_rejects_feature_mismatch(
    spark, tmp_path, monkeypatch
):
    features = np.random.default_rng(0).normal(size=(2, 200, len(NAMES)))
    design_matrices = np.insert(features, 0, 1.0, axis=2)
    path = f"{tmp_path}/quality.json"
    model = QualityModel.from_moments(
        design_matrices.mT @ design_matrices, pooling=0.3, shrinkage=0.01
    )
    model.save(spark, path)
    scores = QualityModel.load(spark, path).probabilities(features[0])
    assert scores.tolist() == model.probabilities(features[0]).tolist()
    monkeypatch.setattr(quality, "NAMES", NAMES[::-1])
    with pytest.raises(ValueError, match="other text statistics"):
        QualityModel.load(spark, path)


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], []),
        (
            [(1, [1.0, 2.0]), (2, [3.0, 0.0]), (3, [0.0, 4.0])],
            [(1, 1, 3, 8), (2, 1, 1, 3), (3, 1, 1, 8)],
        ),
    ],
)
def test_saved_index_can_be_loaded_and_searched(spark, frame, tmp_path, rows, expected):
    vectors_df = frame("vec_id long, embedding array<double>", rows)
    index_dir = str(tmp_path)
    with pytest.raises(MissingInputError, match="finished vector index"):
        VectorIndex.load(spark, index_dir)
    VectorIndex.build(vectors_df, block_rows=2).save(index_dir)
    assert (
        collect_sorted_rows(VectorIndex.load(spark, index_dir).search(vectors_df, k=1))
        == expected
    )
