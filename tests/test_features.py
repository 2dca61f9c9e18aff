"""Tests for lag features, train/holdout splits, cross-validation folds and feature encoding."""

from datetime import date, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfcast.errors import NotEnoughHistoryError, NotFittedError
from shelfcast.models.encoding import Encoding, FeatureEncoder
from shelfcast.models.terms import Terms
from shelfcast.operators import splits
from shelfcast.operators.features import complete_rows, build_panel_features
from tests.comparing import assert_same_rows, collect_sorted_rows

LAG_FEATURE_COLUMNS = [
    f"unit_sales_{name}" for name in ("lag1", "lag2", "lag4", "roll4", "roll12")
]
ENCODER_INPUT_SCHEMA = (
    "x double, flat double, dept_id string, store_id string, state_id string"
)


def week(offset: int) -> date:
    return date(2013, 1, 1) + timedelta(weeks=offset)


@pytest.fixture
def series(frame):
    """Return a factory that builds a single-series panel from unit sales ``step`` weeks apart."""
    schema = """dept_id string, store_id string, week_start date, unit_sales bigint,
        promo_share double, sales_weighted_discount_depth double"""

    def make_panel(units, step=1):
        rows = [
            ("D", "S", week(n * step), u, 0.0, 0.0 if u else None)
            for n, u in enumerate(units, 1)
        ]
        return frame(schema, rows)

    return make_panel


@pytest.fixture
def encoder(frame):
    encoder = FeatureEncoder(numeric=["x", "flat"])
    rows = [
        (1.0, 0.1, "a", "S2", "TX"),
        (3.0, 0.1, "c", "S1", "CA"),
        (2.0, 0.1, "B", "S3", "CA"),
    ]
    encoder.fit(frame(ENCODER_INPUT_SCHEMA, rows))
    return encoder


def test_lags_use_row_offsets_across_date_gaps(series):
    features_df = build_panel_features(series(range(10, 90, 10), step=3)).orderBy(
        "week_start"
    )
    assert collect_sorted_rows(
        complete_rows(features_df).select(LAG_FEATURE_COLUMNS)
    ) == [
        (60, 50, 30, 45, 35),
        (70, 60, 40, 55, 40),
    ]
    assert [row.unit_sales_roll4 for row in features_df.take(3)] == [None, None, 15]
    assert complete_rows(features_df, ["unit_sales_lag1"]).count() == 7


def test_complete_rows_drops_zero_sales_week_and_following_week(series):
    complete_df = complete_rows(build_panel_features(series([5] * 7 + [0, 5, 5])))
    assert collect_sorted_rows(complete_df.select("week_start")) == [
        (week(7),),
        (week(10),),
    ]


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.integers(-5, 500), min_size=1, max_size=20), st.data())
def test_lag_features_do_not_leak_current_or_future_sales(series, units, data):
    index = data.draw(st.integers(0, len(units) - 1))
    perturbed_units = [*units[:index], units[index] + 1000, *units[index + 1 :]]
    before, after = (
        build_panel_features(series(sales))
        .orderBy("week_start")
        .select(LAG_FEATURE_COLUMNS)
        .take(index + 1)
        for sales in (units, perturbed_units)
    )
    assert before == after


def test_holdout_and_recent_windows_end_at_latest_input_week(series):
    split_df = splits.add_split_column(series([1] * 100))
    recent_df = splits.get_recent_rows(splits.get_training_rows(split_df))
    assert splits.get_distinct_weeks(splits.get_holdout_rows(split_df)) == [
        week(n) for n in range(89, 101)
    ]
    assert splits.get_distinct_weeks(recent_df) == [week(n) for n in range(9, 89)]


def test_twenty_weeks_yield_three_week_validation_folds(series):
    folds_df = splits.summarize_folds(splits.assign_week_blocks(series([1] * 20)))
    assert collect_sorted_rows(folds_df) == [
        (fold, week(1), week(n), n, week(n + 1), week(n + 3), 3)
        for fold, n in enumerate([5, 8, 11, 14, 17], 1)
    ]
    with pytest.raises(NotEnoughHistoryError):
        splits.assign_week_blocks(series([1] * 5))


def test_encodes_known_and_unseen_categories_in_single_row(frame, encoder):
    known_df = frame(ENCODER_INPUT_SCHEMA, [(2.0, 0.1, "c", "S3", "TX")])
    unseen_df = frame(ENCODER_INPUT_SCHEMA, [(2.0, 1.1, "z", "S9", None)])
    assert encoder.transform(known_df).first()[-3:] == (
        "dept_id_c",
        "store_id_S3",
        "state_id_TX",
    )
    assert encoder.transform(unseen_df).first()[-3:] == (None, None, None)
    assert known_df.select(encoder.encoding.vector()).first()[0] == [1, 0, 0, 0, 1, 1]
    assert unseen_df.select(encoder.encoding.vector()).first()[0] == [1, 0, 1, 0, 0, 0]


def test_encoding_round_trip_preserves_feature_order_and_scaling(
    spark, frame, encoder, tmp_path
):
    encoder.encoding.save(str(tmp_path))
    loaded = Encoding.load(spark, str(tmp_path))
    df = frame(ENCODER_INPUT_SCHEMA, [(7.0, 0.0, "a", "S2", "CA")])
    names = [row.feature for row in loaded.feature_names().orderBy("place").collect()]
    assert (
        names
        == "x flat dept_id_a dept_id_c store_id_S2 store_id_S3 state_id_TX".split()
    )
    assert loaded.n_features == len(names)
    assert_same_rows(loaded.transform(df), encoder.transform(df), 0)


def test_fit_error_names_features_with_nulls(frame):
    df = frame(
        ENCODER_INPUT_SCHEMA, [(1.0, None, "a", "S", "CA"), (2.0, 1.0, "a", "S", "CA")]
    )
    with pytest.raises(ValueError, match="values: flat"):
        FeatureEncoder(numeric=["x", "flat"]).fit(df)


def test_rejects_unfitted_encoder_and_unsupported_degree(frame, encoder):
    with pytest.raises(NotFittedError):
        FeatureEncoder().transform(frame(ENCODER_INPUT_SCHEMA, []))
    with pytest.raises(ValueError, match="degree"):
        Terms.of(encoder.encoding, degree=3)
