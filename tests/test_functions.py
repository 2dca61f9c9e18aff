"""Test column expressions against hand-calculated values."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfcast.functions import dates, metrics, numeric, promotions
from shelfcast.functions.literals import sql_array, literal_array, quoted


@pytest.fixture
def evaluate(frame):
    """Return a helper that evaluates an expression over input columns ``x`` and optional ``y``."""

    def evaluate_expression(expression, schema, inputs):
        rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
        return [row[0] for row in frame(schema, rows).select(expression).collect()]

    return evaluate_expression


def test_week_start_defaults_to_tuesday_and_is_configurable(evaluate):
    days = [date(2016, 2, 29), date(2016, 3, 1), date(2016, 5, 22), None]
    tuesdays = [date(2016, 2, 23), date(2016, 3, 1), date(2016, 5, 17), None]
    assert evaluate(dates.week_start("x"), "x date", days) == tuesdays
    assert (
        evaluate(dates.week_start("x", "MON"), "x date", days[:2])
        == [date(2016, 2, 29)] * 2
    )


def test_date_parts_use_calendar_year_and_iso_week(evaluate):
    parts = F.array(*dates.date_parts("x").values())
    assert evaluate(parts, "x date", [date(2013, 12, 31)]) == [[2013, 12, 1, 4, 1]]


def test_event_flag_is_zero_only_for_null_or_empty_names(evaluate):
    names = [(None, None), ("", ""), (" ", None), (None, "Fair"), ("A", "B")]
    assert evaluate(dates.event_flag("x", "y"), "x string, y string", names) == [
        0,
        0,
        1,
        1,
        1,
    ]


def test_promotion_flag_excludes_discount_of_exactly_five_percent(evaluate):
    prices = [(1.0, 0.95), (1.0, 0.94), (1.0, 1.2), (None, 1.0), (1.0, None)]
    depth = promotions.discount_depth(F.col("x"), F.col("y"))
    assert evaluate(depth, "x double, y double", prices) == [
        0.05,
        0.06,
        0.0,
        None,
        None,
    ]
    flag = promotions.promotion_flag(depth)
    assert evaluate(flag, "x double, y double", prices) == [0, 1, 0, 0, 0]


def test_handles_invalid_prices_and_non_finite_values(evaluate):
    values = [2.5, 0.0, -1.0, math.nan, math.inf, -math.inf, None]
    is_valid = evaluate(promotions.is_valid_price(F.col("x")), "x double", values)
    assert is_valid == [True, False, False, False, False, False, None]
    finite_values = evaluate(numeric.finite_or_null(F.col("x")), "x double", values)
    assert finite_values == [2.5, 0.0, -1.0, None, None, None, None]


def test_promo_bucket_assigns_boundary_values_to_upper_bucket(evaluate):
    shares = [0.0, 0.001, 1 / 100, 3 / 100, 1 / 20, None]
    bucket_col = promotions.promo_bucket(F.col("x"))["promo_bucket"]
    expected = ["0 (no promo)", "0–1%", "1–3%", "3–5%", "5%+", None]
    assert evaluate(bucket_col, "x double", shares) == expected
    bucket_col = promotions.promo_bucket(F.col("x"), (0.2, 0.5))["promo_bucket"]
    assert evaluate(bucket_col, "x double", [0.1, 0.2, 0.9]) == [
        "0–20%",
        "20–50%",
        "50%+",
    ]


@pytest.mark.parametrize(
    ("values", "expected"),
    [([1, 2, 3, 10], 1.763633), ([0.1] * 7, 0), ([1, 2, None], None), ([], None)],
)
def test_skewness(evaluate, values, expected):
    skew = evaluate(numeric.sample_skewness(F.col("x")), "x double", values)
    assert skew == [pytest.approx(expected)]


def test_regression_metrics_on_raw_scale(frame):
    df = frame("units double, predicted double", zip([1, 2, 3, 10], [2, 2, 2, 8]))
    metric_cols = metrics.regression_metrics(
        F.log1p("predicted"), F.log1p("units"), F.col("units")
    )
    result = df.agg(*metric_cols).first()
    assert result.__fields__ == list(metrics.METRICS)
    assert result[3:] == pytest.approx((1.224745, 1, 0.88))


@pytest.mark.parametrize(("errors", "expected"), [([0.0, 0.0], 1.0), ([0.0, 0.1], 0.0)])
def test_r_squared_of_constant_actuals(evaluate, errors, expected):
    assert evaluate(metrics.r_squared(F.lit(0.1), F.col("x")), "x double", errors) == [
        expected
    ]


def test_escapes_special_characters_in_identifiers_and_literals(spark):
    name = "d_`1`, 'a'.b"
    df = spark.range(1).select(F.lit(3).alias(name))
    arrays = sql_array([quoted(name)], "bigint"), literal_array([name, None], "string")
    assert tuple(df.select(*arrays).first()) == ([3], [name, None])
