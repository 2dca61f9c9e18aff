"""Test reports on small synthetic datasets against hand-calculated values."""

import math
from datetime import date

import pytest

from shelfcast.models.encoding import FeatureEncoder
from shelfcast.models.terms import Terms, occurring_terms, term_support
from shelfcast.operators import evaluation, lift, panel_profiles, splits
from tests import made_up_chain
from tests.catalog import QUERIES
from tests.comparing import collect_sorted_rows

JAN_1, JAN_8, JAN_29, DEC_31 = (
    date(2013, *day) for day in ((1, 1), (1, 8), (1, 29), (12, 31))
)

# Units sold on the first day of six weeks from 18 December, plus one day not in the calendar.
SALES = {
    ("a", "D", "FOODS", "S", "CA"): [10, 20, 60, 30, 12, 0, 7],
    ("b", "D", "FOODS", "S", "CA"): [1, None, 2, -1, 4, 5, None],
    ("a", "D", "FOODS", "T", "NV"): [0, 0, 3, 3, 3, 3, 0],
    ("late", "E", "HOME", "S", "CA"): [0, 0, 5, 0, 0, 0, 0],
    ("loose", None, None, "S", "CA"): [2, 0, 0, 0, 0, 4, 0],
}
# Item a is discounted by 20% in week 3 and 10% in week 4; item b by 4% in week 2.
PRICES = [
    *(("S", "a", 100 + n, price) for n, price in enumerate([10, 10, 8, 9, 10, 9.6])),
    *(("S", "b", 100 + n, price) for n, price in enumerate([5, 4.8, None, 5, 5, 5])),
    *[("S", "a", 100, 11), ("S", "ghost", 900, -1), ("S", "late", 102, 3)],
]
EXPECTED_FROM_RAW_TABLES = {
    "calendar_profile": [(42, date(2012, 12, 18), date(2013, 1, 28), 3, 10, 14, 10)],
    "hierarchy_counts": [
        *[("all", "all", "depts", 2), ("all", "all", "items", 4)],
        *[("all", "all", "pairs", 5), ("all", "all", "stores", 2)],
        *[("category", "FOODS", "items", 2), ("category", "HOME", "items", 1)],
        *[("dept", "D", "items", 2), ("dept", "E", "items", 1)],
        *[("state", "CA", "stores", 1), ("state", "NV", "stores", 1)],
    ],
    "price_profile": [(15, 4, 1, 7, 1, -1, 11, 6.5)],
    "raw_input_checks": [
        *[("day_not_in_calendar", 1), ("negative_day_value", 1), ("never_priced", 2)],
        *[("null_day_value", 2), ("price_without_sales", 1), ("repeated_price_key", 1)],
        *[("unclassified_item", 1), ("unknown_state", 1), ("unusable_price", 2)],
        ("week_not_in_calendar", 1),
    ],
    "units_reconciliation": [("S", 161, 7, 5, 6, 2, 141), ("T", 12, 0, 0, 0, 12, 0)],
    "full_history_items": [
        ("a", 2, True),
        ("b", 1, True),
        ("late", 1, False),
        ("loose", 1, True),
    ],
    "item_promo_rate": [(12, 2, 100 / 6)],
    "promo_threshold_sweep": [
        (3, "D", 11, 3, 50, 100 * (109 / 32 - 1)),
        (5, "D", 11, 2, 100 / 3, 100 * (44.5 / 13 - 1)),
        (10, "D", 11, 1, 100 / 6, 100 * (60 / 16.2 - 1)),
    ],
    "promotion_episodes": [("a", "S", JAN_1, JAN_8, 2, 0.15, 90, 30, 3)],
}

PANEL_SCHEMA = """dept_id string, cat_id string, store_id string, state_id string, week_start date,
    unit_sales bigint, n_items_priced bigint, promo_share double,
    sales_weighted_discount_depth double, has_event_days int, snap_days_in_week int"""
PANEL = [
    ("A", "FOODS", "S", "CA", JAN_1, 10, 2, 0.0, 0.0, 0, 3),
    ("A", "FOODS", "S", "CA", JAN_29, 30, 2, 0.5, 0.2, 2, 3),
    ("A", "FOODS", "T", "NV", DEC_31, 0, 1, 0.02, None, 0, None),
    ("B", "HOME", "S", "CA", JAN_29, -4, 1, 0.0, None, 0, 6),
]
EXPECTED_FROM_PANEL = {
    panel_profiles.check_report: [
        (4, JAN_1, DEC_31, 3, 3, 1, 1, 2, 3, 50, 50, 25, 1, 42.8, 1, 25, 1)
    ],
    panel_profiles.series_coverage: [
        ("A", "S", 2, JAN_1, JAN_29, 3, True),
        ("A", "T", 1, DEC_31, DEC_31, 0, True),
        ("B", "S", 1, JAN_29, JAN_29, 0, True),
    ],
    panel_profiles.stockout_suspects: [("A", "T", DEC_31, 1, 0.02, True)],
    panel_profiles.dept_snapshot: [
        ("A", 3, 2, 40 / 3, 0.52 / 3, 0.1),
        ("B", 1, 1, -4, 0, None),
    ],
    panel_profiles.state_snapshot: [
        ("CA", 1, 12, 0.5 / 3, 4),
        ("NV", 1, 0, 0.02, None),
    ],
    panel_profiles.promo_prevalence_by_dept: [
        ("A", 3, 200 / 3, 26, 20, 2),
        ("B", 1, 0, 0, 0, 1),
    ],
    lift.promo_lift: [("A", 1, 2, 10, 15, 50), ("B", 1, 0, -4, None, None)],
    lift.event_lift: [("A", 5, 30, 500, 1), ("B", -4, None, None, 2)],
    lift.snap_response: [("CA", 3, 2, 20)],
    lift.monthly_seasonality: [(1, 3, 12), (12, 1, 0)],
    lift.yoy_seasonality: [(2013, 1, 2, 5), (2013, 5, 2, 13)],
}


def assert_rows_approx_equal(actual, expected: list[tuple]) -> None:
    assert collect_sorted_rows(actual) == [pytest.approx(row) for row in expected]


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory) -> str:
    day_columns = {f"d_{day}": "bigint" for day in (1, 8, 15, 22, 29, 36, 999)}
    table_args = {
        "retail_calendar": [made_up_chain.make_calendar_rows(date(2012, 12, 18), 42)],
        "sales_wide": [
            [(ids[0] + ids[3], *ids, *units) for ids, units in SALES.items()],
            day_columns,
        ],
        "sell_prices": [PRICES],
    }
    tables = {
        name: made_up_chain.to_arrow_table(name, *args)
        for name, args in table_args.items()
    }
    return made_up_chain.write(tmp_path_factory.mktemp("tiny"), tables)


@pytest.mark.parametrize("name", EXPECTED_FROM_RAW_TABLES)
def test_raw_table_reports(spark, tiny_dir, name):
    assert_rows_approx_equal(
        QUERIES[name](spark, tiny_dir), EXPECTED_FROM_RAW_TABLES[name]
    )


@pytest.mark.parametrize(
    "report", EXPECTED_FROM_PANEL, ids=lambda report: report.__name__
)
def test_panel_reports(frame, report):
    assert_rows_approx_equal(
        report(frame(PANEL_SCHEMA, PANEL)), EXPECTED_FROM_PANEL[report]
    )


def test_null_audit_counts_nulls_in_every_column(frame):
    panel_df = frame(PANEL_SCHEMA, PANEL)
    null_counts = [*[0] * 8, 2, 0, 1]
    expected = sorted(
        (name, count, 4)
        for name, count in zip(panel_df.columns, null_counts, strict=True)
    )
    assert_rows_approx_equal(panel_profiles.null_audit(panel_df), expected)


def test_store_ordered_folds_leak_training_weeks_into_validation(frame):
    blocks_df = splits.assign_row_blocks(
        frame(PANEL_SCHEMA, PANEL), "store_id", "dept_id", n_folds=2
    )
    assert_rows_approx_equal(
        splits.summarize_folds(blocks_df, n_folds=2),
        [
            (1, JAN_1, JAN_29, 2, JAN_29, JAN_29, 1),
            (2, JAN_1, JAN_29, 3, DEC_31, DEC_31, 1),
        ],
    )


def test_polynomial_term_reports_exclude_all_zero_terms(frame):
    df = frame("x double, store_id string", [(0.0, "R"), (1.0, "S"), (2.0, "T")])
    encoding = FeatureEncoder(["x"], ["store_id"]).fit(df)
    z = math.sqrt(1.5)
    expected = [
        ("store_id_S", "single", 1, 1 / 3, 1),
        ("store_id_S^2", "square", 1, 1 / 3, 1),
        ("store_id_T", "single", 1, 1 / 3, 1),
        ("store_id_T^2", "square", 1, 1 / 3, 1),
        ("x", "single", 2, 2 * z / 3, z),
        ("x store_id_T", "pair", 1, z / 3, z),
        ("x^2", "square", 2, 1, 1.5),
    ]
    terms = Terms.of(encoding, degree=2)
    assert_rows_approx_equal(term_support(df, encoding, terms), expected)
    assert_rows_approx_equal(
        occurring_terms(df, encoding, terms), [row[:1] for row in expected]
    )


def test_rank_models_breaks_ties_at_three_decimals_by_name(frame):
    metrics = [("a", 2.0004), ("b", 2.0001), ("c", None), ("d", 1.0)]
    ranked_df = evaluation.rank_models(
        frame("model_name string, rmse_raw double", metrics)
    )
    assert [row[2] for row in collect_sorted_rows(ranked_df)] == [2, 3, 4, 1]


def test_joins_predictions_to_actuals_and_computes_residuals(frame):
    key_schema = "dept_id string, store_id string, week_start date"
    actuals = [("A", "S", JAN_1, 6, 2.0), ("A", "S", JAN_8, 19, 3.0)]
    actuals = frame(f"{key_schema}, unit_sales bigint, log_unit_sales double", actuals)
    predictions = [
        (JAN_1, "m", 1.0),
        (JAN_8, "m", 6.0),
        (JAN_29, "m", 9.0),
        (JAN_1, "other", 2.5),
    ]
    predictions = frame(
        f"{key_schema}, model_name string, pred_log double",
        [("A", "S", *row) for row in predictions],
    )
    assert_rows_approx_equal(
        evaluation.actuals_with_predictions(actuals, predictions, ["m", "never"]),
        [("A", "S", JAN_1, 6, 2, 1, None), ("A", "S", JAN_8, 19, 3, 6, None)],
    )
    assert_rows_approx_equal(
        evaluation.residual_diagnostics(
            evaluation.join_predictions(actuals, predictions)
        ),
        [("m", 2, -1, 2, 1, 6), ("other", 1, -0.5, 0, 2, 2.5)],
    )
