"""Tests that distributed ranks, quantiles and histograms match NumPy, including on skewed keys."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.errors import SizeLimitError
from shelfcast.operators.distributions import box_stats, describe_columns, histogram
from shelfcast.operators.ordering import (
    compute_exact_quantiles,
    get_top_k_rows,
    add_row_number,
)
from shelfcast.operators.reshape import pivot_report
from shelfcast.runtime.bounded import broadcast_if_small, collect_bounded
from tests.comparing import get_physical_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

GROUPS = {
    "hot": np.random.default_rng(1).normal(size=3000),
    "copies": np.repeat([-1.0, 2.0, 7.0], [1, 2000, 3]),
    "single": np.array([4.0]),
    "pair": np.array([1.0, 2.0]),
    None: np.arange(500.0),
}


@pytest.fixture
def values(frame):
    rows = [(group, x) for group, xs in GROUPS.items() for x in xs]
    return frame(
        "g string, x double", [*rows, ("hot", None), ("nulls", None)]
    ).repartition(5)


def test_grouped_quantiles_match_numpy(values):
    quantiles = {
        f"q{n}": q for n, q in enumerate([0, 0.001, 0.25, 0.5, 0.9, 0.9995, 1])
    }
    actual = {
        group: rest
        for group, *rest in compute_exact_quantiles(
            values, "x", quantiles, ["g"]
        ).collect()
    }
    assert actual.keys() == GROUPS.keys()
    for group, xs in GROUPS.items():
        np.testing.assert_allclose(
            actual[group], np.quantile(xs, list(quantiles.values())), rtol=1e-12
        )


@pytest.mark.parametrize("q", [0.1, 0.5, 0.9])
def test_quantile_interpolates_across_partitions(frame, q):
    df = frame("x bigint", [(1,), (2,), (3,), (10,)])
    (actual,) = compute_exact_quantiles(df, "x", {"q": q}).first()
    assert actual == pytest.approx(np.quantile([1, 2, 3, 10], q))


def test_row_numbers_are_consecutive_across_partitions(values):
    hot_key_df = values.where("g = 'hot'")
    ranked_rows = (
        add_row_number(hot_key_df, F.desc_nulls_last("x")).orderBy("place").collect()
    )
    assert [row.place for row in ranked_rows] == list(range(1, 3002))
    assert [row.x for row in ranked_rows] == [
        *sorted(GROUPS["hot"], reverse=True),
        None,
    ]
    assert (
        get_top_k_rows(hot_key_df, 3, F.desc("x")).orderBy("place").collect()
        == ranked_rows[:3]
    )


def test_histograms_match_numpy(values):
    bins = histogram(values.where("g IS NOT NULL"), "x", F.lit(8), by="g").toPandas()
    assert set(bins.g) == GROUPS.keys() - {None}
    for group, group_bins in bins.sort_values("bin").groupby("g"):
        counts, edges = np.histogram(GROUPS[group], 8)
        assert list(group_bins.n) == list(counts)
        np.testing.assert_allclose(
            [*group_bins.lo, group_bins.hi.iloc[-1]], edges, atol=1e-12
        )


def test_box_plot_whiskers_are_clamped_to_quartiles(frame):
    df = frame("g string, x bigint", [("a", x) for x in (0, 0, 0, 100)])
    assert collect_sorted_rows(box_stats(df, "x", by="g")) == [
        ("a", 4, 0, 0, 25, 0, 25, 1)
    ]


def test_describe_columns_handles_string_only_and_numeric_only_schemas(frame):
    (string_stats,) = describe_columns(
        frame("t string", [("b",), ("a",), (None,)])
    ).collect()
    (numeric_stats,) = describe_columns(frame("x int", [(1,), (3,)])).collect()
    assert (
        string_stats.n,
        string_stats.n_distinct,
        string_stats.top_value,
        string_stats.p50,
    ) == (2, 2, "a", None)
    assert (numeric_stats.n, numeric_stats.n_distinct, numeric_stats.p50) == (
        2,
        None,
        2,
    )


def test_pivot_preserves_column_order_and_is_case_sensitive(frame):
    df = frame("k int, m string, v int", [(1, "a", 1), (1, "A", 2), (2, "b.c", 3)])
    pivoted_df = pivot_report(df, ["k"], "m", "v", ["b.c", "a", "A", "absent"])
    assert pivoted_df.columns == ["k", "b.c", "a_2", "A_3", "absent"]
    assert collect_sorted_rows(pivoted_df) == [
        (1, None, 1, 2, None),
        (2, 3, None, None, None),
    ]


def test_oversized_lookup_falls_back_to_shuffle_join_without_truncation(spark):
    fact_df = spark.range(50)
    lookup_df = spark.range(20)
    broadcast_df, shuffled_df = (
        fact_df.join(broadcast_if_small(lookup_df, limit), "id") for limit in (20, 19)
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        broadcast_df
    ) and "Broadcast" not in get_physical_plan(shuffled_df)
    assert broadcast_df.count() == shuffled_df.count() == 20
    with pytest.raises(SizeLimitError):
        collect_bounded(lookup_df, 19, "ids")
