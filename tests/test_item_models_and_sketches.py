"""Test per-item models against dense fits, and approximate quantiles against exact ranks."""

import numpy as np
import pandas as pd
import pytest

from shelfcast.queries import items, raw
from shelfcast.queries.items_sql import ITEM_FEATURE_TABLE
from tests import dense
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(params=["chain_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def fit_one_item(item_pdf: pd.DataFrame) -> tuple:
    log_history = np.log1p(item_pdf[["units_lag1", "units_roll4", "units_roll12"]])
    features = pd.concat(
        [item_pdf[["discount_depth", "discount_depth_lag1"]], log_history], axis=1
    )
    y = np.log1p(item_pdf.units)
    is_train = item_pdf.split == "train"
    std = features[is_train].std(ddof=0).where(features[is_train].nunique() > 1, np.inf)
    x = (features - features[is_train].mean()) / std
    weights = np.linalg.solve(
        x[is_train].T @ x[is_train] + 10 * np.eye(5),
        x[is_train].T @ (y[is_train] - y[is_train].mean()),
    )
    holdout_errors = [
        (y - x @ weights - y[is_train].mean())[~is_train],
        (y - log_history.units_lag1)[~is_train],
    ]
    rmses = [dense.rmse(errors) if len(errors) else None for errors in holdout_errors]
    return is_train.sum(), (~is_train).sum(), weights[0], *rmses


def assert_near_rank(
    estimate: float, values: np.ndarray, q: float, tolerance: float
) -> None:
    assert (values < estimate - 1e-9).sum() <= (q + tolerance) * len(values) + 1
    assert (values <= estimate + 1e-9).sum() >= (q - tolerance) * len(values) - 1


def test_item_models_match_dense_fits(spark, data_dir):
    features = run_sql(ITEM_FEATURE_TABLE, data_dir).to_pandas()
    valid_pdf = features[
        (features[["units", "units_lag1", "units_roll4", "units_roll12"]] >= 0).all(
            axis=1
        )
    ]
    item_groups = [
        (item, group)
        for item, group in valid_pdf.groupby("item_id")
        if "train" in set(group.split)
    ]
    result = items.item_demand_models(spark, data_dir)
    expected = [(item, *fit_one_item(group)) for item, group in item_groups]
    assert_same_rows(result, pd.DataFrame(expected, columns=result.columns))


def test_approx_residual_quantiles_are_within_tolerance(spark, data_dir):
    features = run_sql(ITEM_FEATURE_TABLE, data_dir).to_pandas()
    features = features.query("units >= 0 and units_lag1 >= 0")
    residuals = (np.log1p(features.units) - np.log1p(features.units_lag1)).groupby(
        features.dept_id
    )
    result = items.approx_item_residual_quantiles(spark, data_dir).collect()
    assert {row.dept_id: row.n for row in result} == residuals.size().to_dict()
    for dept, _, *estimates in result:
        for estimate, q in zip(estimates, (0.05, 0.1, 0.9, 0.95)):
            assert_near_rank(estimate, residuals.get_group(dept).to_numpy(), q, 0.005)


def test_approx_price_profile_is_within_tolerance(spark, data_dir):
    prices_by_store = pd.read_parquet(f"{data_dir}/sell_prices.parquet").groupby(
        "store_id"
    )
    result = raw.approx_price_profile(spark, data_dir).collect()
    assert {
        row.store_id: row.n_rows for row in result
    } == prices_by_store.size().to_dict()
    for store, _, n_items, *estimates in result:
        store_pdf = prices_by_store.get_group(store)
        prices = store_pdf.sell_price[np.isfinite(store_pdf.sell_price)].to_numpy()
        assert n_items == pytest.approx(store_pdf.item_id.nunique(), rel=0.05)
        for estimate, q in zip(estimates, (0.1, 0.5, 0.9)):
            if len(prices) == 0:
                assert estimate is None
            else:
                assert estimate in prices
                assert_near_rank(estimate, prices, q, 0.01)
