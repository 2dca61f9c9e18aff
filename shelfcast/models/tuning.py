"""Grid search with time-series cross-validation, and default hyperparameters."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, product

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.encoding import Encoding
from shelfcast.models.fitted import FittedModel
from shelfcast.models.lasso import LassoSpec, fit_lasso, validate_lasso
from shelfcast.models.ridge import RidgeSpec, fit_ridge, validate_ridge
from shelfcast.models.svr import SvrSpec, fit_svr, validate_svr
from shelfcast.operators.splits import N_FOLDS
from shelfcast.runtime.bounded import create_small_dataframe
from shelfcast.runtime.session import run_concurrently
from shelfcast.sources.schemas import to_ddl

Spec = RidgeSpec | LassoSpec | SvrSpec
Model = FittedModel

_FITTERS = {RidgeSpec: fit_ridge, LassoSpec: fit_lasso, SvrSpec: fit_svr}
_VALIDATORS = {
    RidgeSpec: validate_ridge,
    LassoSpec: validate_lasso,
    SvrSpec: validate_svr,
}

_PARAM_TYPES = {
    "alpha": "double",
    "interaction_only": "boolean",
    "c": "double",
    "gamma": "string",
    "epsilon": "double",
    "degree": "int",
    "coef0": "double",
}

# Hyperparameter candidates to search for each model.
PARAM_GRIDS: dict[str, list[Spec]] = {
    "ridge": [
        RidgeSpec(alpha) for alpha in (0.001, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)
    ],
    "lasso": [
        LassoSpec(alpha) for alpha in (0.0001, 0.001, 0.005, 0.01, 0.05, 0.1, 0.5, 1.0)
    ],
    "poly_ridge": [
        RidgeSpec(alpha, degree=2, interaction_only=interaction_only)
        for interaction_only, alpha in product(
            (False, True), (0.1, 1.0, 10.0, 100.0, 1000.0)
        )
    ],
    "svr_rbf": [
        SvrSpec("rbf", c, epsilon, gamma)
        for c, gamma, epsilon in product(
            (0.1, 1.0, 10.0), ("scale", 0.01, 0.1), (0.05, 0.1)
        )
    ],
    "svr_poly": [
        SvrSpec("poly", c, epsilon=0.1, degree=degree, coef0=coef0)
        for c, degree, coef0 in product((0.1, 1.0, 10.0), (2, 3), (0.0, 1.0))
    ],
}

# Defaults suited to weekly department sales, used until a grid search has stored tuned values.
DEFAULT_SPECS: dict[str, Spec] = {
    "ridge": RidgeSpec(10.0),
    "lasso": LassoSpec(0.001),
    "poly_ridge": RidgeSpec(100.0, degree=2, interaction_only=True),
    "svr_rbf": SvrSpec("rbf", c=10.0, epsilon=0.05, gamma=0.01),
    "svr_poly": SvrSpec("poly", c=0.1, epsilon=0.1, degree=2, coef0=1.0),
}

# Forecasts use polynomial ridge: about as accurate as the kernel models, with interpretable terms.
FINAL_MODEL = "poly_ridge"


@dataclass(frozen=True)
class GridSearchResult:
    """Log-scale validation RMSE for each candidate (row) and fold (column)."""

    candidates: Sequence[Spec]
    fold_rmse: np.ndarray

    @property
    def ranking(self) -> list[int]:
        """Candidate indexes sorted by mean RMSE; ties at six decimals keep their grid order."""
        return np.argsort(self.fold_rmse.mean(axis=1).round(6), kind="stable").tolist()

    @property
    def best(self) -> Spec:
        """The candidate with the lowest mean RMSE."""
        return self.candidates[self.ranking[0]]


def grid_search(
    blocked_df: DataFrame,
    encoding: Encoding,
    param_grids: Mapping[str, Sequence[Spec]],
    n_folds: int = N_FOLDS,
) -> dict[str, GridSearchResult]:
    """Cross-validate each model's candidates on the folds defined by the ``block`` column."""
    scores = _dispatch_by_spec_type(
        _VALIDATORS, blocked_df, encoding, chain(*param_grids.values()), n_folds=n_folds
    )
    return {
        model_name: GridSearchResult(grid, np.array([scores[spec] for spec in grid]))
        for model_name, grid in param_grids.items()
    }


def fit_models(
    train_df: DataFrame, encoding: Encoding, specs: Mapping[str, Spec]
) -> dict[str, Model]:
    """Fit each named spec, of any model type, on the full training set."""
    models_by_spec = _dispatch_by_spec_type(
        _FITTERS, train_df, encoding, specs.values()
    )
    return {model_name: models_by_spec[spec] for model_name, spec in specs.items()}


def _dispatch_by_spec_type(
    solvers: Mapping[type, Callable],
    df: DataFrame,
    encoding: Encoding,
    specs: Iterable[Spec],
    **options,
) -> dict:
    """Run the solver for each spec type and return the results keyed by spec.

    Specs of the same type share their passes over the data; different types run concurrently.
    """
    specs_by_type = defaultdict(list)
    for spec in dict.fromkeys(specs):
        specs_by_type[type(spec)].append(spec)
    jobs = [
        partial(solvers[spec_type], df, encoding, specs_by_type[spec_type], **options)
        for spec_type in specs_by_type
    ]
    results = run_concurrently(df.sparkSession, *jobs)
    return dict(zip(chain(*specs_by_type.values()), chain(*results)))


def summarize_grid_search(
    spark: SparkSession, results: Mapping[str, GridSearchResult]
) -> DataFrame:
    """Return the rank, hyperparameters, and fold RMSE mean and stddev of each model's candidates."""
    rows = []
    for model_name, result in results.items():
        for rank, index in enumerate(result.ranking, 1):
            params = spec_to_params(result.candidates[index])
            fold_rmse = result.fold_rmse[index]
            if "gamma" in params:
                params["gamma"] = str(params["gamma"])
            param_values = map(params.get, _PARAM_TYPES)
            rows.append(
                (
                    model_name,
                    index + 1,
                    rank,
                    *param_values,
                    fold_rmse.mean(),
                    fold_rmse.std(),
                )
            )
    key_types = {"model_name": "string", "candidate": "int", "place": "int"}
    metric_types = {"cv_rmse_log": "double", "cv_std": "double"}
    return create_small_dataframe(
        spark, rows, to_ddl(key_types | _PARAM_TYPES | metric_types)
    )


def spec_to_params(spec: Spec) -> dict:
    """Serialise a spec's applicable hyperparameters for the parameter store."""
    if isinstance(spec, RidgeSpec) and spec.degree == 1:
        return {"alpha": spec.alpha}
    return {name: value for name, value in vars(spec).items() if value is not None}


def spec_from_params(model_name: str, params: dict) -> Spec:
    """Build the spec for a model in ``PARAM_GRIDS``; the inverse of :func:`spec_to_params`."""
    int_params = {"degree": int(params["degree"])} if "degree" in params else {}
    return type(DEFAULT_SPECS[model_name])(**(params | int_params))
