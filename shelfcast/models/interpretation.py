"""Feature importance and promotion lift estimates from fitted models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import lift_pct
from shelfcast.models.encoding import PROMO_FEATURES
from shelfcast.models.polynomial import PolynomialModel
from shelfcast.operators.ordering import get_top_k_rows, add_row_number
from shelfcast.operators.panel_profiles import is_promoted

# Promotion features for the current week, excluding lagged features.
CURRENT_PROMO_FEATURES = (
    "promo_share",
    "mean_discount_depth",
    "sales_weighted_discount_depth",
)


def _order_by_abs_weight() -> list[Column]:
    """Return sort keys: absolute weight (to six decimal places) descending, then term name."""
    return [F.round(F.abs("coefficient"), 6).desc(), F.col("term")]


def rank_coefficients(model: PolynomialModel) -> DataFrame:
    """Rank all features by absolute coefficient and flag the promotion features."""
    return add_row_number(model.coefficients(), *_order_by_abs_weight()).select(
        F.col("term").alias("feature"),
        "coefficient",
        F.abs("coefficient").alias("abs_coef"),
        "place",
        F.col("term").isin(*PROMO_FEATURES).alias("is_promo_feature"),
    )


def top_terms(model: PolynomialModel, k: int, candidates_df: DataFrame) -> DataFrame:
    """Return the top ``k`` model terms in ``candidates_df`` by absolute coefficient."""
    return get_top_k_rows(
        model.coefficients().join(candidates_df, "term", "left_semi"),
        k,
        *_order_by_abs_weight()
    )


def selected_features(model: PolynomialModel) -> DataFrame:
    """Flag a sparse model's nonzero coefficients and add the selected and total feature counts."""
    coefficients_df = model.coefficients().withColumnRenamed("term", "feature")
    coefficients_df = coefficients_df.withColumn("is_kept", F.col("coefficient") != 0)
    return coefficients_df.withColumns(
        {
            "intercept": F.lit(model.intercept),
            "n_kept": F.lit(coefficients_df.filter("is_kept").count()),
            "n_features": F.lit(model.encoding.n_features),
        }
    )


def implied_lift(
    model: PolynomialModel,
    train_df: DataFrame,
    features: Sequence[str] = ("sales_weighted_discount_depth", "promo_share"),
) -> DataFrame:
    """Compute a linear model's sales lift for a one standard deviation increase in each feature."""
    stddev_df = train_df.agg(*[F.stddev_samp(name).alias(name) for name in features])
    multiplier = F.exp("coefficient")
    return (
        stddev_df.unpivot([], list(features), "feature", "train_std")
        .join(model.coefficients().withColumnRenamed("term", "feature"), "feature")
        .withColumns({"multiplier": multiplier, "lift_pct": 100 * (multiplier - 1)})
    )


def estimate_promotion_effects(model: PolynomialModel, df: DataFrame) -> DataFrame:
    """Score each promoted week as observed and under a no-promotion counterfactual.

    Season, events and recent sales are held fixed, so the difference between ``fitted_units`` and
    ``baseline_units`` is the effect the model attributes to the promotion.
    """
    no_promo_overrides = {name: F.lit(0.0) for name in CURRENT_PROMO_FEATURES}
    predictions = {
        "fitted_units": F.expm1(model.prediction()),
        "baseline_units": F.expm1(model.prediction(no_promo_overrides)),
    }
    return (
        model.with_own_weights(df.filter(is_promoted()))
        .withColumns(predictions)
        .drop("own_weights")
    )


def adjusted_lift(effects_df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`estimate_promotion_effects` into lift per department."""
    fitted = F.sum("fitted_units")
    baseline = F.sum("baseline_units")
    return effects_df.groupBy("dept_id").agg(
        F.count("*").alias("n_promo_cells"),
        fitted.alias("fitted_units"),
        baseline.alias("baseline_units"),
        lift_pct(fitted, baseline).alias("adjusted_lift_pct"),
    )
