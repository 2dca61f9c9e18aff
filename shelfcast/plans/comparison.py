"""Evaluate all models in the predictions store on the same holdout and write the reports."""

from pyspark.sql import DataFrame

from shelfcast.operators import evaluation
from shelfcast.operators.splits import get_holdout_rows
from shelfcast.runtime.scratch import materialize
from shelfcast.runtime.session import run_concurrently
from shelfcast.sources.snapshots import SnapshotTable
from shelfcast.sources.stores import PredictionsStore


def join_holdout_predictions(features: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join holdout rows to their predictions and materialize the result in a scratch table."""
    actuals = get_holdout_rows(features).select(*evaluation.ACTUAL_COLUMNS)
    return materialize(evaluation.join_predictions(actuals, predictions), "scored")


def write_error_breakdown(
    features: DataFrame, scored_df: DataFrame, segment_col: str, output_dir: str
) -> DataFrame:
    """Write each model's RMSE per segment to ``<output_dir>/long`` and ``<output_dir>/wide``.

    Returns the long-format table.
    """
    spark = features.sparkSession
    breakdown = evaluation.rmse_breakdown(
        get_holdout_rows(features), scored_df, segment_col
    )
    breakdown = SnapshotTable(spark, f"{output_dir}/long").write(breakdown)
    SnapshotTable(spark, f"{output_dir}/wide").write(
        evaluation.pivot_breakdown(breakdown, segment_col)
    )
    return breakdown


def run_comparison(
    features: DataFrame,
    store: PredictionsStore,
    report_dir: str,
    linear_model: str = "linear",
) -> DataFrame:
    """Write the model ranking, residual reports and error breakdowns; return the ranking."""
    spark = features.sparkSession
    predictions = store.read()
    scored_df = join_holdout_predictions(features, predictions)

    def write_report(name: str, report: DataFrame) -> DataFrame:
        return SnapshotTable(spark, f"{report_dir}/{name}").write(report)

    holdout = get_holdout_rows(features)
    ranking, *_ = run_concurrently(
        spark,
        lambda: write_report(
            "ranking", evaluation.compare_models(holdout, predictions, linear_model)
        ),
        lambda: write_report(
            "residual_diagnostics", evaluation.residual_diagnostics(scored_df)
        ),
        lambda: write_report(
            "residual_histograms", evaluation.residual_histograms(scored_df)
        ),
        lambda: write_error_breakdown(
            features, scored_df, "dept_id", f"{report_dir}/rmse_by_dept"
        ),
        lambda: write_error_breakdown(
            features, scored_df, "week_start", f"{report_dir}/rmse_by_week"
        ),
    )
    return ranking
