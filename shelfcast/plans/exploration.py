"""Write the exploratory data analysis reports for a panel."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import distributions, lift, panel_profiles
from shelfcast.operators.reshape import union_by_name
from shelfcast.plans.panel import load_or_build_panel
from shelfcast.runtime.session import run_concurrently
from shelfcast.sources.snapshots import SnapshotTable

# Report name -> (function that builds it, column summed for its control total).
REPORTS = {
    "target_distribution": (distributions.target_distribution, "p50"),
    "panel_histograms": (distributions.panel_histograms, "n"),
    "dept_box_stats": (distributions.dept_box_stats, "median_units"),
    "promo_prevalence_by_dept": (
        panel_profiles.promo_prevalence_by_dept,
        "any_promo_pct",
    ),
    "promo_lift": (lift.promo_lift, "lift_pct"),
    "event_lift": (lift.event_lift, "lift_pct"),
    "sales_by_promo_bucket": (lift.sales_by_promo_bucket, "mean_units"),
    "snap_response": (lift.snap_response, "mean_units"),
    "monthly_seasonality": (lift.monthly_seasonality, "mean_units"),
    "yoy_seasonality": (lift.yoy_seasonality, "mean_units"),
    "panel_null_audit": (panel_profiles.null_audit, "n_null"),
}


def write_exploration_reports(
    spark: SparkSession, panel_path: str, report_dir: str, data_dir: str | None = None
) -> DataFrame:
    """Write each report to its own table under ``report_dir``, overwriting earlier versions.

    Returns each report's row count and control total, computed from the written table.
    """
    panel = load_or_build_panel(spark, panel_path, data_dir)

    def write_report(name: str) -> DataFrame:
        build_report, control_col = REPORTS[name]
        report_df = SnapshotTable(spark, f"{report_dir}/{name}").write(
            build_report(panel)
        )
        return report_df.agg(
            F.lit(name).alias("report"),
            F.count("*").alias("n_rows"),
            F.sum(control_col).cast("double").alias("control_total"),
        )

    return union_by_name(
        run_concurrently(spark, *[partial(write_report, name) for name in REPORTS])
    )
