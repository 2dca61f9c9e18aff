"""DuckDB SQL reference implementations of :mod:`shelfcast.queries.exploration`."""

from shelfcast.queries.panel_sql import NUMBER_COLUMNS, PANEL
from shelfcast.queries.sql_parts import histogram_sql, part, build_statement


def _skewness_sql(column: str) -> str:
    return f"if(count({column}) >= 3 AND min({column}) = max({column}), 0, skewness({column}))"


_PERCENTILES = ", ".join(
    f"quantile_cont(units, {pct / 100}) AS p{pct:02d}"
    for pct in (1, 10, 25, 50, 75, 90, 99)
)
_COUNT_AND_MEAN_UNITS = "count(*) AS n_cells, avg(unit_sales) AS mean_units"

_HISTOGRAM_MEASURES = """
    SELECT 'units' AS measure, 80 AS bins, unit_sales::DOUBLE AS x FROM panel
    UNION ALL SELECT 'log_units', 80, ln(1 + unit_sales) FROM panel WHERE unit_sales >= 0
    UNION ALL SELECT 'depth_pct', 40, 100 * sales_weighted_discount_depth FROM panel
              WHERE sales_weighted_discount_depth > 0
"""

_REPORTS = {
    "target_distribution": f"""
    SELECT count(*) AS n_rows, {_PERCENTILES}, {_skewness_sql("units")} AS skew_raw,
           {_skewness_sql("logged")} AS skew_log
    FROM (SELECT unit_sales::DOUBLE AS units, ln(1 + if(units >= 0, units, NULL)) AS logged
          FROM panel)
    """,
    "panel_histograms": histogram_sql(f"({_HISTOGRAM_MEASURES})", "measure"),
    "dept_box_stats": """
    SELECT dept_id, count(*) AS n_cells, q1, median_units, q3,
           least(min(unit_sales) FILTER (unit_sales >= low), q1) AS whisker_low,
           greatest(max(unit_sales) FILTER (unit_sales <= high), q3) AS whisker_high,
           count(*) FILTER (unit_sales NOT BETWEEN low AND high) AS n_outliers
    FROM panel JOIN (
        SELECT dept_id, quantile_cont(unit_sales, 0.25) AS q1, median(unit_sales) AS median_units,
               quantile_cont(unit_sales, 0.75) AS q3,
               q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM panel GROUP BY dept_id) USING (dept_id)
    GROUP BY dept_id, q1, median_units, q3
    """,
    "promo_prevalence_by_dept": """
    SELECT dept_id, count(*) AS n_cells,
           100 * count(*) FILTER (promo_share > 0) / count(*) AS any_promo_pct,
           100 * coalesce(median(promo_share) FILTER (promo_share > 0), 0) AS median_when_nonzero,
           100 * coalesce(avg(nullif(sales_weighted_discount_depth, 0)), 0)
               AS mean_disc_when_nonzero,
           (row_number() OVER (ORDER BY any_promo_pct, dept_id))::INT AS place
    FROM panel GROUP BY dept_id
    """,
    "promo_lift": """
    SELECT dept_id, count(*) FILTER (promo_share = 0) AS n_no_promo,
           count(*) FILTER (promo_share > 0) AS n_any_promo,
           avg(unit_sales) FILTER (promo_share = 0) AS no_promo,
           avg(unit_sales) FILTER (promo_share > 0) AS any_promo,
           100 * (any_promo / nullif(no_promo, 0) - 1) AS lift_pct
    FROM panel GROUP BY dept_id
    """,
    "event_lift": """
    SELECT dept_id, avg(unit_sales) FILTER (has_event_days = 0) AS no_event_week,
           avg(unit_sales) FILTER (has_event_days > 0) AS event_week,
           100 * (event_week / nullif(no_event_week, 0) - 1) AS lift_pct,
           (row_number() OVER (ORDER BY lift_pct NULLS LAST, dept_id))::INT AS place
    FROM panel GROUP BY dept_id
    """,
    "sales_by_promo_bucket": f"""
    SELECT dept_id, ['0 (no promo)', '0–1%', '1–3%', '3–5%', '5%+'][bucket_order] AS promo_bucket,
           bucket_order, {_COUNT_AND_MEAN_UNITS}
    FROM (SELECT *, CASE WHEN promo_share = 0 THEN 1 WHEN promo_share < 0.01 THEN 2
                         WHEN promo_share < 0.03 THEN 3 WHEN promo_share < 0.05 THEN 4
                         ELSE 5 END AS bucket_order FROM panel)
    GROUP BY ALL
    """,
    "snap_response": f"""
    SELECT state_id, snap_days_in_week, {_COUNT_AND_MEAN_UNITS} FROM panel
    WHERE cat_id = 'FOODS' AND snap_days_in_week IS NOT NULL GROUP BY ALL
    """,
    "monthly_seasonality": f"""
    SELECT month(week_start)::INT AS month, {_COUNT_AND_MEAN_UNITS} FROM panel GROUP BY ALL
    """,
    "yoy_seasonality": f"""
    SELECT year(week_start)::INT AS year, weekofyear(week_start)::INT AS week_of_year, {_COUNT_AND_MEAN_UNITS}
    FROM panel GROUP BY ALL
    """,
}

TARGET_DISTRIBUTION = build_statement(_REPORTS["target_distribution"], PANEL)
PANEL_HISTOGRAMS = build_statement(f"FROM ({_REPORTS['panel_histograms']})", PANEL)
DEPT_BOX_STATS = build_statement(_REPORTS["dept_box_stats"], PANEL)
PROMO_PREVALENCE_BY_DEPT = build_statement(_REPORTS["promo_prevalence_by_dept"], PANEL)
PROMO_LIFT = build_statement(_REPORTS["promo_lift"], PANEL)
EVENT_LIFT = build_statement(_REPORTS["event_lift"], PANEL)
SALES_BY_PROMO_BUCKET = build_statement(_REPORTS["sales_by_promo_bucket"], PANEL)
SNAP_RESPONSE = build_statement(_REPORTS["snap_response"], PANEL)
MONTHLY_SEASONALITY = build_statement(_REPORTS["monthly_seasonality"], PANEL)
YOY_SEASONALITY = build_statement(_REPORTS["yoy_seasonality"], PANEL)

DISCOUNT_QUANTILES = build_statement(
    """
    SELECT unnest([10, 25, 50, 75, 90, 95]) AS pct, 100 * unnest(cuts) AS depth_pct
    FROM (SELECT quantile_cont(nullif(sales_weighted_discount_depth, 0),
                               [0.1, 0.25, 0.5, 0.75, 0.9, 0.95]) AS cuts FROM panel)
    WHERE cuts IS NOT NULL
    """,
    PANEL,
)

_NULL_COUNT = " + ".join(f"count(*) - count({column})" for column in NUMBER_COLUMNS)

PANEL_EXPLORATION_REPORT = build_statement(
    f"""
    SELECT 'target_distribution' AS report, count(*) AS n_rows, sum(p50) AS control_total
    FROM target_distribution
    UNION ALL SELECT 'panel_histograms', count(*), sum(n) FROM panel_histograms
    UNION ALL SELECT 'dept_box_stats', count(*), sum(median_units) FROM dept_box_stats
    UNION ALL SELECT 'promo_prevalence_by_dept', count(*), sum(any_promo_pct)
              FROM promo_prevalence_by_dept
    UNION ALL SELECT 'promo_lift', count(*), sum(lift_pct) FROM promo_lift
    UNION ALL SELECT 'event_lift', count(*), sum(lift_pct) FROM event_lift
    UNION ALL SELECT 'sales_by_promo_bucket', count(*), sum(mean_units) FROM sales_by_promo_bucket
    UNION ALL SELECT 'snap_response', count(*), sum(mean_units) FROM snap_response
    UNION ALL SELECT 'monthly_seasonality', count(*), sum(mean_units) FROM monthly_seasonality
    UNION ALL SELECT 'yoy_seasonality', count(*), sum(mean_units) FROM yoy_seasonality
    UNION ALL SELECT 'panel_null_audit', 15, {_NULL_COUNT} FROM panel
    """,
    PANEL,
    *[part(name, sql) for name, sql in _REPORTS.items()],
)
