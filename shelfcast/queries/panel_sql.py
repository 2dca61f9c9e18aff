"""DuckDB SQL equivalents of the queries in :mod:`shelfcast.queries.panel`."""

from shelfcast.queries.items_sql import ITEM_WEEKS, item_weeks
from shelfcast.queries.raw_sql import DAILY_SALES, ITEM_PRICES, price_features_sql
from shelfcast.queries.sql_parts import part, build_statement

TEXT_COLUMNS = ("dept_id", "cat_id", "store_id", "state_id")
NUMBER_COLUMNS = (
    "unit_sales",
    "revenue",
    "n_items_priced",
    "n_items_on_promo",
    "promo_share",
    "mean_discount_depth",
    "mean_sell_price",
    "sales_weighted_discount_depth",
    "has_event_days",
    "snap_days_in_week",
)


def panel_rollup_sql(sales_table: str, prices_table: str) -> str:
    """Return SQL that joins item-week sales to price features and rolls them up into the panel."""
    return f"""
    SELECT cells.*, events AS has_event_days,
           CASE state_id WHEN 'CA' THEN ca WHEN 'TX' THEN tx WHEN 'WI' THEN wi END
               AS snap_days_in_week
    FROM (
        SELECT dept_id, min(cat_id) AS cat_id, store_id, min(state_id) AS state_id, week_start,
               sum(units)::BIGINT AS unit_sales, sum(units * sell_price) AS revenue,
               count(DISTINCT item_id) AS n_items_priced,
               sum(is_promotion)::BIGINT AS n_items_on_promo,
               sum(is_promotion) / count(*) AS promo_share,
               avg(discount_depth) AS mean_discount_depth, avg(sell_price) AS mean_sell_price,
               sum(units * discount_depth) FILTER (units > 0) / sum(units) FILTER (units > 0)
                   AS sales_weighted_discount_depth
        FROM {sales_table} JOIN {prices_table} USING (store_id, item_id, week_start) GROUP BY ALL) AS cells
    JOIN (SELECT week_start, sum(has_event)::INT AS events, sum(snap_ca)::INT AS ca,
                 sum(snap_tx)::INT AS tx, sum(snap_wi)::INT AS wi
          FROM days GROUP BY ALL) USING (week_start)
    """


PANEL = part(
    "panel", panel_rollup_sql("item_weeks", "item_prices"), ITEM_WEEKS, ITEM_PRICES
)

WEEKLY_PANEL_BUILD = build_statement("FROM panel", PANEL)

WEEKLY_PANEL_FANOUT = build_statement(
    """
    SELECT fanned.*, panel.unit_sales AS single_unit_sales
    FROM fanned LEFT JOIN panel USING (dept_id, store_id, week_start)
    """,
    PANEL,
    part(
        "fanned_prices",
        price_features_sql("SELECT DISTINCT week_start, wm_yr_wk FROM days"),
    ),
    part("fanned", panel_rollup_sql("item_weeks", "fanned_prices")),
)

DEDUPLICATED_REPORTS = part(
    "winning_reports",
    """
    SELECT item_id, store_id, d, units
    FROM sales_feed SEMI JOIN sales_wide USING (item_id, store_id)
    WHERE units IS NOT NULL AND d IN (SELECT d FROM days)
    QUALIFY row_number() OVER (
        PARTITION BY item_id, store_id, d ORDER BY received_at DESC, report_id DESC) = 1
    """,
    DAILY_SALES,
)

AMENDED_DAYS = part(
    "amended_days",
    """
    SELECT grid.*, days.cal_date, days.week_start, coalesce(report.units, old.units) AS units
    FROM (
        SELECT item_id, dept_id, cat_id, store_id, state_id, unnest((SELECT list(d) FROM (
                   SELECT d FROM daily_sales UNION SELECT d FROM winning_reports))) AS d
        FROM sales_wide) AS grid
    JOIN days USING (d)
    LEFT JOIN daily_sales AS old USING (item_id, store_id, d)
    LEFT JOIN winning_reports AS report USING (item_id, store_id, d)
    """,
    DEDUPLICATED_REPORTS,
)

PANEL_FEED_MERGE = build_statement(
    """
    SELECT rebuilt.*, CASE WHEN panel.unit_sales IS NULL THEN 'inserted'
                           WHEN panel.unit_sales = rebuilt.unit_sales THEN 'units_same'
                           ELSE 'units_changed' END AS change_kind
    FROM rebuilt LEFT JOIN panel USING (dept_id, store_id, week_start)
    """,
    PANEL,
    part("amended_weeks", item_weeks("amended_days"), AMENDED_DAYS),
    part("rebuilt", panel_rollup_sql("amended_weeks", "item_prices")),
)

SERIES = part(
    "series",
    """
    SELECT dept_id, store_id, count(*) AS n_weeks, min(week_start) AS first_week,
           max(week_start) AS last_week, (last_week - first_week) // 7 + 1 - n_weeks AS n_gap_weeks,
           n_weeks < 200 AS is_short
    FROM panel GROUP BY dept_id, store_id
    """,
    PANEL,
)

COVERAGE_AGGREGATES = """count(*) AS n_rows, min(week_start) AS first_week, max(week_start) AS last_week,
    count(DISTINCT week_start) AS n_weeks, count(DISTINCT (dept_id, store_id)) AS n_series"""

SERIES_COVERAGE = build_statement("FROM series", SERIES)

PANEL_CHECK_REPORT = build_statement(
    f"""
    SELECT {COVERAGE_AGGREGATES},
           (SELECT min(n_weeks) FROM series) AS min_series_weeks,
           (SELECT median(n_weeks) FROM series) AS median_series_weeks,
           (SELECT max(n_weeks) FROM series) AS max_series_weeks,
           (SELECT count(*) FROM series WHERE is_short) AS n_short_series,
           100 * avg((promo_share > 0)::INT) AS any_promo_pct,
           100 * avg((promo_share >= 0.01)::INT) AS share_ge_1_pct,
           100 * avg((promo_share >= 0.05)::INT) AS share_ge_5_pct,
           100 * median(promo_share) AS median_share_pct,
           100 * quantile_cont(promo_share, 0.95) AS p95_share_pct,
           count(*) FILTER (unit_sales = 0) AS n_zero_sales,
           100 * avg((unit_sales = 0)::INT) AS zero_sales_pct,
           count(*) FILTER (unit_sales = 0 AND promo_share > 0) AS n_suspect
    FROM panel
    """,
    SERIES,
)

_NUMERIC_EXPRESSIONS = {"week_start": "(week_start - DATE '1970-01-01')"} | {
    c: c for c in NUMBER_COLUMNS
}

_TEXT_SUMMARY_QUERIES = [f"""
    SELECT '{name}' AS column_name, coalesce(sum(uses), 0)::BIGINT AS n, count(*) AS n_distinct,
           first({name} ORDER BY uses DESC, {name}) AS top_value, max(uses) AS top_count
    FROM (SELECT {name}, count(*) AS uses FROM panel GROUP BY ALL)
    """ for name in TEXT_COLUMNS]

_NUMERIC_SUMMARY_QUERIES = [f"""
    SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean_value,
           if(column_name = 'week_start', NULL, stddev_samp(x)) AS std_value, min(x) AS min_value,
           quantile_cont(x, 0.25) AS p25, median(x) AS p50, quantile_cont(x, 0.75) AS p75,
           max(x) AS max_value
    FROM (SELECT {expression}::DOUBLE AS x FROM panel)
    """ for name, expression in _NUMERIC_EXPRESSIONS.items()]

PANEL_DESCRIBE = build_statement(
    "UNION ALL BY NAME".join(_TEXT_SUMMARY_QUERIES + _NUMERIC_SUMMARY_QUERIES), PANEL
)

PANEL_NULL_AUDIT = build_statement(
    " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS n_null, count(*) AS n_rows
        FROM panel"""
        for name in (*TEXT_COLUMNS, "week_start", *NUMBER_COLUMNS)
    ),
    PANEL,
)

STOCKOUT_SUSPECTS = build_statement(
    """
    SELECT dept_id, store_id, week_start, n_items_priced, promo_share, promo_share > 0 AS is_suspect
    FROM panel WHERE unit_sales = 0
    """,
    PANEL,
)

DEPT_SNAPSHOT = build_statement(
    """
    SELECT dept_id, count(DISTINCT week_start) AS n_weeks, count(DISTINCT store_id) AS n_stores,
           avg(unit_sales) AS mean_weekly_units, avg(promo_share) AS mean_promo_share,
           avg(sales_weighted_discount_depth) AS mean_disc_depth
    FROM panel GROUP BY ALL
    """,
    PANEL,
)

STATE_SNAPSHOT = build_statement(
    """
    SELECT state_id, count(DISTINCT store_id) AS n_stores, avg(unit_sales) AS mean_weekly_units,
           avg(promo_share) AS mean_promo_share, avg(snap_days_in_week) AS mean_snap_days
    FROM panel GROUP BY ALL
    """,
    PANEL,
)
