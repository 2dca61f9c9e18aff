"""DuckDB SQL equivalents of the queries in :mod:`shelfcast.queries.items`."""

from shelfcast.queries.raw_sql import EARLY_ITEMS, ITEM_PRICES
from shelfcast.queries.sql_parts import part, build_statement


def item_weeks(daily_table: str) -> str:
    """Return SQL that aggregates daily sales to weekly units for full-history items."""
    return f"""
    SELECT item_id, dept_id, cat_id, store_id, state_id, week_start,
           coalesce(sum(units), 0)::BIGINT AS units
    FROM {daily_table}
    WHERE item_id IN (SELECT item_id FROM {daily_table} WHERE units > 0 AND cal_date < DATE '2013-01-01')
      AND dept_id IS NOT NULL AND cat_id IS NOT NULL AND week_start IS NOT NULL
    GROUP BY ALL
    """


def lag_features_sql(column: str, data_type: str) -> str:
    """Return SQL expressions for a column's lags and rolling means over the ``series`` window."""
    lags = [
        f"(lag({column}, {k}) OVER series)::{data_type} AS {column}_lag{k}"
        for k in (1, 2, 4)
    ]
    rolling_means = [
        f"""CASE WHEN row_number() OVER series > {min_periods} THEN avg({column})
            OVER (series ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)
            END AS {column}_roll{window_size}"""
        for window_size, min_periods in ((4, 2), (12, 6))
    ]
    return ", ".join(lags + rolling_means)


SPLIT = "if(max(week_start) OVER () - week_start < 84, 'holdout', 'train') AS split"

ITEM_WEEKS = part("item_weeks", item_weeks("daily_sales"), EARLY_ITEMS)

PRICED_WEEKS = part(
    "priced_weeks",
    """
    SELECT item_id, store_id, week_start, dept_id, units, sell_price, discount_depth, is_promotion,
           units * sell_price AS revenue
    FROM item_weeks JOIN item_prices USING (store_id, item_id, week_start)
    """,
    ITEM_WEEKS,
    ITEM_PRICES,
)

FULL_HISTORY_ITEMS = build_statement(
    """
    SELECT item_id, count(*) AS n_stores, item_id IN (FROM early_items) AS has_full_history
    FROM sales_wide GROUP BY item_id
    """,
    EARLY_ITEMS,
)

ITEM_WEEK_SALES = build_statement("FROM item_weeks", ITEM_WEEKS)

ITEM_PRICE_FEATURES = build_statement("FROM item_prices", ITEM_PRICES)

PRICED_ITEM_WEEKS = build_statement("FROM priced_weeks", PRICED_WEEKS)

ITEM_PROMO_RATE = build_statement(
    """
    SELECT count(*) AS n_item_weeks, count(*) FILTER (is_promotion = 1) AS n_promoted,
           100 * avg(is_promotion) AS promo_pct
    FROM item_prices
    """,
    ITEM_PRICES,
)

PROMO_THRESHOLD_SWEEP = build_statement(
    """
    SELECT threshold_pct, dept_id, sum(n)::BIGINT AS n_item_weeks, sum(hits)::BIGINT AS n_promoted,
           100 * avg((hits > 0)::INT) AS any_promo_pct,
           100 * (avg(sold) FILTER (hits > 0) / nullif(avg(sold) FILTER (hits = 0), 0) - 1)
               AS lift_pct
    FROM (
        SELECT threshold_pct, dept_id, store_id, week_start, count(*) AS n, sum(units) AS sold,
               count(*) FILTER (discount_depth > threshold_pct / 100) AS hits
        FROM (SELECT *, unnest([3, 5, 10]) AS threshold_pct FROM priced_weeks) GROUP BY ALL)
    GROUP BY ALL
    """,
    PRICED_WEEKS,
)

EPISODES = part(
    "episodes",
    """
    SELECT item_id, store_id, min(week_start) AS first_week, max(week_start) AS last_week,
           count(*)::INT AS n_weeks, avg(discount_depth) AS mean_depth, sum(units)::BIGINT AS units
    FROM (
        SELECT *, sum(opens) OVER (PARTITION BY item_id, store_id ORDER BY week_start) AS number
        FROM (SELECT *, (week_start - lag(week_start) OVER series IS DISTINCT FROM 7)::INT AS opens
              FROM priced_weeks WHERE is_promotion = 1
              WINDOW series AS (PARTITION BY item_id, store_id ORDER BY week_start)))
    GROUP BY item_id, store_id, number
    """,
    PRICED_WEEKS,
)

PROMOTION_EPISODES = build_statement(
    """
    SELECT *, if(expected_units > 0, units / expected_units, NULL) AS lift_ratio
    FROM (
        SELECT *, n_weeks * (
            SELECT avg(w.units) FROM priced_weeks w
            WHERE w.item_id = e.item_id AND w.store_id = e.store_id AND w.is_promotion = 0
              AND w.week_start BETWEEN e.first_week - 28 AND e.first_week - 1) AS expected_units
        FROM episodes e)
    """,
    EPISODES,
)

ITEM_FEATURE_TABLE = build_statement(
    f"""
    SELECT item_id, store_id, week_start, dept_id, units, discount_depth,
           {lag_features_sql("units", "BIGINT")},
           lag(discount_depth) OVER series AS discount_depth_lag1, {SPLIT}
    FROM priced_weeks WINDOW series AS (PARTITION BY item_id, store_id ORDER BY week_start)
    """,
    PRICED_WEEKS,
)
