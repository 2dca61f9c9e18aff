"""DuckDB SQL equivalents of the queries in :mod:`shelfcast.queries.raw`."""

from shelfcast.queries.sql_parts import part, build_statement

DAYS = part(
    "days",
    """
    SELECT *, date_trunc('week', cal_date - 1)::DATE + 1 AS week_start,
           (coalesce(event_name_1, '') <> '' OR coalesce(event_name_2, '') <> '')::INT AS has_event
    FROM retail_calendar
    """,
)

DAILY_SALES = part(
    "daily_sales",
    """
    SELECT item_id, dept_id, cat_id, store_id, state_id, d, cal_date, week_start, units
    FROM (FROM sales_wide UNPIVOT INCLUDE NULLS (units FOR d IN (COLUMNS('^d_'))))
    LEFT JOIN days USING (d)
    """,
    DAYS,
)

EARLY_ITEMS = part(
    "early_items",
    "SELECT DISTINCT item_id FROM daily_sales WHERE units > 0 AND cal_date < DATE '2013-01-01'",
    DAILY_SALES,
)


def price_features_sql(week_mapping_sql: str) -> str:
    """Return SQL for price features, given a query mapping ``week_start`` to ``wm_yr_wk``."""
    return f"""
    SELECT store_id, item_id, week_start, sell_price, regular_price,
           round(greatest((regular_price - sell_price) / regular_price, 0), 9) AS discount_depth,
           (discount_depth > 0.05)::INT AS is_promotion
    FROM (
        SELECT *, coalesce(median(sell_price) OVER earlier, sell_price) AS regular_price
        FROM (SELECT store_id, item_id, wm_yr_wk, min(sell_price) AS sell_price
              FROM sell_prices WHERE isfinite(sell_price) AND sell_price > 0 GROUP BY ALL)
        JOIN ({week_mapping_sql}) USING (wm_yr_wk)
        WINDOW earlier AS (PARTITION BY store_id, item_id ORDER BY week_start, wm_yr_wk
                           ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING))
    """


ITEM_PRICES = part(
    "item_prices",
    price_features_sql(
        "SELECT week_start, min(wm_yr_wk) AS wm_yr_wk FROM days GROUP BY ALL"
    ),
    DAYS,
)

SALES_PREVIEW = """
    SELECT id, item_id, dept_id, cat_id, store_id, state_id, d_1, d_2, d_3, d_4, d_5, d_6
    FROM sales_wide ORDER BY id LIMIT 5
"""

CALENDAR_PROFILE = build_statement(
    """
    SELECT count(*) AS n_days, min(cal_date) AS first_date, max(cal_date) AS last_date,
           count(*) FILTER (has_event = 1) AS n_event_days,
           coalesce(sum(snap_ca), 0)::BIGINT AS snap_ca_days,
           coalesce(sum(snap_tx), 0)::BIGINT AS snap_tx_days,
           coalesce(sum(snap_wi), 0)::BIGINT AS snap_wi_days
    FROM days
    """,
    DAYS,
)

HIERARCHY_COUNTS = """
    SELECT 'all' AS scope, 'all' AS member, 'pairs' AS measure, count(*) AS n FROM sales_wide
    UNION ALL SELECT 'all', 'all', 'items', count(DISTINCT item_id) FROM sales_wide
    UNION ALL SELECT 'all', 'all', 'stores', count(DISTINCT store_id) FROM sales_wide
    UNION ALL SELECT 'all', 'all', 'depts', count(DISTINCT dept_id) FROM sales_wide
    UNION ALL SELECT 'state', state_id, 'stores', count(DISTINCT store_id)
              FROM sales_wide GROUP BY state_id
    UNION ALL SELECT 'category', cat_id, 'items', count(DISTINCT item_id)
              FROM sales_wide WHERE cat_id IS NOT NULL GROUP BY cat_id
    UNION ALL SELECT 'dept', dept_id, 'items', count(DISTINCT item_id)
              FROM sales_wide WHERE dept_id IS NOT NULL GROUP BY dept_id
"""

PRICE_PROFILE = """
    SELECT count(*) AS n_rows, count(DISTINCT item_id) AS n_items,
           count(DISTINCT store_id) AS n_stores, count(DISTINCT wm_yr_wk) AS n_weeks,
           count(*) - count(price) AS n_missing, min(price) AS min_price, max(price) AS max_price,
           median(price) AS median_price
    FROM (SELECT *, if(isfinite(sell_price), sell_price, NULL) AS price FROM sell_prices)
"""

PRICE_CSV_LOAD = r"""
    WITH matched AS (
        SELECT *, regexp_replace(line_text, '\r$', '') AS text,
               '^' || repeat('("(?:[^"]|"")*"|[^",]*),', 4) || '$' AS pattern
        FROM price_file_lines),
    split AS (
        SELECT line_id, file_name, line_no,
               CASE WHEN regexp_matches(text || ',', pattern) THEN [
                   if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                   FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
               END AS fields
        FROM matched),
    headers AS (
        SELECT file_name, fields AS names FROM split WHERE line_no = 1
        AND list_sort(fields) = ['item_id', 'sell_price', 'store_id', 'wm_yr_wk']),
    checked AS (
        SELECT line_id, fields[list_position(names, 'store_id')] AS store,
               fields[list_position(names, 'item_id')] AS item,
               fields[list_position(names, 'wm_yr_wk')] AS week,
               fields[list_position(names, 'sell_price')] AS price,
               CASE WHEN fields IS NULL OR names IS NULL THEN 'bad_shape'
                    WHEN '' IN (store, item) OR NOT regexp_full_match(week, '[0-9]{1,9}')
                         THEN 'bad_key'
                    WHEN NOT regexp_full_match(price, '|NaN|-?[0-9]+(\.[0-9]+)?') THEN 'bad_price'
                    ELSE 'ok' END AS status
        FROM split LEFT JOIN headers USING (file_name) WHERE line_no <> 1)
    SELECT line_id, status, if(status = 'ok', store, NULL) AS store_id,
           if(status = 'ok', item, NULL) AS item_id, if(status = 'ok', week, NULL)::INT AS wm_yr_wk,
           if(status = 'ok' AND price NOT IN ('', 'NaN'), price, NULL)::DOUBLE AS sell_price
    FROM checked
"""

RAW_INPUT_CHECKS = build_statement(
    """
    SELECT 'day_not_in_calendar' AS check_name, count(*) AS n_bad FROM (DESCRIBE sales_wide)
    WHERE starts_with(column_name, 'd_') AND column_name NOT IN (SELECT d FROM days)
    UNION ALL SELECT 'null_day_value', count(*) FROM daily_sales WHERE units IS NULL
    UNION ALL SELECT 'negative_day_value', count(*) FROM daily_sales WHERE units < 0
    UNION ALL SELECT 'unclassified_item', count(*) FROM sales_wide
              WHERE dept_id IS NULL OR cat_id IS NULL
    UNION ALL SELECT 'unknown_state', count(*) FROM sales_wide
              WHERE state_id NOT IN ('CA', 'TX', 'WI')
    UNION ALL SELECT 'never_priced', count(*)
              FROM sales_wide ANTI JOIN sell_prices USING (store_id, item_id)
    UNION ALL SELECT 'unusable_price', count(*) FROM sell_prices
              WHERE sell_price IS NULL OR NOT isfinite(sell_price) OR sell_price <= 0
    UNION ALL SELECT 'week_not_in_calendar', count(*)
              FROM sell_prices ANTI JOIN days USING (wm_yr_wk)
    UNION ALL SELECT 'price_without_sales', count(*)
              FROM sell_prices ANTI JOIN sales_wide USING (store_id, item_id)
    UNION ALL SELECT 'repeated_price_key', count(*) - count(DISTINCT (store_id, item_id, wm_yr_wk))
              FROM sell_prices
    """,
    DAILY_SALES,
)

UNITS_RECONCILIATION = build_statement(
    """
    SELECT store_id, sum(units)::BIGINT AS raw_units,
           sum(if(fate = 'undated', units, 0))::BIGINT AS undated_units,
           sum(if(fate = 'late', units, 0))::BIGINT AS late_item_units,
           sum(if(fate = 'unclassified', units, 0))::BIGINT AS unclassified_units,
           sum(if(fate = 'unpriced', units, 0))::BIGINT AS unpriced_units,
           sum(if(fate = 'panel', units, 0))::BIGINT AS panel_units
    FROM (
        SELECT store_id, coalesce(units, 0) AS units,
               CASE WHEN cal_date IS NULL THEN 'undated'
                    WHEN item_id NOT IN (FROM early_items) THEN 'late'
                    WHEN dept_id IS NULL OR cat_id IS NULL THEN 'unclassified'
                    WHEN sell_price IS NULL THEN 'unpriced' ELSE 'panel' END AS fate
        FROM daily_sales LEFT JOIN item_prices USING (store_id, item_id, week_start))
    GROUP BY store_id
    """,
    EARLY_ITEMS,
    ITEM_PRICES,
)
