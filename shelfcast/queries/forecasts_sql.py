"""DuckDB SQL equivalents of :mod:`shelfcast.queries.forecasts` queries needing no fitted model."""

from shelfcast.queries.features_sql import FEATURES
from shelfcast.queries.sql_parts import part, build_statement

SEEDS = part(
    "seeds",
    """
    SELECT * EXCLUDE (units), units[1] AS lag1, coalesce(units[2], units[1]) AS lag2,
           coalesce(units[4], units[1]) AS lag4, list_avg(units[:4]) AS roll4,
           list_avg(units[:12]) AS roll12
    FROM (
        SELECT dept_id, store_id, arg_max(state_id, week_start) AS state_id,
               max(week_start) AS last_week, arg_max(n_items_priced, week_start) AS n_items_priced,
               arg_max(snap_days_in_week, week_start) AS snap_days_in_week,
               list(unit_sales::DOUBLE ORDER BY week_start DESC) AS units
        FROM features GROUP BY ALL)
    """,
    FEATURES,
)

SCENARIO_STEPS = part(
    "steps",
    """
    SELECT *, unnest(discount_schedule) AS discount,
           unnest(range(1, len(discount_schedule) + 1))::INT AS step
    FROM discount_scenarios JOIN seeds USING (dept_id, store_id)
    WHERE len([x FOR x IN discount_schedule IF x BETWEEN 0 AND 1]) = len(discount_schedule)
    """,
    SEEDS,
)

SERIES_SEED = build_statement("FROM seeds", SEEDS)

SCENARIO_FEATURES = build_statement(
    """
    SELECT scenario_id, step, dept_id, store_id, state_id, last_week + 7 * step AS week_start,
           month(week_start)::INT AS month, weekofyear(week_start)::INT AS week_of_year,
           quarter(week_start)::INT AS quarter, (month(week_start) >= 10)::INT AS is_q4,
           discount AS discount_depth, if(discount > 0.05, 0.05, 0)::DOUBLE AS promo_share,
           discount AS mean_discount_depth, discount * promo_share AS sales_weighted_discount_depth,
           lag(promo_share, 1, 0) OVER plan AS promo_share_lag1,
           lag(discount, 1, 0) OVER plan AS discount_depth_lag1,
           0 AS has_event_days, snap_days_in_week, n_items_priced
    FROM steps WINDOW plan AS (PARTITION BY scenario_id ORDER BY step)
    """,
    SCENARIO_STEPS,
)
