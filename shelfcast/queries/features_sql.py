"""DuckDB SQL reference implementations of :mod:`shelfcast.queries.features`."""

from shelfcast.models.encoding import NUMERIC_FEATURES
from shelfcast.queries.items_sql import SPLIT, lag_features_sql
from shelfcast.queries.panel_sql import COVERAGE_AGGREGATES, PANEL
from shelfcast.queries.sql_parts import part, build_statement

_LOG_COLUMNS = ", ".join(
    f"ln(1 + if(unit_sales{suffix} > -1, unit_sales{suffix}, NULL)) AS log_unit_sales{suffix}"
    for suffix in ("", "_lag1", "_lag2", "_lag4", "_roll4", "_roll12")
)

FEATURES = part(
    "features",
    f"""
    SELECT *, {SPLIT} FROM (
        SELECT *, {_LOG_COLUMNS} FROM (
            SELECT *, year(week_start)::INT AS year, month(week_start)::INT AS month,
                   weekofyear(week_start)::INT AS week_of_year, quarter(week_start)::INT AS quarter,
                   (month(week_start) >= 10)::INT AS is_q4, {lag_features_sql("unit_sales", "DOUBLE")},
                   lag(promo_share) OVER series AS promo_share_lag1,
                   lag(sales_weighted_discount_depth) OVER series AS discount_depth_lag1
            FROM panel WINDOW series AS (PARTITION BY dept_id, store_id ORDER BY week_start)))
    WHERE COLUMNS(*) IS NOT NULL
    """,
    PANEL,
)

TRAIN = part("train", "FROM features WHERE split = 'train'", FEATURES)
HOLDOUT = part("holdout", "FROM features WHERE split = 'holdout'", FEATURES)

FEATURE_TABLE_BUILD = build_statement("FROM features", FEATURES)

SPLIT_EXTENT = build_statement(
    f"""
    SELECT 'panel' AS subset, {COVERAGE_AGGREGATES} FROM panel
    UNION ALL SELECT 'train', {COVERAGE_AGGREGATES} FROM train
    UNION ALL SELECT 'holdout', {COVERAGE_AGGREGATES} FROM holdout
    UNION ALL SELECT 'tune', {COVERAGE_AGGREGATES} FROM train
              WHERE (SELECT max(week_start) FROM train) - week_start < 560
    """,
    TRAIN,
    HOLDOUT,
)


def _fold_summary_sql(rank_expr: str) -> str:
    return build_statement(
        f"""
        SELECT fold, min(week_start) FILTER (place <= cut) AS train_first,
               max(week_start) FILTER (place <= cut) AS train_last,
               count(*) FILTER (place <= cut) AS n_train,
               min(week_start) FILTER (place > cut) AS valid_first,
               max(week_start) FILTER (place > cut) AS valid_last,
               count(*) FILTER (place > cut) AS n_valid
        FROM (
            SELECT *, n - (6 - fold) * (n // 6) AS cut
            FROM (SELECT *, max(place) OVER () AS n, unnest([1, 2, 3, 4, 5]) AS fold
                  FROM (SELECT week_start, {rank_expr} AS place FROM train)))
        WHERE n >= 6 AND place <= cut + n // 6 GROUP BY fold
        """,
        TRAIN,
    )


TIME_SERIES_FOLDS = _fold_summary_sql("dense_rank() OVER (ORDER BY week_start)")
STORE_ORDERED_FOLDS = _fold_summary_sql(
    "row_number() OVER (ORDER BY store_id, dept_id, week_start)"
)

_SCALED_COLUMNS = ", ".join(
    f"""({column} - (SELECT if(min({column}) = max({column}), min({column}), avg({column})) FROM train))
        / (SELECT if(min({column}) = max({column}), 1, stddev_pop({column})) FROM train) AS {column}"""
    for column in NUMERIC_FEATURES
)
_ID_PREFIXES = ("dept", "store", "state")
_INDICATORS = ", ".join(
    f"""CASE WHEN {prefix}_id IN (SELECT {prefix}_id FROM train)
              AND {prefix}_id > (SELECT min({prefix}_id) FROM train)
        THEN '{prefix}_id_' || {prefix}_id END AS {prefix}_indicator"""
    for prefix in _ID_PREFIXES
)
_N_INDICATORS = " + ".join(
    f"count(DISTINCT {prefix}_id) - 1" for prefix in _ID_PREFIXES
)

DESIGN = part(
    "design",
    f"""
    SELECT dept_id, store_id, week_start, split, log_unit_sales, {_SCALED_COLUMNS}, {_INDICATORS},
           (SELECT {len(NUMERIC_FEATURES)} + {_N_INDICATORS} FROM train)::INT AS n_features
    FROM features WHERE EXISTS (FROM train)
    """,
    TRAIN,
)

DESIGN_MATRIX = build_statement("FROM design", DESIGN)

_FEATURE_COLUMNS = ", ".join(
    [*map(repr, NUMERIC_FEATURES), *(f"{prefix}_indicator" for prefix in _ID_PREFIXES)]
)

DESIGN_ENTRIES = part(
    "entries",
    f"""
    FROM (SELECT dept_id, store_id, week_start, unnest([{_FEATURE_COLUMNS}]) AS name,
                 unnest([{", ".join(NUMERIC_FEATURES)}, 1, 1, 1]) AS x,
                 unnest(range({len(NUMERIC_FEATURES) + len(_ID_PREFIXES)})) AS place
          FROM design WHERE split = 'train')
    WHERE name IS NOT NULL AND x <> 0
    """,
    DESIGN,
)

POLYNOMIAL_TERMS = build_statement(
    """
    SELECT term, kind, count(*) AS n_nonzero,
           sum(abs(x)) / (SELECT count(*) FROM train) AS mean_abs, max(abs(x)) AS max_abs
    FROM (
        SELECT name AS term, 'single' AS kind, x FROM entries
        UNION ALL SELECT name || '^2', 'square', x * x FROM entries
        UNION ALL SELECT a.name || ' ' || b.name, 'pair', a.x * b.x
        FROM entries a JOIN entries b USING (dept_id, store_id, week_start) WHERE a.place < b.place)
    GROUP BY term, kind
    """,
    DESIGN_ENTRIES,
)
