"""DuckDB SQL reference implementations of :mod:`shelfcast.queries.comparison`."""

from shelfcast.functions.metrics import METRICS
from shelfcast.queries.comparison import LOGGED_MODELS
from shelfcast.queries.features_sql import HOLDOUT
from shelfcast.queries.sql_parts import histogram_sql, part, build_statement

_IS_LATEST_SAVE = """
    row_number() OVER (PARTITION BY model_name ORDER BY saved_at DESC, result_id DESC) = 1"""
_MODEL_RANK = """
    (row_number() OVER (ORDER BY round_even(rmse_raw, 3) NULLS LAST, model_name))::INT AS place"""
_FINITE_METRICS = ", ".join(
    f"if(isfinite(holdout_metrics.{metric}), holdout_metrics.{metric}, NULL) AS {metric}"
    for metric in METRICS
)

METRICS_STORE = part(
    "metrics_store",
    f"""
    SELECT model_name, result_id, {_FINITE_METRICS}
    FROM saved_results WHERE holdout_metrics IS NOT NULL QUALIFY {_IS_LATEST_SAVE}
    """,
)

PREDICTIONS = part(
    "predictions",
    """
    SELECT model_name, week_start, dept_id, store_id,
           last(pred_log ORDER BY saved_at, save_id) FILTER (isfinite(pred_log)) AS pred_log,
           last(save_id ORDER BY saved_at, save_id) FILTER (isfinite(pred_log)) AS save_id
    FROM saved_predictions GROUP BY ALL
    """,
)

SCORED = part(
    "scored",
    """
    SELECT *, log_unit_sales - pred_log AS error_log, unit_sales - (exp(pred_log) - 1) AS error_raw
    FROM holdout JOIN predictions USING (week_start, dept_id, store_id) WHERE pred_log IS NOT NULL
    """,
    HOLDOUT,
    PREDICTIONS,
)

_METRIC_AGGREGATES = ", ".join(
    f"""sqrt(avg(error_{scale} ^ 2)) AS rmse_{scale}, avg(abs(error_{scale})) AS mae_{scale},
        if(min({actual_col}) = max({actual_col}), (max(abs(error_{scale})) = 0)::DOUBLE,
           1 - avg(error_{scale} ^ 2) / var_pop({actual_col})) AS r2_{scale}"""
    for scale, actual_col in (("log", "log_unit_sales"), ("raw", "unit_sales"))
)

RANKED_MODELS = part(
    "models",
    f"""
    SELECT *, {_MODEL_RANK} FROM (
        SELECT model_name, count(*) AS n_scored, {_METRIC_AGGREGATES},
               sqrt(avg((unit_sales - unit_sales_lag1) ^ 2)) AS naive
        FROM scored GROUP BY model_name)
    """,
    SCORED,
)

METRICS_STORE_UPSERT = build_statement("FROM metrics_store", METRICS_STORE)

PREDICTIONS_STORE_UPSERT = build_statement("FROM predictions", PREDICTIONS)

PARAMS_STORE_UPSERT = f"""
    SELECT model_name, member.key AS param, result_id,
           CASE WHEN member.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                WHEN member.type IN ('OBJECT', 'ARRAY') THEN 'nested'
                WHEN member.type = 'VARCHAR' THEN 'string'
                ELSE lower(member.type) END AS value_type,
           if(value_type = 'number', member.value ->> '$', NULL)::DOUBLE AS number_value,
           if(value_type IN ('string', 'boolean'), member.value ->> '$', NULL) AS text_value
    FROM (FROM saved_results WHERE json_type(try_cast(params_json AS JSON)) = 'OBJECT'
          QUALIFY {_IS_LATEST_SAVE}) AS saves, LATERAL json_each(saves.params_json) AS member
    QUALIFY row_number() OVER (PARTITION BY model_name, member.key ORDER BY member.id DESC) = 1
"""

MODEL_LEADERBOARD = build_statement(
    f"SELECT model_name, {_MODEL_RANK}, place <= 3 AS is_top3, {', '.join(METRICS)} FROM metrics_store",
    METRICS_STORE,
)

_PREDICTION_PIVOT_COLUMNS = ", ".join(
    f"max(pred_log) FILTER (model_name = '{name}') AS pred_log_{name}"
    for name in LOGGED_MODELS
)

HOLDOUT_WITH_PREDICTIONS = build_statement(
    f"""
    SELECT dept_id, store_id, week_start, unit_sales, log_unit_sales, {_PREDICTION_PIVOT_COLUMNS}
    FROM holdout LEFT JOIN predictions USING (week_start, dept_id, store_id) GROUP BY ALL
    """,
    HOLDOUT,
    PREDICTIONS,
)

MODEL_COMPARISON_RUN = build_statement(
    f"""
    SELECT model_name, place, n_scored, (SELECT count(*) FROM holdout) - n_scored AS n_missing,
           {", ".join(METRICS)},
           100 * (naive - rmse_raw) / nullif(naive, 0) AS pct_better_than_naive,
           100 * (linear - rmse_raw) / nullif(linear, 0) AS pct_better_than_linear
    FROM (SELECT *, max(rmse_raw) FILTER (model_name = 'prior_linear') OVER () AS linear
          FROM models)
    """,
    RANKED_MODELS,
)

RESIDUAL_DIAGNOSTICS = build_statement(
    """
    SELECT model_name, count(*) AS n_scored, avg(error_log) AS mean_residual,
           stddev_pop(error_log) AS std_residual,
           least(min(pred_log), min(log_unit_sales)) AS range_low,
           greatest(max(pred_log), max(log_unit_sales)) AS range_high
    FROM scored GROUP BY ALL
    """,
    SCORED,
)

RESIDUAL_HISTOGRAMS = build_statement(
    f"FROM ({histogram_sql('best_residuals', 'model_name')})",
    part(
        "best_residuals",
        """
        SELECT model_name, 40 AS bins, error_log AS x
        FROM scored JOIN models USING (model_name) WHERE place <= 3
        """,
        RANKED_MODELS,
    ),
)


def _rmse_by_segment_sql(segment_col: str) -> str:
    return build_statement(
        f"""
        SELECT {segment_col}, model_name, place AS model_place, count(error_raw) AS n_scored,
               sqrt(avg(error_raw ^ 2)) AS rmse_raw
        FROM (SELECT model_name, place,
                     unnest((SELECT list(DISTINCT {segment_col}) FROM holdout)) AS {segment_col}
              FROM models)
        LEFT JOIN scored USING ({segment_col}, model_name) GROUP BY ALL
        """,
        RANKED_MODELS,
    )


RMSE_BY_DEPT = _rmse_by_segment_sql("dept_id")
RMSE_BY_WEEK = _rmse_by_segment_sql("week_start")
