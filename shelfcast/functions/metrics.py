"""Aggregate expressions for forecast error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.numeric import is_constant

# Metrics reported for every model, on the log scale and in raw units.
METRICS = ("rmse_log", "mae_log", "r2_log", "rmse_raw", "mae_raw", "r2_raw")


def rmse(error: Column) -> Column:
    """Compute the root mean squared error."""
    return F.sqrt(F.avg(error * error))


def r_squared(actual: Column, error: Column) -> Column:
    """Compute R-squared. For constant actuals, return 1 if all errors are zero, else 0."""
    mse = F.avg(error * error)
    r2 = 1 - F.try_divide(mse, F.var_pop(actual))
    return F.when(is_constant(actual), (mse == 0).cast("double")).otherwise(r2)


def regression_metrics(
    pred_log: Column, actual_log: Column, actual_units: Column
) -> list[Column]:
    """Compute the six ``METRICS`` for a prediction of ln(1 + units), on log and raw scales."""
    scales = {"log": (actual_log, pred_log), "raw": (actual_units, F.expm1(pred_log))}
    metrics = []
    for scale, (actual, predicted) in scales.items():
        error = actual - predicted
        metrics += [
            rmse(error).alias(f"rmse_{scale}"),
            F.avg(F.abs(error)).alias(f"mae_{scale}"),
            r_squared(actual, error).alias(f"r2_{scale}"),
        ]
    return metrics
