"""Regression models for weekly sales, with hyperparameter tuning and forecasting.

Every model has one indicator per store, and a chain may have thousands of stores. Rows are
therefore never fully one-hot encoded: each is a short dense vector of *shared* features plus its
store id. Tasks reduce rows to small partial aggregates, and per-store data stays in DataFrames.
"""

from shelfcast.models.fitted import FittedModel
from shelfcast.models.polynomial import PolynomialModel
from shelfcast.models.svr import SvrModel

__all__ = ["FittedModel", "PolynomialModel", "SvrModel"]
