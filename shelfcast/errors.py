"""Exceptions raised when job inputs are missing or invalid."""


class ShelfcastError(Exception):
    """Base class for user-facing errors that the caller can fix."""


class MissingInputError(ShelfcastError, FileNotFoundError):
    """A required file, table or store entry does not exist."""


class MissingColumnError(ShelfcastError, ValueError):
    """An input is missing a required column."""


class SizeLimitError(ShelfcastError, ValueError):
    """A table that must be small, such as the calendar, exceeds its size limit."""


class NotEnoughHistoryError(ShelfcastError, ValueError):
    """There are too few rows or weeks to fit or validate a model."""


class NotConvergedError(ShelfcastError, RuntimeError):
    """A model fit did not converge within the maximum number of iterations."""


class NotFittedError(ShelfcastError, RuntimeError):
    """An encoder was used before it was fitted."""


class RejectedScenarioError(ShelfcastError, ValueError):
    """A single scenario has an invalid schedule or references an unknown series."""
