"""Cut a modelling table along time: the holdout, a recent window, and validation folds.

Each cut depends on the table's own dates, so these functions run a small job. Give them a
stored table rather than a long lazy plan.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import NotEnoughHistoryError
from shelfcast.operators.calendar import MAX_CALENDAR_DAYS
from shelfcast.operators.ordering import add_row_number
from shelfcast.runtime.bounded import collect_bounded

# The weeks held out for scoring, the recent weeks that kernels are tuned on, and the folds.
HOLDOUT_WEEKS = 12
TUNING_WEEKS = 80
N_FOLDS = 5


def get_latest_week(rows: DataFrame) -> date | None:
    """The last ``week_start`` of any series."""
    return rows.agg(F.max("week_start")).first()[0]


def get_distinct_weeks(rows: DataFrame) -> list[date]:
    """The weeks that occur, in order; the calendar bounds their number."""
    weeks = collect_bounded(
        rows.select("week_start").distinct(), MAX_CALENDAR_DAYS, "weeks"
    )
    return sorted(week for (week,) in weeks)


def build_week_filter(rows: DataFrame) -> Column:
    """A filter, which reaches the scan, for the weeks that occur in some other rows."""
    return F.col("week_start").isin(get_distinct_weeks(rows))


def is_in_last_weeks(n_weeks: int, last_week: date | None) -> Column:
    """Whether a row lies in the ``n_weeks`` weeks that end with ``last_week``."""
    if last_week is None:
        return F.lit(False)
    return F.col("week_start") > last_week - timedelta(weeks=n_weeks)


def split_label(last_week: date | None, holdout_weeks: int = HOLDOUT_WEEKS) -> Column:
    """``holdout`` for the weeks that end with ``last_week``, ``train`` for those before."""
    return F.when(is_in_last_weeks(holdout_weeks, last_week), "holdout").otherwise(
        "train"
    )


def add_split_column(rows: DataFrame, holdout_weeks: int = HOLDOUT_WEEKS) -> DataFrame:
    """Add a ``split`` column that holds out the same last weeks of every series."""
    return rows.withColumn("split", split_label(get_latest_week(rows), holdout_weeks))


def get_training_rows(rows: DataFrame) -> DataFrame:
    """The rows before the holdout."""
    return rows.filter(F.col("split") == "train")


def get_holdout_rows(rows: DataFrame) -> DataFrame:
    """The rows held out for scoring."""
    return rows.filter(F.col("split") == "holdout")


def get_recent_rows(rows: DataFrame, n_weeks: int = TUNING_WEEKS) -> DataFrame:
    """The rows of the last ``n_weeks`` weeks."""
    return rows.filter(is_in_last_weeks(n_weeks, get_latest_week(rows)))


def _compute_block_starts(n_units: int, n_folds: int, unit: str) -> list[int]:
    """Where each of the equal validation blocks starts; any remainder goes to the first block."""
    size = n_units // (n_folds + 1)
    if size == 0:
        raise NotEnoughHistoryError(
            f"{n_folds} folds need {n_folds + 1} {unit}, not {n_units}"
        )
    return list(range(n_units - n_folds * size, n_units, size))


def assign_week_blocks(rows: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Add ``block``, 0 to ``n_folds``, cutting the distinct weeks into consecutive runs.

    Fold ``k`` trains on the blocks below ``k`` and validates on block ``k``.
    """
    weeks = get_distinct_weeks(rows)
    starts = [weeks[n] for n in _compute_block_starts(len(weeks), n_folds, "weeks")]
    return rows.withColumn(
        "block", sum((F.col("week_start") >= s).cast("int") for s in starts)
    )


def assign_row_blocks(
    rows: DataFrame, *order: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Add ``block`` by position in any order of the rows.

    Ordered by store first, folds validate on unseen stores instead of on later weeks.
    """
    placed = add_row_number(rows, *order, data_type="bigint")
    starts = _compute_block_starts(placed.count(), n_folds, "rows")
    block = sum((F.col("place") > start).cast("int") for start in starts)
    return placed.withColumn("block", block).drop("place")


def explode_folds(blocked: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Repeat each row for every ``fold`` that uses it; ``validates`` tells on which side."""
    folds = F.sequence(F.greatest("block", F.lit(1)), F.lit(n_folds))
    return blocked.withColumn("fold", F.explode(folds)).withColumn(
        "validates", F.col("fold") == F.col("block")
    )


def summarize_folds(blocked: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """The dates and row counts of each fold's training and validation side."""
    blocks = blocked.groupBy("block").agg(
        F.min("week_start").alias("first"),
        F.max("week_start").alias("last"),
        F.count("*").alias("n"),
    )
    measures = []
    for side, on_side in {
        "train": ~F.col("validates"),
        "valid": F.col("validates"),
    }.items():
        measures += [
            F.min(F.when(on_side, F.col("first"))).alias(f"{side}_first"),
            F.max(F.when(on_side, F.col("last"))).alias(f"{side}_last"),
            F.sum(F.when(on_side, F.col("n"))).alias(f"n_{side}"),
        ]
    return explode_folds(blocks, n_folds).groupBy("fold").agg(*measures)
