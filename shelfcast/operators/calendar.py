"""Retail calendar dimension: day label lookups, and weekly event and SNAP day counts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import WEEK_START_DAY, event_flag, week_start
from shelfcast.functions.literals import literal_array
from shelfcast.runtime.bounded import collect_bounded
from shelfcast.sources.schemas import BENEFIT_PREFIX

# 100 years. Data volume scales with items and stores, so this bounds the length of every series.
MAX_CALENDAR_DAYS = 36_525


def with_week_and_event(
    calendar_df: DataFrame, first_weekday: str = WEEK_START_DAY
) -> DataFrame:
    """Add each calendar day's ``week_start`` and ``has_event`` flag."""
    return calendar_df.withColumns(
        {
            "week_start": week_start("cal_date", first_weekday),
            "has_event": event_flag("event_name_1", "event_name_2"),
        }
    )


def snap_columns_by_state(calendar_df: DataFrame) -> dict[str, str]:
    """Map each state to its SNAP (food benefit) day column, for states that have one."""
    return {
        name.removeprefix(BENEFIT_PREFIX).upper(): name
        for name in calendar_df.columns
        if name.startswith(BENEFIT_PREFIX)
    }


class Calendar:
    """A size-checked calendar dimension, so anything derived from it is safe to broadcast.

    Day labels and weeks are also collected to the driver because they determine the query
    plan: which wide sales columns make up a week, and which array index a price maps to.
    """

    def __init__(self, calendar_df: DataFrame, first_weekday: str = WEEK_START_DAY):
        self.first_weekday = first_weekday
        # A single partition lets the calendar aggregate without a shuffle that blocks fact stages.
        self.days = with_week_and_event(calendar_df, first_weekday).coalesce(1)
        labels_df = self.days.select("d", "cal_date", "week_start")
        rows = collect_bounded(labels_df, MAX_CALENDAR_DAYS, "calendar days")
        self.date_of: dict[str, date] = {label: day for label, day, _ in rows}
        self.week_of: dict[str, date] = {label: week for label, _, week in rows}
        self.weeks: list[date] = sorted(set(self.week_of.values()))
        bridge_rows = collect_bounded(
            self.fiscal_week_bridge(), MAX_CALENDAR_DAYS, "fiscal weeks"
        )
        self.fiscal_weeks: list[tuple[date, int]] = sorted(map(tuple, bridge_rows))
        self.labels = F.broadcast(labels_df)

    def labels_before(self, cutoff: date) -> set[str]:
        """Return the labels of all days before ``cutoff``."""
        return {label for label, day in self.date_of.items() if day < cutoff}

    def week_at(self, week_no: Column) -> Column:
        """Return the ``week_start`` for a zero-based week index."""
        return literal_array(self.weeks, "date")[week_no]

    def week_no(self, week: Column) -> Column:
        """Return the zero-based index of a week; the inverse of :meth:`week_at`.

        This is a linear search, so apply it to calendar rows rather than fact tables.
        """
        return F.array_position(literal_array(self.weeks, "date"), week).cast("int") - 1

    def fiscal_week_bridge(self) -> DataFrame:
        """Return the bridge table from each ``week_start`` to the fiscal weeks it overlaps."""
        return self.days.select("week_start", "wm_yr_wk").distinct()

    def weekly(self) -> DataFrame:
        """Return each week's event day count and a map from state to SNAP day count."""
        snap_cols = snap_columns_by_state(self.days)
        snap_day_counts = F.array(*[F.sum(name) for name in snap_cols.values()]).cast(
            "array<int>"
        )
        return self.days.groupBy("week_start").agg(
            F.sum("has_event").cast("int").alias("has_event_days"),
            F.map_from_arrays(
                literal_array(snap_cols, "string"), snap_day_counts
            ).alias("benefit_days"),
        )

    def with_week_context(self, rows: DataFrame) -> DataFrame:
        """Add the week's event day count and, if available, the SNAP days for the row's state."""
        return (
            rows.join(F.broadcast(self.weekly()), "week_start", "left")
            .withColumn(
                "snap_days_in_week", F.try_element_at("benefit_days", "state_id")
            )
            .select(*rows.columns, "has_event_days", "snap_days_in_week")
        )
