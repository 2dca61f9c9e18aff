"""Aggregate daily item sales, in wide or long format, to weekly totals.

Both formats reduce to a *sales history*: one row per item and store whose ``weekly_units`` array
has an element per calendar week, null where the input has no days in that week. Histories are a
seventh the size of the daily data and do not repeat IDs, so they are shuffled in its place.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.literals import sql_array, literal_array, quoted
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.reshape import (
    repartition_by_keys,
    pivot_to_array,
    union_by_name,
)
from shelfcast.sources.schemas import ITEM_COLUMNS, ITEM_KEY, get_day_columns

# An item has a full history if it sold in any store before this date.
FULL_HISTORY_CUTOFF = date(2013, 1, 1)

# Maximum number of day columns read per scan of a columnar table, to within one week.
BAND_DAYS = 400


@dataclass(frozen=True)
class WideSales:
    """Sales with one row per item and store. ``cells`` maps day labels to SQL unit expressions.

    Day columns are read in batches (*bands*), one scan per band. No column is read twice, rows
    stay narrow enough for the CPU cache, and several cores can process one row group in parallel.
    """

    rows: DataFrame
    cells: Mapping[str, str]

    @classmethod
    def of(cls, df: DataFrame) -> "WideSales":
        """Wrap a DataFrame, using the name of each ``d_`` column as its day label."""
        return cls(df, {label: quoted(label) for label in get_day_columns(df.columns)})

    def on_days(self, labels: Collection[str]) -> "WideSales":
        """Return a copy restricted to the days in ``labels``."""
        return replace(
            self,
            cells={
                label: expr for label, expr in self.cells.items() if label in labels
            },
        )

    def bands(self) -> list["WideSales"]:
        """Split the day columns into bands and return one ``WideSales`` per band."""
        label_bands = self._in_bands([[label] for label in self.cells])
        return [self.on_days({label for (label,) in band}) for band in label_bands]

    def days(self) -> Column:
        """Return each row's daily units as an array column."""
        return sql_array(self.cells.values(), "bigint")

    def items_sold_before(self, cutoff: date, calendar: Calendar) -> DataFrame:
        """Return distinct items with a sale before the cutoff. Later day columns are not read."""
        pre_cutoff_sales = self.on_days(calendar.labels_before(cutoff))
        return (
            self.rows.filter(F.array_max(pre_cutoff_sales.days()) > 0)
            .select("item_id")
            .distinct()
        )

    def estimate_item_weeks(self, calendar: Calendar) -> int:
        """Estimate the number of item-weeks. Runs a row count, which reads no columns."""
        weeks = {
            week for label, week in calendar.week_of.items() if label in self.cells
        }
        return self.rows.count() * len(weeks)

    def histories(
        self,
        calendar: Calendar,
        items: DataFrame | None = None,
        n_partitions: int | None = None,
    ) -> DataFrame:
        """Build sales histories for all rows, or for distinct ``items``, ignoring undated days."""
        exprs_by_week = defaultdict(list)
        for label, expr in self.cells.items():
            exprs_by_week[calendar.week_of.get(label)].append(expr)
        week_bands = self._in_bands([exprs_by_week[week] for week in calendar.weeks])
        band_structs = [
            F.struct(F.lit(i).alias("number"), _weekly_sums(weeks).alias("units"))
            for i, weeks in enumerate(week_bands)
        ]
        band_sums_df = union_by_name(
            self.rows.select("id", *ITEM_COLUMNS, band.alias("band"))
            for band in band_structs
        )
        histories_df = (
            repartition_by_keys(band_sums_df, ITEM_KEY, n_partitions)
            .groupBy(*ITEM_COLUMNS, "id")
            .agg(
                F.flatten(F.sort_array(F.collect_list("band")).units).alias(
                    "weekly_units"
                )
            )
            .drop("id")
        )
        if items is None:
            return histories_df
        # Shuffle only the keys by item; joining them back reuses the histories' partitioning.
        keys_df = _filter_by_items(self.rows.select(*ITEM_KEY), items).distinct()
        return histories_df.join(keys_df.hint("merge"), ITEM_KEY).select(
            histories_df.columns
        )

    def to_long(self, calendar: Calendar) -> DataFrame:
        """Unpivot to one dated row per item, store and day, keeping zeros, returns and nulls."""
        return union_by_name(band._melt(calendar) for band in self.bands())

    def _melt(self, calendar: Calendar) -> DataFrame:
        lookups = {
            "d": literal_array(self.cells, "string"),
            "cal_date": literal_array(map(calendar.date_of.get, self.cells), "date"),
            "week_start": literal_array(map(calendar.week_of.get, self.cells), "date"),
        }
        # Whole-stage codegen covers the explode only if its input row has few columns.
        packed_df = self.rows.select(*ITEM_COLUMNS, self.days().alias("days"))
        # The outer variant avoids an inferred size filter, which would build the array twice.
        explode = F.posexplode_outer if self.cells else F.posexplode
        melted_df = packed_df.select(*ITEM_COLUMNS, explode("days").alias("n", "units"))
        date_cols = [values[F.col("n")].alias(name) for name, values in lookups.items()]
        return melted_df.select(*ITEM_COLUMNS, *date_cols, "units")

    def _in_bands(self, day_groups: list[list[str]]) -> list[list[list[str]]]:
        """Split consecutive day groups into one or more bands with roughly equal day counts."""
        n_days = max(sum(map(len, day_groups)), 1)
        bands = [[] for _ in range(math.ceil(n_days / BAND_DAYS))]
        for group, cumulative_days in zip(day_groups, accumulate(map(len, day_groups))):
            bands[max(cumulative_days - 1, 0) * len(bands) // n_days].append(group)
        return bands


def _weekly_sums(weeks: list[list[str]]) -> Column:
    """Return an array of weekly sums, treating nulls as 0. A week with no days is null."""
    n_leading_empty = next((i for i, days in enumerate(weeks) if days), 0)
    if n_leading_empty:
        # Corrections restate only a few recent weeks, so skip summing the empty weeks before them.
        return F.concat(
            literal_array([None] * n_leading_empty, "bigint"),
            _weekly_sums(weeks[n_leading_empty:]),
        )
    # Zipping and adding seven arrays generates far less code than one sum expression per week.
    day_arrays = {
        f"day{i}": sql_array(
            (days[i] if i < len(days) else "0L" for days in weeks), "bigint"
        )
        for i in range(7)
    }
    zipped = F.arrays_zip(
        literal_array(map(bool, weeks), "boolean").alias("has_days"),
        *[day_array.alias(name) for name, day_array in day_arrays.items()],
    )

    def sum_week(week: Column) -> Column:
        return F.when(
            week.has_days, sum(F.coalesce(week[name], F.lit(0)) for name in day_arrays)
        )

    return F.transform(zipped, sum_week)


@dataclass(frozen=True)
class LongSales:
    """Sales with one row of ``units`` per item, store and day label ``d``."""

    rows: DataFrame

    def items_sold_before(self, cutoff: date, calendar: Calendar) -> DataFrame:
        """Return distinct items with a sale before the cutoff."""
        pre_cutoff_days_df = calendar.labels.filter(F.col("cal_date") < cutoff)
        sold_df = self.rows.filter(F.col("units") > 0).join(
            pre_cutoff_days_df, "d", "left_semi"
        )
        return sold_df.select("item_id").distinct()

    def estimate_item_weeks(self, calendar: Calendar) -> int:
        """Estimate the number of item-weeks, assuming seven rows per week. Reads no columns."""
        return math.ceil(self.rows.count() / 7)

    def histories(
        self,
        calendar: Calendar,
        items: DataFrame | None = None,
        n_partitions: int | None = None,
    ) -> DataFrame:
        """Build sales histories for every item and store, or only for distinct ``items``."""
        week_lookup_df = calendar.labels.select(
            "d", calendar.week_no(F.col("week_start")).alias("week_no")
        )
        daily_df = self.rows.join(week_lookup_df, "d").fillna({"units": 0})
        weekly_df = pivot_to_array(
            daily_df,
            ITEM_COLUMNS,
            "week_no",
            "units",
            "sum",
            len(calendar.weeks),
            n_partitions,
        )
        return _filter_by_items(
            weekly_df.withColumnRenamed("units", "weekly_units"), items
        )


Sales = WideSales | LongSales


def _filter_by_items(df: DataFrame, items: DataFrame | None) -> DataFrame:
    # A semi-join would be pushed below the weekly aggregation and shuffle the daily values. The
    # hint prevents a broadcast, which Spark would size from one column's share of a very wide table.
    return df if items is None else df.join(items.hint("merge"), "item_id")


def is_classified() -> Column:
    """Return whether a sales row has both a department and a category."""
    return F.col("dept_id").isNotNull() & F.col("cat_id").isNotNull()


def get_full_sales_histories(
    sales: Sales,
    calendar: Calendar,
    cutoff: date = FULL_HISTORY_CUTOFF,
    n_partitions: int | None = None,
) -> DataFrame:
    """Return the sales histories of classified items that sold in any store before the cutoff.

    Items launched later would appear in the panel as growth unrelated to promotions.
    """
    items = sales.items_sold_before(cutoff, calendar)
    return sales.histories(calendar, items, n_partitions).filter(is_classified())


def add_full_history_flag(df: DataFrame, full_history_items: DataFrame) -> DataFrame:
    """Add ``has_full_history``, true for items in ``full_history_items`` (must be distinct)."""
    flagged_df = full_history_items.withColumn("has_full_history", F.lit(True)).hint(
        "merge"
    )
    return df.join(flagged_df, "item_id", "left").fillna({"has_full_history": False})


def compute_item_coverage(
    sales: Sales, calendar: Calendar, cutoff: date = FULL_HISTORY_CUTOFF
) -> DataFrame:
    """Return the store count and full-history flag for each item."""
    store_counts_df = sales.rows.groupBy("item_id").agg(
        F.count_distinct("store_id").alias("n_stores")
    )
    return add_full_history_flag(
        store_counts_df, sales.items_sold_before(cutoff, calendar)
    )


def item_weeks(histories: DataFrame, calendar: Calendar) -> DataFrame:
    """Explode sales histories into one row per item, store and week."""
    exploded_weeks = F.posexplode("weekly_units").alias("week_no", "units")
    return (
        histories.select(*ITEM_COLUMNS, exploded_weeks)
        .filter(F.col("units").isNotNull())
        .select(
            *ITEM_COLUMNS,
            calendar.week_at(F.col("week_no")).alias("week_start"),
            "units",
        )
    )
