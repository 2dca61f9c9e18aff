"""Build the weekly panel of sales, prices and promotions per department, store and week."""

import math
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import MissingInputError
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.prices import (
    PriceRules,
    price_histories,
    explode_price_histories,
)
from shelfcast.operators.sales import (
    FULL_HISTORY_CUTOFF,
    Sales,
    WideSales,
    get_full_sales_histories,
)
from shelfcast.sources.schemas import ITEM_KEY, PANEL_KEY, SERIES_KEY

# Salt buckets per series, to reduce skew among partitions that are too small for Spark to split.
_SERIES_SALT_BUCKETS = 4

# A window sorts all item-weeks in its task. At about 130 bytes each, this is roughly 64 MB.
ITEM_WEEKS_PER_TASK = 500_000


@dataclass(frozen=True)
class RetailData:
    """A retail chain's raw sales, prices and calendar, with the settings used to process them."""

    sales: Sales
    prices: DataFrame
    calendar: Calendar
    price_rules: PriceRules = PriceRules()
    history_cutoff: date = FULL_HISTORY_CUTOFF

    @property
    def wide_sales(self) -> WideSales:
        """The sales in wide format, for jobs that require the raw day columns."""
        if not isinstance(self.sales, WideSales):
            raise MissingInputError(
                "This job needs the sales in their wide form, sales_wide"
            )
        return self.sales

    @cached_property
    def item_week_partitions(self) -> int | None:
        """The partition count for item histories that will be exploded into weeks and sorted.

        Spark sizes tasks by the compact histories they read, but the exploded rows are about 20
        times larger. None if the data is small enough for the session's default partitioning.
        """
        spark = self.prices.sparkSession
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        required_partitions = math.ceil(
            self.sales.estimate_item_weeks(self.calendar) / ITEM_WEEKS_PER_TASK
        )
        # Adaptive query execution coalesces small partitions down to about one per core.
        if required_partitions <= min(
            shuffle_partitions, spark.sparkContext.defaultParallelism
        ):
            return None
        return max(required_partitions, shuffle_partitions)


def attach_price_histories(
    sales_histories: DataFrame,
    data: RetailData,
    keep_unpriced: bool = False,
    n_partitions: int | None = None,
) -> DataFrame:
    """Build price histories and join them one-to-one to sales histories on item and store."""
    prices_df = price_histories(
        data.prices, data.calendar, data.price_rules, n_partitions
    )
    return join_price_and_sales_histories(
        prices_df, sales_histories, "right" if keep_unpriced else "inner"
    )


def join_price_and_sales_histories(
    prices: DataFrame, sales_histories: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join price histories or price periods to sales histories on item and store."""
    # Force a sort-merge join: Spark sizes an array as one element and might broadcast either side.
    return prices.hint("merge").join(sales_histories, ITEM_KEY, how)


def item_histories(data: RetailData, for_roll_up: bool = False) -> DataFrame:
    """Return the sales and price history of each priced, full-history item in each store.

    The join uses partitions small enough to sort once exploded, so per-item windows need no
    further shuffle. A rollup does not sort item-weeks, so ``for_roll_up`` leaves the partition
    count to Spark.
    """
    n_partitions = None if for_roll_up else data.item_week_partitions
    sales_histories = get_full_sales_histories(
        data.sales, data.calendar, data.history_cutoff, n_partitions
    )
    return attach_price_histories(sales_histories, data, n_partitions=n_partitions)


def repartition_by_series(histories: DataFrame) -> DataFrame:
    """Repartition item histories by salted department and store before the panel rollup.

    With thousands of stores, a task would otherwise rarely hold two items of the same series, so
    partial aggregation would barely reduce the shuffle. The rebalance splits oversized partitions.
    """
    salt = F.pmod(F.xxhash64("item_id"), F.lit(_SERIES_SALT_BUCKETS))
    # Hash the keys, or the rollup would reuse this partitioning and prevent partition splitting.
    hashed_df = histories.withColumn("series", F.xxhash64(*SERIES_KEY, salt))
    return hashed_df.hint("rebalance", "series").drop("series")


def priced_weeks(histories: DataFrame, data: RetailData) -> DataFrame:
    """Explode item histories into item-weeks with ``units``, price features and ``revenue``.

    Weeks without a price are dropped even if they have sales: the item was not in the assortment.
    """
    units = F.get("weekly_units", "week_no")
    return (
        explode_price_histories(histories, data.calendar, data.price_rules)
        .withColumns({"units": units, "revenue": units * F.col("sell_price")})
        .filter(F.col("units").isNotNull())
        .drop("weekly_units", "week_no")
    )


def aggregate_department_weeks(item_weeks: DataFrame) -> DataFrame:
    """Aggregate priced item-weeks to one row per department, store and week.

    Item-weeks whose returns exceed their sales get zero weight in the sales-weighted depth.
    """
    weight = F.greatest("units", F.lit(0))
    aggregates = {
        "unit_sales": F.sum("units"),
        "revenue": F.sum("revenue"),
        "n_items_priced": F.count_if("opens_week"),
        "n_items_on_promo": F.sum("is_promotion"),
        "n_prices": F.count("*"),
        "depth": F.sum("discount_depth"),
        "price": F.sum("sell_price"),
        "weight": F.sum(weight),
        "weighted_depth": F.sum(weight * F.col("discount_depth")),
    }
    # min() on a string needs a sort aggregate, so defer it until the item rows are aggregated.
    # This also leaves each series in one partition and sorted by week, as its lag windows need.
    dept_weeks_df = (
        item_weeks.groupBy(*PANEL_KEY, "cat_id", "state_id")
        .agg(*[agg_expr.alias(name) for name, agg_expr in aggregates.items()])
        .repartition(*SERIES_KEY)
        .groupBy(*PANEL_KEY)
        .agg(
            *[F.min(name).alias(name) for name in ("cat_id", "state_id")],
            *[F.sum(name).alias(name) for name in aggregates],
        )
    )
    return dept_weeks_df.selectExpr(
        "dept_id",
        "cat_id",
        "store_id",
        "state_id",
        "week_start",
        "unit_sales",
        "revenue",
        "n_items_priced",
        "n_items_on_promo",
        "n_items_on_promo / n_prices AS promo_share",
        "depth / n_prices AS mean_discount_depth",
        "price / n_prices AS mean_sell_price",
        "try_divide(weighted_depth, weight) AS sales_weighted_discount_depth",
    )


def build_panel_from_histories(histories: DataFrame, data: RetailData) -> DataFrame:
    """Build panel rows from the given item histories, including event and SNAP days."""
    item_weeks = priced_weeks(repartition_by_series(histories), data)
    return data.calendar.with_week_context(aggregate_department_weeks(item_weeks))


def build_weekly_panel(data: RetailData, prices: DataFrame | None = None) -> DataFrame:
    """Build the full panel as a single lazy plan over all stores.

    Pass ``prices`` to reuse price histories already computed from ``data``.
    """
    if prices is None:
        return build_panel_from_histories(item_histories(data, for_roll_up=True), data)
    sales_histories = get_full_sales_histories(
        data.sales, data.calendar, data.history_cutoff
    )
    return build_panel_from_histories(
        join_price_and_sales_histories(prices, sales_histories), data
    )
