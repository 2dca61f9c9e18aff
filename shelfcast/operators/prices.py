"""Infer regular prices, discounts and promotions from shelf prices.

Prices are the largest input. They are aggregated to a *price history*: one row per item and store
with chronological arrays of ``prices`` and their calendar ``slots``. Lookbacks then use array
indexing, so price rows are shuffled once, after partial aggregation, and are never sorted.
"""

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import groupby, islice
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.literals import literal_array, literal_lookup
from shelfcast.functions.numeric import sorted_median
from shelfcast.functions.promotions import (
    PROMO_THRESHOLD,
    discount_depth,
    is_valid_price,
    promotion_flag,
)
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.reshape import pivot_to_array
from shelfcast.sources.schemas import ITEM_KEY

PRICE_FEATURES = ["sell_price", "regular_price", "discount_depth", "is_promotion"]

# Number of weeks per period when price histories are split for storage.
PERIOD_WEEKS = 16


@dataclass(frozen=True)
class PriceRules:
    """Settings for inferring promotions from prices.

    ``lookback`` is the number of preceding prices whose median is the regular price. A week
    usually overlaps two fiscal weeks and uses the price of the first. With ``fan_out`` it
    gets a price from each, which double-counts its sales; use that only to reconcile figures
    that were computed that way.
    """

    threshold: float = PROMO_THRESHOLD
    lookback: int = 4
    fan_out: bool = False

    def __post_init__(self):
        if self.lookback < 1:
            raise ValueError("The regular price needs a lookback of at least one week")


def _get_price_slots(calendar: Calendar, rules: PriceRules) -> list[tuple[int, int]]:
    """Return the (week number, fiscal week) pair of each price slot in chronological order."""
    pairs_by_week = groupby(calendar.fiscal_weeks, key=lambda pair: pair[0])
    return [
        (week_no, fiscal_week)
        for week_no, (_, pairs) in enumerate(pairs_by_week)
        for _, fiscal_week in islice(pairs, None if rules.fan_out else 1)
    ]


def slot_week_numbers(calendar: Calendar, rules: PriceRules) -> Column:
    """Return a literal array that maps each slot to its week number."""
    return literal_array(
        (week_no for week_no, _ in _get_price_slots(calendar, rules)), "int"
    )


def slotted_prices(
    prices: DataFrame, calendar: Calendar, rules: PriceRules
) -> DataFrame:
    """Explode valid prices into ``store_id, item_id, slot, sell_price``, once per week covered."""
    slots_by_fiscal_week = defaultdict(list)
    for slot, (_, fiscal_week) in enumerate(_get_price_slots(calendar, rules)):
        slots_by_fiscal_week[fiscal_week].append(slot)
    slot = F.explode(
        literal_lookup(slots_by_fiscal_week, F.col("wm_yr_wk"), "array<int>")
    ).alias("slot")
    return prices.filter(is_valid_price(F.col("sell_price"))).select(
        *ITEM_KEY, slot, "sell_price"
    )


def price_histories(
    prices: DataFrame,
    calendar: Calendar,
    rules: PriceRules,
    n_partitions: int | None = None,
) -> DataFrame:
    """Build the price history of each item and store, keeping the lowest price per slot."""
    slotted_df = slotted_prices(prices, calendar, rules)
    n_slots = len(_get_price_slots(calendar, rules))
    min_prices = F.col("sell_price")
    # Avoid column references in the lambda: Spark might inline one and rebuild the array per entry.
    priced_slots = F.array_compact(
        F.transform(min_prices, lambda price, i: F.when(price.isNotNull(), i))
    )
    return pivot_to_array(
        slotted_df, ITEM_KEY, "slot", "sell_price", "min", n_slots, n_partitions
    ).select(
        *ITEM_KEY,
        priced_slots.alias("slots"),
        F.array_compact(min_prices).alias("prices"),
    )


def split_price_periods(
    histories: DataFrame, calendar: Calendar, rules: PriceRules
) -> DataFrame:
    """Split price histories into one row per period, spanning ``first_week`` to ``last_week``.

    Each row is prefixed with the earlier prices needed for its lookback, regardless of their age,
    so :func:`explode_price_histories` can compute a period's features from that row alone.
    """
    period = F.col("period")
    periods = F.col("periods")
    period_by_slot = literal_array(
        (week // PERIOD_WEEKS for week, _ in _get_price_slots(calendar, rules)), "int"
    )
    period_start = F.array_position(periods, period).cast("int")
    slice_start = F.greatest(period_start - rules.lookback, F.lit(1))
    slice_length = (
        period_start
        - slice_start
        + F.size(periods)
        - F.size(F.array_remove(periods, period))
    )
    last_week_no = F.least((period + 1) * PERIOD_WEEKS, F.lit(len(calendar.weeks))) - 1
    return (
        histories.withColumn(
            "periods", F.transform("slots", lambda slot: period_by_slot[slot])
        )
        .withColumn("period", F.explode(F.array_distinct(periods)))
        .select(
            *ITEM_KEY,
            *[
                F.slice(name, slice_start, slice_length).alias(name)
                for name in ("slots", "prices")
            ],
            calendar.week_at(period * PERIOD_WEEKS).alias("first_week"),
            calendar.week_at(last_week_no).alias("last_week"),
        )
    )


def is_in_period(week: Column) -> Column:
    """Return whether a week falls within the period of a :func:`split_price_periods` row."""
    return week.between(F.col("first_week"), F.col("last_week"))


def filter_periods_by_weeks(
    periods: DataFrame, weeks: Collection[date], calendar: Calendar
) -> DataFrame:
    """Filter :func:`split_price_periods` rows to periods that contain any of ``weeks``."""
    week_by_period = {
        week_no // PERIOD_WEEKS: week
        for week_no, week in enumerate(calendar.weeks)
        if week in weeks
    }
    conditions = [is_in_period(F.lit(week)) for week in week_by_period.values()]
    return periods.filter(reduce(or_, conditions, F.lit(False)))


def explode_price_histories(
    histories: DataFrame, calendar: Calendar, rules: PriceRules
) -> DataFrame:
    """Explode price histories into one row per price, with its week and ``PRICE_FEATURES``.

    Other columns pass through. ``position`` is the 0-based index of a price in the history, and
    ``opens_week`` flags the first price in each week. The first price in a history is used as its
    own regular price.
    """
    position = F.col("position")
    week_numbers = slot_week_numbers(calendar, rules)
    week_no = week_numbers[F.col("slot")]
    lookback_start = F.greatest(position - rules.lookback, F.lit(0))
    lookback_prices = F.slice(
        "prices", lookback_start + 1, F.greatest(position - lookback_start, F.lit(1))
    )
    return (
        histories.select("*", F.posexplode_outer("slots").alias("position", "slot"))
        .withColumns(
            {
                "week_no": week_no,
                "week_start": calendar.week_at(week_no),
                "opens_week": ~week_numbers[F.get("slots", position - 1)].eqNullSafe(
                    week_no
                ),
                "sell_price": F.col("prices")[position],
                "earlier": F.sort_array(lookback_prices),
            }
        )
        # explode() blocks predicate pushdown, so a promotion filter does not repeat the array sort.
        .withColumn(
            "regular_price", F.explode(F.array(sorted_median(F.col("earlier"))))
        )
        .withColumn(
            "discount_depth",
            discount_depth(F.col("regular_price"), F.col("sell_price")),
        )
        .withColumn(
            "is_promotion", promotion_flag(F.col("discount_depth"), rules.threshold)
        )
        .drop("slots", "prices", "slot", "earlier")
    )


def compute_price_features(
    prices: DataFrame, calendar: Calendar, rules: PriceRules = PriceRules()
) -> DataFrame:
    """Compute shelf price, regular price, discount and promotion flag per item, store and week."""
    item_weeks_df = explode_price_histories(
        price_histories(prices, calendar, rules), calendar, rules
    )
    return item_weeks_df.select(*ITEM_KEY, "week_start", *PRICE_FEATURES)
