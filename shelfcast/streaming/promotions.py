"""Incrementally update the promotions table from weekly prices that may arrive out of order."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState

from shelfcast.operators.calendar import Calendar
from shelfcast.operators.prices import (
    PriceRules,
    explode_price_histories,
    slotted_prices,
)
from shelfcast.sources.changelog import ChangeLog
from shelfcast.sources.schemas import ITEM_KEY
from shelfcast.streaming.job import StreamJob

_ITEM_KEY_SCHEMA = "store_id string, item_id string"
_PRICE_HISTORY_SCHEMA = "slots array<int>, prices array<double>"
_GRID_STATE_SCHEMA = """store_ids array<string>, item_ids array<string>,
    n_slots int, priced binary, prices array<double>"""
_WEEK_KEY = [*ITEM_KEY, "week_start"]
_PROMOTION_SCHEMA = f"""{_ITEM_KEY_SCHEMA}, week_start date,
    promotions array<struct<sell_price: double, regular_price: double, discount_depth: double>>"""

# Number of hash buckets for item state. Existing checkpoints depend on this value.
STATE_GROUPS = 4096


class PromotionFlags(StreamJob):
    """Maintains a table of all promoted item-weeks.

    The state for each store and item is its minimum price per week. A new or lower price also
    affects the regular price of the next few weeks, so that window is evaluated with both the old
    and new prices. Only changed weeks are upserted; a retraction is an empty ``promotions`` array.

    The per-group overhead of calling Python far exceeds the work for one item, so items are hashed
    into buckets. Each bucket is updated as one price grid, with a row per item, a column per slot
    and infinity for missing prices.
    """

    source_table = "sell_prices"

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        calendar: Calendar,
        rules: PriceRules = PriceRules(),
    ):
        super().__init__(spark, job_dir)
        self.calendar, self.rules = calendar, rules
        self.promotions = ChangeLog(
            spark, f"{job_dir}/promotions", _PROMOTION_SCHEMA, _WEEK_KEY
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        lookback = self.rules.lookback

        def update_price_state(
            _: tuple, pdf_iter: Iterable[pd.DataFrame], state: GroupState
        ) -> Iterator:
            item_to_row, old_grid = (
                _deserialize_state(*state.get)
                if state.exists
                else ({}, np.empty((0, 0)))
            )
            new_grid = old_grid
            for pdf in pdf_iter:
                item_keys = zip(*(pdf[name].tolist() for name in ITEM_KEY))
                row_indices = [
                    item_to_row.setdefault(key, len(item_to_row)) for key in item_keys
                ]
                slots = pdf["slot"].to_numpy()
                new_grid = _expand_grid(
                    new_grid,
                    (len(item_to_row), max(new_grid.shape[1], slots.max() + 1)),
                )
                np.minimum.at(
                    new_grid, (row_indices, slots), pdf["sell_price"].to_numpy()
                )
            item_keys = list(item_to_row)
            changed_windows = iter_changed_windows(
                _expand_grid(old_grid, new_grid.shape), new_grid, lookback
            )
            if output_rows := [
                (*item_keys[row], *window) for row, *window in changed_windows
            ]:
                state.update(_serialize_state(item_keys, new_grid))
                yield pd.DataFrame(
                    output_rows, columns=[*ITEM_KEY, "is_new", "slots", "prices"]
                )

        windows_df = (
            slotted_prices(source, self.calendar, self.rules)
            .mapInArrow(
                _preaggregate_min_prices,
                f"{_ITEM_KEY_SCHEMA}, slot int, sell_price double",
            )
            .withColumn(
                "state_group", F.pmod(F.xxhash64(*ITEM_KEY), F.lit(STATE_GROUPS))
            )
            .groupBy("state_group")
            .applyInPandasWithState(
                update_price_state,
                f"{_ITEM_KEY_SCHEMA}, is_new boolean, {_PRICE_HISTORY_SCHEMA}",
                _GRID_STATE_SCHEMA,
                "update",
                "NoTimeout",
            )
        )
        return {
            "promotions": windows_df.writeStream.outputMode("update").foreachBatch(
                self._store
            )
        }

    def read(self) -> DataFrame:
        return self.promotions.read().select(*_WEEK_KEY, F.inline("promotions"))

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        promotion = F.struct("sell_price", "regular_price", "discount_depth")
        new_promotions, old_promotions = (
            F.sort_array(F.collect_list(F.when(F.col("is_new") == is_new, promotion)))
            for is_new in (True, False)
        )
        changed_df = (
            explode_price_histories(batch_df, self.calendar, self.rules)
            .where("is_promotion = 1")
            .groupBy(*_WEEK_KEY)
            .agg(new_promotions.alias("promotions"), old_promotions.alias("earlier"))
            .where("promotions != earlier")
        )
        self.promotions.upsert(changed_df.drop("earlier"), batch_id)


def iter_changed_windows(
    old_grid: np.ndarray, new_grid: np.ndarray, lookback: int
) -> Iterator[tuple[int, bool, list[int], list[float]]]:
    """Yield ``(row, is_new, slots, prices)`` for the old and new versions of each changed row.

    Each window spans the row's changes plus ``lookback`` prices on either side. The leading entries
    have incomplete history, but it is the same in both versions, so they never produce a diff.
    """
    is_changed = new_grid != old_grid
    price_rank = np.isfinite(new_grid).cumsum(axis=1)
    first_change = np.where(is_changed, price_rank, np.inf).min(axis=1, keepdims=True)
    last_change = np.where(is_changed, price_rank, -np.inf).max(axis=1, keepdims=True)
    in_window = (price_rank >= first_change - lookback) & (
        price_rank <= last_change + lookback
    )
    for is_new, prices in ((False, old_grid), (True, new_grid)):
        output_mask = in_window & np.isfinite(prices)
        for row in np.flatnonzero(output_mask.any(axis=1)).tolist():
            (slots,) = output_mask[row].nonzero()
            yield row, is_new, slots.tolist(), prices[row, slots].tolist()


def _expand_grid(grid: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """Return a copy of the grid, padded to ``shape`` with infinity."""
    padded = np.full(shape, np.inf)
    padded[: grid.shape[0], : grid.shape[1]] = grid
    return padded


def _serialize_state(item_keys: list[tuple], grid: np.ndarray) -> tuple:
    """Serialize a bucket's state as item keys, slot count, validity bitmap and non-missing prices."""
    has_price = np.isfinite(grid)
    store_ids, item_ids = map(list, zip(*item_keys))
    return (
        store_ids,
        item_ids,
        grid.shape[1],
        np.packbits(has_price).tobytes(),
        grid[has_price].tolist(),
    )


def _deserialize_state(
    store_ids: list[str],
    item_ids: list[str],
    n_slots: int,
    validity_bitmap: bytes,
    prices: list[float],
) -> tuple[dict[tuple, int], np.ndarray]:
    """Deserialize a bucket's state into a mapping of item key to row index, and the price grid."""
    grid = np.full(len(store_ids) * n_slots, np.inf)
    grid[
        np.unpackbits(np.frombuffer(validity_bitmap, np.uint8), count=grid.size).view(
            bool
        )
    ] = prices
    return {key: row for row, key in enumerate(zip(store_ids, item_ids))}, grid.reshape(
        -1, n_slots
    )


def _preaggregate_min_prices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the minimum price per item and slot in each batch, to avoid shuffling duplicates."""
    key_cols = [*ITEM_KEY, "slot"]
    for batch in batches:
        min_prices = (
            pa.table(batch).group_by(key_cols, False).aggregate([("sell_price", "min")])
        )
        yield from min_prices.rename_columns([*key_cols, "sell_price"]).to_batches()
