"""Build the feature tables used for model training."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelfcast.operators.features import (
    complete_rows,
    build_item_features,
    build_panel_features,
)
from shelfcast.operators.panel import RetailData, item_histories, priced_weeks
from shelfcast.operators.reshape import repartition_by_keys
from shelfcast.operators.splits import (
    HOLDOUT_WEEKS,
    get_latest_week,
    split_label,
    add_split_column,
)
from shelfcast.runtime.scratch import materialize
from shelfcast.sources.schemas import ITEM_KEY
from shelfcast.sources.snapshots import SnapshotTable

logger = logging.getLogger(__name__)


def build_feature_table(
    panel: DataFrame, holdout_weeks: int = HOLDOUT_WEEKS
) -> DataFrame:
    """Materialize a panel's complete feature rows in a scratch table and add a ``split`` column."""
    return add_split_column(
        materialize(complete_rows(build_panel_features(panel)), "features"),
        holdout_weeks,
    )


def write_feature_table(
    panel: DataFrame,
    path: str,
    holdout_weeks: int = HOLDOUT_WEEKS,
    details: Mapping | None = None,
) -> DataFrame:
    """Write the feature table for a stored panel and log how many rows have every feature."""
    features = build_feature_table(panel, holdout_weeks)
    counts = {"panel_rows": panel.count(), "complete_rows": features.count()}
    logger.info(
        "%(complete_rows)d of %(panel_rows)d panel rows have every feature", counts
    )
    return SnapshotTable(panel.sparkSession, path).write(
        features, counts | dict(details or {})
    )


def item_feature_table(
    data: RetailData, holdout_weeks: int = HOLDOUT_WEEKS
) -> DataFrame:
    """Build lags, rolling means and the ``split`` column for every priced item-week.

    The split needs the latest week up front, which takes an extra pass. The compact item histories
    are materialized for that, rather than the exploded item-week rows.
    """
    histories = materialize(item_histories(data), "item-histories")
    last_week = get_latest_week(priced_weeks(histories, data))
    # Repartition by the lag window's key before exploding, so item-week rows are never shuffled.
    item_weeks = priced_weeks(
        repartition_by_keys(histories, ITEM_KEY, data.item_week_partitions), data
    )
    return build_item_features(item_weeks).withColumn(
        "split", split_label(last_week, holdout_weeks)
    )
