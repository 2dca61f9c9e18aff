"""Standardise numeric features and one-hot encode ids, using an encoding that is fitted once."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import NotEnoughHistoryError, NotFittedError
from shelfcast.functions.literals import sql_array, quoted
from shelfcast.functions.numeric import finite_or_null, is_constant
from shelfcast.operators.ordering import add_row_number
from shelfcast.runtime.bounded import collect_bounded, create_small_dataframe
from shelfcast.runtime.session import run_concurrently
from shelfcast.sources.snapshots import SnapshotTable

TARGET_COL = "log_unit_sales"
STORE_COL = "store_id"

# Model input features, in encoding order.
SEASON_FEATURES = ("month", "week_of_year", "quarter", "is_q4")
PROMO_FEATURES = (
    "promo_share",
    "mean_discount_depth",
    "sales_weighted_discount_depth",
    "promo_share_lag1",
    "discount_depth_lag1",
)
CONTEXT_FEATURES = ("has_event_days", "snap_days_in_week", "n_items_priced")
SALES_FEATURES = (
    "log_unit_sales_lag1",
    "log_unit_sales_lag2",
    "log_unit_sales_lag4",
    "log_unit_sales_roll4",
    "log_unit_sales_roll12",
)
NUMERIC_FEATURES = SEASON_FEATURES + PROMO_FEATURES + CONTEXT_FEATURES + SALES_FEATURES
CATEGORICAL_FEATURES = ("dept_id", STORE_COL, "state_id")

# Cap on total levels across non-store categorical features; each widens every row's dense vector.
MAX_SHARED_LEVELS = 1_000


@dataclass(frozen=True)
class Encoding:
    """A fitted feature encoding. The first level of each categorical feature is dropped.

    ``scaling`` holds each numeric feature's mean and standard deviation. ``levels`` holds the
    one-hot encoded levels of each categorical feature except the store; those are in ``stores``.
    """

    scaling: Mapping[str, Sequence[float]]
    categorical: Sequence[str]
    levels: Mapping[str, Sequence[str]]
    first_store: str
    n_stores: int
    n_rows: int
    stores: DataFrame

    @property
    def shared_features(self) -> list[tuple[str, str]]:
        """The name and source column of each numeric feature and non-store indicator."""
        indicators = [
            (f"{c}_{level}", c) for c, levels in self.levels.items() for level in levels
        ]
        return [(name, name) for name in self.scaling] + indicators

    @property
    def n_features(self) -> int:
        """The total number of features: numeric features plus all indicators."""
        return len(self.shared_features) + self.n_stores - 1

    def position_of(self, column: str) -> int:
        """Return the index of a source column in the encoding order."""
        return [*self.scaling, *self.categorical].index(column)

    def vector(self, overrides: Mapping[str, Column] | None = None) -> Column:
        """Build an array of the intercept and shared features; ``overrides`` replace raw columns."""
        indicators = [
            (F.col(column) == level).eqNullSafe(True).cast("double")
            for column, levels in self.levels.items()
            for level in levels
        ]
        return F.array(F.lit(1.0), *self._scaled(overrides or {}).values(), *indicators)

    def with_known_store(self, rows: DataFrame) -> DataFrame:
        """Add ``known_store``: the row's store id if it has an indicator, otherwise null."""
        return rows.join(
            self.stores.withColumn("known_store", F.col(STORE_COL)), STORE_COL, "left"
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Standardise the numeric columns in place and add columns naming the active indicators.

        Columns such as ``dept_indicator`` are null for the dropped first level and unseen levels.
        """
        active_levels = {
            c: F.when(F.col(c).isin(list(v)), F.col(c)) for c, v in self.levels.items()
        }
        active_levels[STORE_COL] = F.col("known_store")
        indicators = {
            f"{column.removesuffix('_id')}_indicator": F.concat(
                F.lit(f"{column}_"), active_levels[column]
            )
            for column in self.categorical
        }
        encoded_df = self.with_known_store(rows).withColumns(
            self._scaled({}) | indicators
        )
        return encoded_df.drop("known_store")

    def feature_names(self) -> DataFrame:
        """Return every ``feature`` name with its position (``place``) in the full encoding."""
        shared_df = create_small_dataframe(
            self.stores.sparkSession,
            [(name, self.position_of(column)) for name, column in self.shared_features],
            "feature string, position int",
        )
        stores_df = self.stores.select(
            store_feature_name(), F.lit(self.position_of(STORE_COL))
        )
        return add_row_number(shared_df.union(stores_df), "position", "feature").drop(
            "position"
        )

    def state(self) -> dict[str, Any]:
        """Return all fields except ``stores`` as a JSON-serialisable dict."""
        return {
            f.name: getattr(self, f.name) for f in fields(self) if f.name != "stores"
        }

    def save(self, path: str) -> None:
        """Save the encoding for reuse in later runs."""
        SnapshotTable(self.stores.sparkSession, path).write(self.stores, self.state())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoding":
        """Load an encoding written by :meth:`save`."""
        table = SnapshotTable(spark, path)
        return cls(**table.details(), stores=table.read())

    def _scaled(self, overrides: Mapping[str, Column]) -> dict[str, Column]:
        return {
            name: (overrides.get(name, F.col(name)) - mean) / scale
            for name, (mean, scale) in self.scaling.items()
        }


def store_feature_name() -> Column:
    """Return a column with the name of each store's indicator feature."""
    return F.concat(F.lit(f"{STORE_COL}_"), STORE_COL)


class FeatureEncoder:
    """Fits an :class:`Encoding` on training data and applies it to any DataFrame."""

    def __init__(
        self,
        numeric: Sequence[str] = NUMERIC_FEATURES,
        categorical: Sequence[str] = CATEGORICAL_FEATURES,
    ):
        if STORE_COL not in categorical:
            raise ValueError(f"The categorical features must include {STORE_COL}")
        self.numeric = list(numeric)
        self.categorical = list(categorical)
        self.encoding: Encoding | None = None

    def fit(self, rows: DataFrame) -> Encoding:
        """Compute means, population standard deviations and category levels."""
        stores_df = rows.select(STORE_COL).distinct()
        moments, levels, (first_store, n_stores) = run_concurrently(
            rows.sparkSession,
            lambda: self._moments(rows),
            lambda: self._levels(rows),
            stores_df.agg(F.min(STORE_COL), F.count("*")).first,
        )
        if not moments:
            raise NotEnoughHistoryError("There are no rows to fit the encoding on")
        if invalid_features := [
            name for name, row in zip(self.numeric, moments) if row.n_unusable
        ]:
            raise ValueError(
                f"Features have null or infinite values: {', '.join(invalid_features)}"
            )
        self.encoding = Encoding(
            scaling={
                name: (row.mean, row.scale) for name, row in zip(self.numeric, moments)
            },
            categorical=self.categorical,
            levels=levels,
            first_store=first_store,
            n_stores=n_stores,
            n_rows=moments[0].n_rows,
            stores=stores_df.filter(F.col(STORE_COL) != first_store),
        )
        return self.encoding

    def transform(self, rows: DataFrame) -> DataFrame:
        """See :meth:`Encoding.transform`."""
        if self.encoding is None:
            raise NotFittedError(
                "Fit the encoder on training rows before encoding with it"
            )
        return self.encoding.transform(rows)

    def _moments(self, rows: DataFrame) -> list:
        values = sql_array(map(quoted, self.numeric), "double")
        # Centre a constant feature on its value, not a rounded mean, so it encodes as exactly 0.
        is_constant_feature = is_constant("value")
        moments_df = (
            rows.select(F.posexplode(values).alias("position", "value"))
            .groupBy("position")
            .agg(
                F.when(is_constant_feature, F.min("value"))
                .otherwise(F.avg("value"))
                .alias("mean"),
                F.when(is_constant_feature, 1.0)
                .otherwise(F.stddev_pop("value"))
                .alias("scale"),
                F.count("*").alias("n_rows"),
                F.count_if(finite_or_null(F.col("value")).isNull()).alias("n_unusable"),
            )
        )
        return sorted(moments_df.collect())

    def _levels(self, rows: DataFrame) -> dict[str, list[str]]:
        shared_cols = [column for column in self.categorical if column != STORE_COL]
        levels_df = rows.select(
            F.posexplode(sql_array(map(quoted, shared_cols), "string"))
        ).dropna()
        distinct_levels = sorted(
            collect_bounded(levels_df.distinct(), MAX_SHARED_LEVELS, "category levels")
        )
        return {
            column: [level for position, level in distinct_levels if position == index][
                1:
            ]
            for index, column in enumerate(shared_cols)
        }
