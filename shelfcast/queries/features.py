"""Queries on the feature table: feature engineering, time-based splits and encoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.encoding import (
    NUMERIC_FEATURES,
    TARGET_COL,
    Encoding,
    FeatureEncoder,
)
from shelfcast.models.terms import Terms, term_support
from shelfcast.operators import splits
from shelfcast.operators.panel_profiles import summarize_coverage
from shelfcast.operators.reshape import union_by_name
from shelfcast.plans.features import build_feature_table, write_feature_table
from shelfcast.queries.common import (
    PANEL_KEY_SCHEMA,
    double_columns_ddl,
    empty_on_insufficient_history,
    materialize_features,
    materialize_panel,
)
from shelfcast.runtime.scratch import new_scratch_path
from shelfcast.sources.schemas import PANEL_KEY

_FOLD_SUMMARY_SCHEMA = """fold int, train_first date, train_last date, n_train bigint,
    valid_first date, valid_last date, n_valid bigint"""


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build calendar, lag, rolling and log features, drop rows with nulls and assign the split."""
    return write_feature_table(
        materialize_panel(spark, data_dir), new_scratch_path(spark, "features")
    )


def split_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size and date range of the panel, training set, holdout and tuning window."""
    panel = materialize_panel(spark, data_dir)
    features = build_feature_table(panel)
    subsets = {
        "panel": panel,
        "train": splits.get_training_rows(features),
        "holdout": splits.get_holdout_rows(features),
        "tune": splits.get_recent_rows(splits.get_training_rows(features)),
    }
    return union_by_name(
        summarize_coverage(df).select(F.lit(name).alias("subset"), "*")
        for name, df in subsets.items()
    )


@empty_on_insufficient_history(_FOLD_SUMMARY_SCHEMA)
def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the dates and sizes of five expanding-window folds over the training weeks."""
    train = splits.get_training_rows(materialize_features(spark, data_dir))
    return splits.summarize_folds(splits.assign_week_blocks(train))


@empty_on_insufficient_history(_FOLD_SUMMARY_SCHEMA)
def store_ordered_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize folds over rows sorted by store, where training and validation dates overlap."""
    train = splits.get_training_rows(materialize_features(spark, data_dir)).select(
        *PANEL_KEY
    )
    return splits.summarize_folds(
        splits.assign_row_blocks(train, "store_id", "dept_id", "week_start")
    )


@empty_on_insufficient_history(
    f"""{PANEL_KEY_SCHEMA}, split string, {double_columns_ddl(TARGET_COL, *NUMERIC_FEATURES)},
    dept_indicator string, store_indicator string, state_indicator string, n_features int"""
)
def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale and one-hot encode all feature rows using the encoding fitted on the training set."""
    features = materialize_features(spark, data_dir)
    encoding_path = new_scratch_path(spark, "encoding")
    FeatureEncoder().fit(splits.get_training_rows(features)).save(encoding_path)
    encoding = Encoding.load(spark, encoding_path)
    return encoding.transform(features).select(
        *[*PANEL_KEY, "split", TARGET_COL, *NUMERIC_FEATURES],
        *["dept_indicator", "store_indicator", "state_indicator"],
        F.lit(encoding.n_features).alias("n_features"),
    )


@empty_on_insufficient_history(
    f"term string, kind string, n_nonzero bigint, {double_columns_ddl('mean_abs', 'max_abs')}"
)
def polynomial_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nonzero count and magnitude of each term up to degree two in the training set."""
    train = splits.get_training_rows(materialize_features(spark, data_dir))
    encoding = FeatureEncoder().fit(train)
    return term_support(train, encoding, Terms.of(encoding, degree=2))
