"""Rebuild a store by replaying its save log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.stores import MetricsStore, ParamsStore, PredictionsStore


def replay_save_log(
    log_df: DataFrame,
    store: MetricsStore | ParamsStore | PredictionsStore,
    n_batches: int = 2,
) -> DataFrame:
    """Upsert a log in batches of equal time spans, oldest first, and return the store's contents.

    Each batch commits separately, so an interrupted replay leaves a readable, earlier state.
    """
    epoch_seconds = F.expr(
        "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', saved_at)"
    )
    min_ts, max_ts = (
        bound or 0
        for bound in log_df.agg(F.min(epoch_seconds), F.max(epoch_seconds)).first()
    )
    batch_col = F.floor((epoch_seconds - min_ts) * n_batches / (max_ts - min_ts + 1))
    for batch_id in range(n_batches):
        store.upsert(log_df.filter(batch_col == batch_id))
    return store.read()
