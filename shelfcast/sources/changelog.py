"""A keyed, merge-on-read table whose upsert cost scales with batch size rather than table size.

Each numbered batch writes only its changed rows, and reads keep the latest row per key. Upserts
are idempotent: a batch retried after a failure overwrites its previous attempt. Periodic
compaction writes a full snapshot, which bounds the number of segments a read has to merge.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.runtime import filesystem
from shelfcast.runtime.bounded import create_small_dataframe
from shelfcast.sources.snapshots import SnapshotTable

_BATCH_NAME_PATTERN = re.compile(r"batch-(\d+)")


@dataclass(frozen=True)
class ChangeLog:
    """A table of ``schema`` at ``path``, unique by ``key``. Batch IDs are consecutive from 0."""

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    compact_every: int = 32

    def n_batches(self) -> int:
        """Return the number of committed batches."""
        names = filesystem.list_child_names(self.spark, self.path)
        batch_ids = sorted(
            (int(m[1]) for m in map(_BATCH_NAME_PATTERN.fullmatch, names) if m),
            reverse=True,
        )
        return next(
            (
                batch_id + 1
                for batch_id in batch_ids
                if self._segment(batch_id).exists()
            ),
            0,
        )

    def upsert(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch of changes, which must be unique by key, and read them back."""
        segment_df = changes_df.withColumn("batch_id", F.lit(batch_id)).to(
            self._no_rows().schema
        )
        if batch_id > 0 and batch_id % self.compact_every == 0:
            segment_df = self._newest(self._logged(batch_id).union(segment_df))
        written_df = self._segment(batch_id).write(segment_df)
        return written_df.filter(F.col("batch_id") == batch_id).drop("batch_id")

    def read(self, n_batches: int | None = None, changed_since: int = 0) -> DataFrame:
        """Read the table as of its first ``n_batches`` batches (all by default).

        If ``changed_since`` is set, return only rows written by that batch or a later one.
        """
        n_batches = self.n_batches() if n_batches is None else n_batches
        df = self._logged(n_batches).filter(F.col("batch_id") >= changed_since)
        # A single segment is already unique by key, so it needs no deduplication.
        if n_batches - max(self._last_whole(n_batches), changed_since) > 1:
            df = self._newest(df)
        return df.drop("batch_id")

    def _last_whole(self, n_batches: int) -> int:
        """Return the batch ID of the latest full snapshot among the first ``n_batches``."""
        return max(n_batches - 1, 0) // self.compact_every * self.compact_every

    def _no_rows(self) -> DataFrame:
        return create_small_dataframe(self.spark, [], f"{self.schema}, batch_id bigint")

    def _segment(self, batch_id: int) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.path}/batch-{batch_id:08d}")

    def _logged(self, n_batches: int) -> DataFrame:
        """Read all row versions from the latest full snapshot onward, without deduplicating."""
        if n_batches == 0:
            return self._no_rows()
        first_batch_id = self._last_whole(n_batches)
        paths = [
            self._segment(batch_id).require_folder()
            for batch_id in range(first_batch_id, n_batches)
        ]
        return self.spark.read.schema(self._no_rows().schema).parquet(*paths)

    def _newest(self, df: DataFrame) -> DataFrame:
        value_struct = F.struct(*[name for name in df.columns if name not in self.key])
        latest_df = df.groupBy(*self.key).agg(
            F.max_by(value_struct, "batch_id").alias("newest")
        )
        return latest_df.select(*self.key, "newest.*").select(*df.columns)
