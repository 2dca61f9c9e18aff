"""Compute weekly item sales and stockout alerts from the stream of daily sales reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.functions.numeric import array_sum
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.corrections import report_version, validate_reports
from shelfcast.operators.prices import PriceRules, compute_price_features
from shelfcast.operators.splits import build_week_filter
from shelfcast.sources.changelog import ChangeLog
from shelfcast.sources.schemas import TABLE_SCHEMAS, to_ddl
from shelfcast.sources.snapshots import SnapshotTable
from shelfcast.streaming.job import StreamJob

_KEY = ["item_id", "store_id", "week_start"]
_KEY_SCHEMA = "item_id string, store_id string, week_start date"


class WeeklyItemSales(StreamJob):
    """Aggregates units sold per item, store and week.

    A report overwrites its day's total instead of incrementing it. The state for each item-week
    is the latest report version for each of its seven days.
    """

    source_table = "sales_feed"

    def __init__(self, spark: SparkSession, job_dir: str, calendar: Calendar):
        super().__init__(spark, job_dir)
        self.calendar = calendar
        schema = f"{_KEY_SCHEMA}, n_days int, n_zero_days int, units bigint"
        self.weeks = ChangeLog(spark, f"{job_dir}/item_weeks", schema, _KEY)

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        validated_df = validate_reports(source, self.calendar)
        rejected_df = validated_df.filter(F.col("reason").isNotNull()).select(
            *source.columns, "reason"
        )
        day_offset = F.datediff("cal_date", "week_start")
        latest_units_by_day = [
            F.max(F.when(day_offset == n, report_version())).units for n in range(7)
        ]
        daily_units = F.col("days")
        weekly_df = (
            validated_df.filter(F.col("reason").isNull())
            .groupBy(*_KEY)
            .agg(F.array_compact(F.array(*latest_units_by_day)).alias("days"))
            .select(
                *_KEY,
                F.size(daily_units).alias("n_days"),
                (F.size(daily_units) - F.size(F.array_remove(daily_units, 0))).alias(
                    "n_zero_days"
                ),
                array_sum(daily_units).alias("units"),
            )
        )
        return {
            "item_weeks": weekly_df.writeStream.outputMode("update").foreachBatch(
                self._store
            ),
            "rejected": self._append_to("rejected", rejected_df),
        }

    def read(self) -> DataFrame:
        return self.weeks.read()

    def rejected(self) -> DataFrame:
        """Return the invalid reports with their rejection ``reason``, including duplicates."""
        return self._appended(
            "rejected", to_ddl(TABLE_SCHEMAS[self.source_table] | {"reason": "string"})
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.weeks.upsert(batch_df, batch_id)


class StockoutAlerts(WeeklyItemSales):
    """Flags promoted items that reported zero sales on all seven days of a week.

    Promotions are computed once, before the first micro-batch. A correction can retract an alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        calendar: Calendar,
        prices: DataFrame,
        rules: PriceRules = PriceRules(),
    ):
        super().__init__(spark, job_dir, calendar)
        self.prices, self.rules = prices, rules
        self.promotions = SnapshotTable(spark, f"{job_dir}/promotions")
        schema = (
            f"{_KEY_SCHEMA}, sell_price double, discount_depth double, raised boolean"
        )
        self.alerts = ChangeLog(spark, f"{job_dir}/alerts", schema, _KEY)

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        if not self.promotions.exists():
            promotions_df = compute_price_features(
                self.prices, self.calendar, self.rules
            ).filter("is_promotion = 1")
            # Sort by week so that data skipping limits each micro-batch to the weeks it needs.
            self.promotions.write(promotions_df.sortWithinPartitions("week_start"))
        return super().writers(source)

    def read(self) -> DataFrame:
        return self.alerts.read().filter("raised").drop("raised")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Reported days are never deleted, so only a complete week can raise or retract an alert.
        complete_weeks_df = self.weeks.upsert(batch_df, batch_id).filter(
            F.col("n_days") == 7
        )
        promoted_df = complete_weeks_df.join(
            self.promotions.read().filter(build_week_filter(complete_weeks_df)), _KEY
        )
        self.alerts.upsert(
            promoted_df.withColumn("raised", F.col("n_zero_days") == 7), batch_id
        )
