"""Time series and anomaly detection for each warehouse's metered credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens.config import DEFAULT_CONFIG, CostingConfig
from costlens.functions.numbers import TOLERANCE
from costlens.functions.times import hour_start, within_days
from costlens.operators.series import fill_gaps_with_zeros, with_baseline
from costlens.plans.metering import warehouse_days, warehouse_hours
from costlens.sources.schemas import WAREHOUSE_KEY
from costlens.sources.tables import DataLocation, read_metering


def build_credit_calendar(metering: DataFrame, config: CostingConfig) -> DataFrame:
    """Return every hour from each warehouse's first to last metered hour in the lookback window."""
    in_lookback = within_days("start_time", [(config.lookback_start, config.as_of)])
    hourly_credits = warehouse_hours(metering.filter(in_lookback))
    window_24h = (
        Window.partitionBy(*WAREHOUSE_KEY)
        .orderBy("hour")
        .rowsBetween(-23, Window.currentRow)
    )
    return fill_gaps_with_zeros(
        hourly_credits, WAREHOUSE_KEY, "hour", ["compute_credits"]
    ).select(
        *WAREHOUSE_KEY,
        hour_start(F.col("hour")).alias("hour_start"),
        F.col("is_observed").alias("is_metered"),
        "compute_credits",
        F.sum("compute_credits").over(window_24h).alias("credits_24h"),
    )


def hourly_credit_calendar(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Turn sparse metering into a gap-free hourly series with a trailing 24-hour total."""
    return build_credit_calendar(read_metering(spark, data_dir), config)


def flag_daily_anomalies(
    metering: DataFrame,
    baseline_days: int = 28,
    min_days: int = 7,
    mad_threshold: float = 5.0,
) -> DataFrame:
    """Compare each warehouse-day with the metered days in the preceding ``baseline_days``.

    A day is an anomaly if it exceeds the baseline median by more than ``mad_threshold`` median
    absolute deviations (MAD). Days with fewer than ``min_days`` of baseline are never flagged.
    """
    daily_credits = warehouse_days(metering.filter(F.col("warehouse_id").isNotNull()))
    baseline_median = F.when(
        F.col("baseline_days") >= min_days, F.col("baseline_median")
    )
    upper_limit = baseline_median + F.col("baseline_deviation") * mad_threshold
    return with_baseline(
        daily_credits, WAREHOUSE_KEY, "compute_credits", baseline_days
    ).select(
        *daily_credits.columns,
        "baseline_days",
        baseline_median.alias("baseline_median"),
        upper_limit.alias("upper_limit"),
        F.coalesce(
            F.col("compute_credits") - upper_limit > TOLERANCE, F.lit(False)
        ).alias("is_anomaly"),
    )


def credit_anomalies(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Flag the days on which a warehouse's credit usage was far above its baseline."""
    return flag_daily_anomalies(read_metering(spark, data_dir))
