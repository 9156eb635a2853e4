"""Forecast each warehouse's daily compute credits one week ahead.

A day's forecast is the warehouse's exponentially weighted mean for that weekday. Each warehouse has
only a few noisy observations per weekday, so the mean is shrunk towards a prior based on its
overall level and the organisation-wide weekly seasonality.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.config import DEFAULT_CONFIG, CostingConfig
from costlens.functions.numbers import clip_lower, sum_or_zero
from costlens.plans.metering import warehouse_days
from costlens.sources.schemas import WAREHOUSE_KEY
from costlens.sources.tables import DataLocation, read_metering

_DAYS_PER_WEEK = 7


def _weekday_totals(metering: DataFrame, first_day: date, decay: float) -> DataFrame:
    """Aggregate credits by weekday for each warehouse metered before ``first_day``.

    ``past`` and ``actual`` are arrays with one element per forecast day. ``past`` sums that
    weekday's credits over the ``days_seen``, weighting each week by ``decay`` relative to the next.
    ``actual`` holds the credits metered on the forecast day itself.
    """
    day_offset = F.date_diff("date", F.lit(first_day))
    credits = F.col("compute_credits")
    week_offset = F.floor(day_offset / _DAYS_PER_WEEK)

    def sum_by_weekday(amount: Column) -> Column:
        weekday = F.pmod(day_offset, _DAYS_PER_WEEK)
        return F.array(
            *(sum_or_zero(F.when(weekday == n, amount)) for n in range(_DAYS_PER_WEEK))
        )

    weighted_credits = F.when(
        week_offset < 0, clip_lower(credits, 0.0) * decay ** (-1 - week_offset)
    )
    return (
        warehouse_days(metering.filter(F.col("warehouse_id").isNotNull()))
        .groupBy(*WAREHOUSE_KEY)
        .agg(
            (-F.min(day_offset)).alias("days_seen"),
            sum_or_zero(weighted_credits).alias("past_total"),
            sum_by_weekday(weighted_credits).alias("past"),
            sum_by_weekday(F.when(week_offset == 0, credits)).alias("actual"),
        )
        .filter(F.col("days_seen") > 0)
    )


def _total_decay_weight(weeks: Column, decay: float) -> Column:
    """Sum the decay weights of the most recent ``weeks``; the earliest week may be partial."""
    full_weeks = F.floor(weeks)
    return (1 - decay**full_weeks) / (1 - decay) + (
        weeks - full_weeks
    ) * decay**full_weeks


def forecast_week(
    metering: DataFrame,
    first_day: date,
    half_life_weeks: float = 3.0,
    prior_weeks: float = 6.0,
) -> DataFrame:
    """Return ``forecast_credits`` and the actuals so far for the week starting on ``first_day``.

    Args:
        metering: Metering data. Only rows before ``first_day`` are used for the forecast.
        first_day: The first day of the seven-day forecast horizon.
        half_life_weeks: The age at which a week has half the weight of the most recent week.
        prior_weeks: The weight of the seasonal prior, in recent weeks of a warehouse's own data.
    """
    decay = 0.5 ** (1 / half_life_weeks)
    warehouses = _weekday_totals(metering, first_day, decay)
    weekday_shares = (
        F.try_divide(F.sum(F.get("past", n)), F.sum("past_total"))
        for n in range(_DAYS_PER_WEEK)
    )
    seasonality = warehouses.agg(F.array(*map(F.zeroifnull, weekday_shares))).scalar()

    days_ahead = F.col("ahead")
    days_seen = F.col("days_seen")
    weekly_level = F.col("past_total") / _total_decay_weight(
        clip_lower(days_seen / _DAYS_PER_WEEK, 1.0), decay
    )
    prior = weekly_level * F.get(seasonality, days_ahead)
    observed_weight = _total_decay_weight(
        F.floor((days_seen + days_ahead) / _DAYS_PER_WEEK), decay
    )
    forecast = (F.col("own") + prior * prior_weeks) / (observed_weight + prior_weeks)
    return warehouses.select("*", F.posexplode("past").alias("ahead", "own")).select(
        *WAREHOUSE_KEY,
        F.date_add(F.lit(first_day), days_ahead).alias("date"),
        F.get("actual", days_ahead).alias("actual_credits"),
        forecast.alias("forecast_credits"),
    )


def credit_forecast(
    spark: SparkSession,
    data_dir: DataLocation,
    config: CostingConfig = DEFAULT_CONFIG,
    first_day: date | None = None,
) -> DataFrame:
    """Forecast each warehouse's daily credits for a week.

    If ``first_day`` is omitted, backtests on the seven days before ``as_of``, which have actuals.
    """
    first_day = first_day or config.as_of - timedelta(days=_DAYS_PER_WEEK)
    return forecast_week(read_metering(spark, data_dir), first_day)
