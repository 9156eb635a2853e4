"""Per-query cost attribution."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.config import DEFAULT_CONFIG, CostingConfig
from costlens.functions.history import earliest_cost_timestamp, ran_on_warehouse
from costlens.functions.numbers import divide_or_zero
from costlens.functions.times import (
    timestamp_literal,
    local_date,
    on_days,
    overlapping_days,
)
from costlens.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small, lookup
from costlens.operators.shards import SHARD, ShardingScheme
from costlens.plans.allocation import (
    has_ended,
    query_slices,
    timed_queries,
    with_charged_hours,
    with_compute_credits,
)
from costlens.plans.enriched import (
    CONVERSIONS,
    COST_COLUMNS,
    attach_costs,
    end_date_shards,
)
from costlens.plans.metering import billing_days, daily_credits
from costlens.plans.prices import price_list
from costlens.plans.spans import DaySpans
from costlens.sources.schemas import ACCOUNT, ACCOUNT_DAY_KEY, QUERY_KEY
from costlens.sources.tables import BillingInputs, DataLocation, filter_by_accounts

_TIME_COLUMNS = ("start_time", "end_time", "execution_start_time")
COSTED_COLUMNS = (
    *QUERY_KEY,
    *_TIME_COLUMNS,
    *COST_COLUMNS,
    "ran_on_warehouse",
    "currency",
)


def _is_not_true(flag_col: str) -> Column:
    return ~F.col(flag_col).eqNullSafe(True)


def unbillable_day_reason() -> Column:
    """Return the reason a query's billing day cannot be costed, or null if it can."""
    return (
        F.when(
            F.col("ran_on_warehouse") & _is_not_true("has_compute_price"),
            "no_compute_price",
        )
        .when(_is_not_true("is_metered_day"), "unmetered_day")
        .when(_is_not_true("has_cloud_price"), "no_cloud_price")
    )


def _uncosted_reason() -> Column:
    no_compute_reason = (
        F.when(F.col("execution_start_time").isNull(), "null_wait")
        .when(~F.col("has_slices"), "no_slice")
        .when(F.col("metered_hours").isNull(), "unmetered_hours")
    )
    return F.coalesce(
        "hold_reason",
        F.when(F.col("ran_on_warehouse"), no_compute_reason),
        unbillable_day_reason(),
    )


def _cost_expressions() -> dict[str, Column]:
    def zero_if_no_warehouse(amount: Column) -> Column:
        return F.when(F.col("ran_on_warehouse"), amount).otherwise(0.0)

    compute_credits = zero_if_no_warehouse(F.col("compute_credits"))
    compute_charge = zero_if_no_warehouse(
        F.col("compute_credits") * F.col("compute_rate")
    )
    cloud_share = divide_or_zero(
        F.col("credits_used_cloud_services"), F.col("day_cloud_credits")
    )
    cloud_credits = cloud_share * F.col("day_billable_credits")
    cloud_charge = cloud_credits * F.col("cloud_rate")
    return {
        "compute_cost": compute_charge,
        "compute_credits": compute_credits,
        "cloud_services_cost": cloud_charge,
        "cloud_services_credits": cloud_credits,
        "query_cost": compute_charge + cloud_charge,
        "query_credits": compute_credits + cloud_credits,
    }


def ended_spans(history: DataFrame, config: CostingConfig) -> DaySpans:
    """Return the date range covered by the queries of each end date before ``as_of``."""
    return DaySpans.of(history.filter(has_ended(config)), earliest_cost_timestamp())


@dataclass(frozen=True)
class Costing:
    """Cost attribution for a query history as of a given date.

    A query is charged for its share of each metered warehouse-hour it ran in, and for its share of
    the billable cloud services on its start date, all at that date's prices. Hours are allocated
    only among the queries in ``history``. Create an instance with :meth:`of` or :meth:`read`.

    If ``shards`` is set, queries are partitioned by shard once and costed without reshuffling.
    """

    history: DataFrame
    metering: DataFrame
    billing_days: DataFrame
    config: CostingConfig
    shards: ShardingScheme | None = None

    @classmethod
    def of(cls, inputs: BillingInputs, config: CostingConfig) -> Costing:
        """Resolve the as-of date, prices and daily totals eagerly; per-query work stays lazy."""
        config = config.on(config.as_of)
        prices = price_list(inputs.rate_sheet, inputs.balances, config)
        daily_billing = billing_days(
            daily_credits(inputs.metering, config), prices, config
        )
        return cls(
            inputs.history, inputs.metering, broadcast_if_small(daily_billing), config
        )

    @classmethod
    def of_days(
        cls,
        inputs: BillingInputs,
        config: CostingConfig,
        days: Iterable[date],
        horizons: Iterable[datetime],
    ) -> Costing:
        """Create a costing valid for queries that started and ran entirely within ``days``.

        Reads only the metering rows for those days and those ending at the accounts' ``horizons``.
        """
        is_in_range = on_days("start_time", overlapping_days(days, config.time_zone))
        ends_at_horizon = F.col("end_time").isin(
            [timestamp_literal(horizon) for horizon in set(horizons)]
        )
        return cls.of(
            replace(
                inputs, metering=inputs.metering.filter(is_in_range | ends_at_horizon)
            ),
            config,
        )

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: DataLocation, config: CostingConfig
    ) -> Costing:
        """Create a costing from the tables in ``data_dir``."""
        return cls.of(BillingInputs.read(spark, data_dir), config)

    @property
    def horizons(self) -> DataFrame:
        """The end of each account's last metered hour."""
        return self.billing_days.filter("is_last_day").select(ACCOUNT, "horizon")

    def among(self, condition: Column) -> Costing:
        """Return a copy with the history filtered by ``condition``."""
        return replace(self, history=self.history.filter(condition))

    def only(self, accounts: Collection[str] | None) -> Costing:
        """Return a copy that scans only the given ``accounts``, or all accounts if None."""
        history, metering = (
            filter_by_accounts(df, accounts) for df in (self.history, self.metering)
        )
        return replace(self, history=history, metering=metering)

    def spans(self) -> DaySpans:
        """Return the date range covered by the queries of each end date."""
        return ended_spans(self.history, self.config)

    def around(self, end_days: Iterable[date], spans: DaySpans) -> Costing:
        """Return a copy valid for queries ending on ``end_days``, pruned to the days they need."""
        required_days = spans.days_covered(end_days)
        return replace(
            self,
            history=self.history.filter(
                on_days("end_time", spans.end_days(required_days))
            ),
            metering=self.metering.filter(on_days("start_time", required_days)),
        )

    def slices(self) -> DataFrame:
        """Return one row per query and charged clock ``hour``, including unmetered hours."""
        return query_slices(self.history, self.horizons, self.config)

    def with_billing_day(self, df: DataFrame) -> DataFrame:
        """Add the ``date`` of each row's ``start_time``, with that day's prices and totals."""
        df_with_date = df.withColumn(
            "date", local_date("start_time", self.config.time_zone)
        )
        return lookup(
            df_with_date,
            self.billing_days.drop("horizon", "is_last_day"),
            ACCOUNT_DAY_KEY,
        )

    def assess(self, *columns: str, **derived: Column) -> DataFrame:
        """Return one row per query, with valid costs where ``uncosted_reason`` is null.

        ``columns`` selects extra columns of the enriched table, and ``derived`` adds expressions
        over the history row. Both are carried through the plan to avoid joining back to history.
        """
        derived |= {
            name: F.expr(CONVERSIONS[name]) for name in columns if name in CONVERSIONS
        }
        passthrough_cols = (
            name for name in columns if name not in {*CONVERSIONS, *COSTED_COLUMNS}
        )
        queries = timed_queries(
            self.history,
            "credits_used_cloud_services",
            *passthrough_cols,
            shards=self.shards,
            **derived,
        )
        queries_with_hours = with_charged_hours(queries, self.horizons, self.config)
        queries_with_billing = self.with_billing_day(
            with_compute_credits(queries_with_hours, self.metering, self.shards)
        )
        return queries_with_billing.withColumns(
            {"uncosted_reason": _uncosted_reason(), **_cost_expressions()}
        )

    def queries(self, *columns: str, **derived: Column) -> DataFrame:
        """Return one row per costed query, with extra columns as in :meth:`assess`."""
        shard_cols = [SHARD] if self.shards else []
        return (
            self.among(has_ended(self.config))
            .assess(*columns, **derived)
            .filter(F.col("uncosted_reason").isNull())
            .select(*dict.fromkeys((*COSTED_COLUMNS, *columns, *derived)), *shard_cols)
        )

    def compute(self) -> DataFrame:
        """Return only compute costs, for each query with a metered hour and a compute price."""
        return (
            self.among(has_ended(self.config) & ran_on_warehouse())
            .assess()
            .filter(F.col("metered_hours").isNotNull() & F.col("has_compute_price"))
            .select(*QUERY_KEY, *_TIME_COLUMNS, "compute_cost", "compute_credits")
        )

    def enriched(self, by_end_date: bool = False) -> DataFrame:
        """Return one row per costed query with all columns of the enriched table.

        Costs are computed on a narrow projection. The wide rows, including query text, are
        shuffled once by query key for both deduplication and the join to their costs.
        With ``by_end_date``, that shuffle also clusters them for a date-partitioned write.
        The narrow rows are then co-partitioned with them, so they too are shuffled only once.
        """
        ended_queries = self.history.filter(has_ended(self.config))
        shards = end_date_shards(ended_queries) if by_end_date else None
        costing = self
        # If the billing days are too large to broadcast, joining them would undo the sharding.
        if shards and self.billing_days.count() <= MAX_BROADCAST_ROWS:
            costing = replace(self, shards=shards)
        return attach_costs(ended_queries, costing.queries(), shards=shards)


def compute_cost(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Charge each warehouse query for its share of the hours it ran in."""
    return Costing.read(spark, data_dir, config).compute()


def cost_per_query(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each query's compute and cloud-services cost, in credits and in currency."""
    return Costing.read(spark, data_dir, config).queries()


def query_history_enriched(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the history with each query's costs, volumes in GiB and durations in seconds."""
    return Costing.read(spark, data_dir, config).enriched()


def enriched_by_start_time(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the enriched history sorted by start time, which requires an extra shuffle."""
    return query_history_enriched(spark, data_dir, config).orderBy(
        "start_time", *QUERY_KEY
    )
