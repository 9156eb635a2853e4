"""Month-end close of team charges into an append-only ledger.

Posted amounts are immutable. When late-arriving rows or new prices change a closed month, the
difference is posted as an adjustment, so a line item's postings always sum to the amount due.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.config import DEFAULT_CONFIG, CostingConfig
from costlens.functions.times import date_range
from costlens.loads.replay import Schedule, schedule_or_default, with_last_load_retried
from costlens.operators.joins import union_by_name
from costlens.plans.costing import Costing
from costlens.reports.chargeback import charge_teams
from costlens.session import scratch_path
from costlens.sinks.batch_table import BatchTable
from costlens.sources.schemas import ACCOUNT, DATE, DOUBLE, LONG, STRING, build_schema
from costlens.sources.tables import BillingInputs, DataLocation

MIN_POSTING_AMOUNT = 0.00001

_LINE_KEY = (ACCOUNT, "month", "currency", "team")
_AMOUNT_COLUMNS = ("queries", "query_credits", "query_cost")
_POSTING_SCHEMA = build_schema(
    posted_on=DATE,
    account_locator=STRING,
    month=DATE,
    currency=STRING,
    team=STRING,
    kind=STRING,
    queries=LONG,
    query_credits=DOUBLE,
    query_cost=DOUBLE,
)


def open_ledger(spark: SparkSession, path: str, name: str | None = None) -> BatchTable:
    """Open the ledger at ``path`` (empty if new), registering a view if ``name`` is given."""
    return BatchTable(spark, path, _POSTING_SCHEMA, "posted_on", name=name)


def closed_months(config: CostingConfig) -> list[date]:
    """Return the first day of each completed month that lies fully within the lookback window."""
    return [
        day for day in date_range(config.lookback_start, config.as_of) if day.day == 1
    ][:-1]


def close_months(costing: Costing, ledger: BatchTable) -> None:
    """Post the amount due minus earlier postings for each closed-month line item, in one commit.

    The first close of a month posts charges; later closes post adjustments.
    """
    months = closed_months(costing.config)
    reviewed_months = ledger.commit.note.get("reviewed", [])
    due_df = charge_teams(costing.queries("query_tag"))
    negated_postings_df = ledger.read().select(
        *_LINE_KEY, *((-F.col(name)).alias(name) for name in _AMOUNT_COLUMNS)
    )
    differences = (
        F.when(F.abs(F.sum(name)) >= MIN_POSTING_AMOUNT, F.sum(name))
        .otherwise(0)
        .alias(name)
        for name in _AMOUNT_COLUMNS
    )
    posting_kind = F.when(
        F.col("month").cast(STRING).isin(reviewed_months), "adjustment"
    ).otherwise("charge")
    postings_df = (
        union_by_name([due_df, negated_postings_df])
        .filter(F.col("month").isin(months))
        .groupBy(*_LINE_KEY)
        .agg(*differences)
        .filter(F.greatest(*map(F.abs, _AMOUNT_COLUMNS)) > 0)
        .withColumns({"posted_on": F.lit(costing.config.as_of), "kind": posting_kind})
    )
    ledger.append(
        postings_df,
        uuid.uuid4().hex,
        reviewed=sorted({*reviewed_months, *map(str, months)}),
    )


def month_close_ledger(
    spark: SparkSession,
    data_dir: DataLocation,
    config: CostingConfig = DEFAULT_CONFIG,
    schedule: Schedule | None = None,
    target: str | None = None,
) -> DataFrame:
    """Close months at each scheduled time using the rows available then, and return the ledger."""
    inputs = BillingInputs.read(spark, data_dir)
    ledger = open_ledger(spark, target or scratch_path(spark, "ledger"))
    for run in with_last_load_retried(schedule_or_default(schedule, config)):
        close_months(run.costing(inputs, config), ledger)
    return ledger.read()
