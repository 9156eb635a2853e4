"""Detect the days and accounts whose costs may have changed, without recomputing any costs.

The inputs are reduced to one checksum per day and one per account. This needs a single scan of a
few columns and minimal shuffling, whereas recomputing costs shuffles every query several times.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions.history import earliest_cost_timestamp
from costlens.functions.times import hour_number, overlapping_days, utc_date
from costlens.operators.bounded import collect_bounded
from costlens.operators.joins import union_by_name
from costlens.plans.allocation import first_charged_hour, has_ended, with_hold_reason
from costlens.plans.costing import Costing
from costlens.plans.metering import PRICE_COLUMNS
from costlens.plans.spans import DaySpans
from costlens.session import stored
from costlens.sources.schemas import ACCOUNT, QUERY_KEY


def checksum(*cols: Column | str) -> Column:
    """Aggregate ``cols`` into a checksum that changes when a row is added, deleted or updated."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*cols, *map(F.isnull, cols))
    return F.sum(row_hash.cast("decimal(19, 0)"))


def _checksums_by_account_and_day(costing: Costing) -> DataFrame:
    config = costing.config
    start_day = utc_date("start_time")
    ended = with_hold_reason(
        costing.history.filter(has_ended(config)), costing.horizons, config
    )
    eligible = costing.with_billing_day(ended.filter(F.isnull("hold_reason")))
    # Spans don't link a query to its start day's metering if its end date precedes that day.
    day_totals = F.struct("is_metered_day", "day_cloud_credits", "day_billable_credits")
    later_start_totals = F.when(
        start_day > utc_date("end_time"), day_totals.cast("string")
    )
    queries = eligible.groupBy(ACCOUNT, utc_date("end_time").alias("day")).agg(
        F.min(utc_date(F.least(earliest_cost_timestamp(), "end_time"))).alias(
            "first_day"
        ),
        checksum(*QUERY_KEY, *PRICE_COLUMNS, later_start_totals).alias("queries"),
    )
    is_charged = hour_number("start_time") >= first_charged_hour(config)
    billing_rules = (
        is_charged,
        F.lit(config.cloud_services_allowance),
        F.lit(config.time_zone),
    )
    metering = costing.metering.groupBy(ACCOUNT, start_day.alias("day")).agg(
        checksum(*costing.metering.columns, *billing_rules).alias("metering")
    )
    return union_by_name([queries, metering])


def find_changed_dates(
    current: Mapping[str, object], previous: Mapping[str, object]
) -> set[date]:
    """Return the dates whose checksum was changed, added or removed."""
    days = current.keys() | previous.keys()
    return {
        date.fromisoformat(day) for day in days if current.get(day) != previous.get(day)
    }


@dataclass(frozen=True)
class InputChecksums:
    """Checksums of a costing's inputs, with ISO date keys for storage in commit metadata.

    Attributes:
        first_days: For each end date, the first day on which one of its queries was running.
        queries: For each end date, a checksum of its eligible queries and their prices.
        metering: For each day, a checksum of its metering rows and the applicable billing rules.
        accounts: For each account, a checksum of its contribution to all of the above.
        zone: The time zone of the billing days.
    """

    first_days: dict[str, str]
    queries: dict[str, str]
    metering: dict[str, str]
    accounts: dict[str, str] = field(default_factory=dict)
    zone: str = "UTC"

    @classmethod
    def of(cls, costing: Costing) -> InputChecksums:
        """Scan the inputs of ``costing`` and compute their checksums."""
        checksums = stored(_checksums_by_account_and_day(costing))
        daily_aggs = F.min("first_day"), F.sum("queries"), F.sum("metering")
        day_rows = collect_bounded(checksums.groupBy("day").agg(*daily_aggs))
        account_rows = collect_bounded(
            checksums.groupBy(ACCOUNT).agg(checksum(*checksums.columns))
        )

        def column_to_dict(rows: list[tuple], index: int) -> dict[str, str]:
            return {
                str(row[0]): str(row[index]) for row in rows if row[index] is not None
            }

        by_day = (column_to_dict(day_rows, index) for index in (1, 2, 3))
        return cls(*by_day, column_to_dict(account_rows, 1), costing.config.time_zone)

    @property
    def spans(self) -> DaySpans:
        """The date range covered by the queries of each end date."""
        return DaySpans.from_note(self.first_days)

    def days_changed_since(self, previous: InputChecksums) -> set[date]:
        """Return the end dates whose costs may have changed since ``previous``."""
        end_days = find_changed_dates(self.queries, previous.queries)
        # Adding or removing a query changes the cost allocation of every hour that it ran in.
        covered_days = self.spans.days_covered(end_days) | previous.spans.days_covered(
            end_days
        )
        metered_days = overlapping_days(
            find_changed_dates(self.metering, previous.metering), self.zone
        )
        return end_days | self.spans.end_days(covered_days | metered_days)

    def accounts_changed_since(self, previous: InputChecksums) -> set[str]:
        """Return the accounts whose costs may have changed since ``previous``."""
        return {
            account for account, _ in self.accounts.items() ^ previous.accounts.items()
        }
