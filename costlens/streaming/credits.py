"""Attribute compute credits incrementally from the history and metering streams."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.config import CostingConfig
from costlens.functions.history import (
    execution_start,
    is_finished,
    ran_on_known_warehouse,
)
from costlens.functions.times import date_range, on_days, utc_date
from costlens.operators.bounded import (
    collect_distinct_dates,
    collect_max_timestamps,
    small_table,
)
from costlens.operators.joins import union_by_name
from costlens.plans.allocation import with_charged_hours, with_compute_credits
from costlens.plans.spans import DaySpans, summarise_end_days
from costlens.sources.schemas import (
    ACCOUNT,
    DOUBLE,
    LONG,
    METERING,
    QUERY_KEY,
    STRING,
    TIMESTAMP,
    build_schema,
)
from costlens.streaming.job import StreamJob, append_new_queries

_ENDED_QUERY_FIELDS = {**dict.fromkeys(QUERY_KEY, STRING), "end_time": TIMESTAMP}
_QUERY_SCHEMA = build_schema(
    **_ENDED_QUERY_FIELDS, warehouse_id=LONG, execution_start_time=TIMESTAMP
)
_CREDIT_SCHEMA = build_schema(
    **_ENDED_QUERY_FIELDS, metered_hours=LONG, compute_credits=DOUBLE
)
_WATERMARK_SCHEMA = build_schema(account_locator=STRING, horizon=TIMESTAMP)


@dataclass
class _IngestionProgress:
    """Tracks ingested time ranges. Each update returns the days whose allocation it can affect.

    Attributes:
        spans: The earliest execution start date for each query end date.
        horizons: Each account's metering watermark: the end of its last metered hour.
        as_of: The cutoff date. Only queries that ended before it were charged.
    """

    spans: DaySpans
    horizons: dict[str, datetime]
    as_of: date

    @classmethod
    def from_note(cls, metadata: Mapping[str, Any]) -> _IngestionProgress:
        if not metadata:
            return cls(DaySpans(), {}, date.min)
        return cls(
            DaySpans.from_note(metadata["spans"]),
            {
                account: datetime.fromisoformat(watermark)
                for account, watermark in metadata["horizons"].items()
            },
            date.fromisoformat(metadata["as_of"]),
        )

    def to_note(self) -> dict[str, Any]:
        watermarks = {
            account: watermark.isoformat()
            for account, watermark in self.horizons.items()
        }
        return {
            "spans": self.spans.to_note(),
            "horizons": watermarks,
            "as_of": str(self.as_of),
        }

    def add_queries(self, queries_df: DataFrame) -> set[date]:
        new_spans = summarise_end_days(queries_df, F.col("execution_start_time"))
        self.spans.add(new_spans)
        return self.spans.days_covered(end_day for end_day, _ in new_spans)

    def add_metering(self, metering: DataFrame) -> set[date]:
        # Advancing a watermark releases pending queries, which also changes the allocation of
        # every earlier hour they ran in.
        released_days = set()
        for account, watermark in collect_max_timestamps(
            metering, ACCOUNT, "end_time"
        ).items():
            previous_watermark = self.horizons.get(account, watermark)
            if previous_watermark < watermark:
                released_days.update(
                    date_range(previous_watermark.date(), watermark.date())
                )
            self.horizons[account] = max(previous_watermark, watermark)
        return self.spans.days_covered(released_days) | collect_distinct_dates(
            metering, utc_date("start_time")
        )

    def move_to(self, as_of: date) -> set[date]:
        earlier, later = sorted([self.as_of, as_of])
        self.as_of = as_of
        affected_end_days = [
            end_day for end_day in self.spans.first_days if earlier <= end_day < later
        ]
        return self.spans.days_covered(affected_end_days)


class ComputeCredits(StreamJob):
    """Maintains compute credits for every query with a metered hour, whichever stream is ahead.

    A late query or metering row changes the allocation of its hours. Every day on which a query
    from those hours could have ended is then recomputed, using all days that its queries ran on.
    Queries that end on or after ``as_of`` stay pending until a batch runs with a later ``as_of``.
    """

    def __init__(self, spark: SparkSession, path: str, config: CostingConfig) -> None:
        super().__init__(spark, path, config)
        self.queries = self.table("queries", _QUERY_SCHEMA, "end_time")
        self.metering = self.table(
            "metering", METERING.schema, "start_time", monthly=True
        )
        self.result = self.table("credits", _CREDIT_SCHEMA, "end_time")

    def prepare(self, history: DataFrame, metering: DataFrame) -> DataFrame:
        queries_df = (
            history.withColumn("execution_start_time", execution_start())
            .filter(ran_on_known_warehouse() & is_finished())
            .select(*_QUERY_SCHEMA.names)
        )
        return union_by_name([queries_df, metering])

    def absorb(self, batch_df: DataFrame, batch_label: str) -> None:
        if self.result.holds(batch_label):
            return
        is_query = F.col("query_id").isNotNull()
        append_new_queries(self.queries, batch_df.filter(is_query), batch_label)
        self.metering.append(batch_df.filter(~is_query), batch_label)

        progress = _IngestionProgress.from_note(self.result.commit.note)
        affected_days = progress.move_to(self.config.as_of)
        affected_days |= progress.add_queries(self.queries.last_batch())
        affected_days |= progress.add_metering(self.metering.last_batch())
        end_days = progress.spans.end_days(affected_days)
        self.result.replace(
            end_days,
            self._credits(progress, end_days),
            batch_label,
            **progress.to_note(),
        )

    def read(self) -> DataFrame:
        return super().read().drop("end_time")

    def _credits(self, progress: _IngestionProgress, end_days: set[date]) -> DataFrame:
        execution_days = progress.spans.days_covered(end_days)
        overlapping_df = self.queries.read(progress.spans.end_days(execution_days))
        watermarks_df = small_table(
            self.spark, progress.horizons.items(), _WATERMARK_SCHEMA
        )
        charged_df = with_charged_hours(
            overlapping_df.withColumn("ran_on_warehouse", F.lit(True)),
            F.broadcast(watermarks_df),
            self.config,
        )
        metering = self.metering.read(execution_days).filter(
            on_days("start_time", execution_days)
        )
        return with_compute_credits(charged_df, metering).filter(
            F.col("metered_hours").isNotNull() & on_days("end_time", end_days)
        )
