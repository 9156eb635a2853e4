"""Tracking of the dates affected by a change, for incremental recomputation.

A query's cost depends on the days it spans and on the other queries on those days. The earliest
start date per end date is therefore enough to recompute exact costs for just the affected days.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions.times import date_range, utc_date
from costlens.operators.bounded import collect_bounded


def summarise_end_days(queries: DataFrame, span_start: Column) -> list[tuple]:
    """Collect the earliest start date for each end date in ``queries``."""
    earliest_start = F.min(utc_date(F.least(span_start, "end_time")))
    return collect_bounded(queries.groupBy(utc_date("end_time")).agg(earliest_start))


class DaySpans:
    """Maps each end date to the earliest date on which a query ending that day was active.

    Attributes:
        later_starts: ``(end date, start date)`` pairs for queries whose recorded end date precedes
            their start date. These queries are still billed on their start date.
    """

    def __init__(
        self,
        spans: Iterable[tuple[date, date]] = (),
        later_starts: Iterable[tuple[date, date]] = (),
    ) -> None:
        self.first_days: dict[date, date] = {}
        self.later_starts = set(later_starts)
        self.add(spans)

    @classmethod
    def of(cls, queries: DataFrame, span_start: Column) -> DaySpans:
        """Build spans from ``queries``, each of which affects costs from ``span_start`` onwards."""
        grouped = queries.groupBy(
            utc_date("end_time"), utc_date(F.greatest("start_time", "end_time"))
        )
        rows = collect_bounded(
            grouped.agg(F.min(utc_date(F.least(span_start, "end_time"))))
        )
        later_starts = ((end, last) for end, last, _ in rows if last > end)
        return cls(((end, start) for end, _, start in rows), later_starts)

    def __or__(self, other: DaySpans) -> DaySpans:
        spans = [*self.first_days.items(), *other.first_days.items()]
        return DaySpans(spans, self.later_starts | other.later_starts)

    def through(self, max_end: date) -> DaySpans:
        """Return the spans that end on or before ``max_end``."""
        groups = self.first_days.items(), self.later_starts
        return DaySpans(
            *([pair for pair in pairs if pair[0] <= max_end] for pairs in groups)
        )

    @classmethod
    def from_note(cls, metadata: Mapping[str, str]) -> DaySpans:
        """Deserialise spans from the commit metadata produced by :meth:`to_note`."""
        return cls(tuple(map(date.fromisoformat, span)) for span in metadata.items())

    def to_note(self) -> dict[str, str]:
        """Serialise ``first_days`` to ISO date strings for use as commit metadata."""
        return {str(end): str(start) for end, start in self.first_days.items()}

    def add(self, spans: Iterable[tuple[date, date]]) -> None:
        """Merge in ``(end date, start date)`` pairs, keeping the earliest start per end date."""
        for end, start in spans:
            self.first_days[end] = min(start, self.first_days.get(end, start))

    def days_covered(self, end_dates: Iterable[date]) -> set[date]:
        """Return the dates on which queries ending on ``end_dates`` may have been active."""
        matched_ends = self.first_days.keys() & end_dates
        return {
            day for end in matched_ends for day in date_range(self.first_days[end], end)
        }

    def days_billed(self, end_dates: Collection[date]) -> set[date]:
        """Return the dates whose metering affects queries ending on ``end_dates``."""
        start_dates = {start for end, start in self.later_starts if end in end_dates}
        return self.days_covered(end_dates) | start_dates

    def end_days(self, covered_dates: set[date]) -> set[date]:
        """Return the end dates of queries that started or were active on ``covered_dates``."""
        return {end for end, start in self.later_starts if start in covered_dates} | {
            end
            for end, start in self.first_days.items()
            if not covered_dates.isdisjoint(date_range(start, end))
        }
