"""Costing configuration: billing rules and the as-of date."""

from __future__ import annotations

import os
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, timedelta

TODAY_ENV_VAR = "COSTLENS_TODAY"


def today() -> date:
    """Return the current UTC date, unless a scheduler overrides it with ``$COSTLENS_TODAY``."""
    override = os.environ.get(TODAY_ENV_VAR)
    return date.fromisoformat(override) if override else datetime.now(UTC).date()


class _DefaultTodayField:
    """Date descriptor that defaults to today on each access, so the default never goes stale."""

    def __get__(self, config: CostingConfig | None, _: type) -> date | None:
        return config and (vars(config)["as_of"] or today())

    def __set__(self, config: CostingConfig, value: date | None) -> None:
        vars(config)["as_of"] = value


@dataclass(frozen=True)
class Service:
    """Labels that identify a billed service in the rate sheet."""

    service_type: str
    usage_type: str


@dataclass(frozen=True)
class CostingConfig:
    """All parameters that determine costs, other than the input tables.

    A rerun with the same ``as_of`` and the same inputs gives the same result.

    Attributes:
        as_of: Queries that ended before midnight on this date are costed. Defaults to today.
        lookback_days: Number of days for which run time is charged, including ``as_of``.
        calendar_start: Earliest date on which a price list can start.
        cloud_services_allowance: Free cloud-services credits as a share of daily compute credits.
        overage_prefix: Prefix of the usage types that apply while the balance is overdrawn.
        compute: Rate sheet labels for warehouse compute.
        cloud_services: Rate sheet labels for cloud services.
        database_suffix: Suffix appended to an account's locator to name its history database.
        log_time_zone: Time zone of the timestamps in the failure log.
        holdout_days: Number of days before ``as_of`` held out of model training for prediction.
        time_zone: Time zone that defines days for cutoffs, pricing and the daily allowance in
            costings and loads. Metered hours, stored end dates and query reports remain in UTC.
    """

    as_of: date = _DefaultTodayField()
    lookback_days: int = 730
    calendar_start: date = date(2018, 1, 1)
    cloud_services_allowance: float = 0.1
    overage_prefix: str = "overage-"
    compute: Service = Service("WAREHOUSE_METERING", "compute")
    cloud_services: Service = Service("CLOUD_SERVICES", "cloud services")
    database_suffix: str = "_OPSDBA"
    log_time_zone: str = "Asia/Kolkata"
    holdout_days: int = 15
    time_zone: str = "UTC"

    def __post_init__(self) -> None:
        if self.lookback_days < 1:
            raise ValueError("lookback_days must be at least 1")
        if self.cloud_services_allowance < 0:
            raise ValueError("cloud_services_allowance must not be negative")

    @property
    def lookback_start(self) -> date:
        """The first day of the lookback window in which run time is charged."""
        return self.as_of - timedelta(days=self.lookback_days - 1)

    @property
    def training_end(self) -> date:
        """The training cutoff: models are trained on queries that started before this date."""
        return self.as_of - timedelta(days=self.holdout_days)

    def on(self, as_of: date) -> CostingConfig:
        """Return a copy of this configuration with the given ``as_of`` date."""
        return replace(self, as_of=as_of)


# Used by reports that are called without an explicit configuration.
DEFAULT_CONFIG = CostingConfig()
