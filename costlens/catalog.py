"""Registry of reports by name. Each report takes a session and the input table directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from costlens.audits import coverage, inputs, loading, reconciliation
from costlens.models import forecast, runtime, teams, workloads
from costlens.plans import (
    allocation,
    cents,
    costing,
    local_days,
    metering,
    prices,
    steps,
)
from costlens.reports import (
    billing,
    chargeback,
    efficiency,
    estimates,
    lineage,
    provisional,
    spend,
    spikes,
    waste,
)
from costlens.sources import accounts
from costlens.sources.tables import DataLocation
from costlens.warehouses import (
    activity,
    avoidable,
    consolidation,
    credits,
    inventory,
    queues,
    rightsizing,
    suspension,
)

REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report
    for report in (
        accounts.discover_accounts,
        prices.balance_overage,
        prices.filled_rate_sheet,
        prices.daily_rates,
        metering.billable_cloud_services,
        metering.warehouse_hour_cost,
        allocation.query_hour_slices,
        costing.compute_cost,
        costing.cost_per_query,
        costing.query_history_enriched,
        costing.enriched_by_start_time,
        local_days.local_day_costing,
        local_days.local_day_credits,
        cents.cent_exact_bill,
        cents.cent_exact_cloud_services,
        cents.cent_exact_query_totals,
        cents.role_invoices,
        provisional.provisional_query_cost,
        steps.price_candidates,
        steps.query_timing,
        steps.eligible_queries,
        steps.priced_slices,
        steps.cloud_services_shares,
        inputs.history_validation,
        inputs.billing_input_checks,
        coverage.metering_horizon,
        coverage.uncosted_queries,
        coverage.metering_gaps,
        reconciliation.compute_reconciliation,
        reconciliation.cloud_services_reconciliation,
        reconciliation.midnight_repricing,
        loading.split_hour_double_billing,
        loading.late_arrival_losses,
        loading.load_cost_drift,
        chargeback.user_role_chargeback,
        chargeback.team_tag_chargeback,
        chargeback.cost_rollup,
        chargeback.idle_loaded_chargeback,
        billing.monthly_account_statement,
        billing.rate_change_periods,
        billing.overage_premium,
        billing.weekly_cost_drivers,
        billing.balance_runway,
        spend.rolling_daily_spend,
        spend.session_cost,
        spend.top_costly_queries,
        spend.cost_concentration,
        spend.query_pattern_cost,
        spikes.cost_spike_causes,
        lineage.upstream_table_cost,
        lineage.table_consumer_chargeback,
        lineage.unread_table_cost,
        waste.failed_query_cost,
        waste.retry_chain_cost,
        waste.repeated_query_cost,
        efficiency.spill_cost,
        efficiency.scan_efficiency_cost,
        efficiency.data_transfer_totals,
        efficiency.release_regressions,
        estimates.approx_cost_percentiles,
        estimates.approx_active_users,
        estimates.approx_heavy_statements,
        estimates.cost_weighted_sample,
        activity.warehouse_utilization,
        activity.peak_concurrency,
        activity.warehouse_idle_gaps,
        avoidable.avoidable_compute_credits,
        suspension.suspend_delay_costs,
        queues.wait_time_breakdown,
        queues.queue_blame,
        credits.hourly_credit_calendar,
        credits.credit_anomalies,
        inventory.warehouse_size_periods,
        inventory.shared_warehouse_groups,
        rightsizing.warehouse_rightsizing,
        consolidation.warehouse_consolidation,
        workloads.workload_clusters,
        runtime.runtime_model,
        forecast.credit_forecast,
        teams.untagged_team_prediction,
    )
}


def run_report(
    name: str, spark: SparkSession, data_dir: DataLocation, **options: object
) -> DataFrame:
    """Run the report ``name``, passing only the ``options`` that its signature accepts."""
    report = REPORTS[name]
    accepted_keys = inspect.signature(report).parameters.keys() & options.keys()
    return report(spark, data_dir, **{key: options[key] for key in accepted_keys})
