"""Command-line interface: ``python -m costlens COMMAND``. Dates and times are UTC unless stated."""

from __future__ import annotations

import argparse
import inspect
import uuid
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.catalog import REPORTS, run_report
from costlens.config import CostingConfig, today
from costlens.loads.accounts import load_accounts, load_sources
from costlens.loads.concurrent import Loader
from costlens.loads.feed import ChangeFeed
from costlens.loads.incremental import get_distinct_accounts, load_increment
from costlens.loads.ledger import close_months, open_ledger
from costlens.loads.manifest import ManifestedFolders
from costlens.loads.mart import DailyCosts, appended_days
from costlens.loads.readmit import readmit
from costlens.loads.replay import ScheduledLoad
from costlens.loads.restate import backfill, upsert
from costlens.loads.retention import expire
from costlens.loads.store import CostStore
from costlens.loads.upkeep import compact
from costlens.plans.costing import Costing
from costlens.plans.local_days import COMPARED_ZONES
from costlens.session import build_session
from costlens.sinks.batch_table import FILE_BYTES
from costlens.sources.accounts import (
    HistoryFolders,
    HistoryTables,
    select_accounts,
    session_catalog,
)
from costlens.sources.bucketed import BucketedHistory
from costlens.sources.schemas import HISTORY, METERING
from costlens.sources.screening import SCREENED_HISTORY
from costlens.sources.tables import (
    BillingInputs,
    SomeAccounts,
    read_rate_sheet,
    read_table,
)
from costlens.streaming.billing import BillableCloudServices, CreditAlerts
from costlens.streaming.credits import ComputeCredits
from costlens.streaming.intake import FileIngestor
from costlens.streaming.job import read_parquet_stream
from costlens.streaming.landing import HistoryLandingJob, ingest_and_load
from costlens.streaming.release import MeteredQueryJob
from costlens.streaming.usage import HourlyRuntime, UserActivity

# Maps each streaming job name to its class and source tables.
STREAMS = {
    "history_landing": (HistoryLandingJob, [HISTORY]),
    "hourly_runtime": (HourlyRuntime, [HISTORY]),
    "user_activity": (UserActivity, [HISTORY]),
    "billable_cloud_services": (BillableCloudServices, [METERING]),
    "credit_alerts": (CreditAlerts, [METERING]),
    "compute_credits": (ComputeCredits, [HISTORY, METERING]),
    "query_release": (MeteredQueryJob, [HISTORY, METERING]),
}
_MAX_DISPLAY_ROWS = 50

Arguments = argparse.Namespace


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _get_cost_store(spark: SparkSession, args: Arguments) -> CostStore:
    return CostStore(spark, args.target, args.view)


def _get_bucketed_history(
    spark: SparkSession, path: str, num_buckets: int | None = None
) -> BucketedHistory:
    table_name = f"history_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
    return BucketedHistory(spark, path, table_name, num_buckets)


def _resolve_accounts(spark: SparkSession, args: Arguments) -> tuple[str, ...]:
    """Resolve the requested accounts to their names in the rate sheet."""
    return tuple(
        select_accounts(
            args.accounts, get_distinct_accounts(read_rate_sheet(spark, args.data))
        )
    )


def _resolve_account_filter(
    spark: SparkSession, args: Arguments
) -> tuple[str, ...] | None:
    """Return the resolved account names, or None if ``ALL`` was requested."""
    return (
        None
        if args.accounts.strip().upper() == "ALL"
        else _resolve_accounts(spark, args)
    )


def _cmd_report(spark: SparkSession, config: CostingConfig, args: Arguments) -> None:
    """Run a report and show its first rows or write the full result."""
    prior_loads = [ScheduledLoad(ts.date(), ts) for ts in sorted(args.loaded_at)]
    schedule = [*prior_loads, ScheduledLoad(config.as_of)]
    accounts = _resolve_account_filter(spark, args)
    data = args.data if accounts is None else SomeAccounts(args.data, accounts)
    result = run_report(
        args.name, spark, data, config=config, schedule=schedule, zones=args.zones
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _cmd_load(spark: SparkSession, config: CostingConfig, args: Arguments) -> None:
    """Append queries newer than each account's high watermark."""
    store = _get_cost_store(spark, args)
    selector = args.accounts
    table_spec = SCREENED_HISTORY if args.screen else HISTORY
    if args.screen and (args.arrivals or args.bucketed or args.loader):
        raise SystemExit("--screen does not go with --arrivals, --bucketed or --loader")
    if args.sources:
        folders = HistoryFolders(spark, args.sources, table_spec)
        summary = load_accounts(selector, folders, args.data, store, config)
    elif args.manifested:
        folders = ManifestedFolders(store, args.manifested, table_spec)
        summary = load_accounts(selector, folders, args.data, store, config)
    elif args.table:
        tables = HistoryTables(spark, args.table, config, table_spec)
        summary = load_accounts(
            selector, tables, args.data, store, config, session_catalog(spark)
        )
    elif args.bucketed:
        history = _get_bucketed_history(spark, args.bucketed)
        summary = load_sources(
            _resolve_accounts(spark, args), history, args.data, store, config
        )
    elif args.loader:
        loader = Loader(args.loader, store, _resolve_accounts(spark, args), config)
        summary = loader.commit(loader.write(BillingInputs.read(spark, args.data)))
    elif args.arrivals:
        if _resolve_account_filter(spark, args) is not None:
            raise SystemExit("--arrivals loads all accounts")
        history = read_parquet_stream(spark, args.arrivals, HISTORY)
        summary = ingest_and_load(history, args.data, store, config)
    else:
        accounts = _resolve_account_filter(spark, args)
        inputs = BillingInputs.read(
            spark, args.data, read_table(spark, args.data, table_spec)
        )
        summary = load_increment(inputs.only(accounts), store, config, accounts)
    _show(summary)
    if failed_count := summary.filter(F.col("status") == "failed").count():
        raise SystemExit(
            f"{failed_count} of the accounts failed; the others were loaded"
        )


def _cmd_bucket(spark: SparkSession, config: CostingConfig, args: Arguments) -> None:
    """Ingest new history files into a bucketed table for later loads."""
    history = _get_bucketed_history(spark, args.target, args.buckets)
    history.catch_up(read_parquet_stream(spark, HISTORY.path_in(args.data), HISTORY))


def _cmd_follow(spark: SparkSession, config: CostingConfig, args: Arguments) -> None:
    """Recompute costs affected by new data and publish them to the change feed."""
    _show(
        ChangeFeed(_get_cost_store(spark, args)).advance(
            BillingInputs.read(spark, args.data), config
        )
    )


def _cmd_expire(spark: SparkSession, config: CostingConfig, args: Arguments) -> None:
    """Roll up expired queries into monthly totals and list the directories safe to delete."""
    print(*expire(_get_cost_store(spark, args), config.as_of, args.keep_days), sep="\n")


def _cmd_daily(spark: SparkSession, config: CostingConfig, args: Arguments) -> None:
    """Refresh daily totals for the days affected by the last load, or for a date range."""
    if not args.view:
        raise SystemExit("daily reads the stored table by its --view name")
    store = _get_cost_store(spark, args)
    mart = DailyCosts(spark, f"{store.path}/daily", store.name)
    if args.days:
        mart.refresh_range(*args.days, store.enriched.commit.number)
    else:
        mart.refresh(appended_days(store), store.enriched.commit.number)
    _show(mart.table.last_batch())


def _cmd_upsert(spark: SparkSession, config: CostingConfig, args: Arguments) -> None:
    """Insert, update and delete stored rows to match the inputs."""
    costing = Costing.read(spark, args.data, config)
    _show(
        upsert(
            costing, _get_cost_store(spark, args), _resolve_account_filter(spark, args)
        )
    )


def _cmd_backfill(spark: SparkSession, config: CostingConfig, args: Arguments) -> None:
    """Recompute costs for stored queries that ended within a date range."""
    costing = Costing.read(spark, args.data, config)
    _show(
        backfill(
            costing,
            _get_cost_store(spark, args),
            args.start,
            args.end,
            _resolve_account_filter(spark, args),
        )
    )


def _cmd_readmit(spark: SparkSession, config: CostingConfig, args: Arguments) -> None:
    """Reprocess rejected queries that have been corrected and recompute the days they ran on."""
    history = read_table(spark, args.data, SCREENED_HISTORY)
    _show(
        readmit(
            BillingInputs.read(spark, args.data, history),
            _get_cost_store(spark, args),
            config,
        )
    )


def _cmd_compact(spark: SparkSession, config: CostingConfig, args: Arguments) -> None:
    """Compact the stored table's small files and list the directories safe to delete."""
    print(
        *compact(_get_cost_store(spark, args), args.start, args.end, args.file_bytes),
        sep="\n",
    )


def _cmd_close(spark: SparkSession, config: CostingConfig, args: Arguments) -> None:
    """Post team charges and adjustments for completed months to a ledger."""
    ledger = open_ledger(spark, args.target, args.view)
    close_months(Costing.read(spark, args.data, config), ledger)
    _show(ledger.last_batch())


def _cmd_export(spark: SparkSession, config: CostingConfig, args: Arguments) -> None:
    """Export the stored enriched table as plain Parquet files for other tools."""
    CostStore(spark, args.target).read().write.parquet(args.output)


def _cmd_stream(spark: SparkSession, config: CostingConfig, args: Arguments) -> None:
    """Process newly arrived files with a streaming job and update its table."""
    job_class, tables = STREAMS[args.name]
    job = job_class(spark, args.target, config)
    input_streams, rejected_count = [], 0
    for table in tables:
        source_dir = table.path_in(args.data)
        if args.screen:
            table_spec = SCREENED_HISTORY if table is HISTORY else table
            ingestor = FileIngestor(
                spark, f"{args.target}/intake/{table.name}", table_spec, config
            )
            ingestor.take_in(source_dir)
            rejected_count += ingestor.refused(source_dir).count()
            input_streams.append(ingestor.arrivals())
        else:
            input_streams.append(read_parquet_stream(spark, source_dir, table))
    job.catch_up(*input_streams, compact=args.compact)
    _show(job.read())
    if rejected_count:
        raise SystemExit(
            f"{rejected_count} of the files were refused; the others were taken in"
        )


def _format_report_list() -> str:
    summaries = {
        name: inspect.getdoc(report).splitlines()[0] for name, report in REPORTS.items()
    }
    return "reports:\n" + "\n".join(
        f"  {name}\n      {text}" for name, text in summaries.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("costlens", description="What each query cost.")
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=today(),
        help="cost the queries that ended before this date (default: today)",
    )
    parser.set_defaults(zone="UTC")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    path_help = {
        "--data": "folder with the input tables",
        "--target": "folder with the stored tables",
        "--output": "new folder for the Parquet files",
    }

    def add_command(
        name: str, handler: Callable[..., None], *required: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for option in required:
            subparser.add_argument(option, required=True, help=path_help[option])
        return subparser

    report_cmd = add_command("report", _cmd_report, "--data")
    report_cmd.epilog = _format_report_list()
    report_cmd.add_argument("name", choices=REPORTS, metavar="NAME")
    report_cmd.add_argument("--output", help=path_help["--output"])
    report_cmd.add_argument(
        "--loaded-at",
        type=datetime.fromisoformat,
        nargs="+",
        default=[],
        help="times of the earlier loads, for the reports that audit a schedule",
    )
    report_cmd.add_argument(
        "--zones",
        nargs="+",
        default=COMPARED_ZONES,
        help="time zones for the local_day reports",
    )

    load_cmd = add_command("load", _cmd_load, "--data", "--target")
    load_mode = load_cmd.add_mutually_exclusive_group()
    load_mode.add_argument(
        "--sources", help="take the history from one folder per account"
    )
    load_mode.add_argument(
        "--manifested", help="the same, opening only new and needed files"
    )
    load_mode.add_argument(
        "--table", help="take the history from this table of each account"
    )
    load_mode.add_argument(
        "--arrivals", help="take the history from the files that arrive here"
    )
    load_mode.add_argument(
        "--bucketed", help="take the history from this target of `bucket`"
    )
    load_mode.add_argument(
        "--loader", help="under this name, load beside other loaders"
    )
    load_cmd.add_argument(
        "--screen", action="store_true", help="set queries with a bad value aside"
    )
    bucket_cmd = add_command("bucket", _cmd_bucket, "--data", "--target")
    bucket_cmd.add_argument("--buckets", type=int, help="how many a new history gets")
    follow_cmd = add_command("follow", _cmd_follow, "--data", "--target")
    expire_cmd = add_command("expire", _cmd_expire, "--target")
    expire_cmd.add_argument(
        "--keep-days", type=int, required=True, help="the retention period"
    )
    daily_cmd = add_command("daily", _cmd_daily, "--target")
    daily_cmd.add_argument(
        "--days", type=date.fromisoformat, nargs=2, help="first, and after the last"
    )

    upsert_cmd = add_command("upsert", _cmd_upsert, "--data", "--target")
    backfill_cmd = add_command("backfill", _cmd_backfill, "--data", "--target")
    backfill_cmd.add_argument("start", type=date.fromisoformat, help="first day")
    backfill_cmd.add_argument("end", type=date.fromisoformat, help="day after the last")
    readmit_cmd = add_command("readmit", _cmd_readmit, "--data", "--target")
    compact_cmd = add_command("compact", _cmd_compact, "--target")
    compact_cmd.add_argument(
        "--start", type=date.fromisoformat, default=date.min, help="first day"
    )
    compact_cmd.add_argument(
        "--end", type=date.fromisoformat, default=date.max, help="day after the last"
    )
    compact_cmd.add_argument(
        "--file-bytes", type=int, default=FILE_BYTES, help="size of a merged file"
    )
    close_cmd = add_command("close", _cmd_close, "--data", "--target")
    for cmd in (report_cmd, load_cmd, upsert_cmd, backfill_cmd):
        cmd.add_argument(
            "--accounts", default="ALL", help="names separated by commas, or ALL"
        )
    for cmd in (load_cmd, upsert_cmd, backfill_cmd, readmit_cmd, follow_cmd):
        cmd.add_argument(
            "--zone", default="UTC", help="cost by the days of this time zone"
        )
    for cmd in (
        load_cmd,
        upsert_cmd,
        backfill_cmd,
        readmit_cmd,
        follow_cmd,
        expire_cmd,
        daily_cmd,
        compact_cmd,
        close_cmd,
    ):
        cmd.add_argument(
            "--view", help="keep the table readable under this catalog name"
        )
    add_command("export", _cmd_export, "--target", "--output")
    stream_cmd = add_command("stream", _cmd_stream, "--data", "--target")
    stream_cmd.add_argument("name", choices=STREAMS)
    stream_cmd.add_argument(
        "--compact", action="store_true", help="then merge the job's small files"
    )
    stream_cmd.add_argument(
        "--screen", action="store_true", help="set bad files and values aside"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process's command-line arguments."""
    args = _build_parser().parse_args(argv)
    config = CostingConfig(args.as_of, time_zone=args.zone)
    args.run(SparkSession.getActiveSession() or build_session(), config, args)
