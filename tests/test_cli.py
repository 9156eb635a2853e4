"""In-process tests for the command-line interface."""

from pathlib import Path

import pytest

from costlens import CostStore
from costlens.catalog import REPORTS
from costlens.cli import main
from costlens.plans.enriched import COST_COLUMNS
from costlens.sources.schemas import ACCOUNT, HISTORY
from costlens.streaming.landing import HistoryLandingJob
from tests import example
from tests.building import make_dataframe, write
from tests.comparing import assert_rows

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    main(["--as-of", str(example.CONFIG.as_of), *map(str, args)])


@pytest.fixture
def data(tmp_path):
    return "--data", example.write_tables(tmp_path / "tables")


def test_help_lists_every_report(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    assert REPORTS.keys() <= set(capsys.readouterr().out.split())


def test_report_writes_all_rows(spark, data, tmp_path):
    run("report", "balance_overage", *data, "--output", tmp_path / "out")
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")), [(False,), (True,)], "is_in_overage"
    )


def test_loaded_costs_can_be_exported(spark, data, tmp_path):
    run("load", *data, "--target", tmp_path / "costs")
    run("export", "--target", tmp_path / "costs", "--output", tmp_path / "out")
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")),
        example.EXPECTED_COSTS,
        "query_id",
        *COST_COLUMNS,
    )


def test_load_exits_with_error_when_an_account_fails(data, tmp_path):
    with pytest.raises(SystemExit, match="1 of the accounts failed"):
        run(
            "load",
            *data,
            "--target",
            tmp_path / "costs",
            "--sources",
            tmp_path / "nowhere",
        )


def test_discovers_and_reads_accounts_from_session_catalog(spark, data, tmp_path):
    for database in ("A_OPSDBA", "B_OPSDBA", "SALES"):
        spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path / database}'")
    make_dataframe(spark, HISTORY, example.QUERIES).drop(ACCOUNT).write.saveAsTable(
        "A_OPSDBA.history"
    )
    with pytest.raises(SystemExit, match="1 of the accounts failed"):
        run("load", *data, "--target", tmp_path / "costs", "--table", "history")
    runs_df = CostStore(spark, str(tmp_path / "costs")).runs.read()
    assert_rows(
        runs_df,
        [("A", 6, "completed"), ("B", 0, "failed")],
        ACCOUNT,
        "rows_loaded",
        "status",
    )


def test_stream_processes_available_data(data, tmp_path, capsys):
    run("stream", "credit_alerts", *data, "--target", tmp_path / "alerts", "--compact")
    assert "10.0" in capsys.readouterr().out


@pytest.mark.parametrize("way", ["--manifested", "--bucketed", "--loader"])
def test_all_load_modes_store_the_same_costs(store, data, tmp_path, way):
    history_dir = tmp_path / "history"
    if way == "--bucketed":
        run("bucket", *data, "--target", history_dir, "--buckets", 2)
    else:
        write(history_dir / f"{ACCOUNT}=A" / "rows.parquet", HISTORY, example.QUERIES)
    validation_args = ["--screen"] if way == "--manifested" else []
    run("load", *data, "--target", store.path, way, history_dir, *validation_args)
    store.enriched.refresh()
    assert_rows(store.read(), example.EXPECTED_COSTS, "query_id", *COST_COLUMNS)


def test_follow_daily_and_expire_publish_named_views(spark, data, tmp_path):
    target_args = "--target", tmp_path / "costs", "--view", "followed"
    run("follow", *data, *target_args)
    run("daily", *target_args)
    run("expire", *target_args, "--keep-days", 1)
    assert spark.table("followed_changes").count() == 6
    assert_rows(
        spark.table("followed_daily"), [(4, 14.8), (2, 5.35)], "queries", "query_cost"
    )
    assert_rows(spark.table("followed_expired"), [(4, 14.8)], "queries", "query_cost")
    assert_rows(spark.table("followed"), [("q5",), ("q6",)], "query_id")


def test_validated_stream_skips_and_reports_corrupt_file(spark, data, tmp_path):
    # Add a synthetic corrupt file.
    Path(HISTORY.path_in(data[1]), "junk.parquet").write_text("no table")
    with pytest.raises(SystemExit, match="1 of the files"):
        run(
            "stream", "history_landing", *data, "--target", tmp_path / "job", "--screen"
        )
    landed_df = HistoryLandingJob(spark, str(tmp_path / "job"), example.CONFIG).read()
    assert_rows(
        landed_df, list({(row["query_id"],) for row in example.QUERIES}), "query_id"
    )
