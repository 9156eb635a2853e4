"""Check that reports match their SQL definitions and use scalable physical plans."""

import pytest

from costlens.catalog import REPORTS
from costlens.definitions import get_definition_names, get_sql_definition
from tests.comparing import assert_tables_equal, physical_plan, records, run_sql

pytestmark = pytest.mark.usefixtures("reuse_prices")

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


@pytest.mark.parametrize("name", sorted(REPORTS.keys() & get_definition_names()))
def test_report_matches_its_definition(spark, awkward_dir, name):
    result = REPORTS[name](spark, awkward_dir)
    expected = run_sql(get_sql_definition(name), awkward_dir)
    assert expected.num_rows > 0
    assert_tables_equal(result, expected)
    plan = physical_plan(result)
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []


def test_enriched_history_can_be_sorted_by_start_time(spark, awkward_dir):
    result = REPORTS["enriched_by_start_time"](spark, awkward_dir).toArrow()
    start_times = [row["start_time"] for row in records(result)]
    assert start_times == sorted(start_times)
    assert_tables_equal(
        result, run_sql(get_sql_definition("query_history_enriched"), awkward_dir)
    )
