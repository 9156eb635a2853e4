"""Test cost estimates for pending queries against hand-calculated results."""

from costlens import Costing, CostingConfig
from costlens.reports.provisional import estimate_pending_costs
from tests.building import (
    make_billing_inputs,
    day,
    make_flat_prices,
    make_metering_row,
    make_price,
    make_query,
)
from tests.comparing import assert_rows


def test_pending_cost_is_estimated_from_most_similar_costed_queries(spark):
    history = [
        make_query("known", "01-01 10:00", "01-01 10:10"),
        make_query("also known", "01-01 10:00", "01-01 10:10", warehouse_id=2),
        make_query(
            "large",
            "01-01 10:00",
            "01-01 10:20",
            warehouse_id=3,
            warehouse_size="Large",
        ),
        make_query("unmetered yet", "01-01 12:00", "01-01 12:10"),
        make_query("elsewhere", "01-02 12:00", "01-02 12:10", warehouse_id=4),
        make_query("resized", "01-09 12:00", "01-09 12:10", warehouse_size="Medium"),
        make_query("stranger", "01-02 12:00", "01-02 12:10", account_locator="B"),
        make_query("no time", "01-02 12:00", "01-02 12:00"),
    ]
    metering = [
        make_metering_row("01-01 10:00", credits, warehouse_id=warehouse_id)
        for warehouse_id, credits in ((1, 1), (2, 3), (3, 16))
    ]
    prices = [*make_flat_prices(), make_price("01-02", "compute", 3)]
    inputs = make_billing_inputs(spark, history * 2, metering, prices)
    assert_rows(
        estimate_pending_costs(Costing.of(inputs, CostingConfig(day("01-02")))),
        [
            ("unmetered yet", "warehouse", 1.0, 2.0),
            ("elsewhere", "size", 2.0, 6.0),
            ("resized", "account", 5.0, 15.0),
            ("stranger", "none", None, None),
        ],
        "query_id",
        "basis",
        "estimated_credits",
        "estimated_cost",
    )
