"""Test rate sheet gap filling and the choice between regular and overage prices."""

import pytest

from costlens import CostingConfig
from costlens.plans.prices import price_list
from costlens.sources.schemas import BALANCES, RATE_SHEET
from tests.building import make_balance, day, make_dataframe, make_price
from tests.comparing import to_sorted_tuples

CONFIG = CostingConfig(as_of=day("01-05"))
REGULAR_AND_OVERAGE_PRICES = [
    make_price("01-01", "compute", 2),
    make_price("01-04", "overage-compute", 3),
]

# Each case is (published prices, balances, expected daily rates through January 5).
CASES = {
    "gaps take the last price, and prices after as_of do not count": (
        [
            make_price("01-01", "compute", 1),
            make_price("01-04", "compute", 4),
            make_price("01-06", "compute", 6),
        ],
        [],
        [1, 1, 1, 4, 4],
    ),
    "a price from before the first balance never seeds the range": (
        [make_price("01-01", "compute", 1), make_price("01-04", "compute", 4)],
        [make_balance("01-02", 5)],
        [4, 4, 4, 4],
    ),
    "the highest of a day's prices counts": (
        [make_price("01-05", "compute", rate) for rate in (1, None, 5, 5)],
        [],
        [5],
    ),
    "without balances nothing is in overage": (
        REGULAR_AND_OVERAGE_PRICES,
        [],
        [2, 2, 2, 2, 2],
    ),
    "zero is not overdrawn, and unknown days take the latest state": (
        REGULAR_AND_OVERAGE_PRICES,
        [
            make_balance("01-01", 0),
            make_balance("01-03", None),
            make_balance("01-04", 1),
            make_balance("01-05", -1),
        ],
        [2, 3, 3, 2, 3],
    ),
    "the newest contract decides, and one without a number is newest": (
        REGULAR_AND_OVERAGE_PRICES,
        [
            *(make_balance("01-01", -1, None), make_balance("01-01", 1, 9)),
            *(make_balance("01-02", -1, 1), make_balance("01-02", 1, 2)),
        ],
        [3, 2, 2, 2, 2],
    ),
    "an unknown latest balance is not overdrawn": (
        REGULAR_AND_OVERAGE_PRICES,
        [
            make_balance("01-01", -1),
            make_balance("01-02", None),
            make_balance("01-06", -1),
        ],
        [3, 2, 2, 2, 2],
    ),
    "a lone overage price applies even in credit": (
        REGULAR_AND_OVERAGE_PRICES[1:],
        [make_balance("01-01", 1)],
        [3, 3],
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_daily_rate(spark, case):
    published_prices, balances, expected_rates = CASES[case]
    rate_sheet = make_dataframe(spark, RATE_SHEET, published_prices)
    prices = price_list(rate_sheet, make_dataframe(spark, BALANCES, balances), CONFIG)
    days = range(6 - len(expected_rates), 6)
    assert to_sorted_tuples(
        prices, "date", "usage_type", "effective_rate", "is_latest_rate"
    ) == [
        (day(f"01-0{day_number}"), "compute", rate, day_number == 5)
        for day_number, rate in zip(days, expected_rates)
    ]


def test_price_list_excludes_dates_before_calendar_start(spark):
    config = CostingConfig(as_of=day("01-05"), calendar_start=day("01-03"))
    prices = price_list(
        make_dataframe(spark, RATE_SHEET, REGULAR_AND_OVERAGE_PRICES),
        make_dataframe(spark, BALANCES, []),
        config,
    )
    assert to_sorted_tuples(prices, "date") == [
        (day("01-03"),),
        (day("01-04"),),
        (day("01-05"),),
    ]
