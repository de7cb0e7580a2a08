"""Worked examples of the lot and portfolio values displayed on the site."""

import pytest

from closebook.models.price_fact import build_price_fact
from closebook.operators.metering import collect_metrics
from closebook.operators.scratch import materialize
from closebook.site.lots import Valuation, with_opening_price
from closebook.site.missing_prices import compute_missing_price_impact
from closebook.site.portfolios import compute_daily_values
from tests.builders import (
    day,
    make_input_df,
    make_lot,
    night,
    split,
    staged_history,
    staged_splits,
    make_trade,
)
from tests.comparison import collect_rows


@pytest.fixture(scope="module")
def fact(spark):
    """Build a price fact where A splits 10-for-1 on day 5 and has a null price on day 6; B has no day 9 row."""
    close_prices = {
        "A": {2: 100.0, 5: 11.0, 6: None, 9: 12.0},
        "B": {2: 7.0, 5: 7.0, 6: 8.0},
    }
    trades = [
        make_trade(ticker, *quote)
        for ticker, quotes in close_prices.items()
        for quote in quotes.items()
    ]
    splits_df = staged_splits(spark, [split("A", 5, 1, 10)])
    return materialize(
        build_price_fact(staged_history(spark, trades), splits_df, night(9))
    )


@pytest.fixture(scope="module")
def lots(spark):
    lot_rows = [
        make_lot(1, "A", 3, 2),
        make_lot(1, "A", 6, 5),
        make_lot(1, "B", 2, 1),
        make_lot(2, "A", 1, 4),
    ]
    return make_input_df(spark, "portfolio_lots", [*lot_rows, make_lot(3, "A", 10, 1)])


def test_opening_price_uses_latest_row_as_of_open_date_even_if_price_is_null(
    lots, fact
):
    opening_prices_df = with_opening_price(lots.filter("sec_id = 'A'"), fact)
    assert collect_rows(
        opening_prices_df, "open_date", "match_kind", "opening_price", "opening_factor"
    ) == [
        (day(1), "none", None, None),
        (day(3), "earlier", 100, 1),
        (day(6), "exact", None, 10),
        (day(10), "earlier", 12, 10),
    ]


def test_quantity_is_adjusted_only_for_splits_after_purchase(lots, fact):
    valuation_df = Valuation(fact).open_lots(lots)
    assert collect_rows(
        valuation_df, "sec_id", "open_date", "current_quantity", "position_value"
    ) == [
        ("A", day(1), None, 0),
        ("A", day(3), 20, 240),
        ("A", day(6), 5, 60),
        ("B", day(2), 1, 0),
    ]


def test_lots_can_be_valued_as_of_earlier_date(lots, fact):
    valuation_df = Valuation(fact, day(5)).open_lots(lots.filter("portfolio_id = 1"))
    assert collect_rows(valuation_df, "sec_id", "position_value") == [
        ("A", 220),
        ("B", 7),
    ]


def test_missing_price_counts_as_zero_in_portfolio_value(lots, fact):
    assert collect_rows(compute_daily_values(lots, fact)) == [
        (1, day(2), 1, 0, 7),
        (1, day(5), 2, 0, 227),
        (1, day(6), 3, 2, 8),
        (1, day(9), 3, 1, 300),
    ]


def test_each_portfolio_is_aggregated_by_single_task_without_broadcasts(
    spark_without_broadcasts,
):
    session = spark_without_broadcasts
    num_portfolios = 1000
    num_securities = 20
    security_exprs = "'MOEX' AS exchange", f"string(id % {num_securities}) AS sec_id"
    prices_df = session.range(num_securities).selectExpr(
        *security_exprs,
        f"DATE '{day(2)}' AS trade_date",
        "3D AS close_price",
        "1D AS split_cum_factor",
    )
    lots_df = session.range(num_portfolios * num_securities).selectExpr(
        *security_exprs,
        f"id DIV {num_securities} AS portfolio_id",
        f"DATE '{day(2)}' AS open_date",
        "2L AS quantity",
    )
    values = []
    metrics = collect_metrics(
        session,
        lambda: values.extend(collect_rows(compute_daily_values(lots_df, prices_df))),
    )
    assert values == [
        (n, day(2), num_securities, 0, 6 * num_securities)
        for n in range(num_portfolios)
    ]
    non_lot_shuffle_sizes = {stage.rows_shuffled for stage in metrics.stages} - {
        num_portfolios * num_securities
    }
    assert max(non_lot_shuffle_sizes) == num_portfolios


def test_daily_values_are_independent_of_task_size(lots, fact):
    small_tasks_df = compute_daily_values(lots, fact, lot_blocks_per_task=1)
    assert collect_rows(small_tasks_df) == collect_rows(
        compute_daily_values(lots, fact)
    )


def test_missing_price_impact_uses_last_known_price(lots, fact):
    assert collect_rows(compute_missing_price_impact(lots, fact)) == [
        (day(2), 0, 0, 0, 0),
        (day(5), 0, 0, 0, 0),
        (day(6), 2, 1, 2, 275),
        (day(9), 1, 1, 1, 8),
    ]
