"""Each data quality check passes on valid data and detects an injected violation."""

import pytest

from closebook.models.price_fact import build_price_fact
from closebook.models.security_dim import (
    with_run_at,
    build_listing_snapshot,
    prepare_listing,
    build_security_dim,
)
from closebook.operators.scratch import materialize
from closebook.plans.outcomes import Outcome, run_checks
from closebook.plans.queries import listed_vs_traded
from closebook.quality import suites
from closebook.quality.checks import stale_factors
from closebook.sources.feeds import SPLITS
from tests.builders import (
    day,
    make_listing,
    night,
    split,
    staged_history,
    staged_listing,
    staged_splits,
    make_trade,
    write_inputs,
)
from tests.comparison import collect_rows


@pytest.fixture(scope="module")
def history(spark):
    return staged_history(
        spark,
        [make_trade(ticker, trade_day, 5.0) for ticker in "AB" for trade_day in (1, 9)],
    )


@pytest.fixture(scope="module")
def splits(spark):
    return staged_splits(spark, [split("A", 5, 1, 2)])


@pytest.fixture(scope="module")
def fact(history, splits):
    return materialize(build_price_fact(history, splits, night(9)))


@pytest.fixture(scope="module")
def snapshot(spark):
    rows = [
        make_listing("A", 1),
        make_listing("B", 1),
        make_listing("A", 2, decimals=3),
        make_listing("B", 2),
    ]
    return materialize(
        build_listing_snapshot(
            with_run_at(prepare_listing(staged_listing(spark, rows)))
        )
    )


@pytest.fixture(scope="module")
def dimension(snapshot):
    return build_security_dim(snapshot, night(9))


def inject_values(df, condition: str, **overrides: str):
    """Override columns with the given SQL expressions in rows matching ``condition``."""
    return df.selectExpr(
        *(
            (
                f"IF({condition}, {overrides[name]}, {name}) AS {name}"
                if name in overrides
                else name
            )
            for name in df.columns
        )
    )


def get_violation_counts(checks) -> dict[str, int]:
    failed_df = suites.count_violations(checks).filter("status != 'pass'")
    return dict(collect_rows(failed_df, "check_name", "violations"))


def test_valid_data_passes_all_checks(history, splits, fact, snapshot, dimension):
    checks = [
        *suites.staging_checks(splits, SPLITS),
        *suites.fact_checks(fact, history, splits),
        *suites.dimension_checks(dimension, snapshot),
        *suites.star_checks(fact, dimension),
    ]
    assert get_violation_counts(checks) == {}


def test_detects_violations_in_staged_splits(spark):
    rows = [
        split("A", 1, 1, 2),
        split("A", 1, 0, 2),
        split(None, 1, None, -1),
        split("B", 1, None, 1),
    ]
    assert get_violation_counts(
        suites.staging_checks(staged_splits(spark, rows), SPLITS)
    ) == {
        "check_unique_keys": 1,
        "check_not_null": 2,
        "check_split_ratio_positive": 2,
    }


def test_detects_violations_in_fact_table(history, splits, fact):
    invalid_df = inject_values(
        fact, "sec_id = 'A'", currency="'SUR'", extracted_at="NULL"
    )
    invalid_df = inject_values(
        invalid_df, "price_key = 'MOEX|B|2026-03-09'", split_cum_factor="0"
    )
    invalid_df = invalid_df.union(fact.filter("price_key = 'MOEX|B|2026-03-01'"))
    assert get_violation_counts(suites.fact_checks(invalid_df, history, splits)) == {
        "check_unique_keys": 1,
        "check_not_null": 2,
        "check_accepted_values": 1,
        "check_split_factor_positive": 1,
        "check_split_factor_matches_source": 1,
    }


def test_rows_before_window_are_checked_only_for_stale_factors(history, splits, fact):
    invalid_df = inject_values(
        fact, "day(trade_date) = 1", currency="NULL", split_cum_factor="-1"
    )
    assert get_violation_counts(
        suites.fact_checks(invalid_df, history, splits, day(3))
    ) == {
        "check_split_factor_matches_source": 1,
        "check_no_factor_of_withdrawn_split": 1,
    }


def test_stale_factor_lookback_applies_only_to_securities_with_splits(splits, fact):
    stale_df = stale_factors(
        inject_values(fact, "true", split_cum_factor="7"), splits, day(3)
    )
    assert collect_rows(stale_df, "sec_id", "trade_date") == [
        ("A", day(1)),
        ("A", day(9)),
        ("B", day(9)),
    ]


def test_detects_violations_in_dimension_table(snapshot, dimension):
    invalid_df = inject_values(
        dimension, "sec_id = 'A'", valid_to="TIMESTAMP '9999-12-31 00:00:00Z'"
    )
    invalid_df = inject_values(
        invalid_df,
        "sec_id = 'B'",
        board="'XFND'",
        listing_till_date="DATE '2001-01-01'",
    )
    assert get_violation_counts(suites.dimension_checks(invalid_df, snapshot)) == {
        "check_one_open_version": 1,
        "check_versions_do_not_overlap": 1,
        "check_accepted_values": 1,
        "check_listing_interval_ordered": 1,
    }


def test_detects_fact_rows_without_matching_security(fact, dimension):
    closed_version_of_a = dimension.filter("sec_id = 'A' AND price_decimals = 2")
    assert get_violation_counts(suites.star_checks(fact, closed_version_of_a)) == {
        "check_fact_has_security": 2
    }


def test_trades_with_null_price_only_warn(spark, warehouse, splits):
    history = staged_history(
        spark, [make_trade("A", 1, None, volume=3.0), make_trade("B", 1, None)]
    )
    checks = suites.fact_checks(
        build_price_fact(history, splits, night(1)), history, splits
    )
    assert run_checks(warehouse, "fact", checks) is Outcome.SUCCESS
    violations_df = warehouse.report("fact_checks").read().filter("violations > 0")
    assert collect_rows(violations_df, "check_name", "status", "violations") == [
        ("check_null_price_means_no_trades", "warn", 1)
    ]


def test_reports_listed_only_and_traded_only_tickers(warehouse, tmp_path, monkeypatch):
    input_dir = write_inputs(
        tmp_path / "inputs",
        trade_history=[make_trade("BOTH", 1, 1.0), make_trade("TRADED", 1, 1.0)],
        board_listing=[make_listing("BOTH", 1), make_listing("LISTED", 1)],
    )
    monkeypatch.setattr(type(warehouse), "scratch", lambda _spark: warehouse)
    listed_vs_traded(warehouse.spark, input_dir)
    report_df = warehouse.report("listed_vs_traded").read()
    assert collect_rows(report_df) == [("LISTED", "listed"), ("TRADED", "traded")]
