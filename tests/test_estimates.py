"""Tests for queries with no SQL equivalent: sketches against exact counts, models on held-out days."""

from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from closebook.analytics import queries
from closebook.analytics.liquidity import ACTIVITY_FEATURES
from closebook.sql_twins import get_sql_equivalent
from tests.awkward_inputs import generate_edge_case_tables
from tests.builders import day, make_lot, split, make_trade, write_inputs
from tests.comparison import assert_same_rows, collect_rows, run_in_duckdb


@pytest.fixture(scope="module")
def sample(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def awkward(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> str:
    """Write synthetic data with three activity levels, split price jumps and gaps in illiquid tickers."""
    rng, trades, splits = Random(4), [], []
    for i in range(60):
        ticker = f"T{i}"
        activity_level = i % 3
        price = 100.0
        for day_num in range(100):
            price *= rng.uniform(0.97, 1.03)
            if i % 5 == 0 and day_num == 20 + i:
                shares_before, shares_after = rng.choice([(1, 2), (1, 10), (5, 1)])
                splits.append(split(ticker, day_num, shares_before, shares_after))
                price *= shares_before / shares_after
            is_idle = activity_level == 0 and rng.random() < 0.3
            amount = 0 if is_idle else 30**activity_level * rng.uniform(1, 2)
            amounts = dict.fromkeys(["numtrades", "volume", "tradevalue"], amount)
            trades.append(
                make_trade(ticker, day_num, None if is_idle else price, **amounts)
            )
    dirty_trades = [
        *trades[::50],
        make_trade(None, 5, 1.0),
        make_trade("T1", 80, 0.0),
        make_trade("ZERO", 99, 0.0),
    ]
    folder = tmp_path_factory.mktemp("planted")
    return write_inputs(
        folder, trade_history=trades + dirty_trades, split_events=splits * 2
    )


@pytest.fixture(params=["sample", "planted", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(sql: str, folder: str) -> pd.DataFrame:
    return run_in_duckdb(sql, folder).to_pandas()


def join_with_expected(
    result_df, expected: pd.DataFrame, join_keys: list[str]
) -> pd.DataFrame:
    """Join actual and expected rows one-to-one, asserting that both have the same keys."""
    joined = (
        result_df.toArrow()
        .to_pandas()
        .merge(expected, "outer", join_keys, indicator=True, validate="1:1")
    )
    assert len(joined) > 0 and (joined["_merge"] == "both").all()
    return joined


def is_within_tolerance(estimate: pd.Series, expected: pd.Series) -> bool:
    return ((estimate - expected).abs() <= np.maximum(0.05 * expected, 2)).all()


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def build_sorted_price_fact(folder: str) -> pd.DataFrame:
    return run_exact_query(
        get_sql_equivalent("price_fact_full_build"), folder
    ).sort_values("trade_date")


def test_history_profile_approximates_exact_counts(spark, folder):
    expected = run_exact_query(
        """SELECT board, date_trunc('month', dt)::DATE AS month_start, count(*) AS row_count,
                  count(*) - count(legalcloseprice) AS null_prices,
                  count(DISTINCT secid) AS securities, count(DISTINCT dt || secid) AS day_keys
           FROM trade_history GROUP BY ALL""",
        folder,
    )
    join_keys = ["board", "month_start", "row_count", "null_prices"]
    joined = join_with_expected(
        queries.approx_history_profile(spark, folder), expected, join_keys
    )
    assert is_within_tolerance(joined.approx_securities, joined.securities)
    assert is_within_tolerance(joined.approx_keys, joined.day_keys)


def test_duplicate_rows_do_not_change_distinct_count_estimates(spark, tmp_path):
    rows = [make_trade(f"T{i}", 1 + i % 3, 1.0) for i in range(30_000)]
    unique_profile_df, duplicated_profile_df = (
        queries.approx_history_profile(
            spark, write_inputs(tmp_path / name, trade_history=trades)
        )
        for name, trades in {"once": rows, "repeated": rows[::-2] + rows}.items()
    )
    estimate_cols = ("approx_securities", "approx_keys")
    assert collect_rows(unique_profile_df, *estimate_cols) == collect_rows(
        duplicated_profile_df, *estimate_cols
    )
    assert collect_rows(unique_profile_df, *estimate_cols) == [
        pytest.approx((30_000, 30_000), rel=0.05)
    ]


def test_turnover_quantiles_are_within_rank_tolerance(spark, tmp_path):
    hot_key_trades = [
        make_trade("HOT", 30, 1.0, tradevalue=(n * 7919 % 20_011) ** 2)
        for n in range(20_000)
    ]
    folder = write_inputs(
        tmp_path,
        trade_history=generate_edge_case_tables()["trade_history"] + hot_key_trades,
    )
    expected = run_exact_query(
        f"""SELECT board, dt, count(*) AS row_count, list(tradevalue) AS turnovers
            FROM ({get_sql_equivalent("current_history")}) WHERE tradevalue > 0 GROUP BY ALL""",
        folder,
    )
    result_df = queries.approx_turnover_quantiles(spark, folder)
    for row in join_with_expected(
        result_df, expected, ["board", "dt", "row_count"]
    ).itertuples():
        estimates = [row.p10, row.p50, row.p90, row.p99]
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            ranks = 1 + np.flatnonzero(np.sort(row.turnovers) == estimate)
            assert (
                abs(ranks - quantile * row.row_count).min() <= 0.01 * row.row_count + 1
            )


def test_buyer_and_holder_estimates_approximate_exact_counts(spark, tmp_path):
    hot_key_lots = [make_lot(i % 25_000, "HOT", i % 70, 1) for i in range(60_000)]
    folder = write_inputs(
        tmp_path,
        portfolio_lots=generate_edge_case_tables()["portfolio_lots"] + hot_key_lots,
    )
    expected = run_exact_query(
        """WITH lots AS (
               SELECT exchange, sec_id, date_trunc('month', open_date)::DATE AS bought, portfolio_id
               FROM portfolio_lots
           )
           SELECT exchange, sec_id, month_start,
                  count(*) FILTER (bought = month_start) AS lots,
                  count(DISTINCT portfolio_id) FILTER (bought = month_start) AS buyers,
                  count(DISTINCT portfolio_id) AS holders
           FROM (SELECT DISTINCT exchange, sec_id, bought AS month_start FROM lots)
           JOIN lots USING (exchange, sec_id)
           WHERE bought <= month_start GROUP BY ALL""",
        folder,
    )
    join_keys = ["exchange", "sec_id", "month_start", "lots"]
    joined = join_with_expected(
        queries.approx_security_holders(spark, folder), expected, join_keys
    )
    assert is_within_tolerance(joined.approx_buyers, joined.buyers)
    assert is_within_tolerance(joined.approx_holders, joined.holders)


def test_segments_are_compact_clusters_ordered_by_activity(spark, folder):
    expected = run_exact_query(
        f"""SELECT secid AS sec_id, ln(1 + avg(greatest(numtrades, 0))) AS trades,
                   ln(1 + avg(greatest(tradevalue, 0))) AS turnover,
                   avg((greatest(volume, 0) = 0)::INT) AS idle
            FROM ({get_sql_equivalent("main_board_history")}) WHERE secid IS NOT NULL GROUP BY ALL""",
        folder,
    )
    joined = join_with_expected(
        queries.liquidity_segments(spark, folder), expected, ["sec_id"]
    )
    features = joined[list(ACTIVITY_FEATURES)]
    np.testing.assert_allclose(features, joined[["trades", "turnover", "idle"]])

    scaled = ((features - features.mean()) / features.std()).fillna(0)
    centroids = scaled.groupby(joined.segment).mean()
    assert list(centroids.index) == list(range(len(centroids))) and len(centroids) <= 4
    assert centroids.log_trades.is_monotonic_increasing
    squared_distances = ((scaled.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == joined.segment).mean() >= 0.95
    assert (
        squared_distances[joined.index, joined.segment].sum()
        <= (scaled.values**2).sum() / 2
    )


def test_held_out_splits_score_above_non_split_days(spark, folder, awkward):
    prices = build_sorted_price_fact(folder).query("close_price > 0")
    previous = prices.groupby("sec_id")[["trade_date", "close_price"]].shift()
    prices = prices.join(previous.add_prefix("previous_")).dropna(
        subset="previous_close_price"
    )
    splits = collect_rows(
        run_in_duckdb(get_sql_equivalent("usable_splits"), folder),
        "sec_id",
        "split_date",
    )
    prices["has_split"] = [
        any(
            ticker == sec_id and start < split_date <= end
            for ticker, split_date in splits
        )
        for sec_id, start, end in zip(
            prices.sec_id, prices.previous_trade_date, prices.trade_date
        )
    ]
    prices["held_out"] = prices.trade_date > prices.trade_date.max() - timedelta(
        days=45
    )

    join_keys = ["sec_id", "trade_date", "has_split", "held_out"]
    joined = join_with_expected(
        queries.unreported_split_detector(spark, folder), prices, join_keys
    )
    np.testing.assert_allclose(
        joined.price_ratio, joined.close_price / joined.previous_close_price
    )
    assert joined.score.between(0, 1).all()
    # Prices in the edge-case dataset are random, so there is no signal to learn.
    if folder != awkward:
        scores = joined.score[joined.held_out]
        is_split = joined.has_split[joined.held_out]
        assert (scores[is_split].median() > scores[~is_split]).mean() >= 0.95


def test_forecast_auc_is_comparable_to_historical_missing_rate_baseline(
    spark, folder, awkward
):
    fact = build_sorted_price_fact(folder).assign(
        price_missing=lambda df: df.close_price.isna()
    )
    missing = fact.groupby("sec_id").price_missing
    fact["baseline"] = (missing.cumsum() - fact.price_missing) / missing.cumcount()
    recent = fact[fact.trade_date > fact.trade_date.max() - timedelta(days=30)]

    result_df = queries.missing_price_forecast(spark, folder)
    joined = join_with_expected(
        result_df, recent.dropna(subset="baseline"), result_df.columns[:3]
    )
    assert joined.probability.between(0, 1).all()
    if folder != awkward:
        model_auc = compute_roc_auc(joined.probability, joined.price_missing)
        assert (
            model_auc >= compute_roc_auc(joined.baseline, joined.price_missing) - 0.05
        )


def test_forecast_has_no_target_leakage(spark, awkward, tmp_path):
    tables = generate_edge_case_tables()
    for row in tables["trade_history"]:
        if (row["secid"], row["dt"]) == ("HOT", day(21)):
            row["legalcloseprice"] = None
    original_df, modified_df = (
        queries.missing_price_forecast(spark, folder).drop("price_missing")
        for folder in (awkward, write_inputs(tmp_path, **tables))
    )
    assert_same_rows(modified_df, original_df)


@pytest.mark.parametrize("days", [0, 3])
def test_models_handle_empty_or_constant_input(spark, tmp_path, days):
    folder = write_inputs(
        tmp_path, trade_history=[make_trade("A", d, 1.0) for d in range(days)]
    )
    expected_count = max(days - 1, 0)
    assert collect_rows(queries.liquidity_segments(spark, folder), "segment") == [
        (0,)
    ] * min(days, 1)
    assert (
        collect_rows(queries.unreported_split_detector(spark, folder), "score")
        == [(0,)] * expected_count
    )
    assert (
        collect_rows(queries.missing_price_forecast(spark, folder), "probability")
        == [(0,)] * expected_count
    )
