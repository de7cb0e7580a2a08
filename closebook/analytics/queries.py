"""Analytics queries over input tables or a stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from closebook.analytics import (
    liquidity,
    listing_history,
    predictions,
    prices,
    sketches,
)
from closebook.models.price_fact import select_source_rows
from closebook.models.security_dim import with_run_at
from closebook.models.splits import usable_splits
from closebook.models.views import Source, get_model_views
from closebook.sources.feeds import HISTORY

_PRICE_ID_COLUMNS = ("price_key", "sec_id", "trade_date")


def price_carry_forward(spark: SparkSession, source: Source) -> DataFrame:
    """Return prices with missing closes forward-filled for up to 30 days."""
    filled = prices.forward_fill_prices(get_model_views(spark, source).fact)
    return filled.select(
        *_PRICE_ID_COLUMNS, "close_price", "price_date", "filled_price"
    )


def split_adjusted_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return prices split-adjusted to the latest trade date, so charts don't jump at splits."""
    views = get_model_views(spark, source)
    adjusted = prices.adjust_for_splits(views.fact, usable_splits(views.splits))
    return adjusted.select(
        *_PRICE_ID_COLUMNS, "close_price", "later_factor", "adjusted_close"
    )


def split_neutral_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute split-adjusted daily returns, rolling volatility and ratio to the running peak."""
    returns = prices.compute_returns(get_model_views(spark, source).fact)
    return returns.select(
        *_PRICE_ID_COLUMNS, "holding_value", "growth", "volatility_20", "peak_ratio"
    )


def null_price_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find streaks of consecutive trade days on which a security had no official close."""
    return prices.find_null_streaks(get_model_views(spark, source).fact)


def split_price_continuity(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each split's date and ratio with the jump in the official close."""
    views = get_model_views(spark, source)
    return prices.compute_split_continuity(views.fact, usable_splits(views.splits))


def security_change_log(spark: SparkSession, source: Source) -> DataFrame:
    """List changes to a security's names, precision or listing dates, with old and new values."""
    return listing_history.build_change_log(get_model_views(spark, source).dimension)


def snapshot_churn(spark: SparkSession, source: Source) -> DataFrame:
    """Count versions opened and closed per snapshot run; a spike indicates spurious changes."""
    views = get_model_views(spark, source)
    runs = with_run_at(views.prepared_listing).select("exchange", "run_at")
    return listing_history.compute_churn(views.snapshot, runs).drop("exchange")


def listing_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find the periods when a known security was missing from the listing."""
    views = get_model_views(spark, source)
    return listing_history.find_listing_gaps(views.dimension, views.fact)


def monthly_liquidity(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate trading by security, board and month to find securities too illiquid to value."""
    return liquidity.aggregate_monthly_trading(
        get_model_views(spark, source).current_raw(HISTORY)
    )


def liquidity_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster main board securities into up to four liquidity segments for per-segment rules."""
    history = select_source_rows(get_model_views(spark, source).loads(HISTORY))
    return liquidity.with_liquidity_segments(
        liquidity.compute_activity_features(history)
    )


def approx_history_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct tickers and keys per board and month across all loads, as a pre-check."""
    return sketches.profile_history(get_model_views(spark, source).loads(HISTORY))


def approx_turnover_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate turnover quantiles per board and day to detect partial or misscaled files."""
    return sketches.estimate_turnover_quantiles(
        get_model_views(spark, source).current_raw(HISTORY)
    )


def approx_security_holders(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate buyers and holders per security and month to rank data issues by impact."""
    return sketches.estimate_security_holders(
        get_model_views(spark, source).inputs.read("portfolio_lots")
    )


def unreported_split_detector(spark: SparkSession, source: Source) -> DataFrame:
    """Score each price change by how closely it resembles the published splits."""
    views = get_model_views(spark, source)
    return predictions.score_split_days(views.fact, usable_splits(views.splits))


def missing_price_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each security's probability of a missing official close for the last 30 days."""
    return predictions.forecast_missing_prices(get_model_views(spark, source).fact)
