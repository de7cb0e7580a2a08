"""Staging and star schema queries over input files or a persisted warehouse."""

from pyspark.sql import DataFrame, SparkSession

from closebook.functions.utc import utc_midnight
from closebook.models.price_fact import filter_main_board, select_source_rows
from closebook.models.security_dim import prepare_listing
from closebook.models.splits import build_factor_intervals, usable_splits
from closebook.models.star import (
    versions_at_month_starts,
    with_listing_membership,
    with_version_as_of,
)
from closebook.models.views import Source, get_model_views
from closebook.operators.frames import max_subquery
from closebook.operators.loads import filter_latest_load
from closebook.sources.feeds import HISTORY, LISTING, SPLITS


def stg_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return current trade history for all boards, with standard names and a surrogate key."""
    return get_model_views(spark, source).staging(HISTORY)


def stg_listing(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current listing for all boards, with standard names and a surrogate key."""
    return get_model_views(spark, source).staging(LISTING)


def stg_splits(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current splits, with standard names and a surrogate key."""
    return get_model_views(spark, source).staging(SPLITS)


def int_listing(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current listing with its natural key and open end dates for listed securities."""
    return prepare_listing(
        get_model_views(spark, source).staging(LISTING), LISTING.load_key
    )


def split_factor_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Return cumulative split factor intervals per security, for use without the fact table."""
    valid_splits = usable_splits(get_model_views(spark, source).splits)
    return build_factor_intervals(valid_splits).drop("published_at")


def security_dim_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Return the dimension as of the start of each month covered by the listing loads."""
    views = get_model_views(spark, source)
    last_run_at = max_subquery(filter_main_board(views.listing), "extracted_at")
    return versions_at_month_starts(views.dimension, last_run_at).select(
        "as_of",
        "exchange",
        "sec_id",
        "short_name",
        "full_name",
        "price_decimals",
        "listing_till_date",
        "valid_from",
    )


def fact_dim_point_in_time(spark: SparkSession, source: Source) -> DataFrame:
    """Join each price to the security version valid at the start of its trade date (UTC)."""
    views = get_model_views(spark, source)
    attributes = ["short_name", "price_decimals"]
    joined = with_version_as_of(
        views.fact, views.dimension, utc_midnight("trade_date"), attributes
    )
    return joined.select(
        "price_key", "sec_id", "trade_date", "close_price", "valid_from", *attributes
    )


def history_listing_interval_join(spark: SparkSession, source: Source) -> DataFrame:
    """Range join main board history rows with a last trade to the listing to add security names."""
    views = get_model_views(spark, source)
    traded_history = select_source_rows(views.history).filter("close_price IS NOT NULL")
    return with_listing_membership(
        traded_history, filter_latest_load(filter_main_board(views.listing))
    ).select(
        "history_key", "dt", "sec_id", "close_price", "security_name", "in_listing"
    )
