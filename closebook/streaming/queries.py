"""Queries that run each stream over an input directory until all available data is processed.

Each query writes to a new scratch warehouse and returns its stream's output table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.numbers import total
from closebook.models.security_dim import VERSION_COLUMNS
from closebook.models.views import ModelViews
from closebook.plans.warehouse import Warehouse
from closebook.sources.feeds import HISTORY
from closebook.sources.inputs import Inputs
from closebook.streaming import summaries
from closebook.streaming.ingest import ingest_pages
from closebook.streaming.marts import track_listing, upsert_prices
from closebook.streaming.sinks import run_available_now


def stream_history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed pages into the raw history and return statistics for each partition."""
    warehouse = Warehouse.scratch(spark)
    run_available_now(
        ingest_pages(warehouse, Inputs(spark, data_dir).read_stream("history_pages"))
    )
    return (
        warehouse.raw(HISTORY)
        .read()
        .groupBy(*HISTORY.load_key)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("secid").alias("tickers"),
            F.count_if(F.isnull("legalcloseprice")).alias("null_prices"),
            total("legalcloseprice").alias("close_sum"),
        )
    )


def stream_price_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price fact after upserting every history load in arrival order."""
    views = ModelViews(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    history = views.inputs.read_stream("trade_history")
    run_available_now(
        upsert_prices(warehouse, history, views.splits, lambda: views.last_run_at)
    )
    return warehouse.fact.read()


def stream_listing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the security versions after applying every listing load in arrival order."""
    views = ModelViews(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    listing = views.inputs.read_stream("board_listing")
    run_available_now(track_listing(warehouse, listing, lambda: views.last_listing_at))
    return warehouse.snapshot.read().select(*VERSION_COLUMNS)


def stream_night_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each history load with the splits load from the same night."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    history = inputs.read_stream("trade_history")
    splits = inputs.read_stream("split_events")
    run_available_now(summaries.track_nightly_load_pairs(warehouse, history, splits))
    return summaries.NIGHT_PAIRS.read(warehouse)


def stream_last_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest official close price per board and security."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_available_now(
        summaries.track_last_prices(warehouse, inputs.read_stream("trade_history"))
    )
    return summaries.LAST_PRICES.read(warehouse)


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the history rows that arrived late or lack a ticker or price, per board and night."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_available_now(
        summaries.track_load_quality(warehouse, inputs.read_stream("trade_history"))
    )
    return summaries.LOAD_QUALITY.read(warehouse)


def stream_portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's current value, including late-arriving lots."""
    views = ModelViews(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    lots = views.inputs.read_stream("portfolio_lots")
    static_lots = views.inputs.read("portfolio_lots")
    run_available_now(
        summaries.track_portfolio_values(warehouse, lots, views.fact, static_lots)
    )
    return summaries.PORTFOLIO_VALUES.read(warehouse)
