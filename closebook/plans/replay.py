"""Reconstruct the fact table produced by a series of catch-up merges.

Each run's merge window depends on earlier runs, but the runs need not be executed sequentially.
The fact table's latest trade date never decreases, so each history load is written by a contiguous
range of runs. The range starts with the first run to which the load is visible. It ends before a
reload supersedes the load, or with the run that adds a trade date more than the lookback period
after it. These ranges are computed on the load timeline, which has only a few rows per night, and
then applied to all prices in a single pass.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.conventions import RELOAD_DAYS
from closebook.models.price_fact import (
    filter_main_board,
    prices_from_quotes,
    build_quotes,
)
from closebook.models.splits import get_valid_splits_by_load, with_split_factor
from closebook.operators.frames import max_subquery, union_all
from closebook.operators.lookup import Lookup
from closebook.operators.scratch import materialize
from closebook.plans.warehouse import Warehouse
from closebook.sources.tables import TableSpec

REPLAYED_FACT = TableSpec(
    description="The price fact as past runs left it, with the runs that wrote each row.",
    partition_by=("trade_date",),
)


def replay_runs(
    history: DataFrame, splits: DataFrame, look_back_days: int = RELOAD_DAYS
) -> DataFrame:
    """Return the fact table after one merge per splits load, each using data as of that load."""
    quotes = materialize(build_quotes(filter_main_board(history)))
    loads = quotes.groupBy(F.col("dt").alias("trade_date"), "extracted_at").agg(
        F.expr("bool_or(agreed AND sec_id IS NOT NULL) AS has_prices")
    )
    write_runs = _get_write_runs_per_load(
        loads, splits.select("extracted_at").distinct(), look_back_days
    )
    written_prices = (
        Lookup(write_runs, ["trade_date", "extracted_at"])
        .join(prices_from_quotes(quotes), "inner")
        .groupBy("price_key", "sec_id", "trade_date")
        .agg(
            F.max(F.struct("extracted_at", "currency", "close_price")).alias("latest"),
            F.min("first_run_at").alias("first_run_at"),
            F.max("last_run_at").alias("published_at"),
            F.sum("writes").alias("writes"),
        )
    )
    valid_splits = get_valid_splits_by_load(splits)
    return with_split_factor(
        written_prices, valid_splits, ["published_at", "sec_id"]
    ).selectExpr(
        "price_key",
        "sec_id",
        "trade_date",
        "latest.currency",
        "latest.close_price",
        "split_cum_factor",
        "latest.extracted_at",
        "first_run_at",
        "published_at AS last_run_at",
        "writes",
    )


def write_replayed_fact(
    warehouse: Warehouse, history: DataFrame, splits: DataFrame
) -> DataFrame:
    """Write the replayed fact table alongside the live one and read it back."""
    table = warehouse.table("marts/price_fact_replayed", REPLAYED_FACT)
    table.replace(replay_runs(history, splits))
    return table.read()


def _get_write_runs_per_load(
    loads: DataFrame, runs: DataFrame, look_back_days: int
) -> DataFrame:
    """Return the first and last write time and write count for each load written at least once."""
    # On a timestamp tie, the load sorts before the run and is therefore visible to it.
    is_run = F.isnull("trade_date")
    cumulative_run_count = F.count_if(is_run).over(
        Window.orderBy("extracted_at", is_run)
    )
    timeline = materialize(
        union_all([loads, runs]).withColumn("run_no", cumulative_run_count)
    )
    numbered_runs = timeline.filter(is_run).select("run_no", "extracted_at")

    trade_date_window = Window.partitionBy("trade_date").orderBy("extracted_at")
    beyond_lookback_window = Window.orderBy(-F.unix_date("trade_date")).rangeBetween(
        Window.unboundedPreceding, -look_back_days - 1
    )
    last_run = F.least(
        F.lead("first_run").over(trade_date_window) - 1,
        F.min(F.when(F.col("moves_window"), F.col("first_run"))).over(
            beyond_lookback_window
        ),
        max_subquery(timeline, "run_no"),
    )
    superseded_before_run = (
        F.lead("first_run").over(trade_date_window).eqNullSafe(F.col("first_run"))
    )
    return (
        timeline.filter(~is_run)
        .withColumn("first_run", F.col("run_no") + 1)
        .withColumn("moves_window", F.col("has_prices") & ~superseded_before_run)
        .withColumn("last_run", last_run)
        .filter("first_run <= last_run")
        .join(numbered_runs.toDF("first_run", "first_run_at"), "first_run")
        .join(numbered_runs.toDF("last_run", "last_run_at"), "last_run")
        .selectExpr(
            "trade_date",
            "extracted_at",
            "first_run_at",
            "last_run_at",
            "last_run - first_run + 1 AS writes",
        )
    )
