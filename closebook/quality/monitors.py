"""Source monitors for freshness, schema drift, late loads and changes between loads."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.conventions import RELOAD_DAYS
from closebook.functions.utc import utc_date
from closebook.operators.frames import max_subquery, min_subquery, union_with_label
from closebook.operators.loads import diff_consecutive_loads
from closebook.operators.scratch import materialize
from closebook.sources.answers import (
    missing_columns,
    parse_page_columns,
    unknown_columns,
)
from closebook.sources.feeds import HISTORY, SPLITS, Feed


def latest_arrivals(rows: DataFrame, scope: str, **latest: str) -> DataFrame:
    """Return the row count, last load time and maximum of each `latest` column per scope."""
    return rows.groupBy(F.col(scope).alias("scope")).agg(
        F.count("*").alias("row_count"),
        F.max("extracted_at").alias("last_extracted_at"),
        *(F.max(column).alias(name) for name, column in latest.items()),
    )


def compute_freshness(arrivals: Mapping[str, DataFrame]) -> DataFrame:
    """Union each source's `latest_arrivals` and add `days_behind` relative to the latest load."""
    sources = materialize(union_with_label("source", arrivals))
    load_date = utc_date("last_extracted_at")
    return sources.withColumn(
        "days_behind", F.datediff(max_subquery(sources, load_date), load_date)
    )


def detect_schema_drift(pages: DataFrame, feed: Feed) -> DataFrame:
    """Return 'missing' and 'unknown' columns in a feed's pages, with first and last seen times."""
    columns_by_drift_type = F.create_map(
        F.lit("missing"), missing_columns(feed), F.lit("unknown"), unknown_columns(feed)
    )
    return (
        parse_page_columns(pages, feed)
        .select(
            "extracted_at",
            F.explode_outer(columns_by_drift_type).alias("drift", "drifted"),
        )
        .select("extracted_at", "drift", F.explode("drifted").alias("column_name"))
        .groupBy("column_name", "drift")
        .agg(
            F.count("*").alias("pages"),
            F.min("extracted_at").alias("first_seen"),
            F.max("extracted_at").alias("last_seen"),
        )
    )


def build_load_calendar(history: DataFrame) -> DataFrame:
    """Return the load count, delay and status for each board and calendar date.

    A date with no loads is 'missing' if another board traded on it, otherwise 'closed'. A date
    marked 'beyond_window' was loaded too late for the nightly merge and needs a backfill.
    """
    load_stats = materialize(
        history.groupBy("board", "dt").agg(
            F.count_distinct("extracted_at").alias("loads"),
            F.min("extracted_at").alias("first_loaded_at"),
            F.max("extracted_at").alias("last_loaded_at"),
        )
    )
    date_spine = (
        load_stats.select("board")
        .distinct()
        .withColumn(
            "days",
            F.sequence(min_subquery(load_stats, "dt"), max_subquery(load_stats, "dt")),
        )
        .select("board", F.explode("days").alias("dt"))
    )
    delay_days = F.datediff(utc_date("last_loaded_at"), "dt")
    loaded_board_count = F.count("loads").over(Window.partitionBy("dt"))
    status = (
        F.when(loaded_board_count == 0, "closed")
        .when(F.isnull("loads"), "missing")
        .when(delay_days > RELOAD_DAYS, "beyond_window")
        .when(delay_days > 1, "late")
        .otherwise("on_time")
    )
    return (
        date_spine.join(load_stats, ["board", "dt"], "left")
        .withColumns({"delay_days": delay_days, "status": status})
        .fillna({"loads": 0})
    )


def detect_restatements(history: DataFrame) -> DataFrame:
    """Return added tickers, removed tickers and official close changes per reload of a date."""
    close_prices = history.filter("sec_id IS NOT NULL").select(
        *HISTORY.load_key, "sec_id", "legal_close_price"
    )
    return diff_consecutive_loads(
        history, close_prices, HISTORY.path, "legal_close_price"
    ).selectExpr(
        *HISTORY.load_key,
        "sec_id",
        "change_kind",
        "old_value AS old_close",
        "new_value AS new_close",
        "previous_extracted_at",
    )


def detect_split_changes(splits: DataFrame) -> DataFrame:
    """Return the splits added or removed by each load; a correction appears as both.

    `needs_repair` flags changes dated before the nightly merge's lookback window.
    """
    columns = [*SPLITS.load_key, "sec_id", "trade_date", "split_before", "split_after"]
    valid_splits = (
        splits.select(*columns).dropna().filter("split_before > 0 AND split_after > 0")
    )
    days_late = F.datediff(utc_date("extracted_at"), "trade_date")
    return diff_consecutive_loads(splits, valid_splits, SPLITS.path).select(
        *columns,
        "change_kind",
        days_late.alias("days_late"),
        (days_late > RELOAD_DAYS).alias("needs_repair"),
    )
