"""Listing history derived from the SCD Type 2 versions of the security dimension."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.conventions import OPEN_END_TIMESTAMP, SECURITY_KEY
from closebook.functions.utc import utc_midnight
from closebook.models.security_dim import (
    TRACKED_COLUMNS,
    security_version_window,
    with_transitions,
)
from closebook.operators.frames import union_all


def build_change_log(versions: DataFrame) -> DataFrame:
    """Return one row per attribute change between consecutive versions of a security."""
    attributes = [name for name in TRACKED_COLUMNS if name != "board"]
    comparisons = ", ".join(
        f"""struct('{name}' AS column_name,
                   string(_previous.{name}) AS old_value, string({name}) AS new_value)"""
        for name in attributes
    )
    return (
        versions.withColumn(
            "_previous", F.lag(F.struct(*attributes)).over(security_version_window())
        )
        .filter("_previous IS NOT NULL")
        .selectExpr(
            *SECURITY_KEY, "valid_from AS changed_at", f"inline(array({comparisons}))"
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def compute_churn(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Count version transitions for each of the `runs` (exchange, run_at), with running totals."""
    events = (
        with_transitions(versions)
        .selectExpr(
            "exchange",
            "stack(2, valid_from, opened_as, valid_to, closed_as) AS (run_at, event)",
        )
        .filter("event IS NOT NULL")
    )
    cumulative_window = Window.partitionBy("exchange").orderBy("run_at")
    return (
        union_all([runs, events])
        .groupBy("exchange", "run_at")
        .agg(
            F.expr("count_if(event = 'new') AS first_seen"),
            F.expr("count_if(event = 'changed') AS changed"),
            F.expr("count_if(event = 'vanished') AS vanished"),
            F.expr("count_if(event = 'returned') AS returned"),
        )
        .withColumns(
            {
                "securities": F.sum("first_seen").over(cumulative_window),
                "open_versions": F.expr("sum(first_seen + returned - vanished)").over(
                    cumulative_window
                ),
            }
        )
    )


def find_listing_gaps(versions: DataFrame, fact: DataFrame) -> DataFrame:
    """Find the periods when a known security wasn't listed and count the `fact_rows` in each."""
    gaps = (
        with_transitions(versions)
        .filter("closed_as = 'vanished'")
        .select(
            *SECURITY_KEY,
            F.col("valid_to").alias("gap_from"),
            F.coalesce("next_valid_from", F.lit(OPEN_END_TIMESTAMP)).alias("gap_to"),
            F.isnotnull("next_valid_from").alias("returned"),
            F.col("short_name").alias("last_short_name"),
        )
    )
    prices = fact.select(*SECURITY_KEY, utc_midnight("trade_date").alias("priced_at"))
    join_condition = F.expr(
        """gap.exchange = price.exchange AND gap.sec_id = price.sec_id
           AND gap_from <= priced_at AND priced_at < gap_to"""
    )
    return (
        gaps.alias("gap")
        .join(prices.alias("price"), join_condition, "left")
        .select("gap.*", "priced_at")
        .groupBy(*gaps.columns)
        .agg(F.count("priced_at").alias("fact_rows"))
    )
