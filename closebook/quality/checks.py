"""Data quality checks. Each check returns its violations, so an empty result means it passed."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.conventions import SECURITY_PARTITION_KEY, FACTOR_TOLERANCE, SECURITY_KEY
from closebook.models.security_dim import is_open
from closebook.models.splits import CurrentSplits, with_interval_factor
from closebook.operators.frames import union_with_label

INVALID_RATIO = "split_before <= 0 OR split_after <= 0"
INVALID_FACTOR = "(split_cum_factor > 0) IS NOT TRUE"
REVERSED_DATES = "listing_from_date > listing_till_date"

# Conditions that flag an inconsistent raw history row. A comparison with null is not a violation.
PRICE_RULES = {
    "close_not_positive": "legalcloseprice <= 0",
    "low_above_high": "low > high",
    "last_outside_range": "closeprice < low OR closeprice > high",
    "volume_without_trades": "volume > 0 AND numtrades = 0",
    "fractional_volume": "volume != rint(volume)",
}


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null key values that occur more than once."""
    return (
        df.dropna(subset=[key])
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )


def count_nulls(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return `null_rows` for each required column, including zero counts, in a single scan."""
    null_counts = ", ".join(
        f"'{name}', count(*) - count(`{name}`)" for name in required_columns
    )
    return (
        df.selectExpr("count(*) AS row_count", f"map({null_counts}) AS nulls")
        .selectExpr("row_count", "explode(nulls) AS (column_name, null_rows)")
        .select("column_name", "row_count", "null_rows")
    )


def find_unaccepted_values(
    df: DataFrame, accepted: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return values outside each column's accepted list, with row counts. Nulls are ignored."""
    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(~F.col(name).isin(*values), F.col(name)).alias("bad_value"),
        )
        for name, values in accepted.items()
    ]
    return (
        df.select(F.inline(F.array(*column_structs)))
        .filter("bad_value IS NOT NULL")
        .groupBy("column_name", "bad_value")
        .agg(F.count("*").alias("row_count"))
    )


def find_orphan_prices(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return fact rows whose ticker has no dimension version, open or closed."""
    orphans = fact.join(dimension.select("sec_id"), "sec_id", "left_anti")
    return orphans.select("price_key", "sec_id", "trade_date")


def find_reversed_listing_dates(dimension: DataFrame) -> DataFrame:
    """Return versions whose listing start date is after their listing end date."""
    return dimension.filter(REVERSED_DATES).select(
        "security_key", "sec_id", "listing_from_date", "listing_till_date"
    )


def find_trades_without_price(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Return fact rows with a null price, once per matching staged row with positive volume."""
    unpriced_trades = history.filter(
        "legal_close_price IS NULL AND volume > 0"
    ).selectExpr(
        "sec_id", "board", "dt AS trade_date", "extracted_at", "volume", "num_trades"
    )
    return (
        fact.filter("close_price IS NULL")
        .join(unpriced_trades, ["sec_id", "board", "trade_date", "extracted_at"])
        .select(*SECURITY_KEY, "trade_date", "volume", "num_trades")
    )


def find_invalid_open_version_counts(dimension: DataFrame) -> DataFrame:
    """Return securities with multiple open versions, or none (removed from the listing)."""
    return (
        dimension.groupBy(*SECURITY_KEY)
        .agg(
            F.count_if(is_open()).alias("open_versions"),
            F.count("*").alias("versions"),
            F.max("valid_to").alias("last_valid_to"),
        )
        .filter("open_versions != 1")
    )


def find_overlapping_versions(versions: DataFrame) -> DataFrame:
    """Return versions that overlap the same security's next version. Gaps are allowed."""
    version_window = Window.partitionBy(*SECURITY_PARTITION_KEY).orderBy(
        "valid_from", "board"
    )
    return versions.select(
        "sec_id",
        "board",
        "valid_from",
        "valid_to",
        F.lead("board").over(version_window).alias("next_board"),
        F.lead("valid_from").over(version_window).alias("next_valid_from"),
    ).filter("next_valid_from < valid_to")


def find_non_positive_ratios(splits: DataFrame) -> DataFrame:
    """Return staged splits with a zero or negative quantity."""
    return splits.filter(INVALID_RATIO).select(
        "sec_id", "trade_date", "split_before", "split_after"
    )


def find_non_positive_factors(fact: DataFrame) -> DataFrame:
    """Return fact rows with a null or non-positive split factor, which would erase a position."""
    return fact.filter(INVALID_FACTOR).select(
        *SECURITY_KEY, "trade_date", "split_cum_factor"
    )


def stale_factors(
    fact: DataFrame, splits: DataFrame, window_start: date | None = None
) -> DataFrame:
    """Return fact rows whose `stored` factor differs from that `expected` from the latest splits.

    A late-arriving split affects dates that incremental runs no longer rewrite. Securities in the
    staged splits are therefore checked on all dates, and the rest only from `window_start` on.
    """
    mismatches = find_mismatched_factors(fact, CurrentSplits.of(splits), window_start)
    return mismatches.filter("in_scope").drop("in_scope")


def find_mismatched_factors(
    fact: DataFrame, splits: CurrentSplits, window_start: date | None
) -> DataFrame:
    """Return all split factor mismatches; `in_scope` flags those `stale_factors` reports."""
    stored_factors = fact.selectExpr(
        *SECURITY_KEY, "trade_date", "split_cum_factor AS stored"
    )
    mismatches = (
        with_interval_factor(
            stored_factors, splits.for_join().intervals, "split_cum_factor"
        )
        .withColumnRenamed("split_cum_factor", "expected")
        .filter(F.expr("abs(stored - expected)") > FACTOR_TOLERANCE)
    )
    if window_start is None:
        return mismatches.withColumn("in_scope", F.lit(True))
    split_tickers = splits.load.selectExpr("sec_id", "true AS _has_splits").distinct()
    in_scope = F.col("_has_splits").isNotNull() | (F.col("trade_date") >= window_start)
    return mismatches.join(split_tickers, "sec_id", "left").select(
        *mismatches.columns, in_scope.alias("in_scope")
    )


def find_path_mismatches(
    raw: DataFrame, file_to_path_columns: Mapping[str, str]
) -> DataFrame:
    """Return raw rows, once per file column that differs from its partition path column."""
    return union_with_label(
        "column_name",
        {
            file_col: raw.filter(f"{file_col} IS DISTINCT FROM {path_col}").selectExpr(
                *file_to_path_columns.values(),
                "secid AS sec_id",
                f"string({file_col}) AS file_value",
            )
            for file_col, path_col in file_to_path_columns.items()
        },
    )


def find_price_rule_violations(raw_history: DataFrame) -> DataFrame:
    """Return raw history rows, once per rule in `PRICE_RULES` that they violate."""
    any_violation = " OR ".join(f"({rule})" for rule in PRICE_RULES.values())
    rule_exprs = ", ".join(
        f"IF({rule}, '{name}', NULL)" for name, rule in PRICE_RULES.items()
    )
    return (
        raw_history.filter(any_violation)
        .selectExpr(
            "board",
            "dt",
            "secid AS sec_id",
            f"explode(array({rule_exprs})) AS rule_name",
        )
        .filter("rule_name IS NOT NULL")
    )
