"""Approximate data profiling with mergeable sketches, which use bounded memory per group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.conventions import SECURITY_PARTITION_KEY, SECURITY_KEY
from closebook.functions.utc import month_start

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14

# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 1000

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def profile_history(raw_history: DataFrame) -> DataFrame:
    """Compute exact row counts and approximate distinct tickers and keys per board and month."""

    def approx_distinct(*columns: str) -> Column:
        # Hash first so that empty tickers are counted; the sketch skips empty strings.
        key_hash = F.when(F.isnotnull("secid"), F.xxhash64(*columns))
        return _estimate_distinct_count(F.hll_sketch_agg(key_hash, _HLL_LG_CONFIG_K))

    return raw_history.groupBy("board", month_start("dt")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("legalcloseprice")).alias("null_prices"),
        approx_distinct("secid").alias("approx_securities"),
        approx_distinct("secid", "dt").alias("approx_keys"),
    )


def estimate_turnover_quantiles(raw_history: DataFrame) -> DataFrame:
    """Estimate turnover `QUANTILES` per board and day over rows with positive turnover."""
    estimates = F.percentile_approx(
        "tradevalue", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        raw_history.filter("tradevalue > 0")
        .groupBy("board", "dt")
        .agg(
            F.count("*").alias("row_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def estimate_security_holders(lots: DataFrame) -> DataFrame:
    """Estimate the distinct portfolios that bought each security, per month and cumulatively.

    Holders are the running union of the monthly sketches, so the lots are read only once.
    """
    cumulative_window = Window.partitionBy(*SECURITY_PARTITION_KEY).orderBy(
        "month_start"
    )
    return (
        lots.dropna(subset=[*SECURITY_KEY, "open_date"])
        .groupBy(*SECURITY_PARTITION_KEY, month_start("open_date"))
        .agg(
            F.count("*").alias("lots"),
            F.hll_sketch_agg("portfolio_id", _HLL_LG_CONFIG_K).alias("buyers"),
        )
        .select(
            *SECURITY_KEY,
            "month_start",
            "lots",
            F.hll_sketch_estimate("buyers").alias("approx_buyers"),
            F.hll_sketch_estimate(
                F.hll_union_agg("buyers").over(cumulative_window)
            ).alias("approx_holders"),
        )
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    # An unmerged sketch's estimate depends on insertion order. After a self-union it depends
    # only on the registers, so duplicates and partitioning can't affect the result.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
