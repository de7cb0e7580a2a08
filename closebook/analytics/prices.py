"""Price series derived from the fact table.

The fact table has one row per security and day, so every window partition here is bounded by
the number of calendar days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from closebook.conventions import (
    SECURITY_PARTITION_KEY,
    FORWARD_FILL_DAYS,
    SECURITY_KEY,
)
from closebook.models.splits import with_interval_factor
from closebook.operators.frames import max_subquery, union_all

VOLATILITY_DAYS = 20


def security_date_window() -> WindowSpec:
    """Return a window partitioned by security and ordered by trade date."""
    return Window.partitionBy(*SECURITY_PARTITION_KEY).orderBy("trade_date")


def security_cumulative_window() -> WindowSpec:
    """Return a window over a security's rows up to and including the current row."""
    return security_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def forward_fill_prices(
    fact: DataFrame, max_days: int = FORWARD_FILL_DAYS
) -> DataFrame:
    """Add `filled_price`: the latest close up to `max_days` old, split-adjusted to the row date."""
    price_struct = F.struct("trade_date", "close_price", "split_cum_factor")
    latest_price = F.last(
        F.when(F.isnotnull("close_price"), price_struct), ignorenulls=True
    )
    is_recent = F.datediff("trade_date", "_donor.trade_date") <= max_days
    return (
        fact.withColumn("_donor", latest_price.over(security_cumulative_window()))
        .withColumn("_donor", F.when(is_recent, F.col("_donor")))
        .selectExpr(
            *fact.columns,
            "_donor.trade_date AS price_date",
            """IF(_donor.split_cum_factor = split_cum_factor, _donor.close_price,
                  try_divide(_donor.close_price * _donor.split_cum_factor, split_cum_factor)
               ) AS filled_price""",
        )
    )


def adjust_for_splits(fact: DataFrame, valid_splits: DataFrame) -> DataFrame:
    """Add `adjusted_close`: the close, split-adjusted to the fact table's latest trade date.

    `later_factor` is the product of subsequent split ratios. It can't be derived by dividing
    the stored factors because they are rounded, in some cases to 0.
    """
    descending_window = Window.partitionBy("sec_id").orderBy(F.desc("split_date"))
    previous_split_date = F.lead("split_date").over(descending_window)
    factor_intervals = valid_splits.filter(
        F.col("split_date") <= max_subquery(fact, "trade_date")
    ).select(
        "sec_id",
        F.coalesce(previous_split_date, F.expr("DATE '0001-01-01'")).alias("from_date"),
        F.col("split_date").alias("to_date"),
        F.product("ratio").over(descending_window).alias("later_factor"),
    )
    return with_interval_factor(fact, factor_intervals, "later_factor").withColumn(
        "adjusted_close", F.try_divide("close_price", "later_factor")
    )


def compute_returns(fact: DataFrame) -> DataFrame:
    """Compute split-adjusted gross returns, rolling volatility and ratio to the running peak."""
    value = F.col("holding_value")
    rolling_window = security_date_window().rowsBetween(
        1 - VOLATILITY_DAYS, Window.currentRow
    )
    has_full_window = F.row_number().over(security_date_window()) > VOLATILITY_DAYS
    return (
        fact.filter("close_price > 0 AND split_cum_factor > 0")
        .selectExpr("*", "close_price * split_cum_factor AS holding_value")
        .withColumn(
            "growth", F.try_divide(value, F.lag(value).over(security_date_window()))
        )
        .withColumns(
            {
                "volatility_20": F.when(
                    has_full_window, F.stddev(F.ln("growth")).over(rolling_window)
                ),
                "peak_ratio": F.try_divide(
                    value, F.max(value).over(security_cumulative_window())
                ),
            }
        )
    )


def find_null_streaks(fact: DataFrame) -> DataFrame:
    """Find streaks of consecutive null closes per security, with the last close before each."""
    return (
        fact.withColumns(
            {
                "_closes_so_far": F.count("close_price").over(
                    security_cumulative_window()
                ),
                "_last_close": F.last("close_price", ignorenulls=True).over(
                    security_cumulative_window()
                ),
                "_is_last_row": F.lead("trade_date")
                .over(security_date_window())
                .isNull(),
            }
        )
        .filter("close_price IS NULL")
        .groupBy(*SECURITY_KEY, "_closes_so_far")
        .agg(
            F.min("trade_date").alias("from_date"),
            F.max("trade_date").alias("till_date"),
            F.count("*").alias("days"),
            F.max("_last_close").alias("last_close"),
            F.bool_or("_is_last_row").alias("ongoing"),
        )
        .drop("_closes_so_far")
    )


def compute_split_continuity(fact: DataFrame, valid_splits: DataFrame) -> DataFrame:
    """Compare the closes before and after each split.

    `continuity` is near 1 when the split ratio explains the price jump.
    """
    closes = (
        fact.filter("close_price > 0")
        .join(valid_splits, "sec_id", "left_semi")
        .selectExpr(
            "sec_id", "trade_date AS day", "struct(trade_date, close_price) AS close"
        )
    )
    splits = valid_splits.selectExpr("sec_id", "split_date AS day", "ratio")

    # A split takes effect before the same day's close, so it sorts first.
    is_close = F.isnotnull("close")
    security_window = Window.partitionBy("sec_id")
    ascending_window = security_window.orderBy("day", is_close)
    descending_window = security_window.orderBy(F.desc("day"), is_close.desc())
    nearest_close = F.last("close", ignorenulls=True)
    return (
        union_all([closes, splits])
        .withColumns(
            {
                "before": nearest_close.over(ascending_window),
                "after": nearest_close.over(descending_window),
            }
        )
        .filter(~is_close)
        .selectExpr(
            "sec_id",
            "day AS split_date",
            "ratio",
            "before.trade_date AS before_date",
            "before.close_price AS before_close",
            "after.trade_date AS after_date",
            "after.close_price AS after_close",
            "after.close_price * ratio / before.close_price AS continuity",
        )
    )
