"""Measure how much portfolio value is understated by treating missing prices as zero."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.conventions import (
    SECURITY_PARTITION_KEY,
    FORWARD_FILL_DAYS,
    SECURITY_KEY,
)
from closebook.operators.frames import union_all
from closebook.operators.lookup import Lookup
from closebook.operators.parallel import run_concurrently
from closebook.operators.scratch import materialize
from closebook.operators.skew import Salting
from closebook.site.lots import is_opened_in_period, build_opening_periods
from closebook.site.trade_calendar import TradeCalendar

# Number of trading days per bigint bitmask.
_MASK_DAYS = 64


def compute_missing_price_impact(lots: DataFrame, fact: DataFrame) -> DataFrame:
    """Compute unpriced lots, affected portfolios and forward-filled value per trading day.

    Lots are never exploded to daily rows: counts and values are running totals per security, and
    each portfolio's affected days are combined as bitmasks.
    """
    fact = materialize(
        fact.select(*SECURITY_KEY, "trade_date", "close_price", "split_cum_factor")
    )
    calendar = TradeCalendar(fact)
    open_lots = calendar.with_day_no(lots.filter("quantity IS NOT NULL"), "open_date")
    daily_purchases = open_lots.groupBy(*SECURITY_KEY, "open_date", "day_no").agg(
        F.count("*").alias("lots"),
        F.sum(F.col("quantity").cast("double")).alias("quantity"),
    )
    gaps, periods, daily_purchases = run_concurrently(
        lots.sparkSession,
        lambda: materialize(_find_unpriced_days(fact, calendar)),
        lambda: materialize(build_opening_periods(fact)),
        lambda: materialize(daily_purchases),
    )
    salting = Salting(daily_purchases, SECURITY_KEY, weight="lots")
    return (
        calendar.days.join(
            _aggregate_unpriced_lots(daily_purchases, periods, gaps), "day_no", "left"
        )
        .join(
            _count_affected_portfolios(open_lots, periods, gaps, salting),
            "day_no",
            "left",
        )
        .fillna(0)
        .select(
            "trade_date",
            "unpriced_lots",
            "affected_portfolios",
            "carried_lots",
            "carried_value",
        )
    )


def _find_unpriced_days(fact: DataFrame, calendar: TradeCalendar) -> DataFrame:
    """Find unpriced days since each security's first row, with forward-filled base unit values."""
    security_window = Window.partitionBy(*SECURITY_PARTITION_KEY).orderBy("day_no")
    price = F.expr("""IF(close_price IS NULL, NULL,
              struct(trade_date AS day, split_cum_factor * close_price AS worth))""")
    next_day_no = F.lead("day_no", default=calendar.days.count()).over(security_window)
    gap_ranges = calendar.with_day_no(fact, "trade_date").select(
        *SECURITY_KEY,
        F.expr("IF(close_price IS NULL, day_no, day_no + 1) AS first_day"),
        (next_day_no - 1).alias("last_day"),
        F.last(price, ignorenulls=True).over(security_window).alias("donor"),
    )
    gap_days = gap_ranges.filter("first_day <= last_day").selectExpr(
        *SECURITY_KEY, "donor", "explode(sequence(first_day, last_day)) AS day_no"
    )
    return calendar.with_trade_date(gap_days).selectExpr(
        *SECURITY_KEY,
        "day_no",
        f"IF(datediff(trade_date, donor.day) <= {FORWARD_FILL_DAYS}, donor.worth, NULL) AS carried_worth",
    )


def _aggregate_unpriced_lots(
    daily_purchases: DataFrame, periods: DataFrame, gaps: DataFrame
) -> DataFrame:
    purchases = (
        daily_purchases.join(periods, list(SECURITY_KEY))
        .filter(is_opened_in_period())
        .selectExpr(
            *SECURITY_KEY,
            "day_no",
            "lots",
            "quantity / opening_factor AS units",
            "false AS is_gap",
        )
    )
    # The default RANGE frame also includes purchases made on the same day as the gap.
    cum_window = Window.partitionBy(*SECURITY_PARTITION_KEY).orderBy("day_no")
    return (
        union_all([purchases, gaps.withColumn("is_gap", F.lit(True))])
        .withColumns(
            {
                "lots": F.sum("lots").over(cum_window),
                "units": F.sum("units").over(cum_window),
            }
        )
        .filter("is_gap")
        .groupBy("day_no")
        .agg(
            F.sum("lots").alias("unpriced_lots"),
            F.expr(
                "sum(lots) FILTER (WHERE carried_worth IS NOT NULL) AS carried_lots"
            ),
            F.expr("sum(units * carried_worth) AS carried_value"),
        )
    )


def _count_affected_portfolios(
    open_lots: DataFrame, periods: DataFrame, gaps: DataFrame, salting: Salting
) -> DataFrame:
    masks = gaps.groupBy(
        *SECURITY_KEY, F.expr(f"day_no - day_no % {_MASK_DAYS} AS first_day")
    ).agg(F.expr(f"bit_or(shiftleft(1L, day_no % {_MASK_DAYS})) AS unpriced"))
    held_days_mask = "shiftleft(-1L, greatest(day_no - first_day, 0))"
    is_held = is_opened_in_period() & F.expr(f"day_no < first_day + {_MASK_DAYS}")
    return (
        Lookup(masks.join(periods, list(SECURITY_KEY)), SECURITY_KEY)
        .join(open_lots, "inner", is_held, salting)
        .groupBy("portfolio_id", "first_day")
        .agg(F.expr(f"bit_or(unpriced & {held_days_mask}) AS affected"))
        .selectExpr(
            "first_day", "affected", f"explode(sequence(0, {_MASK_DAYS - 1})) AS bit"
        )
        .filter("getbit(affected, bit) = 1")
        .groupBy(F.expr("first_day + bit AS day_no"))
        .agg(F.count("*").alias("affected_portfolios"))
    )
