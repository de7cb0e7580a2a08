"""Split adjustment and valuation of lots.

The site values a lot with a missing price at 0. That rule is applied here, not in the fact table.
"""

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.conventions import (
    SECURITY_PARTITION_KEY,
    FACTOR_TOLERANCE,
    OPEN_END_DATE,
    SECURITY_KEY,
)
from closebook.operators.as_of import as_of_join
from closebook.operators.lookup import Lookup
from closebook.operators.skew import Salting

_SIDES = ("shown", "correct")


def with_opening_price(lots: DataFrame, fact: DataFrame) -> DataFrame:
    """Add the price and factor from the latest trade date on or before each lot's open date."""
    prices = fact.selectExpr(
        *SECURITY_KEY,
        "trade_date AS matched_date",
        "close_price AS opening_price",
        "split_cum_factor AS opening_factor",
    )
    match_kind = F.expr("""CASE WHEN matched_date = open_date THEN 'exact'
                WHEN matched_date < open_date THEN 'earlier' ELSE 'none' END""")
    matched = as_of_join(
        lots, prices, SECURITY_PARTITION_KEY, "open_date", "matched_date"
    )
    return matched.withColumn("match_kind", match_kind)


def build_factor_periods(fact: DataFrame) -> DataFrame:
    """Return each security's date ranges with a constant split factor, plus its latest fact row."""
    date_window = Window.partitionBy(*SECURITY_PARTITION_KEY).orderBy("trade_date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    factor = F.col("split_cum_factor")
    return (
        fact.select(
            *SECURITY_KEY,
            "trade_date",
            factor.alias("period_factor"),
            (F.row_number().over(date_window) == 1).alias("is_first_period"),
            factor.eqNullSafe(F.lag(factor).over(date_window)).alias("_continues"),
            F.last("trade_date").over(full_window).alias("last_date"),
            F.last(factor).over(full_window).alias("last_factor"),
            F.last("close_price").over(full_window).alias("last_close"),
        )
        .filter("NOT _continues")
        .withColumn(
            "to_date",
            F.coalesce(F.lead("trade_date").over(date_window), F.lit(OPEN_END_DATE)),
        )
        .withColumnRenamed("trade_date", "from_date")
        .drop("_continues")
    )


class Valuation:
    """Values lots as of `value_date`, which defaults to the fact table's latest trade date.

    The factor changes only at splits, so the fact table reduces to little more than one row per
    security and the lots need a single lookup instead of an as-of join.
    """

    def __init__(self, fact: DataFrame, value_date: date | None = None):
        if value_date is not None:
            fact = fact.filter(F.col("trade_date") <= value_date)
        self._given_date = value_date
        self._periods = Lookup(build_factor_periods(fact), SECURITY_KEY)

    @cached_property
    def value_date(self) -> date | None:
        """The valuation date; None if no date was given and the fact table is empty."""
        return (
            self._given_date or self._periods.table.agg(F.max("last_date")).first()[0]
        )

    @property
    def periods(self) -> DataFrame:
        """The output of `build_factor_periods` for fact rows up to the valuation date."""
        return self._periods.table

    def appraise(self, lots: DataFrame, salting: Salting | None = None) -> DataFrame:
        """Add `value_date`, `current_quantity`, `close_price` and `position_value` to all lots.

        The quantity is null for lots opened after `value_date` or before the security's first price.
        """
        value_date = F.lit(self.value_date).cast("date")
        split_adjusted = F.expr("try_divide(quantity * last_factor, period_factor)")
        quantity = F.when(
            F.col("open_date").between(F.col("from_date"), value_date), split_adjusted
        )
        price = F.when(F.col("last_date") == value_date, F.col("last_close"))
        # A lot that predates the price history has no opening factor but still gets the last price.
        in_period = F.expr(
            "(from_date <= open_date OR is_first_period) AND open_date < to_date"
        )
        return self._periods.join(lots, "left", in_period, salting).select(
            *lots.columns,
            value_date.alias("value_date"),
            quantity.alias("current_quantity"),
            price.alias("close_price"),
            F.coalesce(quantity * price, F.lit(0.0)).alias("position_value"),
        )

    def open_lots(self, lots: DataFrame) -> DataFrame:
        """Return valuations for the lots opened on or before the valuation date."""
        return self.appraise(lots).filter("open_date <= value_date")


def build_opening_periods(fact: DataFrame) -> DataFrame:
    """Return the open date ranges for which lots can be split-adjusted, with their factors.

    Dividing a lot's quantity by `opening_factor` gives its base units, the quantity before any split.
    Its quantity on any date is its base units multiplied by that date's factor.
    """
    periods = build_factor_periods(fact).filter("period_factor > 0")
    return periods.selectExpr(
        *SECURITY_KEY, "from_date", "to_date", "period_factor AS opening_factor"
    )


def is_opened_in_period() -> Column:
    """Return a predicate that is true when `open_date` is in [`from_date`, `to_date`)."""
    return F.expr("from_date <= open_date AND open_date < to_date")


def find_misstated_lots(
    lots: DataFrame, shown_fact: DataFrame, correct_fact: DataFrame
) -> DataFrame:
    """Return lots whose split-adjusted quantity differs between `shown_fact` and `correct_fact`.

    The two fact tables are compared first, so lots are joined only to the date ranges that differ.
    """
    correct_valuation = Valuation(correct_fact)
    shown_valuation = Valuation(shown_fact, correct_valuation.value_date)
    mismatched_periods = (
        shown_valuation.periods.alias("shown")
        .join(correct_valuation.periods.alias("correct"), list(SECURITY_KEY))
        .selectExpr(
            *SECURITY_KEY,
            "greatest(shown.from_date, correct.from_date) AS from_date",
            "least(shown.to_date, correct.to_date) AS to_date",
            *(
                f"{side}.{kind}_factor AS {side}_{kind}"
                for side in _SIDES
                for kind in ("period", "last")
            ),
        )
        .withColumn(
            "to_date",
            F.least("to_date", F.date_add(F.lit(correct_valuation.value_date), 1)),
        )
        .filter("from_date < to_date")
        .filter("shown_period != correct_period OR shown_last != correct_last")
    )
    quantity_exprs = (
        f"try_divide(quantity * {s}_last, {s}_period) AS {s}_quantity" for s in _SIDES
    )
    return (
        Lookup(mismatched_periods, SECURITY_KEY)
        .join(lots, "inner", is_opened_in_period())
        .selectExpr(*lots.columns, *quantity_exprs)
        .filter(
            _differs_beyond_tolerance(
                F.col("shown_quantity"), F.col("correct_quantity")
            )
        )
    )


def _differs_beyond_tolerance(left: Column, right: Column) -> Column:
    return F.abs(left - right) > FACTOR_TOLERANCE * F.greatest(
        F.abs(left), F.abs(right)
    )
