"""Index the fact table's trading days so date ranges can use integer arithmetic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.operators.scratch import materialize


class TradeCalendar:
    """A zero-based index of the distinct trading days.

    There is at most one row per calendar day regardless of the fact table's size, so it is safe
    to use an unpartitioned window and broadcast the result.
    """

    def __init__(self, fact: DataFrame):
        date_window = Window.orderBy("trade_date")
        day_after_previous = F.date_add(F.lag("trade_date").over(date_window), 1)
        self._days = materialize(
            fact.select("trade_date")
            .distinct()
            .select(
                "trade_date",
                (F.row_number().over(date_window) - 1).alias("day_no"),
                F.coalesce(day_after_previous, "trade_date").alias("awaited_from"),
            )
        )

    @property
    def days(self) -> DataFrame:
        """Every `trade_date` with its `day_no`."""
        return self._days.select("trade_date", "day_no")

    def with_day_no(self, df: DataFrame, date_col: str) -> DataFrame:
        """Add the `day_no` of the first trading day on or after `date_col`.

        Rows outside the calendar's range are dropped.
        """
        calendar_date = F.explode(F.sequence("awaited_from", "trade_date")).alias(
            date_col
        )
        return df.join(
            F.broadcast(self._days.select(calendar_date, "day_no")), date_col
        )

    def with_trade_date(self, df: DataFrame) -> DataFrame:
        """Add the `trade_date` for each `day_no`, dropping rows outside the calendar's range."""
        return df.join(F.broadcast(self.days), "day_no")
