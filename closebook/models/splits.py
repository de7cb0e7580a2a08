"""Stock splits and the cumulative split factor.

A security's factor K on a given date is the product of its split ratios up to that date.
A quantity held on date d0 becomes `quantity * K(d) / K(d0)` on date d. A new split never
changes the factor for earlier dates, so the price fact table can be loaded incrementally.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.conventions import EXCHANGE, FACTOR_DECIMALS, OPEN_END_DATE
from closebook.operators.consensus import (
    deduplicate_consistent_rows,
    check_key_consistency,
    get_rejected_rows,
)
from closebook.operators.loads import filter_latest_load
from closebook.operators.lookup import Lookup
from closebook.operators.scratch import materialize

_SPLIT_KEY = ("extracted_at", "sec_id", "trade_date")
_QUANTITY_COLUMNS = ("split_before", "split_after")
_HAS_RATIO = "(split_before > 0 AND split_after > 0) IS TRUE"


def get_valid_splits_by_load(splits: DataFrame) -> DataFrame:
    """Return each staged load's valid splits: `published_at`, `sec_id`, `split_date`, `ratio`.

    A valid split has a ticker, a date and two positive quantities. Identical rows are
    deduplicated, and splits published with conflicting quantities are dropped.
    """
    return deduplicate_consistent_rows(
        splits.filter(_HAS_RATIO), _SPLIT_KEY, _QUANTITY_COLUMNS
    ).selectExpr(
        "extracted_at AS published_at",
        "sec_id",
        "trade_date AS split_date",
        "split_after / split_before AS ratio",
    )


def usable_splits(splits: DataFrame) -> DataFrame:
    """Return the valid splits from the latest load."""
    return get_valid_splits_by_load(filter_latest_load(splits))


def get_invalid_splits(splits: DataFrame) -> DataFrame:
    """Return the latest load's rows that `usable_splits` rejects, each with a `reason`."""
    return get_invalid_splits_for_load(filter_latest_load(splits))


def get_invalid_splits_for_load(load: DataFrame) -> DataFrame:
    """Return the invalid split rows in a staged load, each with a `reason`."""
    with_ratio = load.filter(_HAS_RATIO)
    rejected = get_rejected_rows(
        with_ratio,
        check_key_consistency(with_ratio, _SPLIT_KEY, _QUANTITY_COLUMNS),
        _SPLIT_KEY,
    )
    without_ratio = load.filter(f"NOT ({_HAS_RATIO})").withColumn(
        "reason", F.lit("bad_quantity")
    )
    return rejected.unionByName(without_ratio)


def build_factor_intervals(valid_splits: DataFrame) -> DataFrame:
    """Build one [`from_date`, `to_date`) interval per split, with its cumulative factor.

    The running product is rounded once, so very large reverse splits can round it to 0.
    """
    split_window = Window.partitionBy("published_at", "sec_id").orderBy("split_date")
    running_product = F.product("ratio").over(
        split_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return valid_splits.select(
        "published_at",
        "sec_id",
        F.col("split_date").alias("from_date"),
        F.coalesce(F.lead("split_date").over(split_window), F.lit(OPEN_END_DATE)).alias(
            "to_date"
        ),
        "ratio",
        F.round(running_product, FACTOR_DECIMALS).alias("split_cum_factor"),
    )


def with_split_factor(
    prices: DataFrame, valid_splits: DataFrame, join_keys: Sequence[str] = ("sec_id",)
) -> DataFrame:
    """Add `split_cum_factor` as of each row's `trade_date`, defaulting to 1 before the first split.

    Factors are computed before the join, so each price matches at most one interval and prices
    are never aggregated. Add `published_at` to `join_keys` to select a splits load per row.
    """
    return with_interval_factor(
        prices, build_factor_intervals(valid_splits), "split_cum_factor", join_keys
    )


def with_interval_factor(
    prices: DataFrame,
    intervals: DataFrame,
    factor_column: str,
    join_keys: Sequence[str] = ("sec_id",),
) -> DataFrame:
    """Add `factor_column` from the interval containing each row's `trade_date`, defaulting to 1.

    Splits only apply to `EXCHANGE`; the same ticker on another exchange keeps a factor of 1.
    """
    key_conditions = [
        F.col(f"price.{key}") == F.col(f"span.{key}") for key in join_keys
    ]
    interval_condition = F.expr("from_date <= trade_date AND trade_date < to_date")
    if "exchange" in prices.columns:
        interval_condition &= F.col("price.exchange") == EXCHANGE
    return (
        prices.alias("price")
        .join(intervals.alias("span"), [*key_conditions, interval_condition], "left")
        .selectExpr("price.*", f"coalesce({factor_column}, 1) AS {factor_column}")
    )


class CurrentSplits(NamedTuple):
    """The latest staged `load` and the factor `intervals` built from its valid splits."""

    load: DataFrame
    intervals: DataFrame
    is_broadcast: bool = False

    @classmethod
    def of(cls, splits: DataFrame) -> "CurrentSplits":
        """Create an instance from staged loads."""
        load = filter_latest_load(splits)
        return cls(load, build_factor_intervals(get_valid_splits_by_load(load)))

    @classmethod
    def measured(cls, splits: DataFrame) -> "CurrentSplits":
        """Like `of`, but materialize the splits for reuse and check if they can be broadcast."""
        load = materialize(filter_latest_load(splits))
        lookup = Lookup(
            build_factor_intervals(get_valid_splits_by_load(load)), ["sec_id"]
        )
        return cls(load, lookup.table, lookup.is_broadcast)

    def for_join(self) -> "CurrentSplits":
        """Broadcast the intervals if known to be small enough, to avoid shuffling the prices."""
        return (
            self._replace(intervals=F.broadcast(self.intervals))
            if self.is_broadcast
            else self
        )

    @property
    def usable(self) -> DataFrame:
        """The valid splits, as returned by `usable_splits`."""
        return self.intervals.selectExpr(
            "published_at", "sec_id", "from_date AS split_date", "ratio"
        )
