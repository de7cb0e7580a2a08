"""Warehouse models as views over an input directory, computed on demand and never persisted."""

from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.conventions import OPEN_START_DATE
from closebook.functions.utc import EPOCH, end_of_day, from_micros, utc_midnight
from closebook.models.price_fact import (
    filter_main_board,
    merge_window,
    nightly_window_start,
    build_price_fact,
)
from closebook.models.security_dim import (
    with_run_at,
    build_listing_snapshot,
    prepare_listing,
    build_security_dim,
)
from closebook.models.staging import stage
from closebook.operators.frames import max_subquery, union_all
from closebook.operators.loads import (
    filter_latest_load_per_path,
    filter_loads_as_of,
    get_max_load_time,
)
from closebook.sources.feeds import HISTORY, LISTING, SPLITS, Feed
from closebook.sources.inputs import Inputs


class ModelViews:
    """Warehouse models derived from the loads archived in `data_dir`.

    Run timestamps come from the loads rather than the system clock, so the output is
    deterministic.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.inputs = Inputs(spark, data_dir)

    def loads(self, feed: Feed) -> DataFrame:
        """Return all typed loads of a feed, including superseded ones."""
        return self.inputs.loads(feed)

    def current_raw(self, feed: Feed) -> DataFrame:
        """Return the current rows of a feed's raw table."""
        return filter_latest_load_per_path(self.loads(feed), feed.path)

    def staging(self, feed: Feed) -> DataFrame:
        """Apply the staging model to a feed's current rows."""
        return stage(self.current_raw(feed), feed)

    @cached_property
    def history(self) -> DataFrame:
        """All staged history loads."""
        return stage(self.loads(HISTORY), HISTORY)

    @cached_property
    def listing(self) -> DataFrame:
        """All staged listing loads."""
        return stage(self.loads(LISTING), LISTING)

    @cached_property
    def splits(self) -> DataFrame:
        """All staged splits loads."""
        return stage(self.loads(SPLITS), SPLITS)

    @cached_property
    def fact(self) -> DataFrame:
        """The price fact table."""
        return self.rebuilt_fact

    @cached_property
    def rebuilt_fact(self) -> DataFrame:
        """The price fact table produced by a full rebuild."""
        return build_price_fact(
            self.history, self.splits, self._last_night.select("run_at").scalar()
        )

    @cached_property
    def prepared_listing(self) -> DataFrame:
        """All loads of the main board's listing, prepared for the snapshot."""
        return prepare_listing(filter_main_board(self.listing))

    @cached_property
    def snapshot(self) -> DataFrame:
        """The SCD Type 2 snapshot built from all prepared listing loads."""
        return build_listing_snapshot(with_run_at(self.prepared_listing))

    @cached_property
    def dimension(self) -> DataFrame:
        """The security dimension, using the latest listing load time as its run timestamp."""
        return build_security_dim(
            self.snapshot, max_subquery(filter_main_board(self.listing), "extracted_at")
        )

    @cached_property
    def last_listing_at(self) -> datetime:
        """The timestamp of the main board's latest listing load."""
        return get_max_load_time(filter_main_board(self.listing)) or EPOCH

    @property
    def last_listing(self) -> DataFrame:
        """The main board's latest listing load, prepared for the snapshot."""
        return self.prepared_listing.filter(
            F.col("extracted_at") == self.last_listing_at
        )

    @property
    def last_trade_day(self) -> date:
        """The main board's latest trade date."""
        return self._last_night_values[0]

    @property
    def last_run_at(self) -> datetime:
        """The latest run's start time: once the trade date ends and all prices and splits load."""
        return from_micros(self._last_night_values[1])

    def fact_at_end_of(self, day: date) -> DataFrame:
        """Rebuild the full fact table as of the end of a UTC day."""
        day_end = end_of_day(day)
        return build_price_fact(
            filter_loads_as_of(self.history, day_end),
            filter_loads_as_of(self.splits, day_end),
            day_end,
        )

    @cached_property
    def fact_after_last_night(self) -> DataFrame:
        """The fact table after the latest nightly merge. Dates before its window may be stale."""
        window_start = nightly_window_start(self.last_trade_day)
        target = self.fact_at_end_of(self.last_trade_day)
        source = build_price_fact(
            self.history, self.splits, self.last_run_at, window_start
        )
        merged = merge_window(target, source, window_start).select(*target.columns)
        return target.filter(F.col("trade_date") < window_start).union(merged)

    @cached_property
    def _last_night(self) -> DataFrame:
        load_times = union_all(
            [
                filter_main_board(self.history).select("dt", "extracted_at"),
                self.splits[["extracted_at"]],
            ]
        )
        trade_day = F.coalesce(F.max("dt"), F.lit(OPEN_START_DATE))
        run_at = F.greatest(
            F.max("extracted_at"), utc_midnight(F.date_add(trade_day, 1))
        )
        return load_times.agg(trade_day.alias("trade_day"), run_at.alias("run_at"))

    @cached_property
    def _last_night_values(self) -> tuple[date, int]:
        return tuple(
            self._last_night.select("trade_day", F.unix_micros("run_at")).first()
        )


# The source of a read-only query: an input directory or views, e.g. over a persisted warehouse.
Source = str | ModelViews


def get_model_views(spark: SparkSession, source: Source) -> ModelViews:
    """Resolve `source` to a `ModelViews` instance."""
    return source if isinstance(source, ModelViews) else ModelViews(spark, source)
