"""Price fact jobs: full build, windowed merge, backfill, and repair after a late-arriving split."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import cached_property, partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.conventions import (
    OPEN_START_DATE,
    DEFAULT_VENUE,
    RELOAD_DAYS,
    SECURITY_KEY,
    Venue,
)
from closebook.models.price_fact import (
    PRICE_FACT,
    fact_from_quotes,
    merge_window,
    nightly_window_start,
    find_stale_days,
    build_quotes,
    get_rejected_history,
    select_source_rows,
)
from closebook.models.splits import CurrentSplits, get_invalid_splits_for_load
from closebook.operators.merge import with_merge_action
from closebook.operators.parallel import run_concurrently
from closebook.operators.scratch import materialize
from closebook.plans.outcomes import Outcome, report_findings
from closebook.plans.split_record import SplitRecord
from closebook.plans.warehouse import Warehouse
from closebook.quality.checks import stale_factors
from closebook.quality.suites import STALE_FACTORS, WITHDRAWN_FACTORS, fact_checks
from closebook.sources.feeds import HISTORY, SPLITS
from closebook.sources.schemas import validate_schema
from closebook.sources.tables import PartitionedTable

log = logging.getLogger(__name__)

Written = TypeVar("Written")


@dataclass(frozen=True)
class FactRun:
    """The result of a fact table job.

    `outcome` is the result of the quality checks; rows are written even if they fail. `merged`
    holds the processed days, with each row's `merge_action` and `previous` values. `window_start`
    is None if there was nothing to write.
    """

    outcome: Outcome
    window_start: date | None
    merged: DataFrame
    read_other_days: Callable[[], DataFrame] | None = None

    def whole_fact(self) -> DataFrame:
        """Return the union of `merged` and the rows of all other days, marked as 'kept'."""
        if self.read_other_days is None:
            return self.merged
        return self.merged.union(with_merge_action(self.read_other_days(), "kept"))


@dataclass(frozen=True)
class FactJob:
    """A fact table job that reads staged splits and history from the raw layer or from all loads.

    `read_history` returns the history and may omit days before the given date. `before_write` is
    called with the merged rows before the table is modified. The job writes only the rows for its
    `venue` and leaves other exchanges unchanged.
    """

    warehouse: Warehouse
    read_history: Callable[[date | None], DataFrame]
    splits: DataFrame
    run_at: datetime
    before_write: Callable[[DataFrame], None] = lambda _merged_df: None
    venue: Venue = DEFAULT_VENUE

    @classmethod
    def from_raw_layer(cls, warehouse: Warehouse, run_at: datetime) -> "FactJob":
        """Create a job that reads the current contents of the warehouse's raw tables."""
        return cls(
            warehouse,
            partial(warehouse.staged, HISTORY),
            warehouse.staged(SPLITS),
            run_at,
        )

    @classmethod
    def from_loads(
        cls,
        warehouse: Warehouse,
        history_df: DataFrame,
        splits_df: DataFrame,
        run_at: datetime,
    ) -> "FactJob":
        """Create a job from staged loads stored outside the raw layer."""
        return cls(warehouse, lambda _first_day: history_df, splits_df, run_at)

    def write(self) -> None:
        """Rebuild the fact table in full without running quality checks."""

        def overwrite_table(source_df: DataFrame) -> None:
            self.before_write(with_merge_action(source_df, "inserted"))
            fact_table = self.warehouse.fact
            if len(self.warehouse.venues) > 1 and fact_table.exists():
                source_df = source_df.unionByName(
                    self._recovered_table().read().filter(~self._is_own)
                )
            fact_table.replace(source_df)
            if self.venue == DEFAULT_VENUE:
                SplitRecord(fact_table.current()).confirm(self._current_splits.usable)

        self._deliver(self._all_history, overwrite_table)

    def build(self) -> FactRun:
        """Rebuild the fact table in full and run quality checks on all rows."""
        self.write()
        fact_df = self.warehouse.fact.read()
        outcome = self._check(fact_df, self._all_history)
        return FactRun(outcome, OPEN_START_DATE, with_merge_action(fact_df, "inserted"))

    def merge_trade_day(self, trade_day: date) -> FactRun:
        """Run the scheduled merge and quality checks for a trade day and the six days before it.

        Earlier days are never written, and are read only if a changed split may have made their
        factors stale. The first run does a full build.
        """
        if not self.warehouse.fact.exists():
            return self.build()
        return self._merge(self._recovered_table(), nightly_window_start(trade_day))

    def catch_up(
        self, window_start: date | None = None, look_back_days: int = RELOAD_DAYS
    ) -> FactRun:
        """Merge and validate all days from `window_start`; fully build a missing or empty table.

        By default the window starts `look_back_days` before the table's latest trade date, so it
        covers an outage of any length.
        """
        if not self.warehouse.fact.exists():
            return self.build()
        table = self._recovered_table()
        last_day = table.read().filter(self._is_own).agg(F.max("trade_date")).first()[0]
        if last_day is None:
            return self.build()
        return self._merge(
            table, window_start or last_day - timedelta(days=look_back_days)
        )

    def backfill(self) -> FactRun:
        """Merge only the days whose latest load is missing from the fact table, regardless of age.

        A file that arrives weeks late falls outside the nightly window, and widening the window
        to include it would also rewrite every day in between.
        """
        table = self._recovered_table()
        fact_df = table.read()
        # Collects at most one value per calendar day; literals enable partition pruning on both tables.
        stale_days = [
            day
            for (day,) in find_stale_days(
                fact_df, self._all_history, self.venue
            ).collect()
        ]
        if not stale_days:
            return FactRun(Outcome.SKIPPED, None, with_merge_action(fact_df, "kept"))
        return self._merge(table, min(stale_days), only_days=stale_days)

    def repair(self, search_start: date | None = None) -> FactRun:
        """Re-merge from the first day with a stale split factor, then validate the whole table.

        The `stale_factors` report records the first affected date for each security.
        `search_start` limits the search for securities that have no splits.
        """
        table = self._recovered_table()
        fact_df = table.read()
        report = self.warehouse.report("stale_factors")
        report.replace(
            stale_factors(fact_df, self.splits, search_start)
            .groupBy(*SECURITY_KEY)
            .agg(
                F.min("trade_date").alias("first_bad_date"),
                F.count("*").alias("stale_rows"),
            )
        )
        repair_start = report.read().agg(F.min("first_bad_date")).first()[0]
        if repair_start is None:
            return FactRun(
                self._check(fact_df, self._all_history),
                None,
                with_merge_action(fact_df, "kept"),
            )
        return self._merge(table, repair_start, check_all_days=True)

    @property
    def _is_own(self) -> Column:
        return F.col("exchange") == self.venue.exchange

    @cached_property
    def _all_history(self) -> DataFrame:
        return self.read_history(None)

    @cached_property
    def _current_splits(self) -> CurrentSplits:
        return CurrentSplits.measured(self.splits)

    def _recovered_table(self) -> PartitionedTable:
        table = self.warehouse.fact.current()
        table.recover()
        return table

    def _merge(
        self,
        table: PartitionedTable,
        window_start: date,
        only_days: Sequence[date] = (),
        check_all_days: bool = False,
    ) -> FactRun:
        validate_schema(table.design.schema, PRICE_FACT.schema, table.path)
        history_df = self.read_history(window_start)
        split_record = SplitRecord(table)

        def is_in_scope(date_col: str = "trade_date") -> Column:
            return (
                F.col(date_col).isin(*only_days)
                if only_days
                else F.col(date_col) >= window_start
            )

        def merge_into_table(source_df: DataFrame) -> DataFrame:
            source_df = PRICE_FACT.conform(source_df, table.path)
            merged_df = materialize(
                self._merged_rows(table, source_df, window_start, is_in_scope())
            )
            self.before_write(merged_df)
            split_record.announce(self._current_splits.usable)
            table.rewrite_partitions(merged_df.select(*source_df.columns))
            return merged_df

        log.info("Merging the price fact from %s on", window_start)
        merged_df = self._deliver(
            history_df.filter(is_in_scope("dt")), merge_into_table
        )
        if check_all_days:
            outcome = self._check(table.read(), self._all_history)
        else:
            unverified_df = table.read(min(window_start, split_record.in_doubt_from))
            outcome = self._check(unverified_df, history_df, window_start)
        return FactRun(
            outcome,
            window_start,
            merged_df,
            lambda: table.read().filter(~is_in_scope()),
        )

    def _merged_rows(
        self,
        table: PartitionedTable,
        source_df: DataFrame,
        window_start: date,
        is_in_scope: Column,
    ) -> DataFrame:
        return merge_window(
            table.read(window_start).filter(is_in_scope), source_df, window_start
        )

    def _deliver(
        self, history_df: DataFrame, write_fn: Callable[[DataFrame], Written]
    ) -> Written:
        """Build fact rows from `history_df`, pass them to `write_fn`, and quarantine rejects."""
        warehouse = self.warehouse
        source_df = select_source_rows(history_df, venue=self.venue)
        quotes_df, splits = run_concurrently(
            warehouse.spark,
            lambda: materialize(build_quotes(source_df)),
            lambda: self._current_splits,
        )
        valid_splits_df = splits.for_join().usable
        write_result, *_ = run_concurrently(
            warehouse.spark,
            lambda: write_fn(
                fact_from_quotes(quotes_df, valid_splits_df, self.run_at, self.venue)
            ),
            lambda: warehouse.quarantine(HISTORY).replace(
                get_rejected_history(source_df, quotes_df)
            ),
            lambda: warehouse.quarantine(SPLITS).replace(
                get_invalid_splits_for_load(splits.load)
            ),
        )
        return write_result

    def _check(
        self,
        fact_df: DataFrame,
        history_df: DataFrame,
        window_start: date | None = None,
    ) -> Outcome:
        """Validate `fact_df`, which must cover the window and all days with possibly stale factors."""
        checks = fact_checks(
            fact_df,
            history_df,
            self._current_splits,
            window_start,
            self.warehouse.venues,
        )
        findings = report_findings(self.warehouse, "fact", checks)
        if STALE_FACTORS not in findings and WITHDRAWN_FACTORS not in findings:
            SplitRecord(self.warehouse.fact.current()).confirm(
                self._current_splits.usable
            )
        return Outcome.of_findings(findings)
