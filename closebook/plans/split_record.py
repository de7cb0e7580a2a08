"""Track which stored split factors have already been validated.

A stored factor only becomes stale when the published splits change. Recording the splits that the
fact table was validated against lets the nightly check avoid a full table scan.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.conventions import OPEN_START_DATE, OPEN_END_DATE
from closebook.sources.tables import PartitionedTable, VersionedTable

_SPLIT_COLUMNS = ("sec_id", "split_date", "ratio")


class SplitRecord:
    """The valid splits that a fact table's factors match for all dates before `in_doubt_from`.

    The record is stored in the fact table's directory, so it cannot outlive the rows it describes.
    If no record exists, all dates need validation.
    """

    def __init__(self, fact: PartitionedTable):
        self._table = VersionedTable(fact.spark, f"{fact.path}/_splits")

    @property
    def in_doubt_from(self) -> date:
        """The earliest date that may have a stale split factor."""
        date_str = self._table.properties().get("in_doubt_from")
        return date.fromisoformat(date_str) if date_str else OPEN_START_DATE

    def announce(self, valid_splits: DataFrame) -> None:
        """Invalidate dates affected by changed splits. Call before writing rows that use them."""
        if not self._table.exists():
            return
        combined_splits = self._table.read().union(valid_splits.select(*_SPLIT_COLUMNS))
        changed_splits = (
            combined_splits.groupBy(*_SPLIT_COLUMNS).count().filter("count = 1")
        )
        first_changed_date = changed_splits.agg(F.min("split_date")).first()[0]
        if first_changed_date is not None:
            self._store(valid_splits, min(first_changed_date, self.in_doubt_from))

    def confirm(self, valid_splits: DataFrame) -> None:
        """Mark all pending dates as validated against the splits passed to `announce`."""
        if self.in_doubt_from != OPEN_END_DATE:
            self._store(valid_splits, OPEN_END_DATE)

    def _store(self, valid_splits: DataFrame, revalidate_from: date) -> None:
        self._table.replace(
            valid_splits.select(*_SPLIT_COLUMNS),
            {"in_doubt_from": revalidate_from.isoformat()},
        )
