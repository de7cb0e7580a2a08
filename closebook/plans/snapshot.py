"""Maintain the listing snapshot: incremental runs, backups and tracked-column migrations."""

import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.conventions import EXCHANGE, SECURITY_KEY
from closebook.models.security_dim import (
    TRACKED_COLUMNS,
    with_run_at,
    is_open,
    get_rejected_listing,
    build_observations,
    snapshot_from_observations,
)
from closebook.models.staging import stage_details
from closebook.operators.consensus import deduplicate_consistent_rows
from closebook.operators.frames import union_all
from closebook.operators.loads import get_max_load_time
from closebook.operators.lookup import Lookup
from closebook.operators.parallel import run_concurrently
from closebook.operators.scratch import materialize
from closebook.plans.warehouse import Warehouse
from closebook.sources.feeds import LISTING
from closebook.sources.tables import VersionedTable

log = logging.getLogger(__name__)


class SnapshotError(RuntimeError):
    """Raised when a change is rejected because it would corrupt the stored history."""


class ListingSnapshot:
    """SCD Type 2 snapshot updated by one exchange's runs. Expects loads from `prepare_listing`.

    Every change writes a new table generation, so an interruption leaves the previous one intact.
    The tracked columns and each exchange's last run time are stored and restored with the table.
    """

    def __init__(self, warehouse: Warehouse, exchange: str = EXCHANGE):
        self._warehouse = warehouse
        self._last_run_key = (
            "last_run_at" if exchange == EXCHANGE else f"last_run_at_{exchange}"
        )
        self._table = warehouse.snapshot

    def read(self) -> DataFrame:
        """Return all row versions."""
        return self._table.read()

    @property
    def tracked(self) -> list[str]:
        """The columns that trigger a new version when they change."""
        return list(self._table.properties().get("tracked", TRACKED_COLUMNS))

    @property
    def last_run_at(self) -> datetime | None:
        """The time of the last run, even if that run changed nothing."""
        timestamp = self._table.properties().get(self._last_run_key)
        return datetime.fromisoformat(timestamp) if timestamp else None

    def catch_up(self, loads: DataFrame) -> None:
        """Apply each load newer than the last run as a separate run, in chronological order."""
        last_run_at = self.last_run_at
        if last_run_at is not None:
            if (
                max_load_time := get_max_load_time(loads)
            ) is not None and max_load_time < last_run_at:
                log.warning(
                    "The listing of %s is ignored: a run of %s is stored",
                    max_load_time,
                    last_run_at,
                )
            loads = loads.filter(F.col("extracted_at") > last_run_at)
        self._run(with_run_at(loads), self.tracked)

    def apply(self, load: DataFrame, run_at: datetime) -> None:
        """Apply one load. Repeating the last run is a no-op, and an earlier run is rejected."""
        if run_at != self.last_run_at:
            self._require_later(run_at)
            self._run(with_run_at(load, run_at), self.tracked)

    def back_up(self, label: str, taken_at: datetime) -> str:
        """Copy the snapshot to a dated backup and return its name. Fail if the backup exists."""
        name = f"{taken_at.astimezone(UTC):%Y-%m-%d}_{label}"
        backup = self._warehouse.backup(name)
        if backup.exists():
            raise SnapshotError(f"The backup {name} exists already")
        _copy_table(self._table, backup)
        return name

    def restore(self, name: str) -> None:
        """Replace the snapshot with a backup."""
        _copy_table(self._warehouse.backup(name), self._table)

    def start_tracking(
        self, columns: Sequence[str], load: DataFrame, run_at: datetime
    ) -> None:
        """Track columns from the security details table without creating spurious versions.

        Tracking them immediately would register a change from null in every row, so they are
        first added untracked and backfilled into the open versions. Closed versions are not
        backfilled, as their historical values are unknown. `load`, the most recently applied load,
        is then rerun with the columns tracked. That run is committed only if the version count
        is unchanged.
        """
        self._require_later(run_at)
        if already_tracked := [name for name in columns if name in self.tracked]:
            raise SnapshotError(f"Already tracked: {', '.join(already_tracked)}")
        details_lookup = self._details(columns)
        self._back_up_once(f"before_tracking_{'_'.join(columns)}", run_at)

        existing_df = self.read()
        expected_count = existing_df.count()
        backfilled_df = details_lookup.join(
            existing_df.filter(is_open()).drop(*columns)
        )
        self._table.replace(
            union_all([existing_df.filter(~is_open()), backfilled_df]),
            self._table.properties(),
        )

        def verify_version_count(versions: DataFrame) -> None:
            if (added_count := versions.count() - expected_count) != 0:
                raise SnapshotError(
                    f"Tracking {columns} would open {added_count} version(s)"
                )

        self._run(
            with_run_at(details_lookup.join(load), run_at),
            [*self.tracked, *columns],
            verify_version_count,
        )

    def retire(self, column: str, run_at: datetime) -> None:
        """Stop reading and tracking a column. Existing values are kept; new versions get null."""
        if column not in self.tracked:
            raise SnapshotError(f"{column} isn't tracked")
        self._back_up_once(f"before_retiring_{column}", run_at)
        tracked_columns = [name for name in self.tracked if name != column]
        self._table.replace(
            self.read(), {**self._table.properties(), "tracked": tracked_columns}
        )

    def _require_later(self, run_at: datetime) -> None:
        last_run_at = self.last_run_at
        if last_run_at is not None and run_at <= last_run_at:
            raise SnapshotError(
                f"A run at {run_at} isn't later than the last, at {last_run_at}"
            )

    def _details(self, columns: Sequence[str]) -> Lookup:
        """Build a details lookup for the default exchange, omitting tickers whose rows conflict."""
        details = self._warehouse.security_details
        if not details.exists():
            raise SnapshotError(
                f"Load the security details to track {', '.join(columns)}"
            )
        deduplicated_df = deduplicate_consistent_rows(
            stage_details(details.read()), ["sec_id"], columns
        )
        return Lookup(
            deduplicated_df.withColumn("exchange", F.lit(EXCHANGE)), SECURITY_KEY
        )

    def _back_up_once(self, label: str, taken_at: datetime) -> None:
        """Back up the snapshot before a migration. A retry keeps the first attempt's backup."""
        with suppress(SnapshotError):
            self.back_up(label, taken_at)

    def _run(
        self,
        runs: DataFrame,
        tracked_columns: Sequence[str],
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        last_run_at = get_max_load_time(runs.selectExpr("run_at AS extracted_at"))
        existing_df = self.read() if self._table.exists() else None
        if last_run_at is None and existing_df is not None:
            return
        timestamp = last_run_at and last_run_at.isoformat()
        updates = {
            "tracked": list(tracked_columns),
            "run_at": timestamp,
            self._last_run_key: timestamp,
        }
        properties = self._table.properties() | updates
        if missing_columns := [
            name for name in tracked_columns if name not in runs.columns
        ]:
            runs = self._details(missing_columns).join(runs)
        observations = materialize(build_observations(runs, tracked_columns))

        def write_quarantine() -> None:
            self._warehouse.quarantine(LISTING).replace(
                get_rejected_listing(runs, observations)
            )

        def write_snapshot() -> None:
            versions = snapshot_from_observations(
                runs, observations, tracked_columns, existing_df
            )
            self._table.replace(versions, properties, verify)

        run_concurrently(self._warehouse.spark, write_quarantine, write_snapshot)


def _copy_table(source: VersionedTable, target: VersionedTable) -> None:
    target.replace(source.read(), source.properties())
