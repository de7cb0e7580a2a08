"""Retention policy for old generations of the snapshot and dimension tables.

Every run writes a full generation of both tables. The library never deletes an earlier run's
output. Instead, an expired generation gets an `_expired` marker file and its directory is listed
in the `expired_folders` report, so storage-level cleanup can remove exactly those directories.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import accumulate, zip_longest

from closebook.plans.warehouse import Warehouse
from closebook.sources.files import FileSystem
from closebook.sources.tables import PartitionedTable, VersionedTable

RETENTION_DAYS = 7


@dataclass(frozen=True)
class TableState:
    """A table generation that was current from `run_at` until `replaced_at`."""

    table: PartitionedTable
    run_at: datetime
    replaced_at: datetime | None

    @property
    def status(self) -> str:
        """The retention status: 'current', 'kept' or 'expired'."""
        if self.replaced_at is None:
            return "current"
        return "expired" if self._files.exists(self._mark) else "kept"

    def expire(self) -> None:
        """Mark this generation as expired, unless it is the current one."""
        if self.status == "kept":
            self._files.create_text(self._mark, "")

    @property
    def _files(self) -> FileSystem:
        return FileSystem(self.table.spark, self.table.path)

    @property
    def _mark(self) -> str:
        return f"{self.table.path}/_expired"


def list_table_states(table: VersionedTable) -> list[TableState]:
    """List the generations that have a run timestamp, oldest first."""
    generations = [
        (gen, props["run_at"])
        for gen, props in table.generations()
        if props.get("run_at")
    ]
    # Use a running max: a restored backup has an old timestamp but supersedes earlier generations.
    run_times = list(
        accumulate((datetime.fromisoformat(run_at) for _, run_at in generations), max)
    )
    return [
        TableState(*state)
        for state in zip_longest(
            (gen for gen, _ in generations), run_times, run_times[1:]
        )
    ]


def expire_states(
    warehouse: Warehouse, run_at: datetime, keep_days: int = RETENTION_DAYS
) -> None:
    """Expire and report the snapshot and dimension generations no longer needed for rollback.

    Any generation that was current within the last `keep_days` is retained, regardless of age.
    No row versions are lost, since the current generation contains them all. Backups never expire.
    """
    cutoff = run_at - timedelta(days=keep_days)
    states = [
        *list_table_states(warehouse.snapshot),
        *list_table_states(warehouse.dimension),
    ]
    for state in states:
        if state.replaced_at is not None and state.replaced_at <= cutoff:
            state.expire()
    expired_paths = [
        (state.table.path,) for state in states if state.status == "expired"
    ]
    expired_df = warehouse.spark.createDataFrame(expired_paths, "folder string")
    warehouse.report("expired_folders").replace(expired_df.coalesce(1))
