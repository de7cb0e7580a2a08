"""Exports for the portfolio site.

An export is always written, so that it can be inspected. The site may consume it only once it is
published, meaning its current generation contains the `_released` marker file. Changes in an
unpublished price export carry over to the next one. Applying just the published exports, in
`list_exported_days` order, therefore keeps the site's copy in sync with the fact table.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.models.price_fact import EXPORTED_VALUES, find_changed_rows
from closebook.models.security_dim import filter_currently_listed
from closebook.plans.fact import FactJob, FactRun
from closebook.plans.outcomes import Outcome, run_checks
from closebook.plans.warehouse import Warehouse
from closebook.quality.suites import star_checks
from closebook.sources.files import FileSystem
from closebook.sources.tables import VersionedTable

Step = Callable[[FactJob], FactRun]


def export_securities(
    warehouse: Warehouse, dimension_outcome: Outcome
) -> VersionedTable:
    """Overwrite the export of currently listed securities, and publish it if the checks passed."""
    export = warehouse.export("securities")
    listed_df = filter_currently_listed(warehouse.dimension.read())
    export.replace(listed_df.drop("valid_to", "extracted_at", "updated_at"))
    _publish_if_valid(export, dimension_outcome)
    return export


def price_changes_table(warehouse: Warehouse, trade_day: date) -> VersionedTable:
    """Return a trade day's export of fact rows added or changed since the last published export."""
    return warehouse.export(f"price_changes/{trade_day}")


def list_exported_days(warehouse: Warehouse) -> list[date]:
    """List the trade days of the price exports in the order they were written."""
    log_entries = FileSystem(warehouse.spark, warehouse.root).names_in(
        _export_log_dir(warehouse)
    )
    days = (name.partition("_")[2] for name in sorted(log_entries) if "." not in name)
    return list(map(date.fromisoformat, days))


def merge_and_export(job: FactJob, trade_day: date) -> FactRun:
    """Run a trade day's nightly merge and export its changes."""
    return run_and_export(
        job, lambda fact_job: fact_job.merge_trade_day(trade_day), trade_day
    )


def run_and_export(job: FactJob, step: Step, trade_day: date) -> FactRun:
    """Run a step such as `FactJob.repair`, export its changes, and publish them if checks pass."""
    run = export_changes(job, step, trade_day)
    return replace(run, outcome=publish_prices(job.warehouse, trade_day, run.outcome))


def run_for_next_export(job: FactJob, step: Step) -> FactRun:
    """Run a step between nightly runs, and queue its changes for the next published export.

    The changes go into the last export if it is unpublished, and otherwise into a new export for
    the following day. Before the first export, the site has no copy to sync, so none is written.
    """
    days = list_exported_days(job.warehouse)
    if not days:
        return step(job)
    is_unpublished = not is_published(price_changes_table(job.warehouse, days[-1]))
    return export_changes(
        job, step, days[-1] if is_unpublished else max(days) + timedelta(days=1)
    )


def export_changes(job: FactJob, step: Step, trade_day: date) -> FactRun:
    """Run a step and write its changes to a trade day's export without publishing it.

    Once the fact table is updated, a rerun detects no changes. The export is therefore written
    first, and a rerun overwrites it with the cumulative changes of all that day's runs.
    """
    warehouse = job.warehouse

    def write_export(merged_df: DataFrame) -> None:
        days = list_exported_days(warehouse)
        pending_df = _get_pending_changes(
            warehouse, trade_day, days[-1] if days else trade_day
        )
        price_changes_table(warehouse, trade_day).replace(
            find_changed_rows(merged_df, pending_df)
        )
        if days[-1:] != [trade_day]:
            log_entry_path = f"{_export_log_dir(warehouse)}/{len(days):06d}_{trade_day}"
            FileSystem(warehouse.spark, log_entry_path).create_text(log_entry_path, "")

    return step(replace(job, before_write=write_export))


def publish_prices(
    warehouse: Warehouse, trade_day: date, fact_outcome: Outcome
) -> Outcome:
    """Publish a day's export if the fact checks passed and the star schema checks didn't fail."""
    outcome = (
        Outcome.FAILED
        if check_star_schema(warehouse) is Outcome.FAILED
        else fact_outcome
    )
    export = price_changes_table(warehouse, trade_day)
    if export.exists():
        _publish_if_valid(export, outcome)
    return outcome


def check_star_schema(warehouse: Warehouse) -> Outcome:
    """Check referential integrity between the fact and dimension; skipped until both exist."""
    if not (warehouse.fact.exists() and warehouse.dimension.exists()):
        return Outcome.SKIPPED
    checks = star_checks(warehouse.fact.read(), warehouse.dimension.read())
    return run_checks(warehouse, "star", checks)


def is_published(export: VersionedTable) -> bool:
    """Return whether the export exists and its current generation has the publish marker."""
    return export.exists() and FileSystem(export.spark, export.path).exists(
        _publish_marker_path(export)
    )


def _get_pending_changes(
    warehouse: Warehouse, trade_day: date, last_day: date
) -> DataFrame | None:
    """Return the rows to carry over from this day's export and, if unpublished, the last export."""
    day_export = price_changes_table(warehouse, trade_day)
    last_export = price_changes_table(warehouse, last_day)
    unpublished_df = (
        last_export.read()
        if last_day != trade_day and not is_published(last_export)
        else None
    )
    if not day_export.exists():
        return unpublished_df
    existing_df = day_export.read().withColumn(
        "was_released", F.col("was_released") | F.lit(is_published(day_export))
    )
    if last_day == trade_day:
        return existing_df

    # Re-read the values from the fact table, as runs for other days may have changed them since.
    current_df = warehouse.fact.current().read_partitions_of(existing_df)
    existing_df = existing_df.drop(*EXPORTED_VALUES).join(
        current_df.select("price_key", *EXPORTED_VALUES), "price_key"
    )
    return (
        existing_df
        if unpublished_df is None
        else existing_df.unionByName(
            unpublished_df.join(existing_df, "price_key", "anti")
        )
    )


def _publish_if_valid(export: VersionedTable, outcome: Outcome) -> None:
    if outcome is Outcome.SUCCESS and not is_published(export):
        FileSystem(export.spark, export.path).create_text(
            _publish_marker_path(export), ""
        )


def _publish_marker_path(export: VersionedTable) -> str:
    return f"{export.current().path}/_released"


def _export_log_dir(warehouse: Warehouse) -> str:
    return warehouse.export("price_changes/_log").path
