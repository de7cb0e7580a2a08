"""The nightly pipeline: ingest, update each mart whose upstream loads passed, and export."""

import logging
from datetime import UTC, date, datetime, time
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from closebook.conventions import OPEN_START_DATE, MAIN_BOARD, MAIN_MARKET
from closebook.functions.numbers import total
from closebook.functions.utc import utc_date
from closebook.operators.frames import union_all
from closebook.operators.loads import get_max_load_time
from closebook.operators.parallel import run_concurrently
from closebook.operators.scratch import materialize, get_scratch_dir
from closebook.plans import exports, nightly_loads
from closebook.plans.dimension import build_dimension
from closebook.plans.fact import FactJob
from closebook.plans.ingest import LandingBatch
from closebook.plans.nightly_loads import is_extracted_between, get_load_date
from closebook.plans.outcomes import Outcome
from closebook.plans.snapshot import ListingSnapshot
from closebook.plans.warehouse import Warehouse
from closebook.sources.feeds import HISTORY, LISTING, SPLITS
from closebook.sources.files import FileSystem
from closebook.sources.inputs import Inputs
from closebook.sources.schemas import build_schema
from closebook.sources.tables import PartitionedTable, TableSpec, VersionedTable

log = logging.getLogger(__name__)

# Scheduled UTC time of the mart update on the night after a trade day.
SCHEDULED_AT = time(0, 30)

_NOT_RUN = dict.fromkeys(
    ("fact_status", "dimension_status", "price_export", "security_export"), "not_run"
)


def night_reports_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the report table: one row per completed night, with step outcomes and mart totals."""
    schema = build_schema(
        trade_date="date",
        history_status="string",
        reference_status="string",
        decision="string",
        window_start="date",
        **dict.fromkeys(_NOT_RUN, "string"),
        price_export_rows="bigint",
        security_export_rows="bigint",
        fact_rows="bigint",
        close_sum="double",
        factor_sum="double",
        versions="bigint",
    )
    spec = TableSpec(schema=schema, partition_by=("trade_date",))
    return warehouse.partitioned_table("status/nights", spec)


def night_checks_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of mart quality check results for each completed night."""
    string_columns = dict.fromkeys(
        ("check_name", "model", "severity", "status"), "string"
    )
    schema = build_schema(trade_date="date", **string_columns, violations="bigint")
    spec = TableSpec(schema=schema, partition_by=("trade_date",))
    return warehouse.partitioned_table("status/night_checks", spec)


def run_nights(
    warehouse: Warehouse,
    inputs: Inputs,
    trade_day: date,
    last_day: date | None = None,
    run_at: datetime | None = None,
) -> Outcome:
    """Run the nightly pipeline for a trade day, or for each landed day up to `last_day` in order.

    Each run reads only data that had landed by the end of its night, and uses the scheduled run
    time unless `run_at` is given. A completed night is rerun only if no later night has run or is
    in the range, so an interrupted range can safely be restarted.
    """
    runner = _NightlyRunner(warehouse, inputs, trade_day, last_day, run_at)
    return Outcome.of_all([Outcome.SKIPPED, *map(_get_report_outcome, runner.run())])


def _get_report_outcome(report: dict) -> Outcome:
    mart_statuses = {report["fact_status"], report["dimension_status"]}
    if report["decision"] == "fail" or "red" in mart_statuses:
        return Outcome.FAILED
    return Outcome.SUCCESS if "green" in mart_statuses else Outcome.SKIPPED


class _NightlyRunner:
    """Decodes and validates a range of nights in one batch, then applies them sequentially."""

    def __init__(
        self,
        warehouse: Warehouse,
        inputs: Inputs,
        first_day: date,
        last_day: date | None,
        run_at: datetime | None,
    ):
        self._warehouse = warehouse
        self._run_at = run_at
        # Reports and gate decisions have one row per night, so both are small enough to collect.
        self._finished = {
            row.trade_date: row.asDict()
            for row in night_reports_table(warehouse).read().collect()
        }
        self._last_night = get_load_date(last_day or first_day)

        pages_df = inputs.pages(HISTORY)
        in_range = F.col("dt").between(first_day, last_day or first_day)
        (self._history, history_status_df), self._reference = run_concurrently(
            warehouse.spark,
            lambda: self._land_history(pages_df, first_day),
            lambda: nightly_loads.load_reference(
                warehouse, inputs, get_load_date(first_day), self._last_night
            ),
        )
        load_dates_df = self._history.loads.filter("row_count > 0").select(
            utc_date("extracted_at")
        )
        self._unloaded = {night for (night,) in load_dates_df.distinct().collect()}

        # Also evaluate the gate for days whose pages arrived late or that were explicitly requested.
        days_df = pages_df.select(*HISTORY.path)
        if last_day is None:
            path_literals = map(F.lit, (MAIN_MARKET, MAIN_BOARD, first_day))
            days_df = (
                warehouse.spark.range(1).select(*path_literals).toDF(*HISTORY.path)
            )
        history_status_df = union_all([history_status_df, days_df]).filter(in_range)
        self._gates = sorted(
            nightly_loads.write_gate_decisions(
                warehouse, history_status_df, self._reference.statuses
            ).collect()
        )

    def run(self) -> list[dict]:
        """Run the nights in order, and return their reports."""
        if len(self._gates) <= 1:
            return self._run_in_order()
        spark = self._warehouse.spark
        scratch_dir = get_scratch_dir(self._warehouse.spark)
        temp_dir = FileSystem(spark, scratch_dir).new_folder(scratch_dir)
        batches = self._history, *self._reference.landings.values()
        try:
            run_concurrently(
                spark,
                *(partial(batch.file_by_night, temp_dir.path) for batch in batches),
            )
            return self._run_in_order()
        finally:
            temp_dir.discard()

    def _run_in_order(self) -> list[dict]:
        reports, totals = [], None
        for gate_row in self._gates:
            day = gate_row.trade_date
            if day in self._finished and (
                self._is_overtaken(day) or gate_row is not self._gates[-1]
            ):
                log.info("The night of %s is finished, and later ones follow it", day)
                reports.append(self._finished[day])
                continue
            step_results = self._update_marts(gate_row)
            totals = self._totals() if step_results or totals is None else totals
            reports.append(gate_row.asDict() | _NOT_RUN | step_results | totals)
            self._store(reports[-1])
        return reports

    def _land_history(
        self, pages_df: DataFrame, first_day: date
    ) -> tuple[LandingBatch, DataFrame]:
        """Decode and validate days with new pages since the last completed night before the range."""
        last_completed_day = max(
            (day for day in self._finished if day < first_day), default=OPEN_START_DATE
        )
        is_new = is_extracted_between(
            get_load_date(get_load_date(last_completed_day)), self._last_night
        )
        updated_days = [
            day for (day,) in pages_df.filter(is_new).select("dt").distinct().collect()
        ]
        landed_df = pages_df.filter(
            is_extracted_between(OPEN_START_DATE, self._last_night)
        )
        batch = LandingBatch(landed_df.filter(F.col("dt").isin(updated_days)), HISTORY)
        batch.report_failures(self._warehouse)
        return batch, nightly_loads.validate_history_loads(
            self._warehouse, batch, batch.rows()
        )

    def _update_marts(self, gate_row: Row) -> dict:
        day, dimension_done = gate_row.trade_date, Event()
        run_at = self._run_at or datetime.combine(get_load_date(day), SCHEDULED_AT, UTC)

        def update_fact() -> dict:
            self._load_history(get_load_date(day))
            return (
                self._update_prices(day, run_at, dimension_done)
                if gate_row.decision == "build"
                else {}
            )

        def update_dimension() -> dict:
            try:
                return (
                    self._update_names(day, run_at)
                    if gate_row.reference_status == "green"
                    else {}
                )
            finally:
                dimension_done.set()

        fact_report, dimension_report = run_concurrently(
            self._warehouse.spark, update_fact, update_dimension
        )
        return fact_report | dimension_report

    def _load_history(self, night: date) -> None:
        """Write the pending valid loads that landed by the end of `night` to the raw table."""
        if pending_nights := [
            load_date for load_date in self._unloaded if load_date <= night
        ]:
            accepted_df = self._history.accepted_rows((min(pending_nights), night))
            self._warehouse.raw(HISTORY).load(accepted_df)
            self._unloaded.difference_update(pending_nights)

    def _update_prices(
        self, day: date, run_at: datetime, dimension_done: Event
    ) -> dict:
        warehouse = self._warehouse
        if self._is_overtaken(day):
            # The merge window is open-ended, so this night's splits would revert later days' factors.
            splits_df = warehouse.staged(SPLITS)
        else:
            splits_df = materialize(
                self._reference.staged_load(SPLITS, get_load_date(day))
            )
        job = FactJob(warehouse, partial(warehouse.staged, HISTORY), splits_df, run_at)
        fact_run = exports.export_changes(
            job, lambda fact_job: fact_job.merge_trade_day(day), day
        )
        # Wait for the dimension: a security's first price arrives on the same night as its name.
        dimension_done.wait()
        outcome = exports.publish_prices(warehouse, day, fact_run.outcome)
        return _step_report(
            "fact", outcome, "price", exports.price_changes_table(warehouse, day)
        )

    def _update_names(self, day: date, run_at: datetime) -> dict:
        warehouse = self._warehouse
        night = get_load_date(day)
        signals_df = nightly_loads.dimension_signals_table(warehouse).read(night)
        night_signal_df = signals_df.filter(F.col("night") == night).selectExpr(
            "listing_at AS extracted_at"
        )
        listing_at = get_max_load_time(night_signal_df)
        last_run_at = ListingSnapshot(warehouse).last_run_at
        if listing_at is None or last_run_at is not None and listing_at < last_run_at:
            log.warning(
                "The listing of %s is withdrawn, or older than the snapshot", night
            )
            return {}
        listing_df = materialize(self._reference.staged_load(LISTING, night))
        outcome = build_dimension(warehouse, listing_df, run_at)
        export_table = exports.export_securities(warehouse, outcome)
        return _step_report("dimension", outcome, "security", export_table)

    def _is_overtaken(self, day: date) -> bool:
        return day < max(self._finished, default=day)

    def _totals(self) -> dict:
        fact_table = self._warehouse.fact
        dimension_table = self._warehouse.dimension
        agg_exprs = F.count("*"), total("close_price"), total("split_cum_factor")
        fact_totals = (
            fact_table.read().agg(*agg_exprs).first()
            if fact_table.exists()
            else (0, 0.0, 0.0)
        )
        version_count = (
            dimension_table.read().count() if dimension_table.exists() else 0
        )
        return dict(
            zip(("fact_rows", "close_sum", "factor_sum"), fact_totals),
            versions=version_count,
        )

    def _store(self, report: dict) -> None:
        """Write the night's check results, then its report, which marks the night as completed."""
        warehouse = self._warehouse
        status_keys = {
            "fact": "fact_status",
            "star": "fact_status",
            "dimension": "dimension_status",
        }
        if checked_layers := [
            layer for layer, key in status_keys.items() if report[key] != "not_run"
        ]:
            check_tables = (
                warehouse.report(f"{layer}_checks") for layer in checked_layers
            )
            results_df = union_all(
                table.read() for table in check_tables if table.exists()
            )
            dated_df = results_df.withColumn("trade_date", F.lit(report["trade_date"]))
            night_checks_table(warehouse).replace_partitions(dated_df)
        table = night_reports_table(warehouse)
        report_columns = [
            F.lit(report.get(f.name)).cast(f.dataType).alias(f.name)
            for f in table.design.schema
        ]
        table.replace_partitions(
            warehouse.spark.range(0, 1, numPartitions=1).select(report_columns)
        )


def _step_report(
    mart: str, outcome: Outcome, export_name: str, export_table: VersionedTable
) -> dict:
    return {
        f"{mart}_status": "green" if outcome is Outcome.SUCCESS else "red",
        f"{export_name}_export": (
            "released" if exports.is_published(export_table) else "held"
        ),
        f"{export_name}_export_rows": export_table.read().count(),
    }
