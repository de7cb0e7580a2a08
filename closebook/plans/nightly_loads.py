"""Nightly loaders, their key validation, and the quality gate for the fact job.

A load is 'green' if it passes validation, 'red' if it was written but fails validation, 'failed'
if it couldn't be written, and 'skipped' if the exchange didn't trade.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.conventions import MAIN_BOARD, MAIN_ENGINE, MAIN_MARKET, RELOAD_DAYS
from closebook.functions.numbers import total
from closebook.functions.utc import utc_date, utc_midnight
from closebook.models.staging import stage
from closebook.operators.loads import filter_latest_load
from closebook.operators.parallel import run_concurrently
from closebook.operators.scratch import materialize
from closebook.plans.ingest import LandingBatch, ingest, ingest_history
from closebook.plans.warehouse import Warehouse
from closebook.quality.checks import INVALID_RATIO
from closebook.quality.suites import STAGING_RULES
from closebook.sources.feeds import HISTORY, LISTING, SPLITS, Feed
from closebook.sources.inputs import Inputs
from closebook.sources.schemas import build_schema
from closebook.sources.tables import PartitionedTable, TableSpec

_IS_MAIN_BOARD = f"market = '{MAIN_MARKET}' AND board = '{MAIN_BOARD}'"
_IS_MAIN = {LISTING: _IS_MAIN_BOARD, SPLITS: f"engine = '{MAIN_ENGINE}'"}


def history_status_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the history status table, with one row per load."""
    schema = build_schema(
        **HISTORY.path_types,
        extracted_at="timestamp",
        pages="bigint",
        row_count="bigint",
        null_keys="bigint",
        repeated_keys="bigint",
        status="string",
        partition_rows="bigint",
    )
    spec = TableSpec(schema=schema, partition_by=("dt",))
    return warehouse.partitioned_table("status/history_loads", spec)


def reference_status_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the reference status table, with one row per night that reloaded listing or splits."""
    schema = build_schema(
        night="date",
        listing_rows="bigint",
        listing_bad_keys="bigint",
        split_rows="bigint",
        split_bad_keys="bigint",
        split_bad_ratios="bigint",
        status="string",
    )
    spec = TableSpec(schema=schema, partition_by=("night",))
    return warehouse.partitioned_table("status/reference_nights", spec)


def dimension_signals_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of each night's listing load for the dimension job (null unless green)."""
    spec = TableSpec(
        schema=build_schema(night="date", listing_at="timestamp"),
        partition_by=("night",),
    )
    return warehouse.partitioned_table("status/dimension_signals", spec)


def gate_decisions_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the gate decisions table, with one row per trade day."""
    schema = build_schema(
        trade_date="date",
        history_status="string",
        reference_status="string",
        decision="string",
        window_start="date",
    )
    spec = TableSpec(schema=schema, partition_by=("trade_date",))
    return warehouse.partitioned_table("status/gate_decisions", spec)


def load_history(
    warehouse: Warehouse, inputs: Inputs, trade_day: date | None = None
) -> DataFrame:
    """Ingest a trade day or all landed days, validate the keys, and write each load's status."""
    ingest_run = ingest_history(warehouse, inputs.pages(HISTORY), trade_day)
    return validate_history_loads(
        warehouse, ingest_run.landing, ingest_run.rows_to_test()
    )


def validate_history_loads(
    warehouse: Warehouse, batch: LandingBatch, raw_df: DataFrame
) -> DataFrame:
    """Validate the keys in `raw_df`, then write and return the status of each landed load.

    `partition_rows` is the day's partition row count after applying all loads up to this one.
    """
    status = F.expr("""CASE WHEN failure IS NOT NULL THEN 'failed'
                WHEN row_count = 0 THEN 'skipped'
                WHEN null_keys + repeated_keys > 0 THEN 'red' ELSE 'green' END""")
    load_window = Window.partitionBy(*HISTORY.path).orderBy("extracted_at")
    last_written_count = F.last(F.nullif("row_count", F.lit(0)), ignorenulls=True).over(
        load_window
    )
    status_df = _with_key_violation_counts(batch, raw_df).withColumns(
        {"status": status, "partition_rows": F.coalesce(last_written_count, F.lit(0))}
    )
    return _store(history_status_table(warehouse), status_df)


@dataclass(frozen=True)
class ReferenceRun:
    """The result of a reference data reload: per-night statuses and each feed's landing batch."""

    statuses: DataFrame
    landings: Mapping[Feed, LandingBatch]

    def staged_load(self, feed: Feed, night: date) -> DataFrame:
        """Return the staged load that determined a night's status, even if since superseded."""
        raw_df = self.landings[feed].rows((night, night)).filter(_IS_MAIN[feed])
        return stage(filter_latest_load(raw_df), feed)


def load_reference(
    warehouse: Warehouse,
    inputs: Inputs,
    night: date | None = None,
    last_night: date | None = None,
) -> ReferenceRun:
    """Reload listing and splits for one night, a range or all nights, and write each status.

    The feeds load concurrently, and a failure in one does not block the other. Only green nights
    are signalled to the dimension job. A night with data only for other boards is marked failed.
    """
    in_range = (
        F.lit(True)
        if night is None
        else is_extracted_between(night, last_night or night)
    )
    landed_df = inputs.read("reference_pages").filter(in_range)
    batches = {}

    def reload_feed(feed: Feed, invalid_condition: str = "false") -> DataFrame:
        ingest_run = ingest(warehouse, inputs.pages(feed).filter(in_range), feed)
        batches[feed] = ingest_run.landing
        validated_df = _with_key_violation_counts(
            ingest_run.landing, ingest_run.rows_to_test(), invalid_condition
        ).filter(_IS_MAIN[feed])
        return validated_df.groupBy(utc_date("extracted_at").alias("night")).agg(
            F.max_by(F.struct(*validated_df.columns), "extracted_at").alias(feed.name)
        )

    listing_df, splits_df = run_concurrently(
        warehouse.spark,
        lambda: reload_feed(LISTING),
        lambda: reload_feed(SPLITS, INVALID_RATIO),
    )
    status_df = materialize(
        landed_df.select(utc_date("extracted_at").alias("night"))
        .distinct()
        .join(listing_df, "night", "left")
        .join(splits_df, "night", "left")
        .selectExpr(
            "night",
            "listing.extracted_at AS listing_at",
            "listing.row_count AS listing_rows",
            "listing.bad_key_rows AS listing_bad_keys",
            "splits.row_count AS split_rows",
            "splits.bad_key_rows AS split_bad_keys",
            "splits.bad_value_rows AS split_bad_ratios",
            """CASE WHEN listing_rows IS NULL OR split_rows IS NULL THEN 'failed'
                    WHEN listing_bad_keys + split_bad_keys + split_bad_ratios > 0 THEN 'red'
                    ELSE 'green' END AS status""",
        )
    )
    signals_df = status_df.selectExpr(
        "night", "IF(status = 'green', listing_at, NULL) AS listing_at"
    )
    _store(dimension_signals_table(warehouse), signals_df)
    return ReferenceRun(_store(reference_status_table(warehouse), status_df), batches)


def evaluate_build_gate(
    history_status_df: DataFrame, reference_status_df: DataFrame
) -> DataFrame:
    """Return a 'build', 'skip' or 'fail' decision per trade day from both loaders' statuses.

    Loads are joined on load date rather than paired by arrival order, so one bad night can't
    cause every later day to read the previous day's splits.
    """
    on_time_extracted_at = F.when(
        utc_date("extracted_at") == F.date_add("dt", 1), F.col("extracted_at")
    )
    daily_history_df = (
        history_status_df.filter(_IS_MAIN_BOARD)
        .groupBy(F.col("dt").alias("trade_date"))
        .agg(F.max_by("status", on_time_extracted_at).alias("history_status"))
    )
    daily_reference_df = reference_status_df.selectExpr(
        "date_sub(night, 1) AS trade_date", "status AS reference_status"
    )
    return (
        daily_history_df.join(daily_reference_df, "trade_date", "left")
        .fillna("missing")
        .selectExpr(
            "*",
            """CASE WHEN reference_status != 'green' THEN 'fail'
                    WHEN history_status = 'green' THEN 'build'
                    WHEN history_status = 'skipped' THEN 'skip' ELSE 'fail' END AS decision""",
            f"IF(decision = 'build', trade_date - {RELOAD_DAYS - 1}, NULL) AS window_start",
        )
    )


def load_and_evaluate_gate(
    warehouse: Warehouse, inputs: Inputs, trade_day: date | None = None
) -> DataFrame:
    """Run both loaders for a trade day or all landed days, and write the gate decisions."""
    night = get_load_date(trade_day) if trade_day else None
    history_status_df, reference_run = run_concurrently(
        warehouse.spark,
        lambda: load_history(warehouse, inputs, trade_day),
        lambda: load_reference(warehouse, inputs, night),
    )
    return write_gate_decisions(warehouse, history_status_df, reference_run.statuses)


def write_gate_decisions(
    warehouse: Warehouse, history_status_df: DataFrame, reference_status_df: DataFrame
) -> DataFrame:
    """Write and return the decisions from `evaluate_build_gate`."""
    return _store(
        gate_decisions_table(warehouse),
        evaluate_build_gate(history_status_df, reference_status_df),
    )


def get_load_date(trade_day: date) -> date:
    """Return the UTC date on which a trade day is loaded."""
    return trade_day + timedelta(days=1)


def is_extracted_between(first_night: date, last_night: date) -> Column:
    """Return a predicate matching rows extracted within an inclusive range of UTC dates."""
    start, end = (
        utc_midnight(F.lit(day)) for day in (first_night, get_load_date(last_night))
    )
    return (F.col("extracted_at") >= start) & (F.col("extracted_at") < end)


def _with_key_violation_counts(
    batch: LandingBatch, raw_df: DataFrame, invalid_condition: str = "false"
) -> DataFrame:
    """Add null key, duplicate key and invalid value counts to each load (null for failed loads)."""
    feed = batch.feed
    key_counts_df = (
        stage(raw_df, feed)
        .groupBy(*feed.load_key, F.col(STAGING_RULES[feed].key).alias("key"))
        .agg(
            F.count("*").alias("copies"),
            F.expr(f"count_if({invalid_condition}) AS bad_values"),
        )
    )
    count_exprs = {
        "null_keys": total(F.expr("IF(key IS NULL, copies, 0)")),
        "repeated_keys": F.expr("count_if(key IS NOT NULL AND copies > 1)"),
        "bad_key_rows": total(F.expr("IF(key IS NULL OR copies > 1, copies, 0)")),
        "bad_value_rows": total("bad_values"),
    }
    violation_counts_df = key_counts_df.groupBy(*feed.load_key).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    return batch.loads.join(
        violation_counts_df, list(feed.load_key), "left"
    ).withColumns(
        {
            name: F.expr(f"IF(failure IS NULL, coalesce({name}, 0), NULL)")
            for name in count_exprs
        }
    )


def _store(table: PartitionedTable, status_df: DataFrame) -> DataFrame:
    """Overwrite the affected partitions, so that retries are idempotent, and return the statuses."""
    status_df = materialize(status_df.select(*table.design.schema.names))
    table.replace_partitions(status_df)
    return status_df
