"""Streaming ingestion of landed pages into the raw history table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from closebook.operators.loads import get_latest_load_times
from closebook.operators.lookup import Lookup
from closebook.operators.parallel import run_concurrently
from closebook.operators.scratch import materialize
from closebook.plans.warehouse import Warehouse
from closebook.sources.answers import validate_loads, decode_pages
from closebook.sources.feeds import HISTORY
from closebook.sources.raw import RawTable
from closebook.sources.schemas import build_schema
from closebook.sources.tables import PartitionedTable, TableSpec
from closebook.streaming.sinks import batch_writer, with_batch_id

_STREAM_NAME = "history_ingest"


def load_reports_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of all loads the stream has seen, with any failure reasons."""
    schema = build_schema(
        **HISTORY.path_types,
        extracted_at="timestamp",
        pages="bigint",
        row_count="bigint",
        failure="string",
    )
    spec = TableSpec(schema=schema, partition_by=("dt",))
    return warehouse.partitioned_table(f"streams/{_STREAM_NAME}/loads", spec)


def ingest_pages(warehouse: Warehouse, pages: DataFrame) -> DataStreamWriter:
    """Keep each raw partition at its latest valid load, regardless of page arrival order.

    Pages carry no end-of-load marker, and a malformed page can invalidate a load long after it was
    written. Each page is therefore decoded once into a persistent ledger table, from which each
    micro-batch recomputes the affected dates.

    Data from another writer is only overwritten by a newer valid load. It is backed up first, and
    restored if that load is later invalidated.
    """
    ledger = _ledger_table(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger.replace_partitions(
            with_batch_id(decode_pages(batch_df, HISTORY), batch_id)
        )
        decoded_df = ledger.read_partitions_of(batch_df.select("dt"))
        loads = materialize(validate_loads(decoded_df, HISTORY))
        run_concurrently(
            warehouse.spark,
            lambda: _sync_raw_partitions(warehouse, decoded_df, loads),
            lambda: load_reports_table(warehouse).replace_partitions(loads),
        )

    return batch_writer(warehouse, _STREAM_NAME, pages, process_batch)


def _sync_raw_partitions(
    warehouse: Warehouse, decoded_df: DataFrame, loads: DataFrame
) -> None:
    """Update the raw partitions from the load validation results. Safe to retry after a failure."""
    raw_table = warehouse.raw(HISTORY)
    write_ahead_log = _write_ahead_log_table(warehouse)
    backup_table = RawTable(
        warehouse.spark, f"{warehouse.root}/streams/{_STREAM_NAME}/displaced", HISTORY
    )
    partition_columns = list(HISTORY.path)
    load_key = list(HISTORY.load_key)

    def filter_by_loads(selected_loads: DataFrame, df: DataFrame) -> DataFrame:
        return Lookup(selected_loads, load_key).join(
            df.select(*HISTORY.schema.names), "left_semi"
        )

    existing_df = raw_table.read_paths_of(loads)
    existing_loads = materialize(get_latest_load_times(existing_df, partition_columns))
    external_loads = materialize(
        existing_loads.subtract(write_ahead_log.read_partitions_of(loads))
    )
    backup_loads = materialize(
        get_latest_load_times(backup_table.read_paths_of(loads), partition_columns)
    )
    latest_external_loads = get_latest_load_times(
        external_loads.union(backup_loads), partition_columns
    ).toDF(*partition_columns, "rival_at")
    loads_to_write = materialize(
        get_latest_load_times(loads.filter("row_count > 0"), partition_columns)
        .join(latest_external_loads, partition_columns, "left")
        .filter("rival_at IS NULL OR rival_at < extracted_at")
        .select(load_key)
    )

    loads_to_back_up = external_loads.join(
        loads_to_write, partition_columns, "left_semi"
    )
    if not loads_to_back_up.isEmpty():
        backup_table.load(filter_by_loads(loads_to_back_up, existing_df))
    write_ahead_log.append(loads_to_write)

    output_df = filter_by_loads(loads_to_write, decoded_df.filter("is_row"))
    loads_to_restore = backup_loads.join(
        loads_to_write.union(external_loads), partition_columns, "left_anti"
    )
    if not loads_to_restore.isEmpty():
        output_df = output_df.union(
            filter_by_loads(
                loads_to_restore, backup_table.read_paths_of(loads_to_restore)
            )
        )
    raw_table.reset(existing_loads.subtract(external_loads), output_df)


def _write_ahead_log_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the table where this stream logs each load before writing it to the raw table."""
    schema = build_schema(**HISTORY.path_types, extracted_at="timestamp")
    spec = TableSpec(schema=schema, partition_by=("dt",))
    return warehouse.partitioned_table(f"streams/{_STREAM_NAME}/claims", spec)


def _ledger_table(warehouse: Warehouse) -> PartitionedTable:
    metadata_schema = build_schema(
        fault="string", starts_page="boolean", is_row="boolean", batch_id="bigint"
    )
    spec = TableSpec(
        schema=StructType([*HISTORY.schema, *metadata_schema]),
        partition_by=("dt", "batch_id"),
    )
    return warehouse.partitioned_table(f"streams/{_STREAM_NAME}/ledger", spec)
