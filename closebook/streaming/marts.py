"""Incremental updates to the fact and dimension tables from streams of complete loads."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from closebook.models.price_fact import (
    fact_from_quotes,
    filter_main_board,
    build_quotes,
    get_rejected_history,
)
from closebook.models.splits import usable_splits
from closebook.models.staging import stage_history, stage_listing
from closebook.operators.parallel import run_concurrently
from closebook.operators.scratch import materialize
from closebook.plans.dimension import write_dimension
from closebook.plans.split_record import SplitRecord
from closebook.plans.warehouse import Warehouse
from closebook.sources.feeds import HISTORY
from closebook.sources.schemas import build_schema
from closebook.sources.tables import PartitionedTable, TableSpec
from closebook.streaming.sinks import batch_writer, with_batch_id

Clock = Callable[[], datetime]


def quarantined_prices_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the quarantine table of rows that `upsert_prices` rejected, by batch, with reasons."""
    schema = build_schema(
        **HISTORY.path_types,
        extracted_at="timestamp",
        sec_id="string",
        legal_close_price="double",
        currency_id="string",
        reason="string",
        batch_id="bigint",
    )
    spec = TableSpec(schema=schema, partition_by=("batch_id",))
    return warehouse.partitioned_table("quarantine/streamed_history", spec)


def upsert_prices(
    warehouse: Warehouse, raw_history: DataFrame, splits: DataFrame, clock: Clock
) -> DataStreamWriter:
    """Upsert history loads, including late ones, into the fact, rewriting only the affected dates.

    Each price comes from the latest load that provides one. An older load never overwrites a newer
    one, and a key that is missing or has conflicting values in a reload keeps its existing row.
    `splits` is a staged, static DataFrame; `clock` supplies each batch's `updated_at`.
    """
    valid_splits = materialize(usable_splits(splits))

    def write_fact(quotes: DataFrame) -> None:
        fact_df = fact_from_quotes(_get_latest_quotes(quotes), valid_splits, clock())
        if warehouse.fact.exists():
            table = warehouse.fact.current()
            SplitRecord(table).announce(valid_splits)
            table.upsert(fact_df, ["price_key"], newer="extracted_at")
        else:
            warehouse.fact.replace(fact_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged_df = stage_history(batch_df)
        quotes = materialize(build_quotes(staged_df))
        rejected_df = with_batch_id(get_rejected_history(staged_df, quotes), batch_id)
        run_concurrently(
            warehouse.spark,
            lambda: write_fact(quotes),
            lambda: quarantined_prices_table(warehouse).replace_partitions(rejected_df),
        )

    return batch_writer(
        warehouse, "price_fact", filter_main_board(raw_history), process_batch
    )


def track_listing(
    warehouse: Warehouse, raw_listing: DataFrame, clock: Clock
) -> DataStreamWriter:
    """Apply each listing load to the snapshot, and rebuild the dimension after every batch.

    Loads must arrive in time order. Each counts as a separate run, even within a single batch.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        write_dimension(warehouse, stage_listing(batch_df), clock())

    return batch_writer(
        warehouse, "listing_versions", filter_main_board(raw_listing), process_batch
    )


def _get_latest_quotes(quotes: DataFrame) -> DataFrame:
    latest = F.max(F.struct("extracted_at", "legal_close_price", "currency_id"))
    return (
        quotes.filter("agreed")
        .groupBy("sec_id", "dt", "board", "agreed")
        .agg(latest.alias("latest"))
        .select("sec_id", "dt", "board", "agreed", "latest.*")
    )
