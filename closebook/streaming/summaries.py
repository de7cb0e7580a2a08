"""Streaming aggregations persisted to summary tables.

Spark's state store holds the aggregates. Each batch upserts the totals of the keys it changed,
so replaying a batch is idempotent. There is no watermark, so late rows are never dropped.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from closebook.conventions import RELOAD_DAYS, SECURITY_KEY
from closebook.functions.utc import utc_date
from closebook.models.price_fact import filter_main_board
from closebook.operators.frames import union_with_label
from closebook.operators.scratch import materialize
from closebook.operators.skew import Salting
from closebook.plans.warehouse import Warehouse
from closebook.site.lots import Valuation
from closebook.sources.schemas import column, build_schema
from closebook.sources.tables import PartitionedTable, TableSpec
from closebook.streaming.sinks import batch_writer, with_batch_id

_BASE_SLOT = -1
_ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class SummaryTable:
    """A merge-on-read table with one row per key, where each batch writes only the changed keys.

    Batches write to a ring buffer of `slots` partitions, and reads take each key from its latest
    batch. Before the buffer wraps around, all keys are compacted into a base partition.
    """

    name: str
    schema: StructType
    keys: tuple[str, ...]
    slots: int = 64

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the summary as of the last completed batch."""
        return self._latest(self._table(warehouse)).select(*self.schema.names)

    def upsert(self, warehouse: Warehouse, df: DataFrame, batch_id: int) -> None:
        """Upsert rows by key. Batch IDs count up from 0, and the last batch may be replayed."""
        table = self._table(warehouse)
        slot = batch_id % self.slots
        table.recover()
        if batch_id and not slot:
            table.rewrite_partitions(
                self._latest(table).withColumn("slot", F.lit(_BASE_SLOT))
            )
        # Streams have no adaptive query execution, so coalesce explicitly to avoid small files.
        df = materialize(df)
        df = df.coalesce(1 + df.count() // _ROWS_PER_FILE)
        table.replace_partitions(
            with_batch_id(df, batch_id).withColumn("slot", F.lit(slot))
        )

    def writer(
        self, warehouse: Warehouse, aggregated_df: DataFrame
    ) -> DataStreamWriter:
        """Return a writer that keeps the table in sync with a streaming aggregate."""
        return batch_writer(
            warehouse, self.name, aggregated_df, partial(self.upsert, warehouse)
        )

    def _latest(self, table: PartitionedTable) -> DataFrame:
        latest_row = F.max_by(F.struct(*self.schema.names, "batch_id"), "batch_id")
        return (
            table.read()
            .groupBy(*self.keys)
            .agg(latest_row.alias("row"))
            .select("row.*")
        )

    def _table(self, warehouse: Warehouse) -> PartitionedTable:
        schema = StructType(
            [*self.schema, column("batch_id", "bigint"), column("slot", "int")]
        )
        spec = TableSpec(schema=schema, partition_by=("slot",))
        return warehouse.partitioned_table(f"streams/{self.name}/summary", spec)


LAST_PRICES = SummaryTable(
    "last_prices",
    build_schema(
        board="string",
        sec_id="string",
        trade_date="date",
        close_price="double",
        extracted_at="timestamp",
    ),
    keys=("board", "sec_id"),
)

LOAD_QUALITY = SummaryTable(
    "load_quality",
    build_schema(
        board="string",
        night="date",
        row_count="bigint",
        late_rows="bigint",
        beyond_window_rows="bigint",
        null_tickers="bigint",
        null_prices="bigint",
        traded_without_price="bigint",
        oldest_dt="date",
    ),
    keys=("board", "night"),
)

PORTFOLIO_VALUES = SummaryTable(
    "portfolio_values",
    build_schema(
        portfolio_id="bigint",
        lots="bigint",
        valued_lots="bigint",
        portfolio_value="double",
        last_created_at="timestamp",
    ),
    keys=("portfolio_id",),
)

# `day` is the trade date for a history load and the UTC extraction date for a splits load.
ARRIVED_LOADS = SummaryTable(
    "arrived_loads",
    build_schema(
        feed="string", day="date", extracted_at="timestamp", row_count="bigint"
    ),
    keys=("feed", "day", "extracted_at"),
)

NIGHT_PAIRS = SummaryTable(
    "night_pairs",
    build_schema(
        night="date",
        trade_date="date",
        history_at="timestamp",
        splits_at="timestamp",
        ready_at="timestamp",
        history_rows="bigint",
        split_rows="bigint",
    ),
    keys=("trade_date", "history_at", "splits_at"),
)


def track_last_prices(warehouse: Warehouse, raw_history: DataFrame) -> DataStreamWriter:
    """Track each security's latest official close. Late data for an earlier date has no effect."""
    prices = (
        raw_history.dropna(subset=["secid", "legalcloseprice"])
        .groupBy("board", "secid")
        .agg(F.max(F.struct("dt", "extracted_at", "legalcloseprice")).alias("latest"))
        .selectExpr(
            "board",
            "secid AS sec_id",
            "latest.dt AS trade_date",
            "latest.legalcloseprice AS close_price",
            "latest.extracted_at",
        )
    )
    return LAST_PRICES.writer(warehouse, prices)


def track_load_quality(
    warehouse: Warehouse, raw_history: DataFrame
) -> DataStreamWriter:
    """Track nightly counts of late rows, missing tickers and missing prices."""
    counts = (
        raw_history.withColumn("night", utc_date("extracted_at"))
        .groupBy("board", "night")
        .agg(
            F.count("*").alias("row_count"),
            F.expr("count_if(datediff(night, dt) > 1) AS late_rows"),
            F.expr(
                f"count_if(datediff(night, dt) > {RELOAD_DAYS}) AS beyond_window_rows"
            ),
            F.expr("count_if(secid IS NULL) AS null_tickers"),
            F.expr("count_if(legalcloseprice IS NULL) AS null_prices"),
            F.expr(
                "count_if(legalcloseprice IS NULL AND volume > 0) AS traded_without_price"
            ),
            F.min("dt").alias("oldest_dt"),
        )
    )
    return LOAD_QUALITY.writer(warehouse, counts)


def track_portfolio_values(
    warehouse: Warehouse, lots: DataFrame, fact_df: DataFrame, sample_lots: DataFrame
) -> DataStreamWriter:
    """Track portfolio values as lots arrive, priced at the last trade date of a static fact table.

    If the fact has too many securities to broadcast, the hot keys found in the static
    `sample_lots` are salted.
    """
    portfolio_values = (
        Valuation(fact_df)
        .appraise(lots, Salting(sample_lots, SECURITY_KEY))
        .groupBy("portfolio_id")
        .agg(
            F.count("*").alias("lots"),
            F.expr("count(current_quantity, close_price) AS valued_lots"),
            F.sum("position_value").alias("portfolio_value"),
            F.max("created_at").alias("last_created_at"),
        )
    )
    return PORTFOLIO_VALUES.writer(warehouse, portfolio_values)


def track_nightly_load_pairs(
    warehouse: Warehouse, raw_history: DataFrame, raw_splits: DataFrame
) -> DataStreamWriter:
    """Track pairs of main-board history loads and splits loads from the same night.

    A stream-stream join would keep every row in state indefinitely. Instead, both streams are
    aggregated to row counts per load, and each batch rejoins the few loads of the affected nights.
    """
    streams_by_feed = {
        "history": filter_main_board(raw_history).selectExpr(
            "dt AS day", "extracted_at"
        ),
        "splits": raw_splits.select(
            utc_date("extracted_at").alias("day"), "extracted_at"
        ),
    }
    combined_df = union_with_label("feed", streams_by_feed)
    loads = combined_df.groupBy(*ARRIVED_LOADS.keys).agg(
        F.count("*").alias("row_count")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        ARRIVED_LOADS.upsert(warehouse, batch_df, batch_id)
        night = utc_date("extracted_at").alias("night")
        all_loads = ARRIVED_LOADS.read(warehouse).select("*", night)
        affected_loads = all_loads.join(batch_df.select(night), "night", "semi")
        NIGHT_PAIRS.upsert(warehouse, _join_loads_by_night(affected_loads), batch_id)

    return batch_writer(warehouse, NIGHT_PAIRS.name, loads, process_batch)


def _join_loads_by_night(loads: DataFrame) -> DataFrame:
    history = loads.filter("feed = 'history'").selectExpr(
        "night",
        "day AS trade_date",
        "extracted_at AS history_at",
        "row_count AS history_rows",
    )
    splits = loads.filter("feed = 'splits'").selectExpr(
        "night", "extracted_at AS splits_at", "row_count AS split_rows"
    )
    return history.join(splits, "night").selectExpr(
        "*", "greatest(history_at, splits_at) ready_at"
    )
