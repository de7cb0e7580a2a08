"""Compact the raw history's daily files into monthly ones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.numbers import total
from closebook.functions.utc import month_start
from closebook.operators.lookup import Lookup
from closebook.plans.warehouse import Warehouse
from closebook.session import clone_session
from closebook.sources.feeds import HISTORY
from closebook.sources.tables import TableSpec, VersionedTable

TARGET_FILE_BYTES = 256 * 1024 * 1024

_MONTH_PARTITION_COLUMNS = ("market", "board", "month_start")

# Spark sorts a task's rows by partition columns unless the writer limit exceeds what it needs.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


class CompactionError(RuntimeError):
    """Raised when the compacted table's row counts don't match the daily table's."""


def monthly_history_table(warehouse: Warehouse) -> VersionedTable:
    """Return the table that holds the compacted raw history."""
    spec = TableSpec(
        "The raw history, one partition per board and month.",
        partition_by=_MONTH_PARTITION_COLUMNS,
    )
    return warehouse.table("raw/history_by_month", spec)


def compact_history(
    warehouse: Warehouse, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write the monthly table, read it back, and return a per-month summary with file counts.

    Whole daily files are bin-packed into groups of about the target size, so a large month is
    split across tasks and its file count never grows. The daily table is not modified, and the
    new table is published only if the row counts match for every month.

    Each group gets its own task, which streams the rows into one file without buffering them,
    because the uncompressed rows are many times the size of that file.
    """
    warehouse = Warehouse(
        clone_session(warehouse.spark, _UNSORTED_WRITES), warehouse.root
    )
    daily_df = _with_file_metadata(warehouse.raw(HISTORY).read()).withColumn(
        "month_start", month_start("dt")
    )
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy(*_MONTH_PARTITION_COLUMNS).orderBy("file")
    ) - F.col("bytes")
    file_lookup = Lookup(
        daily_df.groupBy(*_MONTH_PARTITION_COLUMNS, "file", "bytes")
        .agg(F.count("*").alias("file_rows"))
        .withColumn("file_group", F.floor(preceding_bytes / target_file_bytes))
        .withColumn(
            "task",
            F.dense_rank().over(Window.orderBy(*_MONTH_PARTITION_COLUMNS, "file_group"))
            - 1,
        )
        .drop("bytes", "file_group"),
        [*_MONTH_PARTITION_COLUMNS, "file"],
    )
    source_stats_df = file_lookup.table.groupBy(*_MONTH_PARTITION_COLUMNS).agg(
        F.sum("file_rows").alias("rows_before"), F.count("*").alias("files_before")
    )

    def verify_row_counts(written_df: DataFrame) -> None:
        counts_df = (
            written_df.groupBy(*_MONTH_PARTITION_COLUMNS)
            .count()
            .join(source_stats_df, list(_MONTH_PARTITION_COLUMNS), "full")
        )
        if not counts_df.filter("count IS DISTINCT FROM rows_before").isEmpty():
            raise CompactionError("The compacted history has lost or gained rows")

    num_tasks = file_lookup.table.select("task").distinct().count()
    repartitioned_df = file_lookup.join(daily_df, "inner").repartitionById(
        max(num_tasks, 1), "task"
    )
    table = monthly_history_table(warehouse)
    table.replace(
        repartitioned_df.select(*HISTORY.schema.names, "month_start"),
        verify=verify_row_counts,
        arranged=True,
    )

    compacted_stats_df = (
        _with_file_metadata(table.read())
        .groupBy(*_MONTH_PARTITION_COLUMNS, "dt", "file")
        .agg(
            F.count("*").alias("row_count"), F.sum("legalcloseprice").alias("close_sum")
        )
        .groupBy(*_MONTH_PARTITION_COLUMNS)
        .agg(
            F.count_distinct("dt").alias("days"),
            total("row_count").alias("row_count"),
            total("close_sum").alias("close_sum"),
            F.count_distinct("file").alias("files_after"),
        )
    )
    return compacted_stats_df.join(
        source_stats_df, list(_MONTH_PARTITION_COLUMNS)
    ).select(
        *_MONTH_PARTITION_COLUMNS,
        "days",
        "row_count",
        "close_sum",
        "files_before",
        "files_after"
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "_metadata.file_path AS file", "_metadata.file_size AS bytes"
    )
