"""Ingest landed API responses into the raw layer."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.utc import utc_date
from closebook.operators.lookup import Lookup
from closebook.operators.parallel import run_concurrently
from closebook.operators.scratch import materialize
from closebook.plans.outcomes import Outcome
from closebook.plans.warehouse import Warehouse
from closebook.sources.answers import accepted_rows, validate_loads, decode_pages
from closebook.sources.feeds import HISTORY, Feed
from closebook.sources.raw import RawTable

log = logging.getLogger(__name__)

# Inclusive (first, last) range of UTC extraction dates.
NightRange = tuple[date, date]


class LandingBatch:
    """A feed's landed pages, decoded once and validated per load."""

    def __init__(self, pages: DataFrame, feed: Feed):
        self.feed = feed
        self.decoded = materialize(decode_pages(pages, feed))
        self.loads = materialize(validate_loads(self.decoded, feed))

    def file_by_night(self, output_dir: str) -> None:
        """Write the decoded rows partitioned by night, so that reads can prune partitions.

        `output_dir` must exist for as long as the rows are in use.
        """
        spark = self.decoded.sparkSession
        path = f"{output_dir}/{self.feed.name}"
        dated_df = _with_night(self.decoded)
        # Each night is read separately, so salt the rows to give a large night one file per core.
        salt = F.pmod(
            F.spark_partition_id(), F.lit(spark.sparkContext.defaultParallelism)
        )
        rebalanced_df = dated_df.withColumn("share", salt).hint(
            "rebalance", "night", "share"
        )
        rebalanced_df.drop("share").write.partitionBy("night").parquet(path)
        self.decoded = spark.read.schema(dated_df.schema).parquet(path)

    def rows(self, night_range: NightRange | None = None) -> DataFrame:
        """Return the raw rows of all loads, valid or not, optionally limited to `night_range`."""
        return (
            _filter_night_range(self.decoded, night_range)
            .filter("is_row")
            .select(*self.feed.schema.names)
        )

    def accepted_rows(self, night_range: NightRange | None = None) -> DataFrame:
        """Return the raw rows of each path's latest successful, non-empty load in `night_range`."""
        return accepted_rows(
            _filter_night_range(self.decoded, night_range),
            _filter_night_range(self.loads, night_range),
            self.feed,
        )

    def report_failures(self, warehouse: Warehouse) -> int:
        """Report failed loads with reasons; return the number of paths whose latest load failed."""
        report = warehouse.report(f"{self.feed.name}_failed_loads")
        report.replace(self.loads.filter("failure IS NOT NULL").drop("row_count"))
        latest_loads_df = self.loads.groupBy(*self.feed.path).agg(
            F.max_by("failure", "extracted_at").alias("failure")
        )
        failed_path_count = latest_loads_df.filter("failure IS NOT NULL").count()
        if failed_path_count:
            log.error(
                "The latest load failed for %d path(s), see %s",
                failed_path_count,
                report.path,
            )
        return failed_path_count


@dataclass(frozen=True)
class IngestRun:
    """The result of an ingestion run. `stored` identifies the loads written to the raw table."""

    outcome: Outcome
    landing: LandingBatch
    raw: RawTable
    stored: Lookup

    def rows_to_test(self) -> DataFrame:
        """Return each load's rows, from the raw table if stored, otherwise from the decoded batch."""
        stored_df = self.stored.join(
            self.raw.read_paths_of(self.stored.table), "left_semi"
        )
        return stored_df.unionByName(self.stored.join(self.landing.rows(), "left_anti"))


def ingest(warehouse: Warehouse, pages: DataFrame, feed: Feed) -> IngestRun:
    """Overwrite only the raw partitions for which `pages` contains a valid load.

    A failed or empty load leaves its partition unchanged. The run fails if the latest load of any
    partition failed, and is skipped if there was nothing to write.
    """
    batch = LandingBatch(pages, feed)
    raw_table = warehouse.raw(feed)
    stored_loads, failed_path_count = run_concurrently(
        warehouse.spark,
        lambda: raw_table.load(batch.accepted_rows()),
        lambda: batch.report_failures(warehouse),
    )
    if failed_path_count:
        outcome = Outcome.FAILED
    else:
        outcome = Outcome.SKIPPED if stored_loads.table.isEmpty() else Outcome.SUCCESS
    return IngestRun(outcome, batch, raw_table, stored_loads)


def ingest_history(
    warehouse: Warehouse,
    pages: DataFrame,
    first_day: date | None = None,
    last_day: date | None = None,
) -> IngestRun:
    """Ingest one trade day, an inclusive date range, or all landed days if no dates are given."""
    last_day = last_day or first_day
    if first_day is not None:
        pages = pages.filter(F.col("dt") >= first_day)
    if last_day is not None:
        pages = pages.filter(F.col("dt") <= last_day)
    return ingest(warehouse, pages, HISTORY)


def _with_night(df: DataFrame) -> DataFrame:
    return (
        df
        if "night" in df.columns
        else df.withColumn("night", utc_date("extracted_at"))
    )


def _filter_night_range(df: DataFrame, night_range: NightRange | None) -> DataFrame:
    return (
        df
        if night_range is None
        else _with_night(df).filter(F.col("night").between(*night_range))
    )
