"""Benchmark the strategies for building the fact table."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.models.price_fact import nightly_window_start
from closebook.operators.merge import merge_rows
from closebook.operators.metering import collect_metrics
from closebook.plans.fact import FactJob
from closebook.plans.warehouse import Warehouse
from closebook.sources.feeds import HISTORY, SPLITS
from closebook.sources.tables import PartitionedTable

_METRICS = ("rows_read", "bytes_read", "rows_shuffled")


class _UnboundedJob(FactJob):
    """A fact job that merges its window against the full target table, without partition pruning."""

    def _merged_rows(
        self,
        table: PartitionedTable,
        source_df: DataFrame,
        window_start: date,
        is_due: Column,
    ) -> DataFrame:
        return merge_rows(table.read(), source_df, ["price_key"]).filter(is_due)


def measure_builds(source: Warehouse, trade_day: date, run_at: datetime) -> DataFrame:
    """Benchmark a full build, a nightly merge, and a nightly merge that scans the full target.

    These are the real jobs, including quarantines and quality checks. They read the raw layer of
    `source` and write to a scratch warehouse. Row and byte counts come from task scan metrics, so
    a table that is scanned twice counts twice, and pruned partitions and columns aren't counted.
    """
    spark = source.spark.newSession()
    for name, value in source.spark.conf.getAll.items():
        if spark.conf.isModifiable(name) or name.startswith("spark.closebook."):
            spark.conf.set(name, value)
    # Vectored reads bypass the counters that Spark uses to report bytes read.
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")

    raw = Warehouse(spark, source.root)
    target = Warehouse.scratch(spark)
    job_args = target, partial(raw.staged, HISTORY), raw.staged(SPLITS), run_at
    window_start = nightly_window_start(trade_day)
    builds = [
        ("full_build", FactJob(*job_args).build, None),
        (
            "nightly_merge",
            partial(FactJob(*job_args).merge_trade_day, trade_day),
            window_start,
        ),
        (
            "nightly_merge_unbounded",
            partial(_UnboundedJob(*job_args).merge_trade_day, trade_day),
            window_start,
        ),
    ]
    rows = []
    for name, build, start_date in builds:
        metrics = collect_metrics(spark, build)
        rows_written = target.fact.current().read(start_date).count()
        rows.append(
            (
                name,
                *map(metrics.total, _METRICS),
                rows_written,
                metrics.jobs,
                metrics.seconds,
            )
        )

    metrics_df = source.spark.createDataFrame(
        rows, ["build", *_METRICS, "rows_written", "jobs", "seconds"]
    )
    full_build_bytes = (
        metrics_df.filter("build = 'full_build'").select("bytes_read").scalar()
    )
    return metrics_df.withColumn(
        "bytes_vs_full_build", F.try_divide("bytes_read", full_build_bytes)
    )
