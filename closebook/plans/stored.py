"""Read-only queries against the stored warehouse tables, rather than models rebuilt from inputs."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.conventions import SECURITY_KEY
from closebook.models.price_fact import select_source_rows
from closebook.models.security_dim import is_open, filter_currently_listed
from closebook.models.views import ModelViews
from closebook.operators.lookup import Lookup
from closebook.operators.parallel import run_concurrently
from closebook.plans.warehouse import Warehouse
from closebook.sources.feeds import HISTORY, Feed


class StoredViews(ModelViews):
    """Models backed by stored tables. Lots, views and superseded loads come from the inputs."""

    def __init__(self, warehouse: Warehouse, data_dir: str):
        super().__init__(warehouse.spark, data_dir)
        self._warehouse = warehouse

    def loads(self, feed: Feed) -> DataFrame:
        """Return the raw table's loads plus any archived loads missing from it."""
        raw_df = self.current_raw(feed)
        existing_keys = Lookup(raw_df.select(*feed.load_key).distinct(), feed.load_key)
        return raw_df.unionByName(
            existing_keys.join(self.inputs.loads(feed), "left_anti")
        )

    def current_raw(self, feed: Feed) -> DataFrame:
        """Read the feed's raw table."""
        return self._warehouse.raw(feed).read()

    @cached_property
    def fact(self) -> DataFrame:
        """The stored fact table."""
        return self._warehouse.fact.read()

    @cached_property
    def fact_after_last_night(self) -> DataFrame:
        """The stored fact table, which already reflects the nightly merges."""
        return self.fact

    @cached_property
    def snapshot(self) -> DataFrame:
        """The stored snapshot."""
        return self._warehouse.snapshot.read()

    @cached_property
    def dimension(self) -> DataFrame:
        """The stored dimension."""
        return self._warehouse.dimension.read()


def evaluate_acceptance_criteria(warehouse: Warehouse) -> DataFrame:
    """Compare `actual` and `expected` counts from the stored tables for each criterion.

    Both marts must have unique keys. The fact table's row and null-price counts must match the
    main board's raw history. Every security, including those in the fact table, must have one open
    version. The number of listed securities must equal the last trade day's row count.
    """
    fact = warehouse.fact.read()
    dimension = warehouse.dimension.read()
    daily_counts = select_source_rows(warehouse.staged(HISTORY)).groupBy("dt")
    daily_counts = daily_counts.agg(
        F.count("*").alias("rows"), F.count("legal_close_price").alias("priced")
    )
    unmatched_df = (
        fact.select(*SECURITY_KEY)
        .distinct()
        .join(dimension.filter(is_open()), list(SECURITY_KEY), "anti")
    )
    summaries = (
        fact.selectExpr(
            "count(*) AS rows",
            "count(DISTINCT price_key) AS keys",
            "count_if(close_price IS NULL) AS unpriced",
            "max(trade_date) AS last_day",
        ),
        daily_counts.selectExpr(
            "coalesce(sum(rows), 0) AS rows",
            "coalesce(sum(rows - priced), 0) AS unpriced",
            "coalesce(max_by(rows, dt), 0) AS last_rows",
            "max(dt) AS last_day",
        ),
        dimension.select(
            F.count("*").alias("rows"),
            F.count_distinct("security_key").alias("keys"),
            F.count_if(is_open()).alias("open"),
            F.count_distinct(F.struct(*SECURITY_KEY)).alias("securities"),
        ),
    )
    fact_stats, history_stats, dim_stats, unmatched_count, listed_count = (
        run_concurrently(
            warehouse.spark,
            *(summary.first for summary in summaries),
            unmatched_df.select("sec_id").distinct().count,
            filter_currently_listed(dimension).count,
        )
    )
    criteria = [
        ("fact_grain", fact_stats.rows, fact_stats.keys),
        ("row_parity", fact_stats.rows, history_stats.rows),
        ("null_parity", fact_stats.unpriced, history_stats.unpriced),
        ("dimension_grain", dim_stats.rows, dim_stats.keys),
        ("open_versions", dim_stats.open, dim_stats.securities),
        ("fact_coverage", unmatched_count, 0),
        ("listed_vs_traded", listed_count, history_stats.last_rows),
    ]
    counts = warehouse.spark.createDataFrame(
        criteria, "criterion string, actual long, expected long"
    )
    return counts.withColumns(
        {
            "accepted": F.col("actual") == F.col("expected"),
            "last_history_date": F.lit(history_stats.last_day).cast("date"),
            "last_fact_date": F.lit(fact_stats.last_day).cast("date"),
        }
    )
