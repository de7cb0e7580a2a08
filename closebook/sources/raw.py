"""The raw layer, which stores the latest load of each partition unmodified."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators.loads import get_latest_load_times
from closebook.operators.lookup import Lookup
from closebook.operators.scratch import materialize
from closebook.sources.feeds import Feed
from closebook.sources.tables import PartitionedTable, TableSpec


class RawTable:
    """A feed's raw table. Partition values are stored in directory names, not in data files."""

    def __init__(self, spark: SparkSession, path: str, feed: Feed):
        self.path = path
        self.feed = feed
        spec = TableSpec(schema=feed.schema, partition_by=feed.path)
        self._table = PartitionedTable(spark, path, spec)

    def read(self, start_date: date | None = None) -> DataFrame:
        """Read the table in place. Filters on partition columns enable partition pruning."""
        return self._as_loaded(self._table.read(start_date))

    def read_paths_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions referenced in `df`. A few extra partitions may be included."""
        return self._as_loaded(self._table.read_partitions_of(df))

    def load(self, loads: DataFrame) -> Lookup:
        """Overwrite each partition with its latest load, unless a newer one is already stored.

        Loading is therefore idempotent and order-independent. Returns a lookup of the loads written.
        """
        latest_keys = get_latest_load_times(loads, self.feed.path)
        if self._table.exists():
            incoming = materialize(latest_keys)
            candidates = incoming.union(
                self.read_paths_of(incoming).select(*incoming.columns)
            )
            latest_keys = get_latest_load_times(candidates, self.feed.path).intersect(
                incoming
            )
        selected_loads = Lookup(latest_keys, self.feed.load_key)
        self._table.replace_partitions(selected_loads.join(loads, "left_semi"))
        return selected_loads

    def reset(self, partitions: DataFrame, df: DataFrame) -> None:
        """Write `df`, overwriting even newer loads, and truncate any `partitions` absent from it."""
        partitions_to_truncate = partitions.select(*self.feed.path).subtract(
            df.select(*self.feed.path)
        )
        self._table.empty_partitions(partitions_to_truncate)
        self._table.replace_partitions(df)

    def _as_loaded(self, df: DataFrame) -> DataFrame:
        # Spark stores empty-string partition values as null. Source partition values are never
        # null, so it is safe to convert them back.
        restored_columns = {
            column: F.coalesce(column, F.lit(""))
            for column, type_name in self.feed.path_types.items()
            if type_name == "string"
        }
        return df.withColumns(restored_columns)
