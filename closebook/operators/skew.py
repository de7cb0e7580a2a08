"""Salting: spread the rows of hot keys over several tasks."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.frames import get_shuffle_partitions
from closebook.operators.scratch import materialize

# Use enough buckets that few non-skewed keys collide with a hot key.
_BUCKETS_PER_PARTITION = 32


class Salting:
    """Salts each key in proportion to the row count of its hash bucket.

    The salt count is the bucket size divided by the average shuffle partition size, rounded up.
    Counting buckets instead of keys keeps the shuffle minimal. Only buckets that need multiple
    salts are broadcast, and there are always fewer of those than shuffle partitions.

    The key distribution of `df` is computed once, on first use; `weight` is a SQL expression for
    the number of rows each input row represents. The salting can then be applied to any batch or
    streaming DataFrame with those keys. Correctness never depends on the distributions matching.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], weight: str = "1"):
        if df.isStreaming:
            raise ValueError(
                "A stream's hot keys must be counted on a table of typical rows"
            )
        self.keys = list(keys)
        num_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(df)
        self._bucket = F.pmod(F.xxhash64(*keys), F.lit(num_buckets))
        self._weights = df.select(
            self._bucket.alias("_hot_bucket"), F.expr(weight).alias("rows")
        )

    def scatter(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row one of its key's salt values.

        The salt is derived from the input partition ID. Unlike a random number it is stable
        across task retries, and unlike a row hash it spreads out exact duplicates.
        """
        salt_value = F.pmod(F.spark_partition_id(), "_salts")
        return self._with_salt_count(df).withColumn(salt_col, salt_value).drop("_salts")

    def replicate(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once for every salt value of its key."""
        salt_values = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        return (
            self._with_salt_count(df).withColumn(salt_col, salt_values).drop("_salts")
        )

    @cached_property
    def total_rows(self) -> int:
        """The weighted row count of the DataFrame this salting was built from."""
        return self._bucket_sizes.agg(F.sum("rows")).first()[0] or 0

    @cached_property
    def _bucket_sizes(self) -> DataFrame:
        return materialize(
            self._weights.groupBy("_hot_bucket").agg(F.sum("rows").alias("rows"))
        )

    @cached_property
    def _hot_buckets(self) -> DataFrame:
        sizes_df = self._bucket_sizes
        avg_partition_rows = self.total_rows / get_shuffle_partitions(sizes_df) or 1
        salt_count = F.ceil(F.col("rows") / avg_partition_rows).cast("int")
        return sizes_df.select("_hot_bucket", salt_count.alias("_salts")).filter(
            "_salts > 1"
        )

    def _with_salt_count(self, df: DataFrame) -> DataFrame:
        return (
            df.join(
                F.broadcast(self._hot_buckets),
                self._bucket == F.col("_hot_bucket"),
                "left",
            )
            .drop("_hot_bucket")
            .fillna({"_salts": 1})
        )
