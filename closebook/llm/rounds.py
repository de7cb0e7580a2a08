"""Checkpointing of intermediate state for iterative jobs."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from closebook.operators.scratch import new_scratch_path


class CheckpointTables:
    """Parquet tables in a new folder under `spark.checkpoint.dir`.

    Like checkpoints they cut the lineage and survive lost executors. Unlike checkpoints they tell
    the planner their true size, where an estimate would be squared by every self-join.
    """

    def __init__(self, spark: SparkSession, label: str):
        base_dir = new_scratch_path(spark, label)
        self._paths = (f"{base_dir}/{index}" for index in count())

    def store(self, df: DataFrame) -> DataFrame:
        """Eagerly write `df` to Parquet and read it back."""
        path = next(self._paths)
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
