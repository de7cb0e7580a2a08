"""Operators for tables that retain their full load history.

A load is the set of rows that share a partition path and `extracted_at`. A later load of a path
fully supersedes the earlier one.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.utc import from_micros
from closebook.operators.frames import max_subquery
from closebook.operators.lookup import Lookup


def get_latest_load_times(loads_df: DataFrame, path_cols: Sequence[str]) -> DataFrame:
    """Return the latest `extracted_at` for each path."""
    return loads_df.groupBy(*path_cols).agg(F.max("extracted_at").alias("extracted_at"))


def filter_latest_load_per_path(
    loads_df: DataFrame, path_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of each path's latest load.

    The load times are aggregated first and joined back. A window over the path would sort
    every row and put a whole load into one task.
    """
    return Lookup(
        get_latest_load_times(loads_df, path_cols), [*path_cols, "extracted_at"]
    ).join(loads_df, "left_semi")


def filter_latest_load(loads_df: DataFrame) -> DataFrame:
    """Return the rows with the latest `extracted_at` across all paths."""
    return loads_df.filter(
        F.col("extracted_at") == max_subquery(loads_df, "extracted_at")
    )


def get_max_load_time(loads_df: DataFrame) -> datetime | None:
    """Return the latest `extracted_at`, or None if there are no rows."""
    micros = loads_df.agg(F.unix_micros(F.max("extracted_at"))).first()[0]
    return None if micros is None else from_micros(micros)


def filter_loads_as_of(loads_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the loads extracted at or before `as_of`."""
    return loads_df.filter(F.col("extracted_at") <= as_of)


def diff_consecutive_loads(
    loads_df: DataFrame,
    records_df: DataFrame,
    path_cols: Sequence[str],
    value_col: str | None = None,
) -> DataFrame:
    """Return the keys each load added, removed or changed since the previous load of its path.

    `records_df` holds the rows of `loads_df` to compare. All its columns other than `path_cols`,
    `extracted_at` and the optional `value_col` form the key. If a key is duplicated within a load,
    its maximum value is used. The result has the later load's time, the key,
    `previous_extracted_at`, `change_kind`, `old_value` and `new_value`.

    Each record is joined to the pairs of consecutive loads it belongs to, at most two, and all
    pairs are compared in one aggregation. Paths that were loaded only once are never shuffled.
    """
    load_key = [*path_cols, "extracted_at"]
    keys = [
        column for column in records_df.columns if column not in (*load_key, value_col)
    ]
    load_window = Window.partitionBy(*path_cols).orderBy("_new_at")
    load_pairs_df = (
        loads_df.select(*path_cols, F.col("extracted_at").alias("_new_at"))
        .distinct()
        .withColumn("previous_extracted_at", F.lag("_new_at").over(load_window))
        .filter("previous_extracted_at IS NOT NULL")
        .withColumn(
            "extracted_at", F.explode(F.array("previous_extracted_at", "_new_at"))
        )
    )
    is_new = F.col("extracted_at") == F.col("_new_at")
    compared_value = F.col(value_col) if value_col else F.lit(0)
    change_kind = F.expr("""CASE WHEN NOT _in_old THEN 'added'
                WHEN NOT _in_new THEN 'removed'
                WHEN old_value IS DISTINCT FROM new_value THEN 'changed' END""")
    return (
        Lookup(load_pairs_df, load_key)
        .join(records_df, "inner")
        .groupBy(*path_cols, "_new_at", "previous_extracted_at", *keys)
        .agg(
            F.bool_or(~is_new).alias("_in_old"),
            F.bool_or(is_new).alias("_in_new"),
            F.max(F.when(~is_new, compared_value)).alias("old_value"),
            F.max(F.when(is_new, compared_value)).alias("new_value"),
        )
        .withColumn("change_kind", change_kind)
        .filter("change_kind IS NOT NULL")
        .withColumnRenamed("_new_at", "extracted_at")
        .drop("_in_old", "_in_new")
    )
