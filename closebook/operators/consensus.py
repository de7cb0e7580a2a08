"""Deduplication by key that rejects keys with conflicting values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.lookup import Lookup


def check_key_consistency(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key, with `agreed` true if all its rows have the same `value_cols`.

    The comparison is null-safe. The values returned for a conflicting key must not be used. Only
    the min and max structs are kept, so partial aggregation removes duplicates before the shuffle.
    """
    value_struct = F.struct(*value_cols)
    return (
        df.groupBy(*keys)
        .agg(
            F.min(value_struct).alias("_least"), F.max(value_struct).alias("_greatest")
        )
        .select(*keys, "_least.*", F.expr("_least = _greatest AS agreed"))
    )


def deduplicate_consistent_rows(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, dropping keys that contain a null or have conflicting `value_cols`."""
    return (
        check_key_consistency(df.dropna(subset=list(keys)), keys, value_cols)
        .filter("agreed")
        .drop("agreed")
    )


def get_rejected_rows(
    df: DataFrame, consistency_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that `deduplicate_consistent_rows` drops, with a `reason` column.

    `consistency_df` is the result of `check_key_consistency` on `df`.
    """
    has_null_key = " OR ".join(f"`{key}` IS NULL" for key in keys)
    conflicts_df = consistency_df.filter("NOT agreed").select(
        *keys, F.lit("conflicting_key").alias("reason")
    )
    return (
        Lookup(conflicts_df, keys)
        .join(df)
        .withColumn("reason", F.expr(f"IF({has_null_key}, 'null_key', reason)"))
        .filter("reason IS NOT NULL")
    )
