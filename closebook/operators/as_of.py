"""As-of join: match each row to the latest timeline record on or before its date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.operators.frames import union_all
from closebook.operators.lookup import Lookup
from closebook.operators.scratch import materialize
from closebook.operators.skew import Salting


def as_of_join(
    df: DataFrame,
    timeline_df: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    effective_col: str,
) -> DataFrame:
    """Join each row to its key's latest timeline record with `effective_col` <= `as_of_col`.

    The timeline must have at most one record per key and date. Its columns are null for
    unmatched rows. Null keys and dates never match.

    The input is first reduced to distinct (key, date) pairs. These are resolved in one window
    pass per key, whose size is bounded by the number of dates regardless of the key's row
    count. The matches are then equi-joined back to the input.
    """
    key_dates_df = materialize(df.groupBy(*keys, as_of_col).count())
    salting = Salting(key_dates_df, [*keys, as_of_col], weight="count")
    return build_as_of_lookup(
        key_dates_df, timeline_df, keys, as_of_col, effective_col
    ).join(df, salting=salting)


def build_as_of_lookup(
    key_dates_df: DataFrame,
    timeline_df: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    effective_col: str,
) -> Lookup:
    """Build the lookup for `as_of_join`. `key_dates_df` must be unique by key and date."""
    value_cols = [column for column in timeline_df.columns if column not in keys]
    entries_df = timeline_df.dropna(subset=[*keys, effective_col]).select(
        *keys,
        F.col(effective_col).alias(as_of_col),
        F.struct(*value_cols).alias("_entry")
    )
    key_dates_df = key_dates_df.select(*keys, as_of_col).dropna()

    is_probe_row = F.col("_entry").isNull()
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(as_of_col, is_probe_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches_df = (
        union_all([entries_df, key_dates_df])
        .withColumn("_answer", F.last("_entry", ignorenulls=True).over(running_window))
        .filter(is_probe_row & F.col("_answer").isNotNull())
        .select(*keys, as_of_col, "_answer.*")
    )
    return Lookup(matches_df, [*keys, as_of_col])
