"""Ranking within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.operators.lookup import Lookup

# Each log-scale band spans values within about 0.4% of each other.
_BANDS_PER_LOG_UNIT = 256


def with_descending_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add `rank_col`: 1 plus the number of rows in the group with a greater `value_col`.

    Equivalent to SQL's `rank()` for finite values and non-null groups, without sorting a group in
    one task. Rows are counted per value, then the distinct values are bucketed into narrow bands.
    The rank is 1 plus the rows in all higher bands plus the higher-valued rows in the same band.
    """
    band = F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _BANDS_PER_LOG_UNIT
    )
    value_counts_df = (
        df.groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_band", band)
    )
    band_offsets_df = (
        value_counts_df.groupBy(*group_cols, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .select(
            *group_cols,
            "_band",
            _count_preceding_rows(group_cols, "_band").alias("_in_higher_bands")
        )
    )
    ranks_df = (
        value_counts_df.withColumn(
            "_in_own_band", _count_preceding_rows([*group_cols, "_band"], value_col)
        )
        .join(band_offsets_df, [*group_cols, "_band"])
        .select(
            *group_cols,
            value_col,
            F.expr("1 + _in_higher_bands + _in_own_band").alias(rank_col)
        )
    )
    return Lookup(ranks_df, [*group_cols, value_col]).join(df)


def _count_preceding_rows(partition_cols: Sequence[str], order_col: str) -> Column:
    descending_window = Window.partitionBy(*partition_cols).orderBy(F.desc(order_col))
    return F.sum("_rows").over(descending_window) - F.col("_rows")
