"""Upserts for tables that don't support the SQL MERGE statement."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    newer: str | None = None,
) -> DataFrame:
    """Return the result of upserting `source_df` into `target_df`; both must be unique by `keys`.

    Matched rows are updated, unmatched source rows are inserted, and nothing is deleted. If `newer`
    names a version column, a source row older than its match is ignored. Two columns are added:
    `merge_action` ('inserted', 'updated' or 'kept') and `previous`, the target row as a struct.
    """
    row_struct = F.struct(*target_df.columns)
    keep_target = F.col("_offered").isNull()
    if newer:
        keep_target |= F.col(f"_offered.{newer}") < F.col(f"previous.{newer}")
    action = (
        F.when(keep_target, "kept")
        .when(F.col("previous").isNull(), "inserted")
        .otherwise("updated")
    )
    return (
        target_df.select(*keys, row_struct.alias("previous"))
        .join(source_df.select(*keys, row_struct.alias("_offered")), list(keys), "full")
        .select(
            F.when(keep_target, F.col("previous"))
            .otherwise(F.col("_offered"))
            .alias("_merged"),
            action.alias("merge_action"),
            "previous",
        )
        .select("_merged.*", "merge_action", "previous")
    )


def with_merge_action(df: DataFrame, merge_action: str) -> DataFrame:
    """Label unmatched rows as all 'kept' or all 'inserted', in the `merge_rows` output schema."""
    previous = F.when(F.lit(merge_action == "kept"), F.struct(*df.columns))
    return df.withColumns({"merge_action": F.lit(merge_action), "previous": previous})
