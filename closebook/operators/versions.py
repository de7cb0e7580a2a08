"""SCD Type 2 history for a feed that delivers a full snapshot on every run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.conventions import OPEN_END_TIMESTAMP
from closebook.operators.frames import union_all
from closebook.operators.lookup import Lookup


def build_scd2_versions(
    observations_df: DataFrame,
    runs_df: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Apply any number of runs to the existing versions in one pass, and return all versions.

    `runs_df` holds `run_at` and the key columns that identify independent feeds.
    `observations_df` is the result of `check_key_consistency` on the feed, per key and `run_at`.
    All runs must be later than the history in `existing_df`.

    A key present in a run gets a new version if it has no open one. A change in `tracked_cols`
    closes the open version and opens another. If the key is missing, its version is only closed.
    A conflicting observation (`agreed` is false) leaves the key unchanged. Untracked columns keep
    their values from when the version opened, and closing a version only updates `valid_to`.

    Each task processes at most one row per key and run, and closed versions aren't shuffled.
    """
    feed_cols = [column for column in runs_df.columns if column != "run_at"]
    timeline_df = observations_df.dropna(subset=list(keys)).withColumn(
        "valid_from", F.col("run_at")
    )
    if existing_df is None:
        return _versions_from_timeline(
            timeline_df, runs_df, feed_cols, keys, tracked_cols
        )

    # Treat the open versions as observations from a synthetic run that precedes all others.
    is_open = F.col("valid_to") == OPEN_END_TIMESTAMP
    open_versions_df = existing_df.filter(is_open).withColumns(
        {"run_at": F.expr("TIMESTAMP '0001-01-01'"), "agreed": F.lit(True)}
    )
    versions_df = _versions_from_timeline(
        union_all([open_versions_df, timeline_df]),
        union_all([open_versions_df.select(*runs_df.columns), runs_df]),
        feed_cols,
        keys,
        tracked_cols,
    )
    return union_all([existing_df.filter(~is_open), versions_df])


def _versions_from_timeline(
    timeline_df: DataFrame,
    runs_df: DataFrame,
    feed_cols: Sequence[str],
    keys: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Convert each key's observations into versions with a single sort.

    An observation is a change event if it opens a version (`_opens`) or the key is missing from
    the next run (`_absent_from`). A version is valid until the next such event.
    """
    next_run_at = F.lead("run_at").over(
        Window.partitionBy(*feed_cols).orderBy("run_at")
    )
    next_runs_df = runs_df.distinct().withColumn("_next_run_at", next_run_at)

    key_window = Window.partitionBy(*keys).orderBy("run_at")
    absent_from = F.nullif("_next_run_at", F.lead("run_at").over(key_window))
    state = F.struct(*tracked_cols)
    previous_state = F.lag(F.when(F.isnull("_absent_from"), state)).over(key_window)
    next_event_at = F.lead(F.expr("IF(_opens, valid_from, _absent_from)")).over(
        key_window
    )
    return (
        Lookup(next_runs_df, [*feed_cols, "run_at"])
        .join(timeline_df, "inner")
        .withColumn("_absent_from", absent_from)
        .filter("agreed OR _absent_from IS NOT NULL")
        .withColumn("_opens", F.col("agreed") & ~state.eqNullSafe(previous_state))
        .filter("_opens OR _absent_from IS NOT NULL")
        .withColumn(
            "valid_to",
            F.coalesce("_absent_from", next_event_at, F.lit(OPEN_END_TIMESTAMP)),
        )
        .filter("_opens")
        .drop("run_at", "agreed", "_next_run_at", "_absent_from", "_opens")
    )
