"""Security dimension: the board listing's history as SCD Type 2 versions."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import WindowSpec

from closebook.conventions import (
    SECURITY_PARTITION_KEY,
    EXCHANGE,
    OPEN_END_TIMESTAMP,
    OPEN_END_DATE,
    SECURITY_KEY,
)
from closebook.functions.keys import surrogate_key
from closebook.functions.utc import format_utc_timestamp
from closebook.operators.consensus import check_key_consistency, get_rejected_rows
from closebook.operators.lookup import Lookup
from closebook.operators.versions import build_scd2_versions
from closebook.sources.schemas import column
from closebook.sources.tables import TableSpec

SECURITY_DIM = TableSpec(
    description=(
        "Names, price precision and listing dates of securities."
        " One row per exchange, security and version."
    ),
    schema=StructType(
        [
            column(
                "security_key",
                "string",
                "Key of the version: exchange|sec_id|valid_from.",
            ),
            column("exchange", "string", "Code of the exchange."),
            column("sec_id", "string", "Ticker; unique only within its exchange."),
            column("board", "string", "Board whose listing describes the security."),
            column("short_name", "string", "Name shown beside a position."),
            column("full_name", "string", "Legal name of the issue; may be missing."),
            column(
                "price_decimals", "bigint", "Decimal places that prices are shown with."
            ),
            column("listing_from_date", "date", "First trade day on the board."),
            column(
                "listing_till_date", "date", "Last trade day; 9999-12-31 while listed."
            ),
            column("valid_from", "timestamp", "Run that first saw these values."),
            column(
                "valid_to",
                "timestamp",
                "Run that no longer saw them; 9999-12-31 if open.",
            ),
            column(
                "extracted_at", "timestamp", "Time of the load that opened the version."
            ),
            column("updated_at", "timestamp", "Run that rebuilt the table."),
        ]
    ),
)

# Security detail attributes, included in the dimension only if present in the snapshot.
DETAIL_COLUMNS = (
    column("isin", "string", "International identifier; null before it was tracked."),
    column(
        "lot_size", "bigint", "Securities per trading lot; null before it was tracked."
    ),
    column("issuer", "string", "Issuer of the security; null before it was tracked."),
    column("security_type", "string", "Kind of security; null before it was tracked."),
)

# A change in any of these columns creates a new version. The list is explicit so that adding a
# column to the listing doesn't create a spurious version for every security.
TRACKED_COLUMNS = (
    "board",
    "short_name",
    "full_name",
    "price_decimals",
    "listing_from_date",
    "listing_till_date",
)

VERSION_COLUMNS = (*SECURITY_KEY, *TRACKED_COLUMNS, "valid_from", "valid_to")


def prepare_listing(
    listing: DataFrame,
    load_key: Sequence[str] = ("board", "extracted_at"),
    exchange: str = EXCHANGE,
) -> DataFrame:
    """Add the natural key to the staged listing and set an open end date for listed securities.

    The source advances a listed security's last trade date every night, which would create a new
    version each time. The maximum date within a load is therefore treated as "still listed".
    """
    max_till_dates = listing.groupBy(*load_key).agg(
        F.max("listing_till_date").alias("_last_day")
    )
    till_date = F.col("listing_till_date")
    normalized_till_date = F.when(
        till_date == F.col("_last_day"), OPEN_END_DATE
    ).otherwise(till_date)
    return (
        Lookup(max_till_dates, load_key)
        .join(listing)
        .select(
            surrogate_key(F.lit(exchange), "sec_id").alias("security_id"),
            F.lit(exchange).alias("exchange"),
            "sec_id",
            "board",
            "short_name",
            "full_name",
            "price_decimals",
            "listing_from_date",
            normalized_till_date.alias("listing_till_date"),
            "extracted_at",
        )
    )


def build_observations(
    runs: DataFrame,
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
    keys: Sequence[str] = SECURITY_KEY,
) -> DataFrame:
    """Group prepared listing rows by run and security using `check_key_consistency`."""
    return check_key_consistency(
        runs, ["run_at", *keys, "extracted_at"], tracked_columns
    )


def get_rejected_listing(runs: DataFrame, observations: DataFrame) -> DataFrame:
    """Return rows excluded from the snapshot with a `reason`, given their `observations`."""
    return get_rejected_rows(runs, observations, [*SECURITY_KEY, "run_at"])


def with_run_at(
    prepared_listing: DataFrame, run_at: datetime | None = None
) -> DataFrame:
    """Add `run_at`, defaulting to `extracted_at` so that each load is a separate run."""
    return prepared_listing.withColumn(
        "run_at", F.lit(run_at) if run_at else F.col("extracted_at")
    )


def build_listing_snapshot(
    runs: DataFrame, existing_snapshot: DataFrame | None = None
) -> DataFrame:
    """Build the snapshot by applying one board's listing runs to `existing_snapshot`, if any."""
    return snapshot_from_observations(
        runs, build_observations(runs), TRACKED_COLUMNS, existing_snapshot
    )


def snapshot_from_observations(
    runs: DataFrame,
    observations: DataFrame,
    tracked_columns: Sequence[str],
    existing_snapshot: DataFrame | None,
) -> DataFrame:
    """Like `build_listing_snapshot`, but with precomputed `observations` of `tracked_columns`."""
    run_times = runs.select("exchange", "run_at")
    versions = build_scd2_versions(
        observations,
        run_times,
        SECURITY_PARTITION_KEY,
        tracked_columns,
        existing_snapshot,
    )
    security_id = surrogate_key(*SECURITY_KEY)
    return versions.withColumns(
        {
            "security_id": security_id,
            "snapshot_updated_at": F.col("valid_from"),
            "version_id": F.md5(
                surrogate_key(security_id, format_utc_timestamp("valid_from"))
            ),
        }
    )


def build_versions_per_board(runs: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions for every board in the listing, using each board's own runs."""
    keys = (*SECURITY_PARTITION_KEY, "board")
    tracked_columns = [name for name in TRACKED_COLUMNS if name not in keys]
    observations = build_observations(runs, tracked_columns, keys)
    return build_scd2_versions(
        observations, runs.select("board", "run_at"), keys, tracked_columns
    )


def dimension_design(snapshot: DataFrame) -> TableSpec:
    """Return the dimension's table spec, with any detail columns migrated into the snapshot."""
    fields = SECURITY_DIM.schema.fields
    insert_index = SECURITY_DIM.schema.names.index("valid_from")
    detail_fields = [
        field for field in DETAIL_COLUMNS if field.name in snapshot.columns
    ]
    return replace(
        SECURITY_DIM,
        schema=StructType(
            [*fields[:insert_index], *detail_fields, *fields[insert_index:]]
        ),
    )


def build_security_dim(snapshot: DataFrame, run_at: datetime | Column) -> DataFrame:
    """Build the security dimension from a snapshot."""
    return snapshot.withColumns(
        {
            "security_key": surrogate_key(
                *SECURITY_KEY, format_utc_timestamp("valid_from")
            ),
            "updated_at": F.lit(run_at),
        }
    ).selectExpr(*dimension_design(snapshot).schema.names)


def is_open() -> Column:
    """Return a predicate matching each security's current version."""
    return F.col("valid_to") == OPEN_END_TIMESTAMP


def is_valid_at(timestamp: Column) -> Column:
    """Return a predicate matching the versions valid at `timestamp`."""
    return (F.col("valid_from") <= timestamp) & (timestamp < F.col("valid_to"))


def filter_currently_listed(versions: DataFrame) -> DataFrame:
    """Filter to the current versions of securities that are still listed."""
    return versions.filter(is_open() & (F.col("listing_till_date") == OPEN_END_DATE))


def security_version_window() -> WindowSpec:
    """Return a window partitioned by security and ordered by `valid_from`."""
    return Window.partitionBy(*SECURITY_PARTITION_KEY).orderBy("valid_from")


def with_transitions(versions: DataFrame) -> DataFrame:
    """Add columns describing how each version was opened and closed.

    `opened_as` is 'new', 'changed', or 'returned' after a gap. `closed_as` is 'superseded',
    'vanished', or null while the version is open. `next_valid_from` is the next version's start.
    """
    previous_valid_to = F.lag("valid_to").over(security_version_window())
    next_valid_from = F.lead("valid_from").over(security_version_window())
    opened_as = (
        F.when(previous_valid_to.isNull(), "new")
        .when(previous_valid_to == F.col("valid_from"), "changed")
        .otherwise("returned")
    )
    closed_as = F.when(next_valid_from == F.col("valid_to"), "superseded").when(
        ~is_open(), "vanished"
    )
    return versions.withColumns(
        {
            "opened_as": opened_as,
            "closed_as": closed_as,
            "next_valid_from": next_valid_from,
        }
    )
