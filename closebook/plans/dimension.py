"""Build and validate the security dimension."""

from datetime import datetime

from pyspark.sql import DataFrame

from closebook.conventions import DEFAULT_VENUE, Venue
from closebook.models.price_fact import filter_main_board
from closebook.models.security_dim import (
    dimension_design,
    prepare_listing,
    build_security_dim,
)
from closebook.plans.outcomes import Outcome, run_checks
from closebook.plans.snapshot import ListingSnapshot
from closebook.plans.warehouse import Warehouse
from closebook.quality.suites import dimension_checks
from closebook.sources.tables import VersionedTable


def rebuild_dimension(warehouse: Warehouse, run_at: datetime) -> None:
    """Rebuild the dimension from the snapshot, including any detail columns added by migrations."""
    snapshot_df = warehouse.snapshot.read()
    table = VersionedTable(
        warehouse.spark, warehouse.dimension.path, dimension_design(snapshot_df)
    )
    table.replace(
        build_security_dim(snapshot_df, run_at), {"run_at": run_at.isoformat()}
    )


def write_dimension(
    warehouse: Warehouse,
    listing_df: DataFrame,
    run_at: datetime,
    venue: Venue = DEFAULT_VENUE,
) -> None:
    """Apply a venue's new staged loads to the snapshot, and rebuild the dimension from it."""
    loads_df = prepare_listing(
        filter_main_board(listing_df, venue), exchange=venue.exchange
    )
    ListingSnapshot(warehouse, venue.exchange).catch_up(loads_df)
    rebuild_dimension(warehouse, run_at)


def check_dimension(warehouse: Warehouse) -> Outcome:
    """Run quality checks on the stored dimension and snapshot."""
    stored_dfs = warehouse.dimension.read(), warehouse.snapshot.read()
    return run_checks(
        warehouse, "dimension", dimension_checks(*stored_dfs, warehouse.venues)
    )


def build_dimension(
    warehouse: Warehouse,
    listing_df: DataFrame,
    run_at: datetime,
    venue: Venue = DEFAULT_VENUE,
) -> Outcome:
    """Write and validate the dimension. This has no dependency on the fact table."""
    write_dimension(warehouse, listing_df, run_at, venue)
    return check_dimension(warehouse)


def apply_listing_with_details(
    warehouse: Warehouse, load_df: DataFrame, details_df: DataFrame, run_at: datetime
) -> Outcome:
    """Apply a prepared listing load with new raw details; rebuild and validate the dimension."""
    warehouse.security_details.replace(details_df)
    ListingSnapshot(warehouse).apply(load_df, run_at)
    rebuild_dimension(warehouse, run_at)
    return check_dimension(warehouse)
