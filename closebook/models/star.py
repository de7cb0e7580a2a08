"""Star schema joins that enrich prices with security attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.conventions import SECURITY_KEY
from closebook.functions.utc import utc_date, utc_midnight
from closebook.models.security_dim import is_open, is_valid_at
from closebook.operators.lookup import Lookup
from closebook.operators.skew import Salting


def with_version_as_of(
    df: DataFrame,
    dimension: DataFrame,
    as_of: Column,
    attributes: Sequence[str],
    salting: Salting | None = None,
) -> DataFrame:
    """Add `valid_from` and `attributes` from the version valid at each row's `as_of` timestamp.

    They are null before a security's first version and in gaps, with no nearest-version fallback.
    """
    versions = dimension.select(*SECURITY_KEY, "valid_from", "valid_to", *attributes)
    joined = Lookup(versions, SECURITY_KEY).join(
        df, where=is_valid_at(as_of), salting=salting
    )
    return joined.drop("valid_to")


def with_current_version(
    df: DataFrame, dimension: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Add `attributes` from each security's current version and a `has_open_version` flag."""
    current_versions = dimension.filter(is_open()).select(
        *SECURITY_KEY, *attributes, F.lit(True).alias("has_open_version")
    )
    return (
        Lookup(current_versions, SECURITY_KEY)
        .join(df)
        .fillna({"has_open_version": False})
    )


def versions_at_month_starts(dimension: DataFrame, end_time: Column) -> DataFrame:
    """Explode each version into one row per month start (`as_of`) at which it was valid."""
    first_month = F.trunc(utc_date("valid_from"), "month")
    last_month = F.trunc(utc_date(F.least("valid_to", end_time)), "month")
    months = F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))
    return (
        dimension.withColumn("as_of", F.explode_outer(months))
        .withColumn("as_of", utc_midnight("as_of"))
        .filter(is_valid_at(F.col("as_of")))
    )


def with_listing_membership(history: DataFrame, listing: DataFrame) -> DataFrame:
    """Left join staged history to the staged listing rows whose date range contains `dt`.

    Adds `security_name` and `in_listing`. Unmatched rows are kept with a null `security_name`.
    """
    listing_intervals = listing.selectExpr(
        "sec_id", "listing_from_date", "listing_till_date", "full_name AS security_name"
    )
    interval_condition = F.expr("dt BETWEEN listing_from_date AND listing_till_date")
    return (
        Lookup(listing_intervals, ["sec_id"])
        .join(history, where=interval_condition)
        .withColumn("in_listing", F.col("listing_from_date").isNotNull())
        .drop("listing_from_date", "listing_till_date")
    )
