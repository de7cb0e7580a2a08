"""Security names and prices for display on the site."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.conventions import SECURITY_PARTITION_KEY, SECURITY_KEY
from closebook.functions.numbers import round_to_places
from closebook.functions.utc import utc_date
from closebook.models.security_dim import filter_currently_listed
from closebook.models.star import with_version_as_of
from closebook.operators.as_of import build_as_of_lookup
from closebook.operators.parallel import run_concurrently
from closebook.operators.scratch import materialize
from closebook.operators.skew import Salting


def last_prices(dimension: DataFrame, fact: DataFrame) -> DataFrame:
    """Return each listed security with its latest price, rounded to `price_decimals`."""
    latest_prices = (
        fact.groupBy(*SECURITY_KEY)
        .agg(F.max(F.struct("trade_date", "currency", "close_price")).alias("latest"))
        .select(*SECURITY_KEY, "latest.*")
    )
    return (
        filter_currently_listed(dimension)
        .select(*SECURITY_KEY, "short_name", "price_decimals")
        .join(latest_prices, list(SECURITY_KEY), "left")
        .withColumn("shown_price", round_to_places("close_price", "price_decimals"))
    )


def audit_views(
    view_log: DataFrame, dimension: DataFrame, fact: DataFrame
) -> DataFrame:
    """Deduplicate view events and add the version valid at view time and the prior day's close."""
    day_before = F.date_sub(utc_date("viewed_at"), 1).alias("day_before")
    view_events = view_log.select("view_id", *SECURITY_KEY, "viewed_at", day_before)
    lookup_keys = materialize(view_events.groupBy(*SECURITY_KEY, "day_before").count())
    prices = fact.selectExpr(*SECURITY_KEY, "trade_date AS price_date", "close_price")
    price_lookup, versions = run_concurrently(
        view_log.sparkSession,
        lambda: build_as_of_lookup(
            lookup_keys, prices, SECURITY_PARTITION_KEY, "day_before", "price_date"
        ),
        lambda: materialize(dimension),
    )
    salting = Salting(lookup_keys, SECURITY_KEY, weight="count")
    # Rows sharing a view_id are identical; deduplicating on all columns keeps a hash aggregate.
    priced_views = price_lookup.join(view_events.distinct(), salting=salting)
    attributes = ["short_name", "price_decimals"]
    return with_version_as_of(
        priced_views, versions, F.col("viewed_at"), attributes, salting
    ).select(
        "view_id",
        "sec_id",
        "viewed_at",
        "valid_from",
        *attributes,
        "price_date",
        round_to_places("close_price", "price_decimals").alias("shown_price"),
    )
