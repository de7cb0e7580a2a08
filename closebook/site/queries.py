"""Site queries over input tables or a stored warehouse. Currencies are never converted."""

from pyspark.sql import DataFrame, SparkSession

from closebook.models.views import ModelViews, Source, get_model_views
from closebook.operators.parallel import run_concurrently
from closebook.operators.scratch import materialize
from closebook.site.display import audit_views, last_prices
from closebook.site.lots import Valuation, find_misstated_lots, with_opening_price
from closebook.site.missing_prices import compute_missing_price_impact
from closebook.site.portfolios import compute_daily_values, compute_positions


def site_last_price(spark: SparkSession, source: Source) -> DataFrame:
    """Return each listed security's name and latest official close, as shown on the site."""
    views = get_model_views(spark, source)
    return last_prices(views.dimension, views.fact)


def site_display_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return the name, precision and previous close as of each logged quote view."""
    views = get_model_views(spark, source)
    return audit_views(views.inputs.read("quote_views"), views.dimension, views.fact)


def lot_opening_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Look up each lot's price and split factor on its open date or the preceding trading day."""
    views = get_model_views(spark, source)
    return with_opening_price(_read_lots(views), views.fact).select(
        "lot_id",
        "sec_id",
        "open_date",
        "matched_date",
        "opening_price",
        "opening_factor",
        "match_kind",
    )


def lot_valuation(spark: SparkSession, source: Source) -> DataFrame:
    """Return each open lot's split-adjusted quantity and value as of the last trading day."""
    views = get_model_views(spark, source)
    valued_lots = Valuation(views.fact).open_lots(_read_lots(views))
    return valued_lots.select(
        "lot_id",
        "portfolio_id",
        "exchange",
        "sec_id",
        "value_date",
        "current_quantity",
        "close_price",
        "position_value",
    )


def portfolio_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each portfolio's current positions with names, quantities, values and weights."""
    views = get_model_views(spark, source)
    valuation, dimension = run_concurrently(
        spark, lambda: Valuation(views.fact), lambda: materialize(views.dimension)
    )
    return compute_positions(valuation.open_lots(_read_lots(views)), dimension)


def portfolio_value_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Return each portfolio's value on every trading day since its first lot."""
    views = get_model_views(spark, source)
    return compute_daily_values(_read_lots(views), views.fact)


def missing_price_value_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Return the daily value that is counted as zero but recoverable by forward-filling prices."""
    views = get_model_views(spark, source)
    return compute_missing_price_impact(_read_lots(views), views.fact)


def late_split_lot_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Return lots whose displayed quantity is incorrect until stale split factors are repaired."""
    views = get_model_views(spark, source)
    return find_misstated_lots(
        _read_lots(views), views.fact_after_last_night, views.rebuilt_fact
    ).select(
        "lot_id",
        "portfolio_id",
        "sec_id",
        "open_date",
        "shown_quantity",
        "correct_quantity",
    )


def _read_lots(views: ModelViews) -> DataFrame:
    return views.inputs.read("portfolio_lots")
