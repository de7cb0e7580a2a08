"""Reconciliation of row counts and totals between models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.conventions import FACTOR_TOLERANCE, OPEN_END_TIMESTAMP, SECURITY_KEY
from closebook.functions.numbers import total
from closebook.models.security_dim import is_open, filter_currently_listed
from closebook.operators.frames import union_all


def check_grain(df: DataFrame, key: str) -> DataFrame:
    """Return one row comparing the row count with the number of distinct non-null keys."""
    return df.agg(
        F.count("*").alias("row_count"), F.count_distinct(key).alias("distinct_keys")
    ).selectExpr("*", "row_count = distinct_keys AS grain_holds")


def reconcile_staging_with_fact(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Compare row and null price counts per trade date, and count excluded rows by reason."""
    quote = F.struct("legal_close_price", "currency_id")
    ticker_stats = staged.groupBy(F.col("dt").alias("trade_date"), "sec_id").agg(
        F.count("*").alias("copies"),
        F.count_if(F.isnull("legal_close_price")).alias("null_prices"),
        (F.min(quote) == F.max(quote)).alias("agreed"),
    )
    staging_counts = ticker_stats.selectExpr(
        "trade_date",
        "copies AS staging_rows",
        "null_prices AS staging_null_prices",
        "IF(sec_id IS NULL, copies, 0) AS null_ticker_rows",
        "IF(sec_id IS NOT NULL AND NOT agreed, copies, 0) AS conflicting_rows",
        "IF(sec_id IS NOT NULL AND agreed, copies - 1, 0) AS repeated_rows",
    )
    fact_counts = fact.selectExpr(
        "trade_date", "1 AS fact_rows", "int(close_price IS NULL) AS fact_null_prices"
    )
    count_columns = [
        "staging_rows",
        "staging_null_prices",
        "fact_rows",
        "fact_null_prices",
        "null_ticker_rows",
        "conflicting_rows",
        "repeated_rows",
    ]
    return (
        union_all([staging_counts, fact_counts])
        .groupBy("trade_date")
        .agg(*(total(name).alias(name) for name in count_columns))
    )


def reconcile_full_with_incremental(
    full_fact: DataFrame, incremental_fact: DataFrame
) -> DataFrame:
    """Return the totals of both fact builds and the number of mismatched keys per trade date."""

    def select_measures(fact: DataFrame, alias: str) -> DataFrame:
        measures = "struct(close_price AS price, split_cum_factor AS factor)"
        return fact.selectExpr(*SECURITY_KEY, "trade_date", f"{measures} AS {alias}")

    is_mismatch = F.expr(f"""rebuilt IS NULL OR merged IS NULL
            OR rebuilt.price IS DISTINCT FROM merged.price
            OR abs(rebuilt.factor - merged.factor) > {FACTOR_TOLERANCE}""")
    return (
        select_measures(full_fact, "rebuilt")
        .join(
            select_measures(incremental_fact, "merged"),
            [*SECURITY_KEY, "trade_date"],
            "full",
        )
        .groupBy("trade_date")
        .agg(
            F.count("rebuilt").alias("full_rows"),
            F.count("merged").alias("merged_rows"),
            total("rebuilt.price").alias("full_price_sum"),
            total("merged.price").alias("merged_price_sum"),
            total("rebuilt.factor").alias("full_factor_sum"),
            total("merged.factor").alias("merged_factor_sum"),
            F.count_if(is_mismatch).alias("differing_keys"),
        )
    )


def find_securities_without_open_version(
    fact: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Return securities that have prices but no open version, with the reason."""
    fact_stats = fact.groupBy(*SECURITY_KEY).agg(
        F.count("*").alias("fact_rows"),
        F.min("trade_date").alias("first_trade_date"),
        F.max("trade_date").alias("last_trade_date"),
    )
    latest_valid_to = dimension.groupBy(*SECURITY_KEY).agg(
        F.max("valid_to").alias("closed_at")
    )
    return (
        fact_stats.join(latest_valid_to, list(SECURITY_KEY), "left")
        .filter(~F.col("closed_at").eqNullSafe(OPEN_END_TIMESTAMP))
        .selectExpr(
            *SECURITY_KEY,
            "IF(closed_at IS NULL, 'never_listed', 'vanished') AS reason",
            "closed_at",
            "fact_rows",
            "first_trade_date",
            "last_trade_date",
        )
    )


def reconcile_open_versions_with_listing(
    dimension: DataFrame, last_listing: DataFrame
) -> DataFrame:
    """Return one row comparing the counts of open versions, securities and listing tickers.

    All three match unless a security has left the listing or a new ticker has conflicting rows.
    """
    inputs = [
        dimension.select(*SECURITY_KEY, is_open().alias("is_open")),
        last_listing.filter("sec_id IS NOT NULL").select(
            *SECURITY_KEY, F.lit(True).alias("in_listing")
        ),
    ]
    return (
        union_all(inputs)
        .groupBy(*SECURITY_KEY)
        .agg(
            F.count("is_open").alias("versions"),
            F.count_if("is_open").alias("open_versions"),
            F.bool_or("in_listing").alias("in_listing"),
        )
        .agg(
            total("versions").alias("versions"),
            F.count_if(F.col("versions") > 0).alias("securities"),
            total("open_versions").alias("open_versions"),
            F.count_if("in_listing").alias("listing_tickers"),
        )
        .selectExpr(
            "*",
            "securities = open_versions AND open_versions = listing_tickers AS counts_agree",
        )
    )


def compute_ticker_presence(day_history: DataFrame, dimension: DataFrame) -> DataFrame:
    """Count each ticker's `listed` versions and its `traded` rows in one day's history."""
    inputs = [
        filter_currently_listed(dimension).selectExpr("sec_id", "1 AS listed"),
        day_history.selectExpr("sec_id", "1 AS traded"),
    ]
    return (
        union_all(inputs)
        .groupBy("sec_id")
        .agg(F.count("listed").alias("listed"), F.count("traded").alias("traded"))
        .selectExpr(
            "*",
            """CASE WHEN traded = 0 THEN 'listed'
                    WHEN listed = 0 AND sec_id IS NOT NULL THEN 'traded' END AS only_side""",
        )
    )


def summarize_ticker_presence(presence: DataFrame) -> DataFrame:
    """Aggregate the output of `compute_ticker_presence` into one row of totals."""
    return presence.agg(
        total("listed").alias("listed"),
        total("traded").alias("traded"),
        F.expr("count_if(only_side = 'listed') AS listed_only"),
        F.expr("count_if(only_side = 'traded') AS traded_only"),
    ).selectExpr("*", "listed = traded AS counts_agree")
