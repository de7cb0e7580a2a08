"""One-to-one staging models: standard column names, integer counts and surrogate keys."""

from pyspark.sql import DataFrame

from closebook.functions.keys import surrogate_key
from closebook.functions.numbers import round_to_bigint
from closebook.sources.feeds import HISTORY, LISTING, SPLITS, Feed


def stage_history(raw: DataFrame) -> DataFrame:
    """Stage trade history, keyed by date, board and ticker. Here `close_price` is the last trade."""
    return raw.withColumns(
        {
            "history_key": surrogate_key("dt", "board", "secid"),
            "num_trades": round_to_bigint("numtrades"),
            "volume": round_to_bigint("volume"),
        }
    ).selectExpr(
        "history_key",
        "market",
        "board",
        "dt",
        "secid AS sec_id",
        "boardid AS board_id",
        "tradedate AS trade_date",
        "trade_session_date",
        "bigint(tradingsession) AS trading_session",
        "shortname AS short_name",
        "currencyid AS currency_id",
        "openprice AS open_price",
        "high AS high_price",
        "low AS low_price",
        "closeprice AS close_price",
        "legalcloseprice AS legal_close_price",
        "waprice AS wa_price",
        "marketprice2 AS market_price_2",
        "marketprice3 AS market_price_3",
        "admittedquote AS admitted_quote",
        "trendclspr AS trend_close_price",
        "num_trades",
        "volume",
        "tradevalue AS trade_value",
        "mp2valtrd AS mp2_value_traded",
        "marketprice3tradesvalue AS market_price_3_value",
        "admittedvalue AS admitted_value",
        "waval AS avg_turnover_3m",
        "extracted_at",
    )


def stage_listing(raw: DataFrame) -> DataFrame:
    """Stage the board listing, keyed by board and ticker."""
    return raw.withColumn("listing_key", surrogate_key("board", "secid")).selectExpr(
        "listing_key",
        "market",
        "board",
        "secid AS sec_id",
        "boardid AS board_id",
        "shortname AS short_name",
        "secname AS full_name",
        "bigint(decimals) AS price_decimals",
        "history_from AS listing_from_date",
        "history_till AS listing_till_date",
        "extracted_at",
    )


def stage_splits(raw: DataFrame) -> DataFrame:
    """Stage splits, keyed by date and ticker. `trade_date` is the first day at the new price."""
    return raw.withColumn("split_key", surrogate_key("tradedate", "secid")).selectExpr(
        "split_key",
        "engine",
        "tradedate AS trade_date",
        "secid AS sec_id",
        "qty_before AS split_before",
        "qty_after AS split_after",
        "extracted_at",
    )


def stage_details(raw: DataFrame) -> DataFrame:
    """Stage additional security attributes that are not in the listing."""
    return raw.selectExpr(
        "secid AS sec_id",
        "isin",
        "lotsize AS lot_size",
        "issuer",
        "sectype AS security_type",
        "extracted_at",
    )


def stage(raw: DataFrame, feed: Feed) -> DataFrame:
    """Apply the staging model for `feed`."""
    return {HISTORY: stage_history, LISTING: stage_listing, SPLITS: stage_splits}[feed](
        raw
    )
