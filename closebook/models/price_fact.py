"""Daily price fact table: one row per exchange, security and trade date."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebook.conventions import (
    DEFAULT_VENUE,
    ISO_ROUBLE,
    RELOAD_DAYS,
    SECURITY_KEY,
    SOURCE_ROUBLE,
    Venue,
)
from closebook.functions.keys import surrogate_key
from closebook.models.splits import usable_splits, with_split_factor
from closebook.operators.consensus import check_key_consistency, get_rejected_rows
from closebook.operators.frames import min_subquery
from closebook.operators.loads import get_latest_load_times
from closebook.operators.merge import merge_rows
from closebook.sources.schemas import column
from closebook.sources.tables import TableSpec

PRICE_FACT = TableSpec(
    description=(
        "Official close and cumulative split factor."
        " One row per exchange, security and trade day."
    ),
    schema=StructType(
        [
            column(
                "price_key", "string", "Key of the row: exchange|sec_id|trade_date."
            ),
            column("exchange", "string", "Code of the exchange."),
            column("trade_date", "date", "Trade day, as the raw folder names it."),
            column("sec_id", "string", "Ticker; unique only within its exchange."),
            column("board", "string", "Board the price comes from."),
            column("currency", "string", "Currency of the price, as an ISO code."),
            column(
                "close_price",
                "double",
                "Official close; null if the exchange gave none.",
            ),
            column(
                "split_cum_factor",
                "double",
                "Product of the split ratios up to this day.",
            ),
            column(
                "extracted_at", "timestamp", "Time of the load the price comes from."
            ),
            column(
                "updated_at",
                "timestamp",
                "Last run that wrote the row, changed or not.",
            ),
        ]
    ),
    partition_by=("trade_date",),
    cluster_by=SECURITY_KEY,
)

# Maps each column exported to the site to the column that holds its previous value.
EXPORTED_VALUES = {
    "currency": "previous_currency",
    "close_price": "previous_close",
    "split_cum_factor": "previous_factor",
}

# The column order matches the files' sort order, which minimizes the cost of grouping.
_QUOTE_KEY = ("extracted_at", "dt", "sec_id", "board")
_QUOTE_COLUMNS = ("legal_close_price", "currency_id")


def filter_main_board(df: DataFrame, venue: Venue = DEFAULT_VENUE) -> DataFrame:
    """Filter to the venue's main board, which feeds the data marts."""
    return df.filter(F.col("board") == venue.board)


def nightly_window_start(trade_day: date) -> date:
    """Return the first date that the scheduled run for `trade_day` reprocesses."""
    return trade_day - timedelta(days=RELOAD_DAYS - 1)


def filter_since(
    df: DataFrame, window_start: date | None, date_column: str = "trade_date"
) -> DataFrame:
    """Keep rows on or after `window_start`, if set. The literal bound enables partition pruning."""
    return df if window_start is None else df.filter(F.col(date_column) >= window_start)


def select_source_rows(
    history: DataFrame, window_start: date | None = None, venue: Venue = DEFAULT_VENUE
) -> DataFrame:
    """Select the fact table's staged source rows: the main board's latest load for each date."""
    loads = filter_since(filter_main_board(history, venue), window_start, "dt")
    # Safe to broadcast because there is only one row per date.
    latest_load_times = F.broadcast(get_latest_load_times(loads, ["dt"]))
    return loads.join(latest_load_times, ["dt", "extracted_at"], "left_semi")


def build_quotes(history: DataFrame) -> DataFrame:
    """Group staged history into one quote per load and ticker using `check_key_consistency`."""
    return check_key_consistency(history, _QUOTE_KEY, _QUOTE_COLUMNS)


def get_rejected_history(history: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return rejected history rows with a `reason`, given their `build_quotes` result.

    Only the columns that the fact table reads are selected. The others would multiply the bytes
    scanned and are still available in the raw layer.
    """
    return get_rejected_rows(
        history.select("market", *_QUOTE_KEY, *_QUOTE_COLUMNS), quotes, _QUOTE_KEY
    )


def prices_from_quotes(quotes: DataFrame, venue: Venue = DEFAULT_VENUE) -> DataFrame:
    """Map consistent quotes with a ticker to the fact columns, except split factor and run time.

    Uses the official close, which stays populated during the trading halt before a split, when
    there is no last trade. Missing prices stay null for downstream consumers to interpret.
    """
    exchange = F.lit(venue.exchange)
    currency = F.col("currency_id")
    return quotes.filter("agreed AND sec_id IS NOT NULL").select(
        surrogate_key(exchange, "sec_id", "dt").alias("price_key"),
        exchange.alias("exchange"),
        F.col("dt").alias("trade_date"),
        "sec_id",
        "board",
        F.when(currency == SOURCE_ROUBLE, ISO_ROUBLE)
        .otherwise(currency)
        .alias("currency"),
        F.col("legal_close_price").alias("close_price"),
        "extracted_at",
    )


def fact_from_quotes(
    quotes: DataFrame,
    valid_splits: DataFrame,
    run_at: datetime | Column,
    venue: Venue = DEFAULT_VENUE,
) -> DataFrame:
    """Build fact rows from `quotes`, with split factors from `valid_splits`."""
    prices = with_split_factor(prices_from_quotes(quotes, venue), valid_splits)
    return prices.withColumn("updated_at", F.lit(run_at)).selectExpr(
        *PRICE_FACT.schema.names
    )


def build_price_fact(
    history: DataFrame,
    splits: DataFrame,
    run_at: datetime | Column,
    window_start: date | None = None,
) -> DataFrame:
    """Build the fact table from staged history and splits, in full or from `window_start` onward.

    Rows with a null ticker and tickers with conflicting rows produce no price.
    """
    quotes = build_quotes(select_source_rows(history, window_start))
    return fact_from_quotes(quotes, usable_splits(splits), run_at)


def merge_window(
    target: DataFrame, source: DataFrame, window_start: date | None
) -> DataFrame:
    """Upsert `source` into `target` with `merge_rows`, returning rows from `window_start` onward.

    Both sides use the same lower bound. A later bound on the target would cause existing rows
    to be inserted again as duplicates.
    """
    return merge_rows(
        filter_since(target, window_start),
        filter_since(source, window_start),
        ["price_key"],
    )


def find_stale_days(
    fact: DataFrame, history: DataFrame, venue: Venue = DEFAULT_VENUE
) -> DataFrame:
    """Return each `trade_date` whose latest staged load is newer than all of its fact rows."""
    fact = fact.filter(F.col("exchange") == venue.exchange)
    staged_load_times = get_latest_load_times(
        filter_main_board(history, venue), ["dt"]
    ).toDF("trade_date", "loaded_at")
    return (
        staged_load_times.join(
            get_latest_load_times(fact, ["trade_date"]), "trade_date", "left"
        )
        .filter("extracted_at IS NULL OR extracted_at < loaded_at")
        .select("trade_date")
    )


def find_changed_rows(
    merged: DataFrame, prior_changes: DataFrame | None = None
) -> DataFrame:
    """Return merged rows that are new or whose currency, price or split factor changed.

    With `prior_changes` from earlier merges, the result is cumulative and its previous values are
    those from before the first merge. Reverted changes are dropped unless the row `was_released`
    in between, in which case the site may hold the intermediate value.
    """
    changes = merged.selectExpr(
        "price_key",
        "exchange",
        "sec_id",
        "trade_date",
        *EXPORTED_VALUES,
        *(
            f"previous.{name} AS {previous_name}"
            for name, previous_name in EXPORTED_VALUES.items()
        ),
        "IF(previous IS NULL, 'new', 'changed') AS change_kind",
        "false AS was_released",
    )
    if prior_changes is not None:
        original_values = {
            name: F.expr(f"IF(previous IS NULL, {name}, previous.{name})")
            for name in (*EXPORTED_VALUES.values(), "change_kind", "was_released")
        }
        # The join key includes the trade date, so changes before this merge window cannot match.
        is_before_window = F.coalesce(
            F.col("trade_date") < min_subquery(merged, "trade_date"), F.lit(True)
        )
        combined_changes = merge_rows(
            prior_changes.filter(~is_before_window), changes, ["price_key"]
        )
        changes = combined_changes.withColumns(original_values).select(*changes.columns)
        changes = changes.unionByName(prior_changes.filter(is_before_window))
    change_conditions = (
        f"{name} IS DISTINCT FROM {previous_name}"
        for name, previous_name in EXPORTED_VALUES.items()
    )
    return changes.filter(
        " OR ".join(["change_kind = 'new'", "was_released", *change_conditions])
    )
