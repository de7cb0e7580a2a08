"""Constants shared by all warehouse layers."""

from datetime import UTC, date, datetime
from typing import NamedTuple

# Exchange codes identifying the source data that feeds the marts.
EXCHANGE = "MOEX"
MAIN_ENGINE = "stock"
MAIN_MARKET = "shares"
MAIN_BOARD = "TQBR"


class Venue(NamedTuple):
    """An exchange and board pair that feeds the marts."""

    exchange: str
    board: str


# Present in every warehouse. Published splits apply only to this venue's securities.
DEFAULT_VENUE = Venue(EXCHANGE, MAIN_BOARD)

# The exchange's currency code for the rouble, and its ISO equivalent.
SOURCE_ROUBLE = "SUR"
ISO_ROUBLE = "RUB"

# Natural key of a security. Tickers are unique only within an exchange.
SECURITY_KEY = ("exchange", "sec_id")

# The same key, reordered for sorting. Spark sorts fastest with a high-cardinality column first.
SECURITY_PARTITION_KEY = ("sec_id", "exchange")

# Sentinel end values for open-ended intervals, so range filters need no null handling.
OPEN_END_DATE = date(9999, 12, 31)
OPEN_END_TIMESTAMP = datetime(9999, 12, 31, tzinfo=UTC)

# Sentinel window start that selects the full history.
OPEN_START_DATE = date(1900, 1, 1)

# Days of the price fact table that an incremental run rewrites to pick up late-arriving files.
RELOAD_DAYS = 7

# Maximum number of calendar days to forward-fill a close.
FORWARD_FILL_DAYS = 30

# Decimal places of a stored split factor, and the tolerance for comparing two factors.
FACTOR_DECIMALS = 6
FACTOR_TOLERANCE = 1e-6
