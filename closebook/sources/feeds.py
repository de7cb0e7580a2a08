"""Response schemas and raw table partitioning for the three exchange feeds."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.types import StructType

from closebook.sources.schemas import build_schema


class Field(NamedTuple):
    """A mapping from an API response column to its name and type in the raw table."""

    source_name: str
    name: str
    type_name: str


@dataclass(frozen=True, eq=False)
class Feed:
    """A source feed for the warehouse.

    `block` is the JSON key of the table in a response. `path_types` declares the raw table's
    partition columns. A `full_list` feed is a full snapshot that replaces all previous data, so
    responses that are empty or have missing columns are rejected.
    """

    name: str
    block: str
    fields: tuple[Field, ...]
    path_types: dict[str, str]
    full_list: bool

    @property
    def path(self) -> tuple[str, ...]:
        """The partition columns of the raw table."""
        return tuple(self.path_types)

    @property
    def load_key(self) -> tuple[str, ...]:
        """The columns that identify a load."""
        return (*self.path, "extracted_at")

    @property
    def source_names(self) -> list[str]:
        """The column names expected in a response."""
        return [field.source_name for field in self.fields]

    @property
    def schema(self) -> StructType:
        """The schema of the raw table."""
        types = {field.name: field.type_name for field in self.fields}
        return build_schema(**types, extracted_at="timestamp", **self.path_types)


# Block names, column names, types and column order match what the exchange publishes.

HISTORY = Feed(
    name="history",
    block="history",
    fields=(
        Field("BOARDID", "boardid", "string"),
        Field("TRADEDATE", "tradedate", "date"),
        Field("SHORTNAME", "shortname", "string"),
        Field("SECID", "secid", "string"),
        Field("NUMTRADES", "numtrades", "double"),
        Field("VALUE", "tradevalue", "double"),
        Field("OPEN", "openprice", "double"),
        Field("LOW", "low", "double"),
        Field("HIGH", "high", "double"),
        Field("LEGALCLOSEPRICE", "legalcloseprice", "double"),
        Field("WAPRICE", "waprice", "double"),
        Field("CLOSE", "closeprice", "double"),
        Field("VOLUME", "volume", "double"),
        Field("MARKETPRICE2", "marketprice2", "double"),
        Field("MARKETPRICE3", "marketprice3", "double"),
        Field("ADMITTEDQUOTE", "admittedquote", "double"),
        Field("MP2VALTRD", "mp2valtrd", "double"),
        Field("MARKETPRICE3TRADESVALUE", "marketprice3tradesvalue", "double"),
        Field("ADMITTEDVALUE", "admittedvalue", "double"),
        Field("WAVAL", "waval", "double"),
        Field("TRADINGSESSION", "tradingsession", "int"),
        Field("CURRENCYID", "currencyid", "string"),
        Field("TRENDCLSPR", "trendclspr", "double"),
        Field("TRADE_SESSION_DATE", "trade_session_date", "date"),
    ),
    path_types={"market": "string", "board": "string", "dt": "date"},
    full_list=False,
)

LISTING = Feed(
    name="listing",
    block="securities",
    fields=(
        Field("SECID", "secid", "string"),
        Field("BOARDID", "boardid", "string"),
        Field("SHORTNAME", "shortname", "string"),
        Field("NAME", "secname", "string"),
        Field("decimals", "decimals", "int"),
        Field("history_from", "history_from", "date"),
        Field("history_till", "history_till", "date"),
    ),
    path_types={"market": "string", "board": "string"},
    full_list=True,
)

SPLITS = Feed(
    name="splits",
    block="splits",
    fields=(
        Field("tradedate", "tradedate", "date"),
        Field("secid", "secid", "string"),
        Field("before", "qty_before", "bigint"),
        Field("after", "qty_after", "bigint"),
    ),
    path_types={"engine": "string"},
    full_list=True,
)

FEEDS = (HISTORY, LISTING, SPLITS)
