"""Read input tables from a directory using their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.sources.feeds import HISTORY, LISTING, SPLITS, Feed
from closebook.sources.files import FileSystem
from closebook.sources.schemas import build_schema

SCHEMAS = {
    "trade_history": HISTORY.schema,
    "board_listing": LISTING.schema,
    "split_events": SPLITS.schema,
    "history_pages": build_schema(
        page_id="bigint",
        market="string",
        board="string",
        dt="date",
        extracted_at="timestamp",
        body="string",
    ),
    "reference_pages": build_schema(
        page_id="bigint",
        feed="string",
        engine="string",
        market="string",
        board="string",
        extracted_at="timestamp",
        body="string",
    ),
    "security_details": build_schema(
        secid="string",
        isin="string",
        lotsize="bigint",
        issuer="string",
        sectype="string",
        extracted_at="timestamp",
    ),
    "portfolio_lots": build_schema(
        lot_id="bigint",
        portfolio_id="bigint",
        exchange="string",
        sec_id="string",
        open_date="date",
        quantity="bigint",
        trade_ref="string",
        note="string",
        created_at="timestamp",
    ),
    "quote_views": build_schema(
        view_id="bigint",
        portfolio_id="bigint",
        exchange="string",
        sec_id="string",
        viewed_at="timestamp",
    ),
}

_LOAD_ARCHIVES = {
    HISTORY: "trade_history",
    LISTING: "board_listing",
    SPLITS: "split_events",
}


@dataclass(frozen=True)
class Inputs:
    """A reader for `SCHEMAS` tables, each a file or directory at `<folder>/<table>.parquet`."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        """Read a table using its declared schema."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self._path(table))

    def read_stream(self, table: str, batch_bytes: int | None = None) -> DataFrame:
        """Read a table as a streaming file source.

        If `batch_bytes` is set, any backlog is split into micro-batches of roughly that size.
        """
        # By default Spark skips files more than a week older than the newest file it has seen.
        reader = self.spark.readStream.schema(SCHEMAS[table]).option(
            "maxFileAge", "36500d"
        )
        if batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        path = self._path(table)
        if FileSystem(self.spark, path).is_folder(path):
            return reader.parquet(path)
        # A streaming file source accepts a directory or glob pattern, but not a single file path.
        return reader.parquet(f"{self.folder}/{{{table}}}.parquet")

    def loads(self, feed: Feed) -> DataFrame:
        """Read all typed loads of a feed, including superseded ones."""
        return self.read(_LOAD_ARCHIVES[feed])

    def pages(self, feed: Feed) -> DataFrame:
        """Read a feed's landed, unparsed response pages."""
        if feed is HISTORY:
            return self.read("history_pages")
        return self.read("reference_pages").filter(F.col("feed") == feed.name)

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
