"""Warehouse storage layout and table accessors."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebook.conventions import DEFAULT_VENUE, Venue
from closebook.models.price_fact import PRICE_FACT
from closebook.models.security_dim import SECURITY_DIM
from closebook.models.staging import stage
from closebook.operators.scratch import new_scratch_path
from closebook.sources.feeds import FEEDS, Feed
from closebook.sources.files import FileSystem
from closebook.sources.inputs import SCHEMAS
from closebook.sources.raw import RawTable
from closebook.sources.tables import PartitionedTable, TableSpec, VersionedTable

SNAPSHOT = TableSpec(
    description="Versions of the board listing. The only table that can't be rebuilt from raw."
)
QUARANTINE = TableSpec(
    "Source rows that the marts refused, with the reason.", sparse=True
)


@dataclass(frozen=True)
class Warehouse:
    """The tables under one root directory. Jobs write only there, so warehouses are isolated."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @property
    def venues(self) -> list[Venue]:
        """The venues whose rows the marts accept, with the default venue first."""
        fs = FileSystem(self.spark, self.root)
        venues_dir = f"{self.root}/venues"
        names = sorted(filter(str.isalnum, fs.names_in(venues_dir)))
        return [
            DEFAULT_VENUE,
            *(Venue(name, fs.read_text(f"{venues_dir}/{name}")) for name in names),
        ]

    def accept(self, venue: Venue) -> None:
        """Register an additional venue. Exchanges and boards must be unique across venues."""
        registered_venues = self.venues
        if venue in registered_venues:
            return
        if not venue.exchange.isalnum() or any(
            set(venue) & set(other) for other in registered_venues
        ):
            raise ValueError(f"{venue} is no valid addition to {registered_venues}")
        path = f"{self.root}/venues/{venue.exchange}"
        FileSystem(self.spark, path).create_text(path, venue.board)

    def raw(self, feed: Feed) -> RawTable:
        """Return the raw table for a feed."""
        return RawTable(self.spark, f"{self.root}/raw/{feed.name}", feed)

    def staged(self, feed: Feed, first_day: date | None = None) -> DataFrame:
        """Return a feed's staging view. For history, `first_day` sets the earliest trade day."""
        return stage(self.raw(feed).read(first_day), feed)

    @property
    def security_details(self) -> VersionedTable:
        """The latest raw load of the security attributes not included in the listing."""
        return self.table(
            "raw/security_details", TableSpec(schema=SCHEMAS["security_details"])
        )

    @property
    def fact(self) -> VersionedTable:
        """The daily price fact table."""
        return self.table("marts/price_fact", PRICE_FACT)

    @property
    def dimension(self) -> VersionedTable:
        """The security dimension."""
        return self.table("marts/security_dim", SECURITY_DIM)

    @property
    def snapshot(self) -> VersionedTable:
        """The listing snapshot, stored separately from the tables that a rebuild replaces."""
        return self.table("snapshots/listing", SNAPSHOT)

    def backup(self, name: str) -> VersionedTable:
        """Return the table for a named snapshot backup."""
        return self.table(f"snapshots/backups/{name}", SNAPSHOT)

    def report(self, name: str) -> VersionedTable:
        """Return a job's report table, with one generation per run."""
        return self.table(f"reports/{name}")

    def quarantine(self, feed: Feed) -> VersionedTable:
        """Return the table of feed rows rejected by the marts, with one generation per run."""
        return self.table(f"quarantine/{feed.name}", QUARANTINE)

    def export(self, name: str) -> VersionedTable:
        """Return an export table consumed by the site."""
        return self.table(f"exports/{name}")

    def table(
        self, relative_path: str, spec: TableSpec = TableSpec()
    ) -> VersionedTable:
        """Return a versioned table, which is replaced in full."""
        return VersionedTable(self.spark, f"{self.root}/{relative_path}", spec)

    def partitioned_table(
        self, relative_path: str, spec: TableSpec
    ) -> PartitionedTable:
        """Return a table that is updated at the partition level."""
        return PartitionedTable(self.spark, f"{self.root}/{relative_path}", spec)

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location for a stream's progress and state."""
        return f"{self.root}/streams/{name}/checkpoint"

    def register_views(self) -> None:
        """Register the tables as temp views without copying data. Call again after they change.

        The views are `raw_<feed>`, `stg_<feed>` and, once built, `price_fact` and `security_dim`.
        """
        for feed in FEEDS:
            raw_df = self.raw(feed).read()
            raw_df.createOrReplaceTempView(f"raw_{feed.name}")
            stage(raw_df, feed).createOrReplaceTempView(f"stg_{feed.name}")
        for name, mart in {
            "price_fact": self.fact,
            "security_dim": self.dimension,
        }.items():
            if mart.exists():
                mart.read().createOrReplaceTempView(name)
