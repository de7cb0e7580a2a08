"""Plain Parquet tables that can recover from a job failing mid-write.

Both table types assume a single writer.
"""

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from closebook.operators.frames import no_rows
from closebook.operators.merge import merge_rows
from closebook.operators.scratch import materialize
from closebook.sources.files import FileSystem
from closebook.sources.schemas import validate_schema


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and file layout. If `schema` is None, any schema is accepted.

    Set `sparse` when many tasks each produce a few rows, to rebalance them and avoid small files.
    """

    description: str = ""
    schema: StructType | None = None
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    sparse: bool = False

    @property
    def day_column(self) -> str | None:
        """The name of the date partition column, if there is one."""
        date_columns = (
            name
            for name in self.partition_by
            if self.schema[name].dataType == DateType()
        )
        return next(date_columns, None)

    def conform(self, df: DataFrame, table_name: str) -> DataFrame:
        """Apply the declared column order and descriptions, or raise `SchemaMismatchError`."""
        if self.schema is None:
            return df
        validate_schema(df.schema, self.schema, table_name)
        return df.to(self.schema)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance rows so that small partitions produce few files and large ones use many tasks.

        Each file is sorted by the cluster columns, so filters on them can skip most of the data
        using Parquet's statistics and page index.
        """
        if self.partition_by or self.sparse:
            df = df.hint("rebalance", *self.partition_by)
        if self.cluster_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.cluster_by)
        return df


class PartitionedTable:
    """A Parquet table that is updated one partition at a time. Its spec must declare a schema."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.design = spec
        self._files = FileSystem(spark, path)
        self._journals = f"{path}/_journal"

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return self._files.exists(self.path)

    def read(self, start_date: date | None = None) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has never been written.

        A date-partitioned table can be read from `start_date` onwards. Unlike a filter, this
        avoids listing the files of earlier partitions.
        """
        schema = self.design.schema
        paths = [self.path] if start_date is None else self._folders_from(start_date)
        if not (paths and self.exists()):
            return no_rows(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        # Spark moves partition columns to the end and drops their descriptions.
        return reader.parquet(*paths).to(schema)

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions whose values occur in `df`, matching each column independently.

        The distinct values, bounded by the partition count, become literals for partition pruning.
        """
        columns = [
            column for column in self.design.partition_by if column in df.columns
        ]
        value_sets = (
            df.select(*columns).distinct().agg(*map(F.collect_set, columns)).first()
        )
        values_by_column = dict(zip(columns, value_sets))
        existing_df = self.read(
            min(values_by_column.get(self.design.day_column, ()), default=None)
        )
        for column, values in values_by_column.items():
            # Spark stores an empty partition value as null.
            is_blank = F.isnull(column) & F.lit("" in values)
            existing_df = existing_df.filter(F.col(column).isin(values) | is_blank)
        return existing_df

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`.

        If the write is interrupted, retrying the call repairs the table.
        """
        (
            self.design.arrange(self.design.conform(df, self.path))
            .write.partitionBy(*self.design.partition_by)
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, mode="overwrite")
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to their partitions. Not idempotent: a retry writes duplicates."""
        output_df = self.design.arrange(self.design.conform(df, self.path))
        output_df.write.partitionBy(*self.design.partition_by).parquet(
            self.path, mode="append"
        )

    def empty_partitions(self, df: DataFrame) -> None:
        """Truncate the partitions present in `df` by overwriting each with a zero-row file.

        Dynamic partition overwrite can't do this, as it only affects partitions that receive rows.
        """
        partition_columns = self.design.partition_by
        empty_df = no_rows(self.spark, self.design.schema).drop(*partition_columns)
        string_columns = [F.col(column).cast("string") for column in partition_columns]
        for values in df.select(string_columns).distinct().collect():
            partition_dirs = map(self._files.partition_name, partition_columns, values)
            empty_df.write.parquet(
                "/".join([self.path, *partition_dirs]), mode="overwrite"
            )

    def rewrite_partitions(self, df: DataFrame) -> None:
        """Overwrite partitions like `replace_partitions`, with rows derived from this table.

        Spark swaps partitions one by one, so a failure can lose the only copy of existing rows.
        The rows are therefore written to a journal first, which `recover` can replay.
        """
        df = self.design.conform(df, self.path)
        journal = self._files.new_folder(self._journals)
        df.write.parquet(f"{journal.path}/rows")
        self._files.create_text(f"{journal.path}/ready", "")
        self._publish(journal.path)
        journal.discard()

    def recover(self) -> None:
        """Finish an interrupted rewrite. Writers call this before they read the table."""
        for name in self._files.names_in(self._journals):
            journal_path = f"{self._journals}/{name}"
            markers = self._files.names_in(journal_path)
            if "ready" in markers and "published" not in markers:
                self._publish(journal_path)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], newer: str | None = None
    ) -> None:
        """Upsert `df` into its partitions with `merge_rows`. A key must never change partition."""
        self.recover()
        df = materialize(self.design.conform(df, self.path))
        if not self.exists():
            self.replace_partitions(df)
            return
        merged_df = merge_rows(self.read_partitions_of(df), df, keys, newer)
        self.rewrite_partitions(merged_df.select(*df.columns))

    def _folders_from(self, start_date: date) -> list[str]:
        partition_columns = self.design.partition_by
        glob_columns = partition_columns[
            : partition_columns.index(self.design.day_column) + 1
        ]
        paths = self._files.matching(
            self.path + "".join(f"/{column}=*" for column in glob_columns)
        )
        return [
            path for path in paths if path.rpartition("=")[2] >= start_date.isoformat()
        ]

    def _publish(self, journal_path: str) -> None:
        reader = self.spark.read.schema(self.design.schema)
        self.replace_partitions(reader.parquet(f"{journal_path}/rows"))
        self._files.create_text(f"{journal_path}/published", "")


class VersionedTable:
    """A table that is replaced atomically by writing a new version alongside the old ones.

    Each version is a directory (`v000001`, `v000002`, ...) that is committed by writing its
    manifest last, so readers see either the old version or the new one.
    """

    MANIFEST = "_manifest.json"

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec = TableSpec()):
        self.spark = spark
        self.path = path
        self.design = spec
        self._files = FileSystem(spark, path)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._current_folder() is not None

    def current(self) -> PartitionedTable:
        """Return the latest committed version, using the schema it was written with."""
        path = self._current_folder()
        if path is None:
            raise FileNotFoundError(f"No table at {self.path}")
        return self._generation(
            path, StructType.fromJson(self._manifest(path)["schema"])
        )

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self.current().read()

    def properties(self) -> dict[str, Any]:
        """Return the table properties, including the description, or {} if there is no table."""
        path = self._current_folder()
        return self._manifest(path)["properties"] if path else {}

    def replace(
        self,
        df: DataFrame,
        properties: Mapping[str, Any] | None = None,
        verify: Callable[[DataFrame], None] | None = None,
        arranged: bool = False,
    ) -> None:
        """Replace the table's contents by committing `df` as a new version.

        `verify` receives the written rows before the commit; if it raises, the table is unchanged.
        Set `arranged` if the caller has already repartitioned the rows for writing.
        """
        df = self.design.conform(df, self.path)
        path = self._folder(max(self._numbers(), default=0) + 1)
        output_df = df if arranged else self.design.arrange(df)
        output_df.write.partitionBy(*self.design.partition_by).parquet(path)
        if verify:
            verify(self._generation(path, df.schema).read())
        manifest = {
            "schema": df.schema.jsonValue(),
            "properties": {
                "description": self.design.description,
                **(properties or {}),
            },
        }
        self._files.create_text(
            f"{path}/{self.MANIFEST}", json.dumps(manifest, indent=2)
        )

    def generations(self) -> list[tuple[PartitionedTable, dict[str, Any]]]:
        """Return every committed version with its properties, oldest first."""
        paths = map(self._folder, self._numbers())
        committed_paths = [
            path for path in paths if self._files.exists(f"{path}/{self.MANIFEST}")
        ]
        return [
            (
                self._generation(path, StructType.fromJson(manifest["schema"])),
                manifest["properties"],
            )
            for path, manifest in zip(
                committed_paths, map(self._manifest, committed_paths)
            )
        ]

    def _numbers(self) -> list[int]:
        names = self._files.names_in(self.path)
        return sorted(int(name[1:]) for name in names if re.fullmatch(r"v\d+", name))

    def _folder(self, number: int) -> str:
        return f"{self.path}/v{number:06d}"

    def _current_folder(self) -> str | None:
        for path in map(self._folder, reversed(self._numbers())):
            if self._files.exists(f"{path}/{self.MANIFEST}"):
                return path
        return None

    def _manifest(self, path: str) -> dict[str, Any]:
        return json.loads(self._files.read_text(f"{path}/{self.MANIFEST}"))

    def _generation(self, path: str, schema: StructType) -> PartitionedTable:
        spec = replace(self.design, schema=schema.toNullable())
        return PartitionedTable(self.spark, path, spec)
