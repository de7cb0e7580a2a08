"""Joins between a large, possibly skewed table and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType

from closebook.operators.scratch import materialize
from closebook.operators.skew import Salting

BROADCAST_LIMIT_SETTING = "spark.closebook.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024

_BYTES_PER_FIELD = 8
_BYTES_PER_HASH_ENTRY = 48


class Lookup:
    """A lookup table that is materialized once and sized to choose a join strategy.

    Within the broadcast limit it is broadcast, so the large side is never shuffled and its skew
    doesn't matter. Above the limit both sides are shuffled and hot keys are salted.
    Adaptive query execution is no substitute: by the time it detects that a derived table is
    small, it has already shuffled the large one.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table = materialize(table)
        limit = table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        self.is_broadcast = _estimate_size_bytes(self.table) <= int(limit)

    def join(
        self,
        df: DataFrame,
        how: str = "left",
        where: Column | None = None,
        salting: Salting | None = None,
    ) -> DataFrame:
        """Join `df` to the lookup table on the join keys and the optional `where` condition.

        `how` is 'inner', 'left', 'left_semi' or 'left_anti'. Null keys never match.

        Detecting hot keys evaluates `df` an extra time. If that is expensive, pass a `salting`
        built from the upstream table on a subset of the join keys.
        """
        keys = self.keys
        # Equal values of different types hash differently, so a salted join would miss matches.
        if mismatched_keys := [
            key
            for key in keys
            if _get_column_type(df, key) != _get_column_type(self.table, key)
        ]:
            raise TypeError(
                f"The two sides have different types in {', '.join(mismatched_keys)}"
            )
        if self.is_broadcast:
            lookup_df = F.broadcast(self.table)
        else:
            salting = salting or Salting(df, keys)
            if not set(salting.keys) <= set(keys):
                raise ValueError(
                    f"A salting on {salting.keys} doesn't fit a join on {keys}"
                )
            # Add the key hash to the salt: sorting is fastest with a high-cardinality first column.
            salted_key = F.hash(*keys) + F.col("_salt").cast("bigint")
            df = salting.scatter(df, "_salt").withColumn("_salt", salted_key)
            lookup_df = salting.replicate(self.table, "_salt").withColumn(
                "_salt", salted_key
            )
            lookup_df, keys = lookup_df.hint("merge"), ["_salt", *keys]

        aliases = {key: f"_lookup_{key}" for key in keys}
        conditions = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
        if where is not None:
            conditions.append(where)
        joined_df = df.join(lookup_df.withColumnsRenamed(aliases), conditions, how)
        return joined_df.drop("_salt", *aliases.values())


def _get_column_type(df: DataFrame, column: str) -> DataType:
    return df.schema[column].dataType


def _estimate_size_bytes(table: DataFrame) -> int:
    """Estimate the hash table size in bytes from the actual row count and string/binary lengths."""
    size_terms = [f"{_BYTES_PER_HASH_ENTRY + _BYTES_PER_FIELD * len(table.columns)}L"]
    for field in table.schema:
        if not isinstance(field.dataType, AtomicType):
            raise TypeError(f"Cannot measure the nested lookup column {field.name}")
        if isinstance(field.dataType, StringType | BinaryType):
            size_terms.append(f"coalesce(octet_length(`{field.name}`), 0)")
    return table.selectExpr(f"sum({' + '.join(size_terms)})").first()[0] or 0
