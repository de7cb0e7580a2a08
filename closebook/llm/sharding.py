"""Contiguous shards of near-equal byte size. Everything here runs inside the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.prefix_sums import PrefixSums, array_literal
from closebook.operators.scratch import materialize


def assign_shards(docs: DataFrame, shards: int, overhead_bytes: int = 16) -> DataFrame:
    """Order documents by `doc_id` and split them into contiguous shards of near-equal byte size.

    Adds these columns, overwriting any with the same name:

    - `size`: UTF-8 byte length of `text` (0 if null), plus `overhead_bytes`.
    - `byte_start`: the total size of all preceding documents.
    - `shard`: the shard containing the document's midpoint. A shard is thus within one document
      of its target size, and may be empty next to a document that is larger than the target.
    - `slot`: the position within the shard, consecutive from 0.

    All rows are kept. Null ids sort first, ties on id are broken by size, and empty input produces
    empty output. The columns used downstream are shuffled once.
    """
    if shards < 1 or overhead_bytes < 1:
        raise ValueError("shards and overhead_bytes must be positive")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + overhead_bytes
    docs_with_size = docs.withColumn("size", size)
    sizes = materialize(docs_with_size.select("doc_id", "size"))
    prefix_sums = PrefixSums(
        sizes, F.col("doc_id"), bytes=F.col("size"), count=F.lit(1)
    )

    def add_shard_columns(df: DataFrame) -> DataFrame:
        offsets = {
            "byte_start": prefix_sums.before("bytes", ["size"]),
            "slot": prefix_sums.before("count", ["size"]),
        }
        return df.withColumns(offsets).withColumn(
            "shard", _shard_id(shards, prefix_sums.totals["bytes"])
        )

    first_slot_by_shard = dict(
        add_shard_columns(sizes).groupBy("shard").agg(F.min("slot")).collect()
    )
    first_slots = array_literal(
        first_slot_by_shard.get(shard, 0) for shard in range(shards)
    )
    return add_shard_columns(docs_with_size).withColumn(
        "slot", F.col("slot") - F.get(first_slots, "shard")
    )


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write the documents to a new directory as Parquet, partitioned by `shard`.

    A large shard is written by multiple tasks, and each file is sorted by `slot`.
    """
    sharded = assign_shards(docs, shards).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(path)


def _shard_id(shards: int, total_bytes: int) -> Column:
    # Use a decimal because bytes * shards can overflow 64 bits.
    twice_midpoint = (2 * F.col("byte_start") + F.col("size")).cast("decimal(20,0)")
    return F.call_function(
        "div", twice_midpoint * shards, F.lit(2 * max(total_bytes, 1))
    ).cast("int")
