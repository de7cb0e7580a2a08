"""Read input tables and join operator results back to their source documents.

Operator results identify a document by `doc_id` and `text_hash`. Ids should be unique, but
including the hash stops a null or duplicate id from matching the result for a different text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators.lookup import Lookup
from closebook.operators.skew import Salting


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the Parquet file or directory `<folder>/<table>.parquet` without enforcing a schema."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select only `doc_id`, `text_hash`, `text` and `extra_columns`, to avoid name collisions."""
    return docs.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64(sanitize_text()).alias("text_hash"),
        sanitize_text().alias("text"),
        *extra_columns,
    )


def drop_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Anti-join `docs` with `doc_keys` on `doc_id` and `text_hash`, leaving rows unchanged."""
    return _filter_documents(docs, doc_keys, "left_anti")


def keep_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Semi-join `docs` with `doc_keys` on `doc_id` and `text_hash`, leaving rows unchanged."""
    return _filter_documents(docs, doc_keys, "left_semi")


def _filter_documents(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    def build_join_keys(text_hash: Column) -> list[Column]:
        doc_id = F.col("doc_id").cast("bigint")
        return [
            F.coalesce(doc_id, F.lit(0)).alias("id"),
            F.xxhash64(text_hash, doc_id.isNull()).alias("content"),
        ]

    lookup = Lookup(
        doc_keys.select(build_join_keys(F.col("text_hash"))).distinct(),
        ["id", "content"],
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), *build_join_keys(F.xxhash64(sanitize_text()))
    )
    return lookup.join(keyed_docs, how, salting=Salting(keyed_docs, ["id"])).select(
        "row.*"
    )
