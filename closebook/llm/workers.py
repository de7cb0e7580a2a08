"""Helpers for running NumPy code on executors over size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebook.llm.arrays import chunk_by_weight
from closebook.llm.worker_memory import task_memory
from closebook.operators.scratch import new_scratch_path
from closebook.sources.files import FileSystem

# Bytes of text processed per slice. Intermediate arrays use tens of times as much memory.
SLICE_BYTES = 1 << 20
# Bytes per Arrow batch sent to Python. The JVM and the worker each hold multiple copies of a batch.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, Any]

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's batches. It must yield named columns matching `schema`."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        with task_memory():
            for columns in func(batches):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Replace a text column, which must have no nulls, with the columns `func` derives from it."""
    other_fields = [field for field in df.schema if field.name != column]

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches, column):
            yield {
                **{field.name: batch[field.name] for field in other_fields},
                **func(batch[column]),
            }

    field_ddls = [
        f"`{field.name}` {field.dataType.simpleString()}" for field in other_fields
    ]
    return map_batches(df, process_partition, ", ".join([*field_ddls, schema]))


def text_score(
    spark: SparkSession, func: Callable[[pa.Array], np.ndarray], text: Column
) -> Column:
    """Score each text with `func` in an Arrow UDF. All other columns stay in the JVM."""
    _prepare_session(spark)

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with task_memory():
            for texts in batches:
                slices = slice_text_batches([pa.record_batch({"text": texts})])
                yield pa.array(
                    np.concatenate([[], *(func(batch["text"]) for batch in slices)])
                )

    return F.arrow_udf(score_batches, "double")(text)


def slice_text_batches(
    batches: Batches, column: str = "text", limit: int = SLICE_BYTES
) -> Batches:
    """Yield batch slices of about `limit` bytes of text, never splitting an individual text."""
    for batch in batches:
        for row_slice in chunk_by_weight(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch[row_slice]


def sum_over_tasks(
    df: DataFrame, func: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Compute one vector per partition with `func` and return the element-wise sum.

    The aggregation runs in Spark, so the driver collects at most `size` values for any task count.
    """

    def compute_sparse_vector(batches: Batches) -> Iterator[Columns]:
        vector = func(batches).ravel()
        indices = np.flatnonzero(vector)
        yield {"index": indices, "value": vector[indices].astype(np.float64)}

    partial_sums = map_batches(df, compute_sparse_vector, "index int, value double")
    sums = partial_sums.groupBy("index").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["index"].to_numpy()] = sums["value"].to_numpy()
    return total


def _prepare_session(spark: SparkSession) -> None:
    """Set the Arrow batch size unless already configured, and ship the package to executors."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Zip the package and ship it to executors, unless it runs from a submitted archive."""
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    path = f"{new_scratch_path(spark, _PACKAGE_DIR.name)}.zip"
    FileSystem(spark, path).create_bytes(path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)
