"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get similar fingerprints."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.arrays import element_row_indices, concat_ranges
from closebook.llm.components import connected_components
from closebook.llm.corpus import (
    drop_documents,
    keep_documents,
    select_texts,
    sanitize_text,
)
from closebook.llm.pigeonhole import find_hamming_edges
from closebook.llm.words import LOWER_NON_SPACE, Words
from closebook.llm.workers import Columns, map_texts
from closebook.operators.lookup import Lookup
from closebook.operators.scratch import materialize

SHINGLE_SEED = 42

_BATCH_SHINGLES = 1 << 15


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id`, `text_hash` and a 64-bit SimHash `fingerprint` for each document.

    Shingles are word n-grams, ASCII-lowercased and joined by spaces; a shorter text is one
    shingle. A bit is set if it is set in the XXH64 of over half the shingles, counting duplicates.
    A text that is null or has no words has fingerprint zero.
    """
    fingerprint_fn = partial(_fingerprint_batch, shingle_words=shingle_words)
    return map_texts(select_texts(docs), fingerprint_fn, "fingerprint bigint")


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's fingerprint and `component_id`, its connected component's lowest `doc_id`.

    Fingerprints match if they differ in at most `max_distance` bits, and no match is missed. They
    are deduplicated before the search, so exact duplicates cost no more than a single text.

    `is_first` marks the document with the lowest id in each group; null ids sort last, and
    `text_hash` breaks ties. Every input row has an output row, including duplicates. A row with a
    null id is matched like any other, and its `component_id` is null only if all ids in its group
    are null. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    sort_key = F.struct(F.isnull("doc_id").alias("is_last"), "doc_id", "text_hash")
    fingerprint_stats = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("rank"), F.count("*").alias("n")
    )
    distinct_fingerprints = materialize(fingerprint_stats)
    roots = connected_components(
        find_hamming_edges(distinct_fingerprints.select("fingerprint"), max_distance)
    )

    duplicates = materialize(
        distinct_fingerprints.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("root IS NOT NULL OR n > 1")
        .select("fingerprint", "rank", F.coalesce("root", "fingerprint").alias("root"))
    )
    canonical_docs = duplicates.groupBy("root").agg(
        F.min("rank")["doc_id"].alias("first_id"),
        F.min("rank")["text_hash"].alias("first_hash"),
    )
    canonical_by_fingerprint = (
        Lookup(canonical_docs, ["root"]).join(duplicates).drop("root", "rank")
    )
    return (
        Lookup(canonical_by_fingerprint, ["fingerprint"])
        .join(fingerprints)
        .selectExpr(
            *fingerprints.columns,
            "coalesce(first_id, doc_id) AS component_id",
            "first_hash IS NULL OR first_id <=> doc_id AND first_hash = text_hash AS is_first",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the first row of each group from `group_near_duplicates`, preserving all columns.

    If several rows share that row's id and text, exactly one of them is kept.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    row_counts = materialize(groups.groupBy("doc_id", "text_hash", "is_first").count())
    unique_docs = drop_documents(docs, row_counts.filter("NOT is_first OR count > 1"))
    duplicate_keys = row_counts.filter("is_first AND count > 1")
    if duplicate_keys.isEmpty():
        return unique_docs
    exact_duplicates = keep_documents(docs, duplicate_keys).groupBy(
        "doc_id", F.xxhash64(sanitize_text())
    )
    return unique_docs.union(
        exact_duplicates.agg(F.first(F.struct("*")).alias("row")).select("row.*")
    )


def _fingerprint_batch(texts: pa.Array, shingle_words: int) -> Columns:
    words = Words.split(texts, LOWER_NON_SPACE)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_idx = element_row_indices(shingle_counts)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    ends = np.minimum(starts + shingle_words, words.bounds[text_idx + 1])

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for offset in range(0, len(starts), _BATCH_SHINGLES):
        chunk = slice(offset, offset + _BATCH_SHINGLES)
        shingles = words.phrases(starts[chunk], ends[chunk])
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        # Each uint64 packs eight one-byte counters, so cap runs at 255 shingles to avoid overflow.
        run_starts = np.union1d(
            np.flatnonzero(np.diff(text_idx[chunk])) + 1, np.arange(0, len(bits), 255)
        )
        run_bit_counts = np.add.reduceat(bits.view(np.uint64), run_starts).view(
            np.uint8
        )
        np.add.at(bit_counts, text_idx[chunk][run_starts], run_bit_counts)
    majority_bits = np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return {"fingerprint": majority_bits.view("<i8").ravel()}
