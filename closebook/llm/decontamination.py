"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

A window is a sequence of consecutive words from a benchmark item, represented as a set of shingles
with offsets. A document span missing at most k of those shingles must contain one of any k + 1, so
the join only needs the first k + 1 shingles of each window in a fixed order (Chaudhuri et al., "A
primitive operator for similarity joins in data cleaning", 2006). Ordering by ascending corpus
frequency keeps the candidate set small, however common the window's other phrases are.

The benchmark is never collected to the driver. Tasks receive a fixed-size broadcast bitmap, used
only to prefilter shingles that can't match in the join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.arrays import splitmix64, element_row_indices, concat_ranges
from closebook.llm.corpus import drop_documents, select_texts, sanitize_text
from closebook.llm.words import LOWER_ALPHANUMERIC, Words, shingle_hashes
from closebook.llm.workers import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    slice_text_batches,
)
from closebook.operators.lookup import Lookup
from closebook.operators.scratch import materialize

SHINGLE_WORDS = 4

_SHINGLE_FILTER_BYTES = 1 << 22
_CANDIDATE_TYPE = "struct<shingle: bigint, position: int, place: int, context: string>"


@dataclass(frozen=True)
class ContainmentCriteria:
    """Criteria for matching a benchmark window to a document span of the same length.

    The span must contain `min_percent` of the window's shingles, each within `max_shift` words of
    its offset. The defaults require an exact match. A lower percentage tolerates word
    substitutions, and a nonzero shift also tolerates insertions and deletions.
    """

    min_percent: int = 100
    max_shift: int = 0

    def __post_init__(self):
        if not 0 < self.min_percent <= 100 or self.max_shift < 0:
            raise ValueError(
                "min_percent must be from 1 to 100, and max_shift not negative"
            )

    @property
    def may_lack(self) -> Column:
        """The maximum number of the window's shingles that may be missing from a match."""
        return F.floor((self._last_offset + 1) * (100 - self.min_percent) / 100)

    def offsets_near(self, offset: Column) -> Column:
        """Return the span offsets allowed for the window's shingle at `offset`."""
        min_offset = F.greatest(offset - self.max_shift, F.lit(0))
        return F.sequence(
            min_offset, F.least(offset + self.max_shift, self._last_offset)
        )

    def is_met_by(self, span: Column) -> Column:
        """Check whether `span` matches the row's window, comparing words rather than hashes."""
        if self == ContainmentCriteria():
            return F.array_join(span, " ") == F.col("window")

        def is_missing(offset: Column) -> Column:
            expected = F.slice(F.split("window", " "), offset + 1, F.col("width"))
            positions = self.offsets_near(offset)
            return F.forall(
                positions, lambda i: F.slice(span, i + 1, F.col("width")) != expected
            )

        missing_offsets = F.filter(F.sequence(F.lit(0), self._last_offset), is_missing)
        return F.size(missing_offsets) <= self.may_lack

    @property
    def _last_offset(self) -> Column:
        return F.col("length") - F.col("width")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: ContainmentCriteria = ContainmentCriteria(),
) -> DataFrame:
    """Compute each document's overlap with the `benchmark` (`item_id`, `text`).

    Words are runs of letters, digits and non-ASCII characters, with only A-Z lowercased. Items are
    split into sliding windows of `window_words` words; a shorter item is a single window. To find
    edited copies of whole items, use item-length windows and a looser `containment`.

    Returns `doc_id`, `text_hash`, `n_words`, `n_hit` (the number of words covered by a match),
    `spans` (those words as merged, zero-based ranges from `start` to `end`, exclusive) and the
    sorted `item_ids` of the matched windows.

    Null text is treated as empty, and an item without words has no windows. An item with a null id
    can match but is omitted from `item_ids`. Each row of `docs` produces one result row, regardless
    of its id. Other columns are ignored. An empty benchmark matches nothing, and empty `docs`
    returns no rows.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    texts = select_texts(docs)
    item_windows = materialize(_windows(benchmark, window_words))
    prefixes = Lookup(
        _build_prefix_index(item_windows, texts, containment), ["shingle"]
    )

    probe = partial(
        _find_candidates, sieve=_ShingleFilter.of(prefixes.table), reach=window_words
    )
    probed = map_texts(
        texts, probe, f"n_words bigint, candidates array<{_CANDIDATE_TYPE}>"
    )
    probed = materialize(probed.withColumn("row", F.monotonically_increasing_id()))

    start = F.col("position") - F.col("offset")
    aligned_span = F.slice(
        F.split("context", " "), F.col("place") - F.col("offset") + 1, F.col("length")
    )
    # The window must fit inside the document when aligned on the matched prefix shingle.
    is_within_bounds = (start >= 0) & (start + F.col("length") <= F.col("n_words"))
    matches = materialize(
        prefixes.join(probed.select("row", "n_words", F.inline("candidates")), "inner")
        .filter(F.when(is_within_bounds, containment.is_met_by(aligned_span)))
        .select(
            "row",
            "window",
            start.alias("start"),
            (start + F.col("length")).alias("end"),
        )
    )

    item_lookup = Lookup(
        item_windows.select("window", "item_id").distinct(), ["window"]
    )
    matched_items = item_lookup.join(matches.select("row", "window"), "inner").groupBy(
        "row"
    )
    matched_items = matched_items.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    overlap = _merge_spans(matches).join(matched_items, "row")
    return probed.join(overlap, "row", "left").select(
        "doc_id",
        "text_hash",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: ContainmentCriteria = ContainmentCriteria(),
) -> DataFrame:
    """Drop the rows of `docs` that match any benchmark window, preserving all columns."""
    overlap = find_contamination(docs, benchmark, window_words, containment)
    return drop_documents(docs, overlap.filter("n_hit > 0"))


@dataclass(frozen=True)
class _ShingleFilter:
    """A single-hash Bloom filter of shingles. Short windows require multiple shingle widths."""

    widths: tuple[int, ...]
    bitmap: np.ndarray

    @classmethod
    def of(cls, shingles: DataFrame) -> Broadcast:
        byte_index = F.pmod(
            F.shiftright("shingle", 3), F.lit(_SHINGLE_FILTER_BYTES)
        ).alias("byte")
        bitmasks = shingles.groupBy(byte_index).agg(
            F.expr("bit_or(shiftleft(1, int(shingle & 7)))").alias("bits"),
            F.expr("bit_or(shiftleft(1, width))").alias("widths"),
        )
        indices, bits, widths = (
            column.to_numpy() for column in bitmasks.toArrow().columns
        )
        bitmap = np.zeros(_SHINGLE_FILTER_BYTES, np.uint8)
        bitmap[indices] = bits
        used_widths = tuple(
            width
            for width in range(1, SHINGLE_WORDS + 1)
            if (widths >> width & 1).any()
        )
        return shingles.sparkSession.sparkContext.broadcast(cls(used_widths, bitmap))

    def sift(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each shingle that passes the filter, in text order."""
        word_hashes = words.hashes()
        matches = [np.empty((2, 0), np.int64)]
        for width in self.widths:
            starts = words.window_starts(width)
            shingles = _hash_shingles(word_hashes, starts, width)
            mask = (
                self.bitmap[shingles >> 3 & _SHINGLE_FILTER_BYTES - 1] >> (shingles & 7)
                & 1
                > 0
            )
            matches.append(np.stack([starts[mask], shingles[mask]]))
        starts, shingles = np.concatenate(matches, axis=1)
        order = np.argsort(starts, kind="stable")
        return starts[order], shingles[order]


def _hash_shingles(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Hash shingles into join keys. Collisions only add candidates that verification rejects."""
    return splitmix64(shingle_hashes(word_hashes, starts, width)).view(np.int64)


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per window of each benchmark item, with its shingles in order."""

    def extract_windows(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            words = Words.split(batch["text"], LOWER_ALPHANUMERIC)
            word_hashes = words.hashes()
            lengths = np.minimum(words.counts, window_words)
            for length in np.unique(lengths[lengths > 0]).tolist():
                counts = np.where(lengths == length, words.counts - length + 1, 0)
                starts = concat_ranges(words.bounds[:-1], counts)
                width = min(length, SHINGLE_WORDS)
                shingle_starts = starts[:, None] + np.arange(length - width + 1)
                shingles = pa.array(
                    _hash_shingles(word_hashes, shingle_starts.ravel(), width)
                )
                yield {
                    "item_id": batch["item_id"].take(element_row_indices(counts)),
                    "window": words.phrases(starts, starts + length),
                    "length": np.full(len(starts), length),
                    "width": np.full(len(starts), width),
                    "shingles": pa.FixedSizeListArray.from_arrays(
                        shingles, shingle_starts.shape[1]
                    ),
                }

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, window string, length int, width int, shingles array<bigint>"
    return map_batches(
        benchmark.select("item_id", sanitize_text().alias("text")),
        extract_windows,
        schema,
    )


def _build_prefix_index(
    item_windows: DataFrame, texts: DataFrame, containment: ContainmentCriteria
) -> DataFrame:
    """Index the rarest shingles of each distinct window at every allowed offset.

    Frequencies are counted over all texts. A shingle absent from the corpus counts toward the
    prefix length, but is omitted from the index because it can't match in the join.
    """
    windows = item_windows.drop("item_id")
    shingle_cols = (
        "window",
        "length",
        "width",
        F.posexplode("shingles").alias("offset", "shingle"),
    )
    shingle_filter = _ShingleFilter.of(windows.select(*shingle_cols))

    def count_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            _, shingles = shingle_filter.value.sift(
                Words.split(batch["text"], LOWER_ALPHANUMERIC)
            )
            yield dict(
                zip(("shingle", "uses"), np.unique(shingles, return_counts=True))
            )

    frequencies = map_batches(
        texts.select("text"), count_shingles, "shingle bigint, uses bigint"
    )
    frequencies = frequencies.groupBy("shingle").agg(F.sum("uses").alias("uses"))
    by_frequency = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("uses"), "shingle", "offset"
    )
    offset = F.explode(containment.offsets_near(F.col("offset"))).alias("offset")
    return (
        windows.distinct()
        .select(*shingle_cols)
        .join(frequencies, "shingle", "left")
        .withColumn("rarer", F.row_number().over(by_frequency) - 1)
        .filter((F.col("rarer") <= containment.may_lack) & F.col("uses").isNotNull())
        .select("window", "length", "width", "shingle", offset)
        .distinct()
    )


def _find_candidates(texts: pa.Array, sieve: Broadcast, reach: int) -> Columns:
    """Find each text's candidate prefix shingles, with their context and their offset within it."""
    words = Words.split(texts, LOWER_ALPHANUMERIC)
    starts, shingles = sieve.value.sift(words)
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    context_starts = np.maximum(
        starts - max(reach - SHINGLE_WORDS, 0), words.bounds[text_indices]
    )
    context_ends = np.minimum(starts + reach, words.bounds[text_indices + 1])
    fields = {
        "shingle": pa.array(shingles),
        "position": pa.array(starts - words.bounds[text_indices], pa.int32()),
        "place": pa.array(starts - context_starts, pa.int32()),
        "context": pa.array(words.phrases(context_starts, context_ends), pa.string()),
    }
    candidates = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    offsets = pa.array(np.searchsorted(starts, words.bounds), pa.int32())
    return {
        "n_words": words.counts,
        "candidates": pa.ListArray.from_arrays(offsets, candidates),
    }


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent matches into spans and count the words covered."""
    by_position = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("after_gap").over(by_position))
        .groupBy("row", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
    )
