"""Packing documents into fixed-length training sequences with little padding."""

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.arrays import to_binary_array, element_row_indices, concat_ranges
from closebook.llm.bin_packing import BinGroup, plan_bins
from closebook.llm.corpus import select_texts
from closebook.llm.prefix_sums import PrefixSums, array_literal, count_at_most
from closebook.llm.tokenizing import TextEncoder
from closebook.llm.worker_memory import get_or_create_cached
from closebook.llm.workers import Batches, Columns, map_batches, slice_text_batches
from closebook.operators.scratch import materialize


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split it only if it exceeds `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset within the document), `length`
    and `ids` (little-endian unsigned 32-bit integers). A null or empty text produces one piece
    containing only `end_id`. Rows with null or duplicate ids are processed like any other row.
    Other columns are ignored.
    """

    def chunk_batches(batches: Batches) -> Iterator[Columns]:
        encoder = get_or_create_cached(TextEncoder, tokenizer_path)
        for batch in slice_text_batches(batches):
            tokens = encoder.encode(batch["text"]).ended_by(end_id)
            piece_counts = -(-tokens.counts // capacity)
            doc_idx = element_row_indices(piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            offsets = np.append(
                tokens.bounds[doc_idx] + piece_idx * capacity, len(tokens.ids)
            )
            yield {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx,
                "start": piece_idx * capacity,
                "length": np.diff(offsets),
                "ids": to_binary_array(tokens.ids, offsets),
            }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(select_texts(docs).drop("text_hash"), chunk_batches, schema)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, both contiguous from 0.

    The whole corpus is treated as one bin-packing problem and solved on the length histogram,
    which has at most `capacity` entries: dominant sets are fixed first, then best fit packs the
    rest. Pieces are ranked by length, and the n-th piece takes the n-th slot in the plan. Ties are
    broken by hash, which avoids skew from common lengths and mixes the sources.

    The result is independent of partitioning. Every row is assigned a slot, including duplicates,
    and other columns are preserved. Empty input produces an empty result.
    """
    pieces = materialize(pieces)
    histogram = dict(pieces.groupBy("length").count().collect())
    runs = sorted(_iter_slot_runs(plan_bins(histogram, capacity)))
    run_ends = list(accumulate(run.places for run in runs))

    tiebreaker = F.shiftrightunsigned(F.xxhash64("doc_id", "piece"), 32)
    sort_key = F.shiftleft(F.col("length").cast("bigint"), 32) + tiebreaker
    rank = PrefixSums(pieces, sort_key, count=F.lit(1)).before(
        "count", ["doc_id", "piece"]
    )
    ranked = pieces.select(F.struct("*").alias("row"), rank.alias("rank"))
    ranked = ranked.withColumn("run", count_at_most(run_ends, F.col("rank")))

    def get_run_field(field: str) -> Column:
        return F.get(array_literal(getattr(run, field) for run in runs), "run")

    slot = F.col("rank") - F.get(array_literal([0, *run_ends]), "run")
    sequence_id = get_run_field("first_sequence") + F.call_function(
        "div", slot, get_run_field("per_sequence")
    )
    offset = get_run_field("offset") + slot % get_run_field("per_sequence") * F.col(
        "row.length"
    )
    packed_row = (
        F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return ranked.select(packed_row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `length`, unpadded `ids` and ordered `pieces`."""
    piece = F.struct("offset", "length", "doc_id", "piece")
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )


class _SlotRun(NamedTuple):
    """Slots for equal-length pieces, at the same offsets in consecutive sequences."""

    length: int
    first_sequence: int
    offset: int
    per_sequence: int
    places: int


def _iter_slot_runs(plan: list[BinGroup]) -> Iterator[_SlotRun]:
    first_sequence = 0
    for bin_group in plan:
        offset = 0
        for length, count in bin_group.runs:
            yield _SlotRun(
                length, first_sequence, offset, count, count * bin_group.copies
            )
            offset += length * count
        first_sequence += bin_group.copies
