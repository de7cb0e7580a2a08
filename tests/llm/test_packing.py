"""Test dominance reduction optimality, best-fit decreasing, and lossless sequence packing."""

from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from closebook.llm.bin_packing import (
    BinGroup,
    best_fit_decreasing,
    fix_dominant_sets,
    plan_bins,
)
from closebook.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from closebook.llm.queries import packed_sequences
from closebook.llm.tokenizing import vocabulary_path
from tests.comparison import sort_rows, collect_rows
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df

CAPACITY = 30


def expand_bins(plan: list[BinGroup]) -> list[list[int]]:
    return [
        [s for s, n in group.runs for _ in range(n)]
        for group in plan
        for _ in range(group.copies)
    ]


@cache
def fewest_bins(items: tuple[int, ...], loads: tuple[int, ...] = ()) -> int:
    if not items:
        return len(loads)
    loads = (*loads, 0)
    return min(
        fewest_bins(
            items[1:],
            tuple(sorted(filter(None, (*loads[:i], load + items[0], *loads[i + 1 :])))),
        )
        for i, load in enumerate(loads)
        if load + items[0] <= CAPACITY
    )


@given(st.lists(st.integers(1, CAPACITY) | st.integers(6, 14), max_size=10))
@settings(deadline=None, max_examples=400)
def test_fixing_dominant_sets_preserves_optimality(items):
    fixed, remaining = fix_dominant_sets(Counter(items), CAPACITY)
    assert len(expand_bins(fixed)) + fewest_bins(
        tuple(remaining.elements())
    ) == fewest_bins(tuple(items))
    bins = expand_bins(plan_bins(Counter(items), CAPACITY))
    assert sorted(sum(bins, [])) == sorted(items) and all(
        sum(b) <= CAPACITY for b in bins
    )


@pytest.mark.parametrize(
    ("items", "first_fixed"),
    [
        ([28, 9, 9], [28]),
        ([20, 10, 5, 4, 1], [20, 10]),
        ([20, 9, 4, 4], [20, 9]),
        ([14, 9, 6, 6], [14, 9, 6]),
    ],
)
def test_finds_each_type_of_dominant_set(items, first_fixed):
    assert expand_bins(fix_dominant_sets(Counter(items), CAPACITY)[0])[0] == first_fixed


@given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(items):
    loads = []
    for item in sorted(items, reverse=True):
        best_load = max((load for load in loads if load + item <= CAPACITY), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + item)
    assert sorted(
        map(sum, expand_bins(best_fit_decreasing(Counter(items), CAPACITY)))
    ) == sorted(loads)


def test_plan_size_is_bounded_for_trillions_of_pieces():
    histogram = {size: 10**12 // size for size in range(1, 2049)}
    plan = plan_bins(histogram, 2048)
    packed_counts = Counter()
    for group in plan:
        for size, count in group.runs:
            packed_counts[size] += count * group.copies
    assert packed_counts == histogram and len(plan) < 3 * 2048


def test_sequences_preserve_all_tokens_of_edge_case_documents(spark):
    path = vocabulary_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        expected += [(doc_id, i // 64, ids[i : i + 64]) for i in range(0, len(ids), 64)]

    packed_df = pack_pieces(
        tokenize_and_chunk(
            make_documents_df(spark, EDGE_CASE_ROWS), path, 64, end_id=0
        ),
        64,
    )
    sequences = assemble_sequences(packed_df).collect()
    actual = []
    for sequence in sequences:
        ids = tuple(np.frombuffer(sequence.ids, "<u4").tolist())
        assert len(ids) == sequence.length <= 64
        actual += [
            (p.doc_id, p.piece, ids[p.offset : p.offset + p.length])
            for p in sequence.pieces
        ]
    assert sort_rows(actual) == sort_rows(expected)
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )


def test_packing_distributes_skewed_length_and_is_partition_invariant(
    spark, spark_without_broadcasts
):
    def pack_skewed_pieces(session):
        columns = (
            "id doc_id",
            "0 piece",
            "if(id % 4 > 0, 7, 1 + id % 29) length",
            "1 AS offset",
        )
        return pack_pieces(session.range(4000).selectExpr(*columns), CAPACITY)

    assert collect_rows(pack_skewed_pieces(spark)) == collect_rows(
        pack_skewed_pieces(spark_without_broadcasts)
    )
    spark_without_aqe = spark.newSession()
    spark_without_aqe.conf.set("spark.sql.adaptive.enabled", "false")
    hot_key_df = pack_skewed_pieces(spark_without_aqe).filter("length = 7")
    assert hot_key_df.select(F.spark_partition_id()).distinct().count() > 1


def test_empty_input_returns_no_sequences(spark):
    pieces_df = tokenize_and_chunk(
        make_documents_df(spark, []), vocabulary_path("word_bpe_49k.json"), 64, end_id=0
    )
    assert assemble_sequences(pack_pieces(pieces_df, 64)).isEmpty()


def test_sample_corpus_packing_is_contiguous_and_near_lower_bound(spark, sample_data):
    pieces = packed_sequences(spark, str(sample_data / "sf0.01")).collect()
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and piece.start == 2048 * piece.piece
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= 1.005 * sum(sequence_lengths.values()) / 2048 + 1
