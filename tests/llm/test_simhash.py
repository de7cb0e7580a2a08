"""SimHash fingerprints, edges and near-duplicate groups match a brute-force pairwise reference."""

from itertools import combinations, product
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from closebook.llm.components import connected_components
from closebook.llm.pigeonhole import (
    ProbePlanner,
    allocate_thresholds,
    bit_correlation,
    choose_part_count,
    group_correlated_bits,
    find_hamming_edges,
)
from closebook.llm.queries import simhash_groups
from closebook.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.comparison import sort_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_words,
)


def to_signed_int64(code: int) -> int:
    return code - (code >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(codes, distance: int = 3) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(codes, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def reference_result(rows) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    codes = {code for _, code in fingerprints}
    components = reference_connected_components(
        codes, find_pairs_within_distance(codes)
    )
    return sort_rows(
        (
            doc_id,
            code,
            min(
                (i for i, c in fingerprints if c in components[code] and i is not None),
                default=None,
            ),
        )
        for doc_id, code in fingerprints
    )


def test_sample_corpus_groups_match_brute_force(spark, sample_data):
    rows = collect_rows(
        pq.read_table(sample_data / "sf0.01/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (i, f"{code:016x}", component_id)
        for i, code, component_id in reference_result(rows)
    ]
    assert collect_rows(simhash_groups(spark, str(sample_data / "sf0.01"))) == expected


def test_edge_case_groups_match_brute_force(spark_without_broadcasts):
    groups_df = group_near_duplicates(
        make_documents_df(spark_without_broadcasts, EDGE_CASE_ROWS)
    )
    expected = sort_rows(
        (i, to_signed_int64(code), component_id)
        for i, code, component_id in reference_result(EDGE_CASE_ROWS)
    )
    assert collect_rows(groups_df, "doc_id", "fingerprint", "component_id") == expected


@pytest.mark.parametrize(
    ("parts", "distance"), [(2, 3), (3, 3), (4, 3), (6, 3), (None, 5)]
)
def test_components_match_brute_force_with_skewed_buckets(spark, parts, distance):
    rng, codes = Random(1), set()
    for center, cluster_size in [
        (0, 500),
        (2**64 - 1, 40),
        *((rng.getrandbits(64), 3) for _ in range(150)),
    ]:
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(64), rng.randint(1, distance))
            codes.add(to_signed_int64(center ^ sum(1 << bit for bit in flipped_bits)))
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    codes_df = small_batch_session.createDataFrame(
        [(code,) for code in codes], "code bigint"
    )
    edges = find_hamming_edges(codes_df, distance, parts, tile_size=16).collect()
    assert reference_connected_components(
        codes, edges
    ) == reference_connected_components(
        codes, find_pairs_within_distance(codes, distance)
    )


def test_threshold_allocation_minimizes_cost_for_required_total():
    costs = np.random.default_rng(0).random((50, 3, 5)).cumsum(axis=2)
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    for code_costs, thresholds in zip(costs, allocate_thresholds(costs)):
        assert tuple(thresholds + 1) == min(
            valid_allocations,
            key=lambda allocation: code_costs[range(3), allocation].sum(),
        )


def test_probe_planner_skips_part_with_hot_bucket():
    masks = np.array([0xFFFF << 16 * part for part in range(4)], np.uint64).view(
        np.int64
    )
    planner = ProbePlanner(masks, 3, 10**6, np.array([[0, 0x1234, 300_000]]))
    hot_thresholds, normal_thresholds = allocate_thresholds(
        planner.costs(np.array([0x77_1234, 0x77_ABCD]))
    )
    assert hot_thresholds[0] == -1 and sorted(hot_thresholds) == [-1, 0, 0, 1]
    assert normal_thresholds.tolist() == [0, 0, 0, 0]


def test_part_count_decreases_with_corpus_size():
    assert [choose_part_count(count, 3) for count in (10**5, 10**8, 10**10)] == [
        4,
        3,
        2,
    ]


def test_groups_correlated_bits_into_same_part(spark):
    rng, even_bits = Random(2), 0x5555_5555_5555_5555
    codes = [
        rng.getrandbits(64) & ~even_bits | rng.choice([0, even_bits])
        for _ in range(400)
    ]
    count, correlation = bit_correlation(
        spark.createDataFrame([(to_signed_int64(c),) for c in codes], "code bigint")
    )
    assert count == 400
    assert group_correlated_bits(correlation, 2).tolist() == [even_bits, ~even_bits]


def test_connected_components_handles_long_path_and_star_graph(spark):
    path = Random(3).sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (7000, 7000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node bigint, other bigint")
    )
    expected = [(node, -100) for node in path] + [
        (node, 500) for node in (*range(500, 700), 999)
    ]
    assert collect_rows(components_df) == sort_rows(expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    long_text = generate_text(3000, 1)
    text_b = generate_text(80, 2)
    text_c = generate_text(80, 3)
    text_d = generate_text(80, 4)
    rows = [
        (3, long_text),
        (1, f"{long_text} more"),
        (None, long_text.upper()),
        (5, text_b),
        (5, text_b),
        (6, text_b),
    ]
    rows += [(8, None), (9, " "), (None, text_c), (None, text_c), (8, text_d)]
    docs = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(None, text_c), rows[1], (5, text_b), (8, None), (8, text_d)]
    assert collect_rows(deduplicated_df, "doc_id", "text") == expected


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
