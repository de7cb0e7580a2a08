"""Test that the filtered join finds the same matches as a brute-force sliding-window search."""

from itertools import product
from random import Random

import pytest

from closebook.llm.decontamination import (
    ContainmentCriteria,
    drop_contaminated,
    find_contamination,
)
from closebook.llm.queries import benchmark_overlap
from closebook.sql_twins import get_sql_equivalent
from tests.comparison import assert_same_rows, sort_rows, collect_rows, run_in_duckdb
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_words,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def assert_matches_brute_force(spark, rows, items, window_size):
    windows = {}
    for item_id, text in items:
        words = split_words(text, WORD_PATTERN)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            windows.setdefault(tuple(words[start : start + window_size]), set()).add(
                item_id
            )
    expected = []
    for doc_id, text in rows:
        words = split_words(text, WORD_PATTERN)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, windows)):
            for start in range(len(words) - length + 1):
                if item_ids := windows.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(hit_positions),
                sorted(matched_ids - {None}),
            )
        )

    result = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), window_size
    ).collect()
    assert any(row.n_hit for row in result)
    assert sort_rows(expected) == sort_rows(
        (
            r.doc_id,
            r.n_words,
            r.n_hit,
            [i for span in r.spans for i in range(*span)],
            r.item_ids,
        )
        for r in result
    )


def test_sample_corpus_overlap_matches_sql_equivalent(spark, sample_data):
    expected = run_in_duckdb(
        get_sql_equivalent("benchmark_overlap"), sample_data / "sf0.01"
    )
    assert_same_rows(benchmark_overlap(spark, str(sample_data / "sf0.01")), expected)


def test_edge_case_documents_and_items_match_brute_force(spark):
    passage = (
        " ".join(generate_text(30_000, 2).split()[-25:]).upper().replace(" ", ", ")
    )
    items = [
        (1, passage),
        (1, passage),
        (2, "one"),
        (None, "Two words!"),
        (3, None),
        (4, "?!"),
    ]
    items += [(10, generate_text(45, 4)), (11, "ünïcödé"), (12, "straße é")]
    # These two words collide under the fast hash, so only the verification step distinguishes them.
    items += [(13, "abcdefgh1ijklmnop")]
    assert_matches_brute_force(
        spark, [*EDGE_CASE_ROWS, (60, "abcdefgh2ijklmnop")], items, 10
    )


@pytest.mark.parametrize("size", [2, 7, 10])
def test_small_vocabulary_texts_match_brute_force(spark_without_broadcasts, size):
    rng = Random(size)
    rows = [
        (i, " ".join(rng.choices("abc", [6, 3, 1], k=rng.randint(0, 50))))
        for i in range(80)
    ]
    items = [
        (i, " ".join(rng.choices("abc", [6, 3, 1], k=rng.randint(3, 16))))
        for i in range(15)
    ]
    assert_matches_brute_force(spark_without_broadcasts, rows, items, size)


@pytest.mark.parametrize(("min_percent", "max_shift"), [(60, 0), (75, 2)])
def test_partial_containment_matches_brute_force(spark, min_percent, max_shift):
    rng, window_size = Random(min_percent), 12
    texts = [rng.choices("abc", [5, 3, 2], k=rng.randint(0, 60)) for _ in range(60)]
    items = [
        rng.choices("abc", [5, 3, 2], k=length) for length in (3, 6, 9, 12, 14, 18)
    ]

    def meets_containment_threshold(span, window):
        ngram_size = min(len(window), 4)
        offsets = range(len(window) - ngram_size + 1)
        matched_offsets = {
            i
            for i, j in product(offsets, repeat=2)
            if abs(i - j) <= max_shift
            and window[i : i + ngram_size] == span[j : j + ngram_size]
        }
        return 100 * len(matched_offsets) >= min_percent * len(offsets)

    windows = [
        (item_id, item[offset : offset + window_size])
        for item_id, item in enumerate(items)
        for offset in range(max(len(item) - window_size + 1, 1))
    ]
    expected = []
    for doc_id, words in enumerate(texts):
        hit_positions, matched_ids = set(), set()
        for item_id, window in windows:
            for start in range(len(words) - len(window) + 1):
                if meets_containment_threshold(
                    words[start : start + len(window)], window
                ):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
        expected.append((doc_id, sorted(hit_positions), sorted(matched_ids)))

    docs_df = make_documents_df(spark, list(enumerate(map(" ".join, texts))))
    benchmark_df = make_benchmark_df(spark, list(enumerate(map(" ".join, items))))
    result = find_contamination(
        docs_df, benchmark_df, window_size, ContainmentCriteria(min_percent, max_shift)
    ).collect()
    assert expected == sorted(
        (r.doc_id, [i for span in r.spans for i in range(*span)], r.item_ids)
        for r in result
    )


def test_full_item_window_matches_near_duplicates_but_not_half_an_item(spark):
    item = [f"word{index}" for index in range(40)]
    edits = [
        [*item[:20], "replaced", *item[21:]],
        [*item[:20], "added", *item[20:]],
        [*item[:20], *item[21:]],
        [*item[:20], *["other"] * 20],
    ]
    docs_df = make_documents_df(
        spark, [(i, f"before {' '.join(edit)} after") for i, edit in enumerate(edits)]
    )
    benchmark_df = make_benchmark_df(spark, [(1, " ".join(item))])
    clean_df = drop_contaminated(
        docs_df, benchmark_df, 100, ContainmentCriteria(min_percent=80, max_shift=2)
    )
    assert collect_rows(clean_df, "doc_id") == [(3,)]


def test_nine_of_ten_words_do_not_match(spark):
    item = generate_text(10, 8)
    docs_df = make_documents_df(
        spark, [(1, f"before {item} after"), (2, item.rpartition(" ")[0])]
    )
    assert collect_rows(
        drop_contaminated(docs_df, make_benchmark_df(spark, [(1, item)])), "doc_id"
    ) == [(2,)]


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b")])
    ).isEmpty()
