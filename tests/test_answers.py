"""Tests for parsing landed API responses. All bodies, including malformed ones, are synthetic."""

import json
from datetime import date

import pytest

from closebook.plans.ingest import LandingBatch
from closebook.sources.feeds import HISTORY, LISTING, SPLITS
from tests.awkward_inputs import generate_edge_case_tables
from tests.builders import (
    make_response_body,
    make_input_df,
    make_listing,
    page,
    make_trade,
)
from tests.comparison import sort_rows, collect_rows

SPLITS_COLUMNS_JSON = '["tradedate", "secid", "before", "after"]'


def build_splits_body(data: str, columns: str = SPLITS_COLUMNS_JSON) -> str:
    return f'{{"splits": {{"columns": {columns}, "data": {data}}}}}'


VALID_BODY = build_splits_body('[["2026-03-02", "A", 1, 10]]')
VALID_ROW = (date(2026, 3, 2), "A", 1, 10)

VALID_RESPONSES = {
    "plain": (VALID_BODY, VALID_ROW),
    "padded": (f"\n {VALID_BODY}\t\r\n", VALID_ROW),
    "other_blocks": ('{"cursor": [1, {"splits": 2}], ' + VALID_BODY[1:], VALID_ROW),
    "reordered": (
        build_splits_body(
            '[[10, "A", 1, "2026-03-02"]]', '["after", "secid", "before", "tradedate"]'
        ),
        VALID_ROW,
    ),
    "unknown_name": (
        build_splits_body(
            '[[{"x": [1]}, "2026-03-02", "A", 1, 10]]',
            '["new", ' + SPLITS_COLUMNS_JSON[1:],
        ),
        VALID_ROW,
    ),
    "surplus_values": (
        build_splits_body('[["2026-03-02", "A", 1, 10, [true], "x"]]'),
        VALID_ROW,
    ),
    "whole_decimals": (build_splits_body('[["2026-03-02", "A", 1.0, 1e1]]'), VALID_ROW),
    "short_row": (build_splits_body('[[null, "A"]]'), (None, "A", None, None)),
    "empty_row": (build_splits_body("[[]]"), (None, None, None, None)),
    "text_like_values": (
        build_splits_body('[[null, "null", 0, -1]]'),
        (None, "null", 0, -1),
    ),
    "escapes": (
        build_splits_body(r'[[null, "~Ж\"\\ ,]"]]'),
        (None, '~Ж"\\ ,]', None, None),
    ),
    "largest_bigint": (
        build_splits_body(f'[[null, "", {2**63 - 1}]]'),
        (None, "", 2**63 - 1, None),
    ),
}

INVALID_RESPONSES = {
    "blank": ("", "JSON"),
    "html": ("<html>Bad gateway</html>", "JSON"),
    "cut_off": (VALID_BODY[:-1], "JSON"),
    "two_answers": (f"{VALID_BODY}, {VALID_BODY}", "JSON"),
    "trailing_text": (f"{VALID_BODY} ok", "JSON"),
    "single_quotes": (VALID_BODY.replace('"', "'"), "JSON"),
    "not_a_number": (build_splits_body('[[null, "A", NaN, 1]]'), "JSON"),
    "other_block": (VALID_BODY.replace("splits", "history"), "no splits block"),
    "no_data": (build_splits_body("null"), "no splits block"),
    "no_rows": (build_splits_body("[]"), "no rows"),
    "renamed": (VALID_BODY.replace("secid", "SECID"), "missing columns: secid"),
    "null_row": (build_splits_body("[null]"), "not a list"),
    "quoted_number": (build_splits_body('[[null, "A", "1", 1]]'), "before"),
    "fraction": (build_splits_body('[[null, "A", 1.5, 1]]'), "before"),
    "boolean": (build_splits_body('[[null, "A", true, 1]]'), "before"),
    "overflow": (build_splits_body(f'[[null, "A", {2**63}, 1]]'), "before"),
    "number_for_text": (build_splits_body("[[null, 12, 1, 1]]"), "secid"),
    "empty_date": (build_splits_body('[["", "A", 1, 1]]'), "tradedate"),
    "impossible_date": (build_splits_body('[["2026-02-30", "A", 1, 1]]'), "tradedate"),
    "loose_date": (build_splits_body('[["2026-3-2", "A", 1, 1]]'), "tradedate"),
}


@pytest.fixture(scope="module")
def landing(spark) -> LandingBatch:
    """Build a batch with one load per test case, using the case name as its path (``engine``)."""
    pages = [
        page(SPLITS, 1, body, engine=case)
        for case, (body, _) in (VALID_RESPONSES | INVALID_RESPONSES).items()
    ]
    return LandingBatch(make_input_df(spark, "reference_pages", pages), SPLITS)


@pytest.fixture(scope="module")
def accepted(landing) -> dict[str, tuple]:
    return {row[-1]: row[:4] for row in collect_rows(landing.accepted_rows())}


@pytest.fixture(scope="module")
def failures(landing) -> dict[str, str]:
    return dict(collect_rows(landing.loads, "engine", "failure"))


@pytest.mark.parametrize("case", VALID_RESPONSES)
def test_parses_valid_response(accepted, case):
    assert accepted[case] == VALID_RESPONSES[case][1]


@pytest.mark.parametrize("case", INVALID_RESPONSES)
def test_rejects_invalid_response_with_reason(accepted, failures, case):
    assert case not in accepted
    assert INVALID_RESPONSES[case][1] in failures[case]


@pytest.mark.parametrize(
    ("feed", "table", "landed_in"),
    [
        (HISTORY, "trade_history", "history_pages"),
        (LISTING, "board_listing", "reference_pages"),
        (SPLITS, "split_events", "reference_pages"),
    ],
    ids=["history", "listing", "splits"],
)
def test_rows_round_trip_through_response_body(spark, feed, table, landed_in):
    rows = generate_edge_case_tables()[table]
    columns = [field.name for field in feed.fields]
    pages_df = make_input_df(
        spark, landed_in, [page(feed, 1, rows[:50]), page(feed, 1, rows[50:])]
    )
    decoded = collect_rows(LandingBatch(pages_df, feed).accepted_rows(), *columns)
    assert decoded == sort_rows(tuple(map(row.get, columns)) for row in rows)


def test_parses_long_string_without_truncation(spark):
    name = 'long \\"name" ' * 50_000
    listing_page = page(LISTING, 1, [make_listing("A", 1, secname=name)])
    pages_df = make_input_df(spark, "reference_pages", [listing_page])
    assert collect_rows(LandingBatch(pages_df, LISTING).accepted_rows(), "secname") == [
        (name,)
    ]


def test_history_fills_missing_columns_with_null_but_fails_load_on_invalid_page(spark):
    pages = [
        page(
            HISTORY,
            1,
            make_response_body(HISTORY, [make_trade("A", 1, 5.0)], ["SECID"]),
        ),
        page(HISTORY, 2, [make_trade("B", 2, 5.0)]),
        page(
            HISTORY, 2, json.dumps({"history": {"columns": ["LOW"], "data": [["n/a"]]}})
        ),
    ]
    landing = LandingBatch(make_input_df(spark, "history_pages", pages), HISTORY)
    assert collect_rows(landing.accepted_rows(), "secid", "legalcloseprice") == [
        ("A", None)
    ]
    assert collect_rows(landing.loads, "pages", "row_count") == [(1, 1), (2, None)]


def test_rejects_double_overflow(spark):
    body = '{"history": {"columns": ["HIGH"], "data": [[-1e999]]}}'
    landing = LandingBatch(
        make_input_df(spark, "history_pages", [page(HISTORY, 1, body)]), HISTORY
    )
    assert collect_rows(landing.loads, "failure") == [
        ("a value of HIGH is not a valid double",)
    ]
