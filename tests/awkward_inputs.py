"""A small input dataset with a high proportion of edge cases.

All data, including the malformed responses, is synthetic and deterministic for a given seed.
"""

import json
from datetime import timedelta
from random import Random

from closebook.sources.feeds import HISTORY, LISTING, SPLITS, Feed
from tests.builders import (
    make_response_body,
    day,
    make_listing,
    make_lot,
    night,
    page,
    split,
    make_trade,
)

TICKERS = [
    "HOT",
    "AAA",
    "aaa",
    "AAA ",
    "",
    "B|B",
    "ЖУК",
    "Q'\"\\",
    "IDLE",
    "TINY",
    None,
]

# Two gaps of about a month precede the final trade days, exceeding the price forward-fill limit.
TRADE_DAYS = [-70, -69, -66, -40, -39, *range(-2, 10), *range(13, 22)]
LISTING_NIGHTS = [-67, -60, -29, -1, 0, 5, 6, 14, 19, 20, 21]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "trade_history": _history(rng),
        "board_listing": _generate_listing(rng),
        "split_events": _splits(rng),
        "history_pages": _generate_history_pages(rng),
        "reference_pages": _generate_reference_pages(rng),
        "security_details": _details(rng),
        "portfolio_lots": _generate_lots(rng),
        "quote_views": _generate_views(rng),
    }


def _sample_with_outliers(rng: Random, default, *outliers):
    return rng.choice(outliers) if rng.random() < 0.12 else default


def _generate_rows_per_ticker(rng: Random, make_row) -> list[dict]:
    """Generate 0-2 rows per ticker, occasional exact duplicates, and many rows for the hot key."""
    rows = [make_row("HOT")] * 6
    for ticker in TICKERS[1:]:
        for _ in range(_sample_with_outliers(rng, 1, 0, 0, 2)):
            rows += [make_row(ticker)] * _sample_with_outliers(rng, 1, 2)
    return rows


def _generate_daily_trades(rng: Random, day_offset: int, **load_fields) -> list[dict]:
    def make_row(ticker: str | None) -> dict:
        price = round(rng.uniform(1, 90), 3)
        close = (
            price
            if ticker == "HOT"
            else _sample_with_outliers(rng, price, None, None, 0.0, -1.0, 1.005)
        )
        if ticker == "IDLE" and day_offset > -66:
            close = None
        return make_trade(ticker, day_offset, close, **load_fields) | {
            "boardid": _sample_with_outliers(
                rng, load_fields.get("board", "TQBR"), None, "tqbr"
            ),
            "tradedate": _sample_with_outliers(
                rng, day(day_offset), None, day(day_offset - 1)
            ),
            "currencyid": _sample_with_outliers(rng, "SUR", None, "RUB", "sur", "USD"),
            "closeprice": _sample_with_outliers(rng, price, None),
            "low": _sample_with_outliers(rng, price - 1, None, price + 5),
            "high": _sample_with_outliers(rng, price + 1, None),
            "volume": _sample_with_outliers(rng, 100.0, None, 0.0, 0.4, 0.5, 2.5, -2.5),
            "numtrades": _sample_with_outliers(
                rng, float(rng.randrange(3)), None, 1.5, -4.0
            ),
            "tradevalue": _sample_with_outliers(rng, price * 100, None, 0.0),
        }

    return _generate_rows_per_ticker(rng, make_row)


def _history(rng: Random) -> list[dict]:
    rows = []
    for day_offset in TRADE_DAYS:
        for delay in _sample_with_outliers(rng, [0], [3], [0, 1], [0, 9], [8, 30]):
            rows += _generate_daily_trades(
                rng, day_offset, extracted_at=night(min(day_offset + delay, 21), delay)
            )
    for day_offset in (-69, 11, 20):
        rows += _generate_daily_trades(rng, day_offset, board="X/1 =%")
    rows += _generate_daily_trades(rng, 7, market="bonds")
    rows += _generate_daily_trades(rng, 8, market="bonds", extracted_at=night(21, 45))
    rows += _generate_daily_trades(rng, 18, extracted_at=night(21, 46))
    return [*rows, make_trade(None, 10, 5.0)]


def _generate_listing_load(rng: Random, day_offset: int, **load_fields) -> list[dict]:
    def make_row(ticker: str | None) -> dict:
        last_day = day(-65 if ticker == "IDLE" else day_offset)
        return make_listing(ticker, day_offset, **load_fields) | {
            "shortname": _sample_with_outliers(rng, "Name", None, "name", "Name "),
            "secname": _sample_with_outliers(rng, "Full name", None, "Полное имя"),
            "decimals": _sample_with_outliers(rng, 2, None, 0, -1, 9),
            "history_from": _sample_with_outliers(rng, day(-100), None, day(15)),
            "history_till": _sample_with_outliers(rng, last_day, None, day(2)),
        }

    return _generate_rows_per_ticker(rng, make_row)


def _generate_listing(rng: Random) -> list[dict]:
    rows = [
        row
        for day_offset in LISTING_NIGHTS
        for row in _generate_listing_load(rng, day_offset)
    ]
    rows += _generate_listing_load(rng, 5, board="X/1 =%")
    rows += _generate_listing_load(rng, 14, board="X/1 =%", extracted_at=night(14, 1))
    return [*rows, make_listing("ONLY", 20, market="bonds"), make_listing(None, 10)]


def _generate_splits_load(rng: Random, **load_fields) -> list[dict]:
    split_events = [
        split("HOT", -39, 1, 10),
        split("HOT", 11, 3, 2),
        split("HOT", 12, 1, 7),
        split("AAA", -500, 2, 1),
        split("AAA", 21, 1, 3),
        split("aaa", 4, 1, _sample_with_outliers(rng, 2, 5)),
        split("", 17, 1, 4),
        split("ЖУК", 90, 1, 2),
        split("TINY", 1, 5000, 1),
        split("TINY", 15, 5000, 1),
        split("IDLE", -45, 1, 2),
        split("B|B", 3, 1, 2),
        split("B|B", 3, 2, 4),
        split("B|B", 6, 0, 2),
        split("B|B", 6, 1, 2),
        split("AAA ", 2, None, -1),
        split(None, 2, 1, 2),
        split("AAA ", 2, 1, 2, tradedate=None),
    ]
    return [
        row | load_fields
        for row in split_events
        for _ in range(_sample_with_outliers(rng, 1, 0, 0, 2))
    ]


def _splits(rng: Random) -> list[dict]:
    rows = _generate_splits_load(rng, extracted_at=night(3), engine="futures")
    for day_offset in LISTING_NIGHTS:
        rows += _generate_splits_load(
            rng, extracted_at=night(day_offset, rng.choice([0, 5]))
        )
    return [*rows, split("HOT", 2, 1, 4, extracted_at=rows[-1]["extracted_at"])]


def _generate_malformed_bodies(feed: Feed, rows: list[dict]) -> list[str]:
    valid_body = make_response_body(feed, rows)
    date_field, int_field = (
        next(field.name for field in feed.fields if field.type_name in types)
        for types in (["date"], ["int", "bigint"])
    )
    return [
        valid_body[:-9],
        valid_body + " trailing",
        "<html>Bad gateway</html>",
        json.dumps({"other": {"columns": [], "data": []}}),
        json.dumps({feed.block: {"columns": feed.source_names}}),
        make_response_body(feed, rows, [name.swapcase() for name in feed.source_names]),
        make_response_body(feed, [rows[0] | {date_field: "2026-02-30"}]),
        make_response_body(feed, [rows[0] | {date_field: ""}]),
        make_response_body(feed, [rows[0] | {int_field: "3"}]),
    ]


def _generate_load_pages(
    rng: Random, feed: Feed, day_offset: int, rows: list[dict], **load_fields
) -> list[dict]:
    shuffled_columns = rng.sample([*feed.source_names, "EXTRA"], len(feed.fields) + 1)
    bodies = [
        make_response_body(feed, rows[:7]),
        make_response_body(feed, rows[7:], shuffled_columns),
        make_response_body(feed, []),
    ]
    return [page(feed, day_offset, body, **load_fields) for body in bodies]


def _generate_history_pages(rng: Random) -> list[dict]:
    pages = [
        page(HISTORY, day_offset, [make_trade("AAA", day_offset, 4.0)])
        for day_offset in (22, 24, 26)
    ]
    pages += [page(HISTORY, 23, []), page(HISTORY, 24, [], extracted_at=night(25))]
    pages += _generate_load_pages(rng, HISTORY, 25, _generate_daily_trades(rng, 25))
    pages += _generate_load_pages(
        rng, HISTORY, 25, _generate_daily_trades(rng, 25), board="X/1 =%"
    )
    pages += _generate_load_pages(
        rng, HISTORY, 9, _generate_daily_trades(rng, 9), extracted_at=night(23)
    )
    for index, body in enumerate(
        _generate_malformed_bodies(HISTORY, _generate_daily_trades(rng, 26))
    ):
        page_kwargs = {
            "on": 26 + index % 3,
            "extracted_at": night(26 + index % 3, 1 + index),
        }
        pages.append(page(HISTORY, content=body, **page_kwargs))
        pages.append(page(HISTORY, content=[make_trade("HOT", 26, 2.0)], **page_kwargs))
    return pages


def _generate_reference_pages(rng: Random) -> list[dict]:
    pages = [
        page(
            LISTING,
            day_offset,
            [make_listing("AAA", day_offset), make_listing("NEW", day_offset)],
        )
        for day_offset in (22, 23, 25, 27)
    ]
    pages += [
        page(SPLITS, day_offset, [split("AAA", 3, 1, 2)]) for day_offset in (22, 23, 24)
    ]
    pages += _generate_load_pages(rng, LISTING, 24, _generate_listing_load(rng, 24))
    pages += _generate_load_pages(
        rng, LISTING, 28, _generate_listing_load(rng, 28), board="X/1 =%"
    )
    pages += _generate_load_pages(rng, SPLITS, 25, _generate_splits_load(rng))
    pages += [page(LISTING, 30, []), page(SPLITS, 30, [])]
    for feed, rows in (
        (LISTING, [make_listing("AAA", 29)]),
        (SPLITS, [split("AAA", 3, 1, 2)]),
    ):
        for minute, body in enumerate(_generate_malformed_bodies(feed, rows)):
            pages.append(page(feed, 29, body, extracted_at=night(29, minute)))
            pages.append(page(feed, 29, rows, extracted_at=night(29, minute)))
    return pages


def _details(rng: Random) -> list[dict]:
    def make_row(ticker: str | None) -> dict:
        return {
            "secid": ticker,
            "isin": _sample_with_outliers(rng, f"XX-{ticker}", None),
            "lotsize": rng.choice([1, 10, None]),
            "issuer": rng.choice(["One", "Other"]),
            "extracted_at": night(21),
        }

    return (
        _generate_rows_per_ticker(rng, make_row)
        + _generate_rows_per_ticker(rng, make_row)[::3]
    )


def _generate_security(rng: Random) -> dict:
    return {
        "exchange": _sample_with_outliers(rng, "MOEX", None, "moex"),
        "sec_id": rng.choice([*TICKERS, "UNPRICED", *["HOT"] * 6]),
    }


def _generate_lots(rng: Random) -> list[dict]:
    def make_row() -> dict:
        day_offset = rng.randrange(-75, 25)
        quantity = _sample_with_outliers(rng, rng.randrange(500), None, -5)
        return (
            make_lot(rng.choice([1, rng.randrange(30)]), None, day_offset, quantity)
            | _generate_security(rng)
            | {
                "open_date": _sample_with_outliers(
                    rng, day(day_offset), None, day(21), day(-70)
                )
            }
        )

    return [make_row() for _ in range(400)]


def _generate_views(rng: Random) -> list[dict]:
    rows = []
    for view_id in range(200):
        offset = timedelta(microseconds=rng.choice([-1, 0, 1, rng.randrange(10**12)]))
        viewed_at = _sample_with_outliers(
            rng, night(rng.choice(LISTING_NIGHTS)) + offset, None
        )
        view = {"view_id": view_id, "viewed_at": viewed_at, **_generate_security(rng)}
        rows += [view] * _sample_with_outliers(rng, 1, 3)
    return rows
