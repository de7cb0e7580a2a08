"""Test that streams match their SQL equivalents regardless of arrival order, batching and restarts."""

import os
from dataclasses import replace
from functools import cache
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from closebook.models.security_dim import VERSION_COLUMNS
from closebook.models.views import ModelViews
from closebook.sources.feeds import HISTORY
from closebook.sources.inputs import Inputs
from closebook.sql_twins import get_sql_equivalent
from closebook.streaming import summaries
from closebook.streaming.ingest import ingest_pages, load_reports_table
from closebook.streaming.marts import (
    quarantined_prices_table,
    track_listing,
    upsert_prices,
)
from closebook.streaming.sinks import run_available_now
from tests.awkward_inputs import generate_edge_case_tables
from tests.builders import (
    add_file,
    list_data_files,
    day,
    make_df,
    make_input_df,
    night,
    page,
    staged_splits,
    make_trade,
    write_inputs,
)
from tests.comparison import assert_same_rows, collect_rows, run_in_duckdb

TABLES = generate_edge_case_tables()


@pytest.fixture(scope="module")
def everything(spark, tmp_path_factory) -> ModelViews:
    """Return model views over the complete inputs, after all rows have arrived."""
    return ModelViews(
        spark, write_inputs(tmp_path_factory.mktemp("everything"), **TABLES)
    )


@pytest.fixture
def stated(everything):
    return lambda query: run_in_duckdb(
        get_sql_equivalent(query), everything.inputs.folder
    )


@pytest.fixture
def arriving(spark, tmp_path) -> Inputs:
    return Inputs(spark, write_inputs(tmp_path / "arriving"))


def split_into_two_batches(table: str, *group_columns: str) -> list[list[dict]]:
    """Randomly split a table into two batches, keeping rows with equal `group_columns` together."""
    rng, batches = Random(3), [[], []]
    get_batch = cache(lambda _group_key: rng.choice(batches))
    for index, row in enumerate(TABLES[table]):
        get_batch(tuple(map(row.get, group_columns)) or index).append(row)
    return batches


def delete_last_commit(warehouse) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's writes and its commit."""
    (commits_dir,) = Path(warehouse.root).glob("streams/*/checkpoint/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def stream_with_batch_replay(
    warehouse, inputs: Inputs, writer, **batches_by_table: list[list[dict]]
) -> None:
    """Stream two batches per table, simulating a crash in between so the first is replayed."""
    for batch_index in (0, 1):
        for table, batches in batches_by_table.items():
            add_file(Path(inputs.folder), table, batches[batch_index])
        run_available_now(writer)
        if batch_index == 0:
            delete_last_commit(warehouse)


def test_out_of_order_pages_produce_expected_raw_history(warehouse, arriving, stated):
    writer = ingest_pages(warehouse, arriving.read_stream("history_pages"))
    stream_with_batch_replay(
        warehouse,
        arriving,
        writer,
        history_pages=split_into_two_batches("history_pages"),
    )
    assert_same_rows(warehouse.raw(HISTORY).read(), stated("history_ingest"))


def test_late_malformed_page_rolls_back_already_written_load(warehouse, arriving):
    reload_kwargs = {"extracted_at": night(5)}
    valid_pages = [
        page(HISTORY, 1, [make_trade("FIRST", 1, 1.0)]),
        page(HISTORY, 1, [make_trade("RELOADED", 1, 1.0)], **reload_kwargs),
        page(HISTORY, 2, [make_trade("ONLY", 2, 1.0)]),
    ]
    # Synthetic responses with truncated JSON.
    malformed_pages = [
        page(HISTORY, 1, '{"history": {', **reload_kwargs),
        page(HISTORY, 2, '{"history": {'),
    ]
    writer = ingest_pages(warehouse, arriving.read_stream("history_pages"))
    stream_with_batch_replay(
        warehouse, arriving, writer, history_pages=[valid_pages, malformed_pages]
    )

    assert collect_rows(warehouse.raw(HISTORY).read(), "secid") == [("FIRST",)]
    assert collect_rows(pq.read_table(warehouse.raw(HISTORY).path), "secid") == [
        ("FIRST",)
    ]
    failed_loads_df = load_reports_table(warehouse).read().filter("failure IS NOT NULL")
    assert collect_rows(failed_loads_df, "dt", "extracted_at") == [
        (day(1), night(5)),
        (day(2), night(2)),
    ]


def test_rows_from_another_loader_are_replaced_only_by_newer_valid_load(
    spark, warehouse, arriving
):
    raw_table = warehouse.raw(HISTORY)
    reload_kwargs = {"extracted_at": night(9)}
    existing_trades = [
        make_trade("STORED", day_num, 1.0, extracted_at=night(7))
        for day_num in range(1, 7)
    ]
    raw_table.load(make_input_df(spark, "trade_history", existing_trades))
    writer = ingest_pages(warehouse, arriving.read_stream("history_pages"))

    def ingest_and_get_tickers(*pages: dict) -> list[str]:
        add_file(Path(arriving.folder), "history_pages", pages)
        run_available_now(writer)
        delete_last_commit(warehouse)
        run_available_now(writer)
        return [
            ticker
            for _, ticker in collect_rows(
                pq.read_table(raw_table.path), "tradedate", "secid"
            )
        ]

    # Synthetic error response.
    error_body = "<html>Bad gateway</html>"
    assert ingest_and_get_tickers(
        page(HISTORY, 1, [], **reload_kwargs),
        page(HISTORY, 2, error_body, **reload_kwargs),
        page(HISTORY, 3, [make_trade("OLDER", 3, 1.0)]),
        page(HISTORY, 4, [make_trade("PART", 4, 1.0)], extracted_at=night(7)),
        *(
            page(HISTORY, day_num, [make_trade("LATER", day_num, 1.0)], **reload_kwargs)
            for day_num in (5, 6)
        ),
    ) == [*["STORED"] * 4, "LATER", "LATER"]

    raw_table.load(
        make_input_df(
            spark,
            "trade_history",
            [make_trade("LATEST", 6, 1.0, extracted_at=night(10))],
        )
    )
    error_pages = [
        page(HISTORY, day_num, error_body, **reload_kwargs) for day_num in (5, 6)
    ]
    assert ingest_and_get_tickers(*error_pages) == [*["STORED"] * 5, "LATEST"]


def test_upsert_writes_only_batch_keys_and_ring_buffer_stays_bounded(spark, warehouse):
    summary = replace(summaries.ARRIVED_LOADS, slots=3)
    expected = {}
    schema = "feed string, day date, extracted_at timestamp, row_count bigint"
    for batch_id, days in enumerate([range(50), [1], [1, 2], [3], [], [1], [4], [2]]):
        files_before = list_data_files(warehouse.root)
        batch_df = make_df(
            spark,
            schema,
            [("history", day(day_num), night(1), batch_id) for day_num in days],
        )
        summary.upsert(warehouse, batch_df.repartition(4), batch_id)
        expected |= {day(day_num): batch_id for day_num in days}
        assert (
            dict(collect_rows(summary.read(warehouse), "day", "row_count")) == expected
        )
        if batch_id % 3 and days:
            (new_file,) = list_data_files(warehouse.root) - files_before
            assert pq.ParquetFile(new_file).metadata.num_rows == len(days)
    assert len(list_data_files(warehouse.root)) == 4


def test_backlog_processed_in_small_batches_loses_no_rows(warehouse, arriving, stated):
    for batch in split_into_two_batches("trade_history"):
        add_file(Path(arriving.folder), "trade_history", batch)
    run_available_now(
        summaries.track_last_prices(warehouse, arriving.read_stream("trade_history", 1))
    )
    assert (
        len(list(Path(warehouse.root).glob("streams/*/checkpoint/commits/[0-9]*"))) == 3
    )
    assert_same_rows(summaries.LAST_PRICES.read(warehouse), stated("stream_last_price"))


def test_out_of_order_loads_produce_expected_price_fact(
    warehouse, arriving, everything, stated
):
    history_stream = arriving.read_stream("trade_history")
    writer = upsert_prices(
        warehouse, history_stream, everything.splits, lambda: everything.last_run_at
    )
    load_batches = split_into_two_batches("trade_history", "dt", "extracted_at")
    stream_with_batch_replay(warehouse, arriving, writer, trade_history=load_batches)
    assert_same_rows(warehouse.fact.read(), stated("stream_price_fact_upsert"))
    null_key_df = everything.history.filter("board = 'TQBR' AND sec_id IS NULL")
    assert (
        quarantined_prices_table(warehouse).read().filter("reason = 'null_key'").count()
        == null_key_df.count()
    )


def test_older_load_only_inserts_missing_rows_and_leaves_other_partitions_untouched(
    spark, warehouse, arriving
):
    history_stream = arriving.read_stream("trade_history")
    input_dir = Path(arriving.folder)
    writer = upsert_prices(
        warehouse, history_stream, staged_splits(spark), lambda: night(9)
    )
    add_file(
        input_dir,
        "trade_history",
        [make_trade("A", day_num, 2.0, extracted_at=night(5)) for day_num in (1, 2)],
    )
    run_available_now(writer)
    day_two_partition = f"{warehouse.fact.current().path}/trade_date={day(2)}"
    files_before = list_data_files(day_two_partition)

    add_file(
        input_dir,
        "trade_history",
        [make_trade(ticker, 1, 1.0) for ticker in ("A", "B", None)],
    )
    run_available_now(writer)
    assert collect_rows(
        warehouse.fact.read(), "trade_date", "sec_id", "close_price"
    ) == [
        (day(1), "A", 2.0),
        (day(1), "B", 1.0),
        (day(2), "A", 2.0),
    ]
    assert files_before and list_data_files(day_two_partition) == files_before
    assert collect_rows(quarantined_prices_table(warehouse).read(), "reason") == [
        ("null_key",)
    ]


def test_batched_listing_loads_produce_expected_versions(warehouse, arriving, stated):
    batches = [
        [
            row
            for row in TABLES["board_listing"]
            if (row["extracted_at"] > night(5)) == is_later
        ]
        for is_later in (False, True)
    ]
    writer = track_listing(
        warehouse, arriving.read_stream("board_listing"), lambda: night(30)
    )
    stream_with_batch_replay(warehouse, arriving, writer, board_listing=batches)
    versions_df = warehouse.dimension.read().select(*VERSION_COLUMNS)
    assert_same_rows(versions_df, stated("stream_listing_versions"))


def test_loads_are_paired_regardless_of_arrival_order(warehouse, arriving, stated):
    tables = ("trade_history", "split_events")
    writer = summaries.track_nightly_load_pairs(
        warehouse, *map(arriving.read_stream, tables)
    )
    stream_with_batch_replay(
        warehouse,
        arriving,
        writer,
        **{table: split_into_two_batches(table) for table in tables},
    )
    assert_same_rows(
        summaries.NIGHT_PAIRS.read(warehouse), stated("stream_night_pairing")
    )


@pytest.mark.parametrize(
    ("track", "summary", "query"),
    [
        (summaries.track_last_prices, summaries.LAST_PRICES, "stream_last_price"),
        (summaries.track_load_quality, summaries.LOAD_QUALITY, "stream_load_quality"),
    ],
    ids=["last_prices", "load_quality"],
)
def test_history_summaries_recover_after_restart(
    warehouse, arriving, stated, track, summary, query
):
    writer = track(warehouse, arriving.read_stream("trade_history"))
    stream_with_batch_replay(
        warehouse,
        arriving,
        writer,
        trade_history=split_into_two_batches("trade_history"),
    )
    assert_same_rows(summary.read(warehouse), stated(query))


def test_restored_file_with_old_modification_time_is_processed(warehouse, arriving):
    writer = summaries.track_last_prices(
        warehouse, arriving.read_stream("trade_history")
    )
    run_available_now(writer)
    os.utime(
        add_file(Path(arriving.folder), "trade_history", [make_trade("A", 1, 2.0)]),
        (1e9, 1e9),
    )
    run_available_now(writer)
    assert collect_rows(summaries.LAST_PRICES.read(warehouse), "sec_id") == [("A",)]


def test_each_lot_is_valued_exactly_once(warehouse, arriving, everything, stated):
    lots_stream = arriving.read_stream("portfolio_lots")
    sample_lots_df = everything.inputs.read("portfolio_lots")
    writer = summaries.track_portfolio_values(
        warehouse, lots_stream, everything.fact, sample_lots_df
    )
    stream_with_batch_replay(
        warehouse,
        arriving,
        writer,
        portfolio_lots=split_into_two_batches("portfolio_lots"),
    )
    assert_same_rows(
        summaries.PORTFOLIO_VALUES.read(warehouse), stated("stream_portfolio_value")
    )
