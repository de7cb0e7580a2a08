"""Tests for consecutive nightly runs: reports, signals and the exports consumed by the site."""

from pathlib import Path

import pyarrow as pa
import pytest

from closebook.conventions import Venue
from closebook.models.price_fact import find_changed_rows
from closebook.operators.merge import with_merge_action
from closebook.operators.metering import collect_metrics
from closebook.plans import exports
from closebook.plans.dimension import build_dimension
from closebook.plans.end_to_end import add_exchange
from closebook.plans.fact import FactJob
from closebook.plans.night import night_checks_table, night_reports_table, run_nights
from closebook.plans.nightly_loads import dimension_signals_table, load_reference
from closebook.plans.outcomes import Outcome
from closebook.plans.queries import stored_warehouse_acceptance, warehouse_night_run
from closebook.sources.feeds import HISTORY, LISTING, SPLITS
from closebook.sources.inputs import Inputs
from closebook.sources.raw import RawTable
from tests.builders import (
    add_file,
    day,
    make_listing,
    night,
    page,
    split,
    staged_history,
    staged_listing,
    staged_splits,
    make_trade,
    write_inputs,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.night_replay import NightReplay

SAMPLE_SPLIT = split("A", 2, 1, 10)
FACT_COLUMNS = "price_key", "currency", "close_price", "split_cum_factor"


def build_reference_pages(day_num: int, tickers: str = "AB") -> list[dict]:
    return [
        page(LISTING, day_num, [make_listing(t, day_num) for t in tickers]),
        page(SPLITS, day_num, [SAMPLE_SPLIT]),
    ]


@pytest.fixture
def job(spark, warehouse):
    def make_job(*trades: dict, splits=()) -> FactJob:
        history = staged_history(spark, trades)
        return FactJob.from_loads(
            warehouse, history, staged_splits(spark, splits), night(20)
        )

    return make_job


def test_reports_step_statuses_for_successful_held_skipped_and_failed_runs(
    spark, tmp_path
):
    mixed_currency_trades = [
        make_trade("A", 3, 2.0),
        make_trade("B", 3, 3.0, currencyid="USD"),
    ]
    folder = write_inputs(
        tmp_path,
        trade_history=[make_trade("A", 1, 100.0)],
        board_listing=[make_listing("A", 1)],
        split_events=[SAMPLE_SPLIT],
        history_pages=[
            page(HISTORY, 2, [make_trade("A", 2, 10.0), make_trade("B", 2, None)]),
            page(HISTORY, 3, mixed_currency_trades),
            page(HISTORY, 4, []),
            page(
                HISTORY,
                3,
                [make_trade("A", 3, 2.0), make_trade("B", 3, 4.0)],
                extracted_at=night(4),
            ),
            page(HISTORY, 5, [make_trade("A", 5, 1000.0)] * 2),
            page(HISTORY, 6, [make_trade("A", 6, 5.0)]),
            page(HISTORY, 0, [make_trade("A", 0, 7.0)], extracted_at=night(9)),
        ],
        reference_pages=[row for d in (2, 3, 4, 6) for row in build_reference_pages(d)],
    )
    released = ("green", "released")
    held = ("red", "held")
    not_run = ("not_run", "not_run", None)
    reports_df = warehouse_night_run(spark, folder)
    fact_cols = (
        "decision",
        "fact_status",
        "price_export",
        "price_export_rows",
        "close_sum",
    )
    assert collect_rows(reports_df, "trade_date", "history_status", *fact_cols) == [
        (day(0), "missing", "fail", *not_run, 100),
        (day(2), "green", "build", *released, 2, 110),
        (day(3), "green", "build", *held, 2, 115),
        (day(4), "skipped", "skip", *not_run, 115),
        (day(5), "red", "fail", *not_run, 115),
        (day(6), "green", "build", *released, 4, 1121),
    ]
    dimension_cols = (
        "dimension_status",
        "security_export",
        "security_export_rows",
        "versions",
    )
    assert collect_rows(
        reports_df, "trade_date", *dimension_cols, "fact_rows", "factor_sum"
    ) == [
        (day(0), *not_run, 1, 1, 1),
        (day(2), *released, 2, 2, 3, 12),
        *((day(d), *released, 2, 2, 5, 23) for d in (3, 4)),
        (day(5), *not_run, 2, 5, 23),
        (day(6), *released, 2, 2, 7, 43),
    ]


def test_nightly_runs_on_sample_data_match_sql_replay(spark, sample_data):
    folder = sample_data / "sf0.001"
    reports_df = warehouse_night_run(spark, str(folder))
    expected = [
        dict(zip(reports_df.columns, row)) for row in NightReplay(folder).reports()
    ]
    assert_same_rows(reports_df, pa.Table.from_pylist(expected))


def test_empty_warehouse_passes_acceptance_checks(spark, tmp_path):
    criteria_df = stored_warehouse_acceptance(spark, write_inputs(tmp_path))
    assert collect_rows(criteria_df.drop("criterion")) == [(0, 0, True, None, None)] * 7


def test_each_nightly_run_reads_only_newly_landed_rows(
    spark, warehouse, tmp_path, monkeypatch
):
    tickers_by_day = {2: "A", 3: "ABC"}
    history = [
        page(HISTORY, d, [make_trade(t, d, 1.0) for t in tickers_by_day[d]])
        for d in tickers_by_day
    ]
    inputs = Inputs(spark, write_inputs(tmp_path / "in", history_pages=history))
    original_load, rows_read = RawTable.load, []

    def load_with_metrics(table, rows):
        if table.feed is HISTORY:
            rows_read.append(collect_metrics(spark, rows.collect).total("rows_read"))
        return original_load(table, rows)

    monkeypatch.setattr(RawTable, "load", load_with_metrics)
    run_nights(warehouse, inputs, day(2), day(3))
    assert rows_read == [1, 3]
    assert warehouse.raw(HISTORY).read().count() == 4


def test_pending_changes_before_merge_window_carry_over_without_shuffle(
    spark, job, warehouse
):
    job(
        *(make_trade(f"T{n}", 1, 1.0) for n in range(50)), make_trade("A", 9, 1.0)
    ).write()
    inserted_df = with_merge_action(warehouse.fact.read(), "inserted")
    pending_df = find_changed_rows(inserted_df)
    result_df = find_changed_rows(
        inserted_df.filter(inserted_df.trade_date == day(9)), pending_df
    )
    assert collect_metrics(spark, result_df.collect).total("rows_shuffled") < 10
    assert (
        collect_rows(result_df)
        == collect_rows(pending_df)
        == collect_rows(find_changed_rows(inserted_df.limit(0), pending_df))
    )


def test_rerun_completes_interrupted_date_range(
    spark, warehouse, tmp_path, monkeypatch
):
    history = [page(HISTORY, d, [make_trade("A", d, 1.0)]) for d in (2, 3)]
    folder = write_inputs(
        tmp_path / "in",
        history_pages=history,
        reference_pages=build_reference_pages(2, "A") + build_reference_pages(3),
    )

    def raise_interrupted_error(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            "closebook.sources.tables.PartitionedTable._publish",
            raise_interrupted_error,
        )
        run_nights(warehouse, Inputs(spark, folder), day(2), day(3))
    assert collect_rows(warehouse.dimension.read(), "sec_id") == [("A",), ("B",)]

    assert (
        run_nights(warehouse, Inputs(spark, folder), day(2), day(3)) is Outcome.SUCCESS
    )
    reports_df = night_reports_table(warehouse).read()
    assert collect_rows(reports_df, "fact_rows", "versions", "price_export_rows") == [
        (1, 1, 1),
        (2, 2, 1),
    ]
    checks_df = (
        night_checks_table(warehouse)
        .read()
        .filter("check_name = 'check_fact_has_security'")
    )
    assert collect_rows(checks_df, "trade_date", "status") == [
        (day(2), "pass"),
        (day(3), "pass"),
    ]


@pytest.mark.parametrize(
    ("retried", "status"), [([split("A", 2, 0, 1)], "red"), ([], "failed")]
)
def test_failed_reference_retry_clears_dimension_signal(
    spark, warehouse, tmp_path, retried, status
):
    inputs = Inputs(
        spark, write_inputs(tmp_path / "in", reference_pages=build_reference_pages(2))
    )
    load_reference(warehouse, inputs, day(3))
    assert collect_rows(dimension_signals_table(warehouse).read()) == [
        (day(3), night(2))
    ]

    def retry_with_splits(splits: list[dict], minute: int) -> tuple:
        retry_page = page(SPLITS, 2, splits, extracted_at=night(2, minute))
        add_file(Path(inputs.folder), "reference_pages", [retry_page])
        run_nights(warehouse, inputs, day(2))
        [(_, listing_at)] = collect_rows(dimension_signals_table(warehouse).read())
        reference_status = (
            night_reports_table(warehouse).read().first().reference_status
        )
        return reference_status, listing_at, warehouse.dimension.exists()

    assert retry_with_splits(retried, 5) == (status, None, False)
    assert retry_with_splits([SAMPLE_SPLIT], 10) == ("green", night(2), True)


def test_published_exports_keep_site_replica_in_sync_with_fact(job, warehouse):
    job(make_trade("A", 1, 1.0), make_trade("B", 1, 1.0)).write()
    replica = {
        row[0]: row for row in collect_rows(warehouse.fact.read(), *FACT_COLUMNS)
    }

    def export_and_sync(day_num: int, *trades: dict) -> int | None:
        exports.merge_and_export(job(*trades), day(day_num))
        export = exports.price_changes_table(warehouse, day(day_num))
        if not exports.is_published(export):
            return None
        replica.update(
            {row[0]: row for row in collect_rows(export.read(), *FACT_COLUMNS)}
        )
        assert sorted(replica.values()) == collect_rows(
            warehouse.fact.read(), *FACT_COLUMNS
        )
        return export.read().count()

    invalid_batch = [
        make_trade("B", 1, 9.0),
        make_trade("A", 2, 2.0),
        make_trade("B", 2, 2.0, currencyid="USD"),
    ]
    assert export_and_sync(2, *invalid_batch) is None
    # B's day 1 price reverts to the value the site already has, so it is not one of the three exported rows.
    assert (
        export_and_sync(
            3, make_trade("B", 1, 1.0), make_trade("B", 2, 2.0), make_trade("A", 3, 3.0)
        )
        == 3
    )
    assert export_and_sync(4, make_trade("A", 1, 5.0), make_trade("A", 3, 4.0)) == 2
    assert export_and_sync(4, make_trade("A", 1, 1.0)) == 2
    assert export_and_sync(3) == 3
    assert exports.list_exported_days(warehouse) == [day(2), day(3), day(4), day(3)]


def test_price_without_matching_security_blocks_export(spark, job, warehouse):
    build_dimension(warehouse, staged_listing(spark, [make_listing("A", 1)]), night(1))
    run = exports.merge_and_export(
        job(make_trade("A", 1, 1.0), make_trade("B", 1, 1.0)), day(1)
    )
    assert run.outcome is Outcome.FAILED
    assert not exports.is_published(exports.price_changes_table(warehouse, day(1)))


def test_loading_one_exchange_leaves_the_other_unchanged(spark, job, warehouse):
    venue = Venue("OTHER", "XODD")
    other_board = {"board": "XODD"}
    trades = [
        make_trade("A", d, 1.0, **overrides)
        for d in (1, 20)
        for overrides in ({}, other_board)
    ]
    listing = staged_listing(
        spark, [make_listing("A", 5), make_listing("A", 1, **other_board)]
    )
    job(*trades, splits=[SAMPLE_SPLIT]).write()
    build_dimension(warehouse, listing, night(5))

    def collect_mart_rows(exchange: str) -> list:
        marts = warehouse.fact.read(), warehouse.dimension.read().drop("updated_at")
        return [collect_rows(mart.filter(mart.exchange == exchange)) for mart in marts]

    moex_rows = collect_mart_rows("MOEX")
    for _ in range(2):
        assert (
            add_exchange(job(*trades, splits=[SAMPLE_SPLIT]), listing, venue)
            is Outcome.SUCCESS
        )
    other_rows = collect_mart_rows("OTHER")
    assert collect_mart_rows("MOEX") == moex_rows and list(map(len, other_rows)) == [
        2,
        1,
    ]

    assert (
        job(make_trade("A", 21, 2.0), splits=[SAMPLE_SPLIT]).build().outcome
        is Outcome.SUCCESS
    )
    renamed_listing = staged_listing(spark, [make_listing("A", 6, shortname="New")])
    assert build_dimension(warehouse, renamed_listing, night(6)) is Outcome.SUCCESS
    assert (
        collect_mart_rows("OTHER") == other_rows
        and collect_mart_rows("MOEX") != moex_rows
    )
