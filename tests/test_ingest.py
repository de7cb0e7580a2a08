from closebook.plans import nightly_loads
from closebook.plans.compaction import compact_history, monthly_history_table
from closebook.plans.ingest import ingest, ingest_history
from closebook.plans.outcomes import Outcome
from closebook.sources.feeds import HISTORY, LISTING, SPLITS
from closebook.sources.inputs import Inputs
from tests.awkward_inputs import generate_edge_case_tables
from tests.builders import (
    list_data_files,
    day,
    make_input_df,
    make_listing,
    night,
    page,
    split,
    make_trade,
    write_inputs,
)
from tests.comparison import assert_same_rows, collect_rows

# Fake error page returned instead of a valid API response.
ERROR_PAGE = "<html>Bad gateway</html>"


def test_date_range_is_inclusive_and_rerun_overwrites_only_its_partition(
    spark, warehouse
):
    initial_pages = [
        page(HISTORY, d, [make_trade("A", d, 1.0), make_trade("B", d, 1.0)])
        for d in (1, 2, 3, 4)
    ]
    run = ingest_history(
        warehouse, make_input_df(spark, "history_pages", initial_pages), day(2), day(3)
    )
    assert run.outcome is Outcome.SUCCESS
    day_two_partition = f"{run.raw.path}/market=shares/board=TQBR/dt={day(2)}"
    files_before = list_data_files(day_two_partition)

    rerun_pages = [
        page(HISTORY, d, [make_trade("C", d, 2.0)], extracted_at=night(9))
        for d in (2, 3)
    ]
    ingest_history(
        warehouse, make_input_df(spark, "history_pages", rerun_pages), day(3)
    )
    assert collect_rows(run.raw.read(), "dt", "secid") == [
        (day(2), "A"),
        (day(2), "B"),
        (day(3), "C"),
    ]
    assert files_before and list_data_files(day_two_partition) == files_before


def test_non_trading_day_is_skipped(spark, warehouse):
    pages_df = make_input_df(spark, "history_pages", [page(HISTORY, 1, [])])
    run = ingest_history(warehouse, pages_df, day(1))
    assert run.outcome is Outcome.SKIPPED
    assert run.raw.read().isEmpty()


def test_failed_reload_is_reported_and_preserves_existing_listing(spark, warehouse):
    def reload_listing(day_num: int, rows: list[dict]):
        pages_df = make_input_df(
            spark, "reference_pages", [page(LISTING, day_num, rows)]
        )
        return ingest(warehouse, pages_df, LISTING).outcome

    assert reload_listing(1, [make_listing("A", 1)]) is Outcome.SUCCESS
    assert reload_listing(2, []) is Outcome.FAILED
    assert collect_rows(warehouse.raw(LISTING).read(), "secid", "extracted_at") == [
        ("A", night(1))
    ]
    report_df = warehouse.report("listing_failed_loads").read()
    assert collect_rows(report_df, "extracted_at", "failure") == [
        (night(2), "the answer has no rows")
    ]


def test_older_load_does_not_overwrite_newer_load(spark, warehouse):
    raw_table = warehouse.raw(LISTING)
    boards = ("", "007", "TQBR")
    for ticker, day_num in (("NEW", 2), ("OLD", 1), ("NEW", 2)):
        rows = [make_listing(ticker, day_num, board=board) for board in boards]
        raw_table.load(make_input_df(spark, "board_listing", rows))
        assert collect_rows(raw_table.read(), "board", "secid") == [
            (board, "NEW") for board in boards
        ]


def test_nightly_load_is_idempotent_and_signals_only_on_success(
    spark, warehouse, tmp_path
):
    folder = write_inputs(
        tmp_path,
        history_pages=[page(HISTORY, d, [make_trade("A", d, 1.0)]) for d in (1, 2)],
        reference_pages=[
            *(page(LISTING, d, [make_listing("A", d)]) for d in (1, 2)),
            page(SPLITS, 1, [split("A", 1, 1, 2)]),
            page(SPLITS, 2, ERROR_PAGE),
        ],
    )
    for day_num in (1, 1, 2):
        nightly_loads.load_and_evaluate_gate(
            warehouse, Inputs(spark, folder), day(day_num)
        )

    assert collect_rows(nightly_loads.gate_decisions_table(warehouse).read()) == [
        (day(1), "green", "green", "build", day(-5)),
        (day(2), "green", "failed", "fail", None),
    ]
    assert collect_rows(nightly_loads.history_status_table(warehouse).read(), "dt") == [
        (day(1),),
        (day(2),),
    ]
    signals_df = nightly_loads.dimension_signals_table(warehouse).read()
    assert collect_rows(signals_df) == [(day(2), night(1)), (day(3), None)]
    assert collect_rows(warehouse.raw(LISTING).read(), "extracted_at") == [(night(2),)]
    assert collect_rows(warehouse.raw(SPLITS).read(), "extracted_at") == [(night(1),)]


def test_compaction_preserves_rows_and_reduces_file_count(spark, warehouse):
    daily_table = warehouse.raw(HISTORY)
    daily_table.load(
        make_input_df(
            spark, "trade_history", generate_edge_case_tables()["trade_history"]
        )
    )
    daily_files = list_data_files(daily_table.path)

    monthly_stats = compact_history(warehouse).collect()
    assert_same_rows(
        monthly_history_table(warehouse).read().drop("month_start"), daily_table.read()
    )
    assert list_data_files(daily_table.path) == daily_files
    assert sum(month.files_before for month in monthly_stats) == len(daily_files)
    assert sum(month.row_count for month in monthly_stats) == daily_table.read().count()
    assert {month.files_after for month in monthly_stats} == {1}

    largest_month = max(
        compact_history(warehouse, 20_000).collect(), key=lambda month: month.days
    )
    assert 1 < largest_month.files_after < largest_month.files_before


def test_compaction_writes_files_without_sorting(spark, warehouse):
    trades = [
        make_trade("A", d, 1.0, board=board)
        for d in (1, 2)
        for board in ("TQBR", "XODD")
    ]
    warehouse.raw(HISTORY).load(make_input_df(spark, "trade_history", trades))
    original_conf = spark.conf.getAll
    assert collect_rows(compact_history(warehouse), "files_before", "files_after") == [
        (2, 1),
        (2, 1),
    ]
    assert spark.conf.getAll == original_conf

    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(10)
    )
    plans = [
        executions.apply(n).physicalPlanDescription() for n in range(executions.size())
    ]
    target_path = monthly_history_table(warehouse).path
    [write_plan] = [
        plan for plan in plans if "WriteFiles" in plan and target_path in plan
    ]
    assert "Sort" not in write_plan
