from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from closebook.conventions import OPEN_START_DATE
from closebook.models.price_fact import PRICE_FACT, build_price_fact, filter_since
from closebook.plans.exports import (
    is_published,
    merge_and_export,
    price_changes_table,
    run_and_export,
    run_for_next_export,
)
from closebook.plans.fact import FactJob
from closebook.plans.outcomes import Outcome
from closebook.plans.queries import build_cost_report
from closebook.quality.checks import stale_factors
from closebook.quality.suites import STALE_FACTORS, WITHDRAWN_FACTORS
from closebook.sources.feeds import HISTORY, SPLITS
from closebook.sources.schemas import SchemaMismatchError
from tests.builders import (
    list_data_files,
    day,
    make_input_df,
    night,
    split,
    staged_history,
    staged_splits,
    make_trade,
    write_inputs,
)
from tests.comparison import assert_same_rows, collect_rows

DAYS = (1, 2, 3, 4, 10)
TRADES = [
    make_trade(ticker, day_num, 10.0 * day_num) for ticker in "AB" for day_num in DAYS
]


@pytest.fixture
def job(spark, warehouse):
    def make_job(trades, splits=(), run_at=night(20)) -> FactJob:
        history_df = staged_history(spark, trades)
        return FactJob.from_loads(
            warehouse, history_df, staged_splits(spark, splits), run_at
        )

    return make_job


def build_full_price_fact(job: FactJob):
    return build_price_fact(job.read_history(None), job.splits, job.run_at)


def track_rewritten_partitions(action, warehouse) -> tuple[object, set[str]]:
    """Run the action and return its result and the fact partitions whose files changed."""
    files_before = list_data_files(warehouse.fact.path)
    result = action()
    changed_files = files_before ^ list_data_files(warehouse.fact.path)
    return result, {
        file.parent.name for file in changed_files if "_splits" not in file.parts
    }


def get_partition_names(*days: int) -> set[str]:
    return {f"trade_date={day(day_num)}" for day_num in days}


def test_split_factor_applies_from_split_date_onward(spark):
    splits = [
        split("A", 2, 1, 10),
        split("A", 7, 3, 1),
        split("A", 11, 1, 2),
        split("C", 1, 1, 2),
    ]
    fact_df = build_price_fact(
        staged_history(spark, TRADES), staged_splits(spark, splits), night(10)
    )
    factors = [
        factor
        for *_, factor in collect_rows(
            fact_df, "sec_id", "trade_date", "split_cum_factor"
        )
    ]
    assert factors == [1, 10, 10, 10, 3.333333, 1, 1, 1, 1, 1]


def test_full_build_writes_prices_with_metadata_and_quarantines_invalid_rows(
    job, warehouse
):
    trades = [
        *[make_trade("A", 1, 5.0, closeprice=4.0)] * 2,
        make_trade("B", 1, None),
        make_trade("C", 1, 1.0),
        make_trade("C", 1, 2.0),
        make_trade(None, 1, 3.0),
        make_trade("D", 1, 3.0, board="XFND"),
    ]
    run = job(
        trades, [split("A", 1, 0, 2), split("B", 1, 1, 2), split("B", 1, 1, 3)]
    ).build()

    assert run.outcome is Outcome.SUCCESS
    fact_df = warehouse.fact.read()
    assert collect_rows(fact_df) == [
        (
            "MOEX|A|2026-03-01",
            "MOEX",
            day(1),
            "A",
            "TQBR",
            "RUB",
            5.0,
            1.0,
            night(1),
            night(20),
        ),
        (
            "MOEX|B|2026-03-01",
            "MOEX",
            day(1),
            "B",
            "TQBR",
            "RUB",
            None,
            1.0,
            night(1),
            night(20),
        ),
    ]
    assert all(field.metadata["comment"] for field in fact_df.schema)
    assert warehouse.fact.properties()["description"] == PRICE_FACT.description
    assert collect_rows(warehouse.quarantine(HISTORY).read(), "sec_id", "reason") == [
        (None, "null_key"),
        *[("C", "conflicting_key")] * 2,
    ]
    assert collect_rows(warehouse.quarantine(SPLITS).read(), "sec_id", "reason") == [
        ("A", "bad_quantity"),
        *[("B", "conflicting_key")] * 2,
    ]


def test_nightly_merge_upserts_seven_day_window_without_deleting_rows(job, warehouse):
    job([row for row in TRADES if row["dt"] < day(10)], run_at=night(4)).write()
    reloads = [
        make_trade("A", day_num, 99.0, extracted_at=night(10)) for day_num in (3, 4)
    ]
    run, rewritten_partitions = track_rewritten_partitions(
        lambda: merge_and_export(job(TRADES + reloads), day(10)), warehouse
    )

    assert rewritten_partitions == get_partition_names(4, 10)
    recent_df = filter_since(run.whole_fact(), day(3))
    assert collect_rows(
        recent_df, "trade_date", "sec_id", "merge_action", "updated_at", "close_price"
    ) == [
        (day(3), "A", "kept", night(4), 30.0),
        (day(3), "B", "kept", night(4), 30.0),
        (day(4), "A", "updated", night(20), 99.0),
        (day(4), "B", "kept", night(4), 40.0),
        (day(10), "A", "inserted", night(20), 100.0),
        (day(10), "B", "inserted", night(20), 100.0),
    ]
    assert_same_rows(
        warehouse.fact.read(), run.whole_fact().drop("merge_action", "previous")
    )

    export = price_changes_table(warehouse, day(10))
    assert is_published(export)
    assert collect_rows(export.read(), "sec_id", "change_kind", "previous_close") == [
        ("A", "changed", 40.0),
        ("A", "new", None),
        ("B", "new", None),
    ]


@pytest.mark.parametrize("next_night", [11, 13])
def test_repair_between_nightly_runs_is_included_in_next_export(
    job, warehouse, next_night
):
    def read_export(day_num: int) -> dict[str, tuple]:
        export = price_changes_table(warehouse, day(day_num))
        assert is_published(export)
        return {row[0]: row for row in collect_rows(export.read(), *export_columns)}

    export_columns = ("price_key", "close_price", "split_cum_factor")
    late_splits = [split("A", 3, 1, 10)]
    merge_and_export(job(TRADES), day(10))
    site_rows = read_export(10)
    assert (
        run_for_next_export(job(TRADES, late_splits), FactJob.repair).outcome
        is Outcome.SUCCESS
    )
    assert read_export(10) == site_rows

    merge_and_export(
        job([*TRADES, make_trade("A", next_night, 9.0)], late_splits), day(next_night)
    )
    site_rows |= read_export(next_night)
    assert sorted(site_rows.values()) == collect_rows(
        warehouse.fact.read(), *export_columns
    )


def test_rerun_after_interruption_preserves_exported_changes(
    job, warehouse, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    job([make_trade("A", 9, 1.0), make_trade("B", 9, 1.0)]).write()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("closebook.plans.fact.report_findings", interrupt)
        merge_and_export(
            job([make_trade("A", 9, 2.0), make_trade("A", 10, 5.0)]), day(10)
        )
    merge_and_export(
        job(
            [make_trade("A", 9, 3.0), make_trade("B", 9, 1.0), make_trade("A", 10, 5.0)]
        ),
        day(10),
    )

    export = price_changes_table(warehouse, day(10))
    assert is_published(export)
    assert collect_rows(
        export.read(), "price_key", "change_kind", "previous_close", "close_price"
    ) == [
        ("MOEX|A|2026-03-09", "changed", 1.0, 3.0),
        ("MOEX|A|2026-03-10", "new", None, 5.0),
    ]


def test_catch_up_on_first_run_and_after_outage_matches_full_build(job, warehouse):
    splits = [split("A", 3, 1, 10)]
    first_run = job([row for row in TRADES if row["dt"] <= day(2)], splits).catch_up()
    assert first_run.window_start == OPEN_START_DATE

    catch_up_job = job(TRADES, splits)
    assert catch_up_job.catch_up(look_back_days=0).window_start == day(2)
    assert_same_rows(warehouse.fact.read(), build_full_price_fact(catch_up_job))


def test_empty_fact_triggers_full_build_regardless_of_window(job, warehouse):
    job([]).write()
    assert job(TRADES).catch_up(day(10)).whole_fact().count() == len(TRADES)


def test_fact_files_are_sorted_by_security(job, warehouse):
    job(
        [
            make_trade(f"T{i * 37 % 101}", day_num, 1.0)
            for i in range(101)
            for day_num in (1, 2)
        ]
    ).write()
    price_files = [
        file
        for file in list_data_files(warehouse.fact.path)
        if "_splits" not in file.parts
    ]
    arrow_tables = [pq.ParquetFile(file).read() for file in price_files]
    assert len(arrow_tables) == 2
    assert all(table == table.sort_by("sec_id") for table in arrow_tables)


def test_late_split_fails_merge_until_repaired(job, warehouse):
    job(TRADES).write()
    late_split_job = job(TRADES, [split("A", 3, 1, 10)])
    export = price_changes_table(warehouse, day(10))
    assert merge_and_export(late_split_job, day(10)).outcome is Outcome.FAILED
    assert export.exists() and not is_published(export)

    repair_run, rewritten_partitions = track_rewritten_partitions(
        lambda: run_and_export(late_split_job, FactJob.repair, day(10)), warehouse
    )
    assert is_published(export)
    assert collect_rows(export.read(), "trade_date") == [
        (day(3),),
        (day(4),),
        (day(10),),
    ]
    assert (repair_run.outcome, repair_run.window_start) == (Outcome.SUCCESS, day(3))
    assert rewritten_partitions == get_partition_names(3, 4, 10)
    assert collect_rows(warehouse.report("stale_factors").read()) == [
        ("MOEX", "A", day(3), 1)
    ]
    assert_same_rows(warehouse.fact.read(), build_full_price_fact(late_split_job))


def test_routine_merge_reads_no_partitions_before_window(spark, warehouse):
    warehouse.raw(HISTORY).load(make_input_df(spark, "trade_history", TRADES))

    def merge_with_splits(*splits: dict) -> Outcome:
        split_rows = [row | {"extracted_at": night(len(splits))} for row in splits]
        warehouse.raw(SPLITS).load(make_input_df(spark, "split_events", split_rows))
        return (
            FactJob.from_raw_layer(warehouse, night(10))
            .merge_trade_day(day(10))
            .outcome
        )

    old_split = split("A", 2, 1, 10)
    assert (
        merge_with_splits(old_split) is merge_with_splits(old_split) is Outcome.SUCCESS
    )
    first_day_files = [
        file
        for file in list_data_files(warehouse.root)
        if str(day(1)) in file.parent.name
    ]
    for file in first_day_files:
        file.write_text("made-up damage, so that any read of this file fails")
    assert len(first_day_files) == 2
    assert merge_with_splits(old_split, split("B", 9, 1, 2)) is Outcome.SUCCESS


def test_failing_merge_right_after_build_reads_no_files_before_window(job, warehouse):
    nightly_job = job(
        [*TRADES, make_trade("C", 10, 1.0, currencyid="USD")], [split("A", 2, 1, 10)]
    )
    assert nightly_job.build().outcome is Outcome.FAILED
    for file in list_data_files(f"{warehouse.fact.current().path}/trade_date={day(2)}"):
        file.write_text("made-up damage, so that any read of this file fails")
    for _ in range(2):
        assert nightly_job.merge_trade_day(day(10)).outcome is Outcome.FAILED


def test_merge_reports_late_splits_as_errors_and_withdrawn_splits_separately(
    job, warehouse
):
    job(TRADES, [split("B", 1, 1, 2)]).write()
    late_split_job = job(TRADES, [split("A", 2, 1, 10)])
    late_split_job.merge_trade_day(day(10))
    violations_df = warehouse.report("fact_checks").read().filter("violations > 0")
    assert collect_rows(violations_df, "check_name", "violations") == [
        (WITHDRAWN_FACTORS, 3),
        (STALE_FACTORS, 2),
    ]
    assert (
        stale_factors(warehouse.fact.read(), late_split_job.splits, day(4)).count() == 2
    )


def test_detects_factors_written_from_later_withdrawn_split(job, warehouse):
    job(TRADES).write()
    assert job(TRADES).merge_trade_day(day(10)).outcome is Outcome.SUCCESS
    usd_trade = make_trade("C", 10, 1.0, currencyid="USD")
    bad_split_job = job([*TRADES, usd_trade], [split("A", 4, 1, 10)])
    assert bad_split_job.merge_trade_day(day(10)).outcome is Outcome.FAILED
    for _ in range(2):
        job(TRADES).merge_trade_day(day(30))
        violations_df = warehouse.report("fact_checks").read().filter("violations > 0")
        assert collect_rows(violations_df, "check_name", "status") == [
            (WITHDRAWN_FACTORS, "warn")
        ]


def test_backfill_rewrites_only_partitions_with_new_loads(job, warehouse):
    job(TRADES).write()
    late_trades = [
        make_trade("A", day_num, 7.0, extracted_at=night(15)) for day_num in (-20, 2)
    ]
    backfill_job = job(TRADES + late_trades)
    run, rewritten_partitions = track_rewritten_partitions(
        backfill_job.backfill, warehouse
    )

    assert (run.outcome, rewritten_partitions) == (
        Outcome.SUCCESS,
        get_partition_names(-20, 2),
    )
    corrected_df = warehouse.fact.read().filter("close_price = 7")
    assert collect_rows(corrected_df, "trade_date") == [(day(-20),), (day(2),)]
    assert backfill_job.backfill().outcome is Outcome.SKIPPED


def test_merge_with_schema_mismatch_leaves_table_unchanged(job, warehouse):
    nightly_job = job(TRADES)
    missing_column_df = build_full_price_fact(nightly_job).drop("currency")
    warehouse.table("marts/price_fact", replace(PRICE_FACT, schema=None)).replace(
        missing_column_df
    )
    files_before = list_data_files(warehouse.fact.path)
    with pytest.raises(SchemaMismatchError, match="currency"):
        nightly_job.merge_trade_day(day(10))
    assert list_data_files(warehouse.fact.path) == files_before


def test_only_bounded_merge_cost_is_independent_of_history_size(spark, tmp_path):
    def measure_costs(num_old_tickers: int) -> dict:
        old_trades = [
            make_trade(f"T{i}", day_num, 1.0)
            for i in range(num_old_tickers)
            for day_num in (1, 2)
        ]
        window_trades = [
            make_trade("A", 20, 1.0, currencyid="USD"),
            make_trade(None, 20, 1.0),
            make_trade("A", 21, 1.0),
        ]
        splits = [split("A", 2, 1, 2)]
        input_dir = write_inputs(
            tmp_path / f"{num_old_tickers}",
            trade_history=old_trades + window_trades,
            split_events=splits,
        )
        return {row.build: row for row in build_cost_report(spark, input_dir).collect()}

    small_costs = measure_costs(1)
    large_costs = measure_costs(500)
    assert (
        small_costs["nightly_merge"].rows_read
        == large_costs["nightly_merge"].rows_read
        > 0
    )
    for build in ("full_build", "nightly_merge_unbounded"):
        assert large_costs[build].rows_read >= small_costs[build].rows_read + 998
        assert (
            large_costs[build].bytes_read > large_costs["nightly_merge"].bytes_read > 0
        )
    assert [row.rows_written for row in large_costs.values()] == [1002, 2, 2]
    assert all(row.seconds > 0 and row.jobs > 0 for row in large_costs.values())
