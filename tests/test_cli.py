"""End-to-end tests of the warehouse lifecycle through the CLI."""

from pathlib import Path

import pytest

from closebook.catalog import QUERIES
from closebook.cli import COMMANDS, main
from closebook.plans import end_to_end
from closebook.plans.exports import is_published
from closebook.plans.fact import FactJob
from closebook.plans.snapshot import ListingSnapshot
from closebook.sources.feeds import HISTORY, LISTING, SPLITS
from closebook.streaming.summaries import LAST_PRICES
from tests.builders import (
    list_data_files,
    day,
    make_listing,
    night,
    page,
    split,
    make_trade,
    write_inputs,
)
from tests.comparison import collect_rows

SUCCESS, FAILED, SKIPPED = 0, 1, 99

SAMPLE_SPLIT = split("A", 2, 1, 10)


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> str:
    """Write archived day 1 and landed pages for days 2 (valid), 3 (holiday) and 4 (duplicate ticker)."""
    return write_inputs(
        tmp_path_factory.mktemp("inputs"),
        trade_history=[make_trade("A", 1, 100.0)],
        board_listing=[make_listing("A", 1)],
        split_events=[SAMPLE_SPLIT],
        security_details=[{"secid": "A", "lotsize": 10}],
        history_pages=[
            page(HISTORY, 2, [make_trade("A", 2, 11.0)]),
            page(HISTORY, 3, []),
            page(HISTORY, 4, [make_trade("A", 4, 12.0)] * 2),
        ],
        reference_pages=[
            *(
                page(LISTING, d, [make_listing("A", d, shortname=f"Name {d}")])
                for d in (2, 3, 4)
            ),
            *(page(SPLITS, d, [SAMPLE_SPLIT]) for d in (2, 3, 4)),
        ],
    )


@pytest.fixture
def run(spark, warehouse):
    def run_command(*command: str, **options) -> int:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        return main([*command, f"--warehouse={warehouse.root}", *flags], spark)

    return run_command


def read_fact_prices(warehouse) -> list[tuple]:
    return collect_rows(
        warehouse.fact.read(), "trade_date", "close_price", "split_cum_factor"
    )


def test_failed_history_checks_block_prices_but_not_securities_export(
    run, inputs, warehouse
):
    assert run("publish-raw", inputs=inputs) == SUCCESS
    assert run("night", inputs=inputs, trade_day=day(2), run_at=night(2, 30)) == SUCCESS
    assert is_published(warehouse.export(f"price_changes/{day(2)}"))

    assert run("night", inputs=inputs, trade_day=day(4), run_at=night(4, 30)) == FAILED
    assert read_fact_prices(warehouse) == [(day(1), 100, 1), (day(2), 11, 10)]
    assert not warehouse.export(f"price_changes/{day(4)}").exists()
    assert collect_rows(warehouse.export("securities").read(), "short_name") == [
        ("Name 4",)
    ]


def test_nightly_rerun_does_not_apply_later_unvalidated_listing(run, inputs, warehouse):
    assert run("reload-listing", inputs=inputs) == SUCCESS
    assert run("night", inputs=inputs, trade_day=day(3), run_at=night(5)) == SUCCESS
    assert collect_rows(warehouse.snapshot.read(), "short_name") == [("Name 3",)]


def test_queries_and_acceptance_checks_read_stored_nightly_data(
    run, inputs, warehouse, tmp_path
):
    assert run("publish-raw", inputs=inputs) == SUCCESS
    assert run("night", inputs=inputs, trade_day=day(2)) == SUCCESS
    files_before = list_data_files(warehouse.root)
    assert (
        run("query", "site_last_price", inputs=inputs, output=tmp_path / "shown")
        == SUCCESS
    )
    result_df = warehouse.spark.read.parquet(str(tmp_path / "shown"))
    assert collect_rows(result_df, "short_name", "trade_date") == [("Name 2", day(2))]
    assert run("accept") == SUCCESS
    assert list_data_files(warehouse.root) == files_before

    assert run("ingest-history", inputs=inputs, first_day=day(4)) == SUCCESS
    assert run("accept") == FAILED


def test_jobs_can_run_individually(run, inputs, warehouse, capsys):
    assert run("ingest-history", inputs=inputs, first_day=day(3)) == SKIPPED
    assert (
        run("ingest-history", inputs=inputs, first_day=day(2), last_day=day(3))
        == SUCCESS
    )
    for command in ("reload-listing", "reload-splits", "reload-details"):
        assert run(command, inputs=inputs) == SUCCESS
    assert run("catch-up-fact", run_at="2026-03-05T00:30") == SUCCESS
    assert run("backfill-fact", run_at=night(5)) == SKIPPED
    assert collect_rows(warehouse.fact.read(), "updated_at") == [(night(4, 30),)]

    assert run("build-dimension", run_at=night(4, 30)) == SUCCESS
    assert run("back-up-snapshot", label="sound", run_at=night(4, 35)) == SUCCESS
    assert run("track-columns", columns="lot_size", run_at=night(4, 40)) == SUCCESS
    assert run("retire-column", column="full_name", run_at=night(4, 50)) == SUCCESS
    assert collect_rows(warehouse.snapshot.read(), "lot_size") == [(10,)]
    assert run("build-dimension", run_at=night(4, 55)) == SUCCESS
    assert collect_rows(warehouse.export("securities").read(), "lot_size") == [(10,)]
    assert run("expire-states", run_at=night(30)) == SUCCESS
    expired_paths = {
        folder for (folder,) in collect_rows(warehouse.report("expired_folders").read())
    }
    old_generations = [
        *warehouse.snapshot.generations()[:-1],
        *warehouse.dimension.generations()[:-1],
    ]
    assert expired_paths == {table.path for table, _ in old_generations}
    assert run("restore-snapshot", backup=capsys.readouterr().out.strip()) == SUCCESS
    assert "full_name" in ListingSnapshot(warehouse).tracked


def test_mart_failure_is_isolated_and_rerun_completes_both_marts(
    run, inputs, warehouse, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("a made-up storage failure")

    for patch_target in ((FactJob, "build"), (end_to_end, "build_dimension")):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
            patch.setattr(*patch_target, raise_storage_error)
            run("refresh", inputs=inputs, run_at=night(5))
        assert warehouse.dimension.exists()
        assert warehouse.fact.exists() == (patch_target[0] is end_to_end)

    # The duplicate ticker fails its staging check, but the marts deduplicate it.
    assert run("refresh", inputs=inputs, run_at=night(5)) == FAILED
    assert read_fact_prices(warehouse) == [
        (day(1), 100, 1),
        (day(2), 11, 10),
        (day(4), 12, 10),
    ]
    assert collect_rows(warehouse.dimension.read(), "short_name") == [
        ("A short",),
        ("Name 4",),
    ]
    for layer in ("history", "listing", "splits", "fact", "dimension", "star"):
        violations_df = (
            warehouse.report(f"{layer}_checks").read().filter("status != 'pass'")
        )
        assert violations_df.isEmpty() == (layer != "history")


def test_refresh_with_failed_load_builds_marts_but_reports_failure(
    run, warehouse, tmp_path
):
    folder = write_inputs(
        tmp_path / "inputs",
        trade_history=[make_trade("A", 1, 100.0)],
        board_listing=[make_listing("A", 1)],
        reference_pages=[page(SPLITS, 2, [])],
    )
    assert run("refresh", inputs=folder, run_at=night(2)) == FAILED
    assert read_fact_prices(warehouse) == [(day(1), 100, 1)]


def test_trial_build_passes_on_valid_inputs_and_rejects_existing_warehouse(run, inputs):
    assert run("trial-build", inputs=inputs, run_at=night(5)) == SUCCESS
    with pytest.raises(FileExistsError):
        run("trial-build", inputs=inputs, run_at=night(5))


def test_stream_processes_available_data_and_stops(run, inputs, warehouse):
    assert run("stream", "last-prices", inputs=inputs) == SUCCESS
    assert collect_rows(LAST_PRICES.read(warehouse), "sec_id", "close_price") == [
        ("A", 100)
    ]


def test_query_writes_result(spark, inputs, tmp_path):
    output = str(tmp_path / "result")
    assert (
        main(["query", "stg_splits", "--inputs", inputs, "--output", output], spark)
        == SUCCESS
    )
    assert collect_rows(spark.read.parquet(output), "split_key") == [("2026-03-02|A",)]


def test_every_query_is_listed_with_description(capsys):
    assert main(["queries"]) == SUCCESS
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)


def test_readme_lists_every_command_and_query():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in [*COMMANDS, *QUERIES] if f"`{name}`" not in readme] == []
