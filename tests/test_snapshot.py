from itertools import product

import pytest

from closebook.conventions import OPEN_END_TIMESTAMP, OPEN_END_DATE
from closebook.models.security_dim import (
    with_run_at,
    build_listing_snapshot,
    prepare_listing,
)
from closebook.operators.scratch import materialize
from closebook.plans.dimension import build_dimension
from closebook.plans.exports import export_securities, is_published
from closebook.plans.outcomes import Outcome
from closebook.plans.snapshot import ListingSnapshot, SnapshotError
from closebook.sources.feeds import LISTING
from tests.builders import day, make_input_df, make_listing, night, staged_listing
from tests.comparison import sort_rows, collect_rows

# What a run can contain for a security: no row, one name, another name (duplicated), a null name, or conflicting names.
OBSERVATIONS_BY_SYMBOL = {
    "-": [],
    "a": ["a"],
    "b": ["b", "b"],
    "0": [None],
    "?": ["a", "b"],
}
NUM_RUNS = 4


@pytest.fixture
def loads(spark):
    return lambda *rows: prepare_listing(staged_listing(spark, rows))


@pytest.fixture
def snapshot(warehouse, loads) -> ListingSnapshot:
    """Build a snapshot where A is renamed in the second nightly load and B never changes."""
    listing_snapshot = ListingSnapshot(warehouse)
    listing_snapshot.catch_up(
        loads(
            make_listing("A", 1),
            make_listing("B", 1),
            build_renamed_listing(2),
            make_listing("B", 2),
        )
    )
    return listing_snapshot


def build_renamed_listing(day_num: int, **overrides) -> dict:
    return make_listing("A", day_num, shortname="Renamed", **overrides)


def compute_expected_versions(scenario: str) -> list[tuple]:
    versions = []
    for day_num, symbol in enumerate(scenario):
        names = set(OBSERVATIONS_BY_SYMBOL[symbol])
        current = (
            versions[-1]
            if versions and versions[-1]["to"] == OPEN_END_TIMESTAMP
            else None
        )
        if len(names) > 1 or (current and names == {current["name"]}):
            continue
        if current:
            current["to"] = night(day_num)
        versions += [
            {"name": name, "from": night(day_num), "to": OPEN_END_TIMESTAMP}
            for name in names
        ]
    return [
        (scenario, version["from"], version["to"], version["name"])
        for version in versions
    ]


@pytest.mark.parametrize(
    "batches", [[(0, 1, 2, 3)], [(0, 1), (2, 3)], [(0, 1, 2), (3,)]]
)
def test_versions_are_independent_of_batching_for_all_four_run_scenarios(
    loads, batches
):
    scenarios = [
        "".join(symbols) for symbols in product(OBSERVATIONS_BY_SYMBOL, repeat=NUM_RUNS)
    ]
    snapshot_df = None
    for batch in batches:
        rows = [
            make_listing(scenario, day_num, shortname=name)
            for scenario, day_num in product(scenarios, batch)
            for name in OBSERVATIONS_BY_SYMBOL[scenario[day_num]]
        ]
        snapshot_df = materialize(
            build_listing_snapshot(with_run_at(loads(*rows)), snapshot_df)
        )
    expected = sort_rows(
        version
        for scenario in scenarios
        for version in compute_expected_versions(scenario)
    )
    assert (
        collect_rows(snapshot_df, "sec_id", "valid_from", "valid_to", "short_name")
        == expected
    )


def test_rolling_listing_end_date_creates_version_only_on_delisting(loads):
    rows = [
        *(make_listing("STAYS", day_num) for day_num in (1, 2, 3, 4)),
        *(
            make_listing("LEAVES", day_num, history_till=day(min(day_num, 2)))
            for day_num in (1, 2, 3, 4)
        ),
    ]
    versions_df = build_listing_snapshot(with_run_at(loads(*rows)))
    assert collect_rows(
        versions_df, "sec_id", "valid_from", "valid_to", "listing_till_date"
    ) == [
        ("LEAVES", night(1), night(3), OPEN_END_DATE),
        ("LEAVES", night(3), OPEN_END_TIMESTAMP, day(2)),
        ("STAYS", night(1), OPEN_END_TIMESTAMP, OPEN_END_DATE),
    ]


def test_repeated_load_is_idempotent_and_out_of_order_run_is_rejected(snapshot, loads):
    rows_before = collect_rows(snapshot.read())
    latest_load = loads(build_renamed_listing(2), make_listing("B", 2))
    snapshot.catch_up(latest_load)
    snapshot.apply(latest_load, night(2))
    snapshot.apply(latest_load, night(2, 30))
    with pytest.raises(SnapshotError):
        snapshot.apply(loads(make_listing("C", 2)), night(2, 10))
    assert collect_rows(snapshot.read()) == rows_before


def test_restore_rolls_back_bad_load_and_backups_cannot_be_overwritten(snapshot, loads):
    rows_before = collect_rows(snapshot.read())
    backup_name = snapshot.back_up("routine", night(2))
    snapshot.catch_up(loads(make_listing("B", 3)))
    assert collect_rows(snapshot.read()) != rows_before
    with pytest.raises(SnapshotError):
        snapshot.back_up("routine", night(2, 30))

    snapshot.restore(backup_name)
    assert backup_name == "2026-03-03_routine"
    assert (collect_rows(snapshot.read()), snapshot.last_run_at) == (
        rows_before,
        night(2),
    )


def test_added_column_is_tracked_by_later_runs(spark, warehouse, snapshot, loads):
    def load_lot_sizes(**sizes: int) -> None:
        rows = [{"secid": ticker, "lotsize": size} for ticker, size in sizes.items()]
        warehouse.security_details.replace(
            make_input_df(spark, "security_details", rows)
        )

    latest_load = loads(build_renamed_listing(2), make_listing("B", 2))
    with pytest.raises(SnapshotError, match="details"):
        snapshot.start_tracking(["lot_size"], latest_load, night(2, 30))
    load_lot_sizes(A=10, B=1)
    with pytest.raises(SnapshotError, match="would open 1"):
        snapshot.start_tracking(
            ["lot_size"],
            loads(make_listing("A", 2), make_listing("B", 2)),
            night(2, 30),
        )
    assert "lot_size" not in snapshot.tracked

    snapshot.start_tracking(["lot_size"], latest_load, night(2, 30))
    load_lot_sizes(A=10, B=100)
    snapshot.catch_up(loads(build_renamed_listing(3), make_listing("B", 3)))
    with pytest.raises(SnapshotError, match="Already tracked"):
        snapshot.start_tracking(["lot_size"], latest_load, night(4))

    assert collect_rows(snapshot.read(), "sec_id", "valid_from", "lot_size") == [
        ("A", night(1), None),
        ("A", night(2), 10),
        ("B", night(1), 1),
        ("B", night(3), 100),
    ]
    assert (
        "lot_size"
        not in warehouse.backup("2026-03-03_before_tracking_lot_size").read().columns
    )


def test_retired_column_keeps_existing_values_and_creates_no_versions(snapshot, loads):
    snapshot.retire("full_name", night(2))
    snapshot.catch_up(
        loads(
            build_renamed_listing(3, decimals=4),
            make_listing("B", 3, secname="Ignored"),
        )
    )
    assert collect_rows(snapshot.read(), "sec_id", "valid_from", "full_name") == [
        ("A", night(1), "A full"),
        ("A", night(2), "A full"),
        ("A", night(3), None),
        ("B", night(1), "B full"),
    ]


def test_security_missing_from_listing_blocks_export_publication(spark, warehouse):
    def run_build(*rows: dict) -> Outcome:
        return build_dimension(warehouse, staged_listing(spark, rows), night(9))

    passing_outcome = run_build(
        make_listing("A", 1), make_listing("B", 1), make_listing(None, 1)
    )
    assert is_published(export_securities(warehouse, passing_outcome))
    assert collect_rows(warehouse.quarantine(LISTING).read(), "reason") == [
        ("null_key",)
    ]
    assert all(field.metadata["comment"] for field in warehouse.dimension.read().schema)

    export = export_securities(warehouse, run_build(make_listing("A", 2)))
    assert not is_published(export)
    assert collect_rows(export.read(), "security_key") == [
        ("MOEX|A|2026-03-02 00:00:00.000000+00",)
    ]


def test_listing_older_than_snapshot_is_skipped_and_logged(snapshot, loads, caplog):
    snapshot.catch_up(loads(make_listing("C", 1)))
    assert "is ignored" in caplog.text
    assert snapshot.read().filter("sec_id = 'C'").isEmpty()
