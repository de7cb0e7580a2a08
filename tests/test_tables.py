from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from closebook.sources.schemas import SchemaMismatchError, build_schema
from closebook.sources.tables import PartitionedTable, TableSpec, VersionedTable
from tests.builders import list_data_files, make_df
from tests.comparison import collect_rows

DESIGN = TableSpec(
    "Things.", build_schema(key="string", part="int"), partition_by=("part",)
)


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@pytest.fixture
def things(spark):
    return lambda *rows: make_df(spark, "key string, part int", rows)


@pytest.fixture
def partitioned(spark, tmp_path, things) -> PartitionedTable:
    table = PartitionedTable(spark, str(tmp_path / "table"), DESIGN)
    table.replace_partitions(things(("a", 1), ("b", 2)))
    return table


@pytest.fixture
def versioned(spark, tmp_path, things) -> VersionedTable:
    table = VersionedTable(spark, str(tmp_path / "table"), DESIGN)
    table.replace(things(("a", 1)), {"note": "first"})
    return table


def test_replace_partitions_overwrites_only_input_partitions(partitioned, things):
    files_before = list_data_files(f"{partitioned.path}/part=1")
    partitioned.replace_partitions(things(("c", 2)))
    partitioned.replace_partitions(things())
    assert collect_rows(partitioned.read()) == [("a", 1), ("c", 2)]
    assert list_data_files(f"{partitioned.path}/part=1") == files_before


def test_upsert_cleans_up_journal(partitioned, things):
    partitioned.upsert(things(("b", 2), ("c", 2)), ["key"])
    assert collect_rows(partitioned.read()) == [("a", 1), ("b", 2), ("c", 2)]
    assert not list_data_files(f"{partitioned.path}/_journal")


def test_recovers_rows_lost_in_interrupted_partition_overwrite(
    partitioned, things, monkeypatch
):
    def drop_partition_and_crash(_df):
        for file in list_data_files(f"{partitioned.path}/part=2"):
            file.unlink()
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(partitioned, "replace_partitions", drop_partition_and_crash)
        partitioned.upsert(things(("c", 2)), ["key"])
    assert collect_rows(partitioned.read()) == [("a", 1)]

    partitioned.upsert(things(("d", 2)), ["key"])
    partitioned.recover()
    assert collect_rows(partitioned.read()) == [("a", 1), ("b", 2), ("c", 2), ("d", 2)]


def test_failed_write_preserves_previous_version(versioned, things):
    with pytest.raises(PySparkException):
        versioned.replace(
            things(("b", 1)).repartition(2).selectExpr("key", "int(key) AS part")
        )
    assert collect_rows(versioned.read()) == [("a", 1)]
    assert versioned.properties() == {"description": "Things.", "note": "first"}


def test_version_is_committed_only_after_verification(versioned, things):
    def fail_verification(written_df):
        assert collect_rows(written_df) == [("b", 1)]
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        versioned.replace(things(("b", 1)), verify=fail_verification)
    assert collect_rows(versioned.read()) == [("a", 1)]

    versioned.replace(things(("c", 3)))
    assert collect_rows(versioned.read()) == [("c", 3)]
    assert [Path(table.path).name for table, _ in versioned.generations()] == [
        "v000001",
        "v000003",
    ]


def test_empty_version_preserves_columns(versioned, things):
    versioned.replace(things())
    assert versioned.read().columns == ["key", "part"]
    assert versioned.read().isEmpty()


@pytest.mark.parametrize(
    "columns", [["key"], ["*", "1 AS more"], ["key", "bigint(part) AS part"]]
)
def test_replace_rejects_mismatched_schema(versioned, things, columns):
    with pytest.raises(SchemaMismatchError):
        versioned.replace(things(("b", 1)).selectExpr(*columns))
    assert collect_rows(versioned.read()) == [("a", 1)]
