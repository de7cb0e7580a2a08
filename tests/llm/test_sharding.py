"""Shards are contiguous, balanced and complete."""

from collections import Counter

from closebook.llm.queries import balanced_shards
from closebook.llm.sharding import assign_shards, write_shards
from closebook.sql_twins import get_sql_equivalent
from tests.comparison import assert_same_rows, sort_rows, collect_rows, run_in_duckdb
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df


def test_shard_assignments_match_global_running_sum(spark, sample_data):
    expected = run_in_duckdb(get_sql_equivalent("shard_places"), sample_data / "sf0.01")
    shards_df = balanced_shards(spark, str(sample_data / "sf0.01"))
    assert_same_rows(shards_df.select(expected.column_names), expected)

    plan = shards_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("SinglePartition", "Python", "Arrow", "Join")
    )
    assert plan.count("Exchange") == 1


def test_assigns_all_edge_case_rows_to_balanced_shards(spark):
    shards_df = assign_shards(
        make_documents_df(spark, EDGE_CASE_ROWS), shards=5, overhead_bytes=100_000
    )
    rows = sorted(shards_df.collect(), key=lambda row: (row.shard, row.slot))
    assert [(row.doc_id,) for row in rows] == sort_rows(
        row[:1] for row in EDGE_CASE_ROWS
    )

    sizes, counts = Counter(), Counter()
    for row in rows:
        assert (row.byte_start, row.slot) == (sizes.total(), counts[row.shard])
        assert (
            row.size == len((row.text or "").encode()) + 100_000 and row.part == "part"
        )
        sizes[row.shard] += row.size
        counts[row.shard] += 1
    max_doc_size = max(row.size for row in rows)
    assert all(
        abs(sizes[shard] - sizes.total() / 5) <= max_doc_size for shard in range(5)
    )


def test_written_shards_contain_all_documents(spark, tmp_path):
    write_shards(
        make_documents_df(spark, EDGE_CASE_ROWS), str(tmp_path / "shards"), shards=3
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_rows(written_df, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), shards=4).isEmpty()
