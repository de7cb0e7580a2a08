"""Tests that intermediate results do not depend on executor-local storage."""

import pytest

from closebook.catalog import QUERIES
from closebook.sql_twins import get_sql_equivalent
from tests.awkward_inputs import generate_edge_case_tables
from tests.builders import write_inputs
from tests.comparison import assert_same_rows, run_in_duckdb


def lose_shuffle_files_and_cached_blocks(spark) -> None:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize("name", ["price_fact_nightly_merge", "lot_valuation"])
def test_result_is_correct_after_executor_storage_loss(spark, tmp_path, name):
    folder = write_inputs(tmp_path, **generate_edge_case_tables())
    result_df = QUERIES[name](spark, folder)
    lose_shuffle_files_and_cached_blocks(spark)
    assert_same_rows(result_df, run_in_duckdb(get_sql_equivalent(name), folder))
