"""Test physical plan properties whose performance impact would not show on small inputs."""

import re
from contextlib import redirect_stdout
from dataclasses import replace
from io import StringIO

import pytest
from pyspark.sql import DataFrame

from closebook.catalog import QUERIES
from closebook.models.price_fact import merge_window, build_price_fact
from closebook.operators.metering import collect_metrics
from closebook.plans.fact import FactJob
from closebook.quality.suites import STALE_FACTORS
from closebook.sources.answers import decode_pages
from closebook.sources.feeds import HISTORY
from closebook.sources.inputs import Inputs
from tests.builders import (
    day,
    make_input_df,
    night,
    split,
    staged_history,
    staged_splits,
    make_trade,
)
from tests.comparison import collect_rows


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def find_shuffles(plan: str) -> list[str]:
    return re.findall(
        r"^Arguments: (\w+partitioning\(.*?\)|SinglePartition),", plan, re.MULTILINE
    )


@pytest.fixture
def sample(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.mark.parametrize("name", ["stg_history", "lot_opening_lookup", "lot_valuation"])
def test_large_table_is_not_shuffled(spark, sample, name):
    assert find_shuffles(get_query_plan(QUERIES[name](spark, sample))) == []


def test_lookup_above_broadcast_threshold_uses_salted_join(
    spark_without_broadcasts, sample
):
    plan = get_query_plan(QUERIES["lot_valuation"](spark_without_broadcasts, sample))
    assert len(find_shuffles(plan)) == 2
    assert all("_salt" in shuffle for shuffle in find_shuffles(plan))
    assert "note" not in plan


@pytest.mark.parametrize(
    ("name", "table", "shuffles_allowed"),
    [
        ("late_split_lot_impact", "portfolio_lots", 1),
        ("missing_price_value_impact", "portfolio_lots", 1),
        ("portfolio_value_daily", "portfolio_lots", 1),
        ("site_display_audit", "quote_views", None),
    ],
)
def test_large_table_is_scanned_twice_across_all_jobs_without_broadcasts(
    spark_without_broadcasts, sample_data, name, table, shuffles_allowed
):
    session = spark_without_broadcasts
    input_dir = str(sample_data / "sf0.01")
    row_count = Inputs(session, input_dir).read(table).count()
    stages = collect_metrics(
        session, lambda: QUERIES[name](session, input_dir).toArrow()
    ).stages
    assert sum(stage.rows_read == row_count for stage in stages) == 2
    if shuffles_allowed:
        assert (
            sum(stage.rows_shuffled > 0.8 * row_count for stage in stages)
            == shuffles_allowed
        )


def test_merge_prunes_partitions_and_columns(spark, warehouse):
    trades = [make_trade("A", day_num, 1.0) for day_num in (1, 9)]
    warehouse.raw(HISTORY).load(make_input_df(spark, "trade_history", trades))
    history_df = warehouse.staged(HISTORY)
    splits_df = staged_splits(spark)
    warehouse.fact.replace(build_price_fact(history_df, splits_df, night(9)))

    source_df = build_price_fact(history_df, splits_df, night(9), day(3))
    plan = get_query_plan(merge_window(warehouse.fact.read(), source_df, day(3)))
    partition_filters = re.findall(r"^PartitionFilters: .*", plan, re.MULTILINE)
    assert (
        len(partition_filters)
        == len(re.findall(r"^ReadSchema: ", plan, re.MULTILINE))
        >= 2
    )
    assert all(
        f">= {day(3)}" in partition_filter for partition_filter in partition_filters
    )
    assert "shortname" not in plan


def test_late_split_check_does_not_shuffle_historical_factors(spark, warehouse):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    old_trades = [make_trade(f"T{n}", 1, 1.0) for n in range(200)]
    history_df = staged_history(session, [*old_trades, make_trade("T0", 20, 1.0)])

    def make_job(*splits: dict) -> FactJob:
        session_warehouse = replace(warehouse, spark=session)
        return FactJob.from_loads(
            session_warehouse, history_df, staged_splits(session, splits), night(20)
        )

    make_job().write()
    metrics = collect_metrics(
        session, lambda: make_job(split("T0", 1, 1, 2)).merge_trade_day(day(20))
    )
    violations_df = warehouse.report("fact_checks").read().filter("violations > 0")
    assert collect_rows(violations_df, "check_name", "violations") == [
        (STALE_FACTORS, 1)
    ]
    assert metrics.total("rows_shuffled") < len(old_trades)


def test_decode_pages_codegen_stays_below_jit_method_size_limit(spark, sample):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    generated_code = get_query_plan(
        decode_pages(Inputs(session, sample).pages(HISTORY), HISTORY), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000
