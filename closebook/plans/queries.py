"""Job entry points, each run against an input directory in a new scratch warehouse.

Each query returns its job's output. For incremental jobs, the initial state is first built from
the loads that had arrived by that point in time.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.conventions import MAIN_MARKET, SECURITY_KEY, Venue
from closebook.functions.numbers import total
from closebook.functions.utc import EPOCH, end_of_day, from_micros
from closebook.models.price_fact import (
    PRICE_FACT,
    filter_main_board,
    nightly_window_start,
    select_source_rows,
)
from closebook.models.security_dim import (
    TRACKED_COLUMNS,
    VERSION_COLUMNS,
    is_open,
    with_transitions,
)
from closebook.models.splits import usable_splits
from closebook.models.star import with_current_version
from closebook.models.views import ModelViews
from closebook.operators.frames import max_subquery, union_with_label, union_all
from closebook.operators.loads import filter_loads_as_of, get_max_load_time
from closebook.operators.lookup import Lookup
from closebook.operators.parallel import run_concurrently
from closebook.operators.scratch import materialize
from closebook.plans import nightly_loads
from closebook.plans.compaction import compact_history
from closebook.plans.cost import measure_builds
from closebook.plans.dimension import (
    build_dimension,
    rebuild_dimension,
    write_dimension,
)
from closebook.plans.end_to_end import (
    add_exchange,
    publish_raw_layer,
    refresh,
    trial_build,
)
from closebook.plans.exports import (
    export_securities,
    merge_and_export,
    price_changes_table,
)
from closebook.plans.fact import FactJob
from closebook.plans.ingest import ingest, ingest_history
from closebook.plans.night import night_reports_table, run_nights
from closebook.plans.outcomes import Outcome
from closebook.plans.replay import write_replayed_fact
from closebook.plans.retention import TableState, expire_states, list_table_states
from closebook.plans.snapshot import ListingSnapshot
from closebook.plans.split_record import SplitRecord
from closebook.plans.stored import evaluate_acceptance_criteria
from closebook.plans.warehouse import Warehouse
from closebook.quality.reconciliation import (
    summarize_ticker_presence,
    compute_ticker_presence,
)
from closebook.quality.suites import with_status
from closebook.sources.feeds import FEEDS, HISTORY, LISTING, SPLITS, Feed
from closebook.sources.inputs import Inputs
from closebook.sources.tables import VersionedTable

# How far the stored fact table lags behind before a catch-up or backfill.
OUTAGE_DURATION = timedelta(days=14)

# Delay between a run and its follow-up run.
FOLLOW_UP_DELAY = timedelta(hours=1)

# The odd-lot board modeled as a separate exchange. Its tickers overlap with the main board's.
ODD_LOT_VENUE = Venue("XQZV", "XODD")


def history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed responses and return the typed raw history."""
    pages = Inputs(spark, data_dir).pages(HISTORY)
    return ingest_history(Warehouse.scratch(spark), pages).raw.read()


def listing_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload each board from its latest valid response and return the raw listing."""
    pages = Inputs(spark, data_dir).pages(LISTING)
    return ingest(Warehouse.scratch(spark), pages, LISTING).raw.read()


def splits_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the raw splits from the latest valid response and return them."""
    pages = Inputs(spark, data_dir).pages(SPLITS)
    return ingest(Warehouse.scratch(spark), pages, SPLITS).raw.read()


def history_nightly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each landed history load, validate its keys, and return the status per load."""
    return nightly_loads.load_history(Warehouse.scratch(spark), Inputs(spark, data_dir))


def reference_nightly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each nightly reload of the listing and splits."""
    return nightly_loads.load_reference(
        Warehouse.scratch(spark), Inputs(spark, data_dir)
    ).statuses


def mart_night_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed trade day's nightly loads allow the fact table build."""
    return nightly_loads.load_and_evaluate_gate(
        Warehouse.scratch(spark), Inputs(spark, data_dir)
    )


def raw_layer_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics for each raw layer partition, read through the published views."""
    _build_raw_warehouse(Inputs(spark, data_dir), *FEEDS).register_views()

    def summarize_partitions(feed: Feed) -> DataFrame:
        path_segments = (F.concat(F.lit(f"{name}="), name) for name in feed.path)
        return (
            spark.table(f"raw_{feed.name}")
            .groupBy(*feed.path)
            .agg(
                F.concat_ws("/", *path_segments).alias("partition_path"),
                F.count("*").alias("row_count"),
                F.count_distinct("secid").alias("tickers"),
                F.max("extracted_at").alias("extracted_at"),
            )
            .drop(*feed.path)
        )

    return union_with_label(
        "source", {feed.name: summarize_partitions(feed) for feed in FEEDS}
    )


def raw_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw history and report each month's files before and after."""
    return compact_history(_build_raw_warehouse(Inputs(spark, data_dir), HISTORY))


def price_fact_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and validate the full price fact table."""
    job = _create_fact_job(ModelViews(spark, data_dir))
    return job.build().whole_fact().drop("merge_action", "previous")


def price_fact_nightly_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the last trade day's nightly merge and return each fact row with its merge action."""
    views = ModelViews(spark, data_dir)
    run = _build_fact_before_last_night(views).merge_trade_day(views.last_trade_day)
    return run.whole_fact().drop("previous")


def price_fact_catch_up_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up the fact table after a two-week outage, deriving the merge window from the table."""
    views = ModelViews(spark, data_dir)
    job = _create_fact_job(views)
    job.warehouse.fact.replace(
        views.fact_at_end_of(views.last_trade_day - OUTAGE_DURATION)
    )
    run = job.catch_up()
    return (
        run.whole_fact()
        .drop("previous")
        .withColumn("window_start", F.lit(run.window_start))
    )


def price_fact_late_split_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair split factors left stale by the last nightly merge and return the fact table."""
    views = ModelViews(spark, data_dir)
    job = _create_fact_job(views, FOLLOW_UP_DELAY)
    job.warehouse.fact.replace(views.fact_after_last_night)
    run = job.repair(nightly_window_start(views.last_trade_day))
    return run.whole_fact().select(
        *PRICE_FACT.schema.names,
        F.col("previous.split_cum_factor").alias("previous_factor"),
        F.lit(run.window_start).cast("date").alias("repair_from"),
    )


def price_fact_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill only the days loaded or reloaded in the last two weeks and return the fact table."""
    views = ModelViews(spark, data_dir)
    job = _create_fact_job(views)
    job.warehouse.fact.replace(
        views.fact_at_end_of(views.last_trade_day - OUTAGE_DURATION)
    )
    return job.backfill().whole_fact().drop("previous")


def price_fact_run_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all past runs and return the resulting fact table with each row's write times."""
    views = ModelViews(spark, data_dir)
    return write_replayed_fact(Warehouse.scratch(spark), views.history, views.splits)


def build_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rows, bytes and runtime for a full build, a bounded merge and an unbounded merge."""
    views = ModelViews(spark, data_dir)
    warehouse = _build_raw_warehouse(views.inputs, HISTORY, SPLITS)
    return measure_builds(warehouse, views.last_trade_day, views.last_run_at)


def security_dim_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and validate the security dimension from all listing loads."""
    views = ModelViews(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    build_dimension(warehouse, views.listing, views.last_listing_at)
    return warehouse.dimension.read()


def listing_snapshot_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the last listing load and return the snapshot with the action taken on each version."""
    views = ModelViews(spark, data_dir)
    run_at = views.last_listing_at
    snapshot = _build_snapshot_before_last_load(views, Warehouse.scratch(spark))
    snapshot.apply(views.last_listing, run_at)
    run_action = (
        F.when(F.col("valid_from") == run_at, F.col("opened_as"))
        .when(F.col("valid_to") == run_at, F.col("closed_as"))
        .otherwise("untouched")
    )
    return with_transitions(snapshot.read()).select(
        "security_id",
        *SECURITY_KEY,
        *TRACKED_COLUMNS,
        "extracted_at",
        "valid_from",
        "valid_to",
        "snapshot_updated_at",
        "version_id",
        run_action.alias("run_action"),
    )


def snapshot_add_tracked_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start tracking ISIN and lot size without adding versions, and return the snapshot."""
    views = ModelViews(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    snapshot = ListingSnapshot(warehouse)
    run_concurrently(
        spark,
        lambda: snapshot.catch_up(views.prepared_listing),
        lambda: warehouse.security_details.replace(
            views.inputs.read("security_details")
        ),
    )
    new_columns = ["isin", "lot_size"]
    snapshot.start_tracking(
        new_columns, views.last_listing, views.last_listing_at + FOLLOW_UP_DELAY
    )
    return snapshot.read().select(*VERSION_COLUMNS, *new_columns)


def snapshot_retire_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot with `full_name` retired after the first half of the listing loads."""
    views = ModelViews(spark, data_dir)
    load_times = filter_main_board(views.listing).select(
        F.unix_micros("extracted_at").alias("at")
    )
    median_df = load_times.distinct().selectExpr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY at)"
    )
    retired_at = from_micros(int(median_df.first()[0] or 0))

    snapshot = ListingSnapshot(Warehouse.scratch(spark))
    snapshot.catch_up(filter_loads_as_of(views.prepared_listing, retired_at))
    snapshot.retire("full_name", retired_at)
    snapshot.catch_up(views.prepared_listing.drop("full_name"))
    return snapshot.read().select(*VERSION_COLUMNS)


def snapshot_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the snapshot state from each listing run after applying one-week retention."""
    views = ModelViews(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    loads = materialize(views.prepared_listing)
    snapshot = ListingSnapshot(warehouse)
    for (micros,) in sorted(
        loads.select(F.unix_micros("extracted_at")).distinct().collect()
    ):
        run_at = from_micros(micros)
        snapshot.apply(loads.filter(F.col("extracted_at") == run_at), run_at)
        rebuild_dimension(warehouse, run_at)
    expire_states(warehouse, views.last_listing_at)

    def summarize_state(state: TableState) -> tuple:
        counts = None, None
        if state.status != "expired":
            counts = state.table.read().agg(F.count("*"), F.count_if(is_open())).first()
        return state.run_at, state.replaced_at, state.status, *counts

    return spark.createDataFrame(
        list(map(summarize_state, list_table_states(warehouse.snapshot))),
        "run_at timestamp, replaced_at timestamp, status string, versions long, open_versions long",
    )


def site_export_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export of currently listed securities, even if checks block its release."""
    views = ModelViews(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    checks = build_dimension(warehouse, views.listing, views.last_listing_at)
    return export_securities(warehouse, checks).read()


def site_export_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export of prices that the last nightly merge inserted or changed in value."""
    views = ModelViews(spark, data_dir)
    job = _build_fact_before_last_night(views)
    merge_and_export(job, views.last_trade_day)
    export = price_changes_table(job.warehouse, views.last_trade_day).read()
    return export.drop("previous_currency", "was_released")


def rerun_idempotency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact table and snapshot metrics after the last nightly run and after a rerun."""
    views = ModelViews(spark, data_dir)

    def merge_twice() -> DataFrame:
        job = _build_fact_before_last_night(views)
        merge = partial(job.merge_trade_day, views.last_trade_day)
        return _measure_attempts(
            job.warehouse.fact, [merge, merge], ["price_key"], "close_price"
        )

    def snapshot_twice() -> DataFrame:
        warehouse = Warehouse.scratch(spark)
        run_at = views.last_listing_at
        snapshot = _build_snapshot_before_last_load(views, warehouse)
        run_times = (run_at, run_at + FOLLOW_UP_DELAY)
        runs = [
            partial(snapshot.apply, views.last_listing, run_time)
            for run_time in run_times
        ]
        key = ["security_id", "valid_from"]
        return _measure_attempts(warehouse.snapshot, runs, key, "price_decimals")

    fact_metrics, snapshot_metrics = run_concurrently(
        spark, merge_twice, snapshot_twice
    )
    return union_with_label(
        "model", {"fact": fact_metrics, "snapshot": snapshot_metrics}
    )


def listed_vs_traded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the dimension's listed securities with those of the last trade day.

    Unmatched tickers from either side are written to the `listed_vs_traded` report.
    """
    views = ModelViews(spark, data_dir)
    last_day_df = select_source_rows(views.history, views.last_trade_day)
    presence = materialize(compute_ticker_presence(last_day_df, views.dimension))
    unmatched_df = presence.filter("only_side IS NOT NULL").select(
        "sec_id", "only_side"
    )
    Warehouse.scratch(spark).report("listed_vs_traded").replace(unmatched_df)
    return summarize_ticker_presence(presence).select(
        max_subquery(last_day_df, "dt").alias("trade_date"), "*"
    )


def warehouse_refresh_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all layers from landed responses and return prices with current security names."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_times = union_all(
        read(feed).select("extracted_at")
        for feed in FEEDS
        for read in (inputs.loads, inputs.pages)
    )
    refresh(warehouse, inputs, get_max_load_time(load_times) or EPOCH)
    dim_columns = ["short_name", "price_decimals"]
    return with_current_version(
        warehouse.fact.read(), warehouse.dimension.read(), dim_columns
    ).select(
        "price_key",
        "sec_id",
        "trade_date",
        "currency",
        "close_price",
        "split_cum_factor",
        "extracted_at",
        *dim_columns,
        "has_open_version",
    )


def warehouse_night_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all landed nightly batches in order on the stored warehouse and return step outcomes."""
    return night_reports_table(_run_all_nights(ModelViews(spark, data_dir))).read()


def stored_warehouse_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the acceptance criteria on the stored tables after all landed nightly batches."""
    return evaluate_acceptance_criteria(_run_all_nights(ModelViews(spark, data_dir)))


def second_exchange_onboarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onboard the odd-lot board as an exchange and return prices with security version counts."""
    views = ModelViews(spark, data_dir)
    job = _build_marts(views)
    add_exchange(job, views.listing, ODD_LOT_VENUE)
    dim_columns = ["security_key", "short_name", "price_decimals"]
    securities = job.warehouse.dimension.read().groupBy(*SECURITY_KEY)
    securities = securities.agg(
        F.count("*").alias("versions"),
        *(F.max(F.when(is_open(), F.col(name))).alias(name) for name in dim_columns),
    )
    prices = job.warehouse.fact.read().drop("extracted_at", "updated_at")
    return Lookup(securities, SECURITY_KEY).join(prices).fillna({"versions": 0})


def warehouse_test_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial build and return violation counts per check and whether the build passed."""
    views = ModelViews(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    outcome = trial_build(warehouse, views.inputs, views.last_run_at)
    grouped_results = (
        warehouse.report("trial_checks").read().groupBy("check_name", "severity")
    )
    violation_counts = grouped_results.agg(total("violations").alias("violations"))
    return with_status(violation_counts).withColumn(
        "build_ok", F.lit(outcome is Outcome.SUCCESS)
    )


def _build_raw_warehouse(inputs: Inputs, *feeds: Feed) -> Warehouse:
    warehouse = Warehouse.scratch(inputs.spark)
    publish_raw_layer(warehouse, inputs, feeds)
    return warehouse


def _create_fact_job(views: ModelViews, delay: timedelta = timedelta()) -> FactJob:
    warehouse = Warehouse.scratch(views.spark)
    return FactJob.from_loads(
        warehouse, views.history, views.splits, views.last_run_at + delay
    )


def _build_fact_before_last_night(views: ModelViews) -> FactJob:
    job = _create_fact_job(views)
    fact = job.warehouse.fact
    day = views.last_trade_day
    fact.replace(views.fact_at_end_of(day))
    SplitRecord(fact.current()).confirm(
        usable_splits(filter_loads_as_of(views.splits, end_of_day(day)))
    )
    return job


def _build_marts(views: ModelViews, *feeds: Feed) -> FactJob:
    """Build both marts and load the given raw feeds in a new warehouse. Return the fact job."""
    job = _create_fact_job(views)
    run_concurrently(
        views.spark,
        job.write,
        lambda: write_dimension(job.warehouse, views.listing, job.run_at),
        *(partial(job.warehouse.raw(feed).load, views.loads(feed)) for feed in feeds),
    )
    return job


def _run_all_nights(views: ModelViews) -> Warehouse:
    warehouse = _build_marts(views, *FEEDS).warehouse
    pages = filter_main_board(views.inputs.pages(HISTORY)).filter(
        F.col("market") == MAIN_MARKET
    )
    first_day, last_day = pages.agg(F.min("dt"), F.max("dt")).first()
    if first_day is not None:
        run_nights(warehouse, views.inputs, first_day, last_day)
    return warehouse


def _build_snapshot_before_last_load(
    views: ModelViews, warehouse: Warehouse
) -> ListingSnapshot:
    snapshot = ListingSnapshot(warehouse)
    snapshot.catch_up(
        views.prepared_listing.filter(F.col("extracted_at") < views.last_listing_at)
    )
    return snapshot


def _measure_attempts(
    table: VersionedTable,
    attempts: list[Callable[[], object]],
    key: list[str],
    value: str,
) -> DataFrame:
    """Run each attempt and materialize the table's metrics before the next one modifies it."""
    previous_row_count = table.read().count()
    attempt_metrics = []
    for attempt_number, attempt in enumerate(attempts, start=1):
        attempt()
        metrics = materialize(
            table.read().agg(
                F.lit(attempt_number).alias("attempt"),
                F.count("*").alias("row_count"),
                F.count_distinct(*key).alias("distinct_keys"),
                (F.count("*") - previous_row_count).alias("rows_added"),
                total(value).cast("double").alias("value_sum"),
            )
        )
        previous_row_count = metrics.first().row_count
        attempt_metrics.append(metrics)
    return union_all(attempt_metrics)
