"""End-to-end warehouse jobs: refresh, exchange onboarding and trial build.

The fact and dimension tables are always built concurrently and independently. Bad price data
doesn't block updates to security names on the site, and vice versa.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from closebook.conventions import Venue
from closebook.models.security_dim import prepare_listing
from closebook.models.staging import stage
from closebook.operators.loads import filter_latest_load_per_path
from closebook.operators.parallel import run_concurrently
from closebook.plans.dimension import build_dimension, write_dimension
from closebook.plans.exports import check_star_schema
from closebook.plans.fact import FactJob
from closebook.plans.ingest import LandingBatch
from closebook.plans.outcomes import Outcome, run_checks
from closebook.plans.warehouse import Warehouse
from closebook.quality import suites
from closebook.quality.suites import Check
from closebook.sources.feeds import FEEDS, HISTORY, LISTING, SPLITS, Feed
from closebook.sources.files import FileSystem
from closebook.sources.inputs import Inputs


def publish_raw_layer(
    warehouse: Warehouse, inputs: Inputs, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Write the latest archived load of each path to the raw layer."""
    steps = [partial(warehouse.raw(feed).load, inputs.loads(feed)) for feed in feeds]
    run_concurrently(warehouse.spark, *steps)


def refresh(warehouse: Warehouse, inputs: Inputs, run_at: datetime) -> Outcome:
    """Refresh every layer from the archived loads and the responses in the landing zone.

    Each step is idempotent: it overwrites its output or skips completed work, so an interrupted
    run can safely be restarted.
    """

    def ingest_feed(feed: Feed) -> tuple[DataFrame, Outcome]:
        landing = LandingBatch(inputs.pages(feed), feed)
        loads_df = inputs.loads(feed).unionByName(landing.accepted_rows())
        unresolved_failures, _ = run_concurrently(
            warehouse.spark,
            lambda: landing.report_failures(warehouse),
            lambda: warehouse.raw(feed).load(loads_df),
        )
        return loads_df, Outcome.FAILED if unresolved_failures else Outcome.SUCCESS

    def check_staging(feed: Feed) -> Outcome:
        return run_checks(
            warehouse, feed.name, suites.staging_checks(warehouse.staged(feed), feed)
        )

    def refresh_prices() -> list[Outcome]:
        ingest_results = run_concurrently(
            warehouse.spark, partial(ingest_feed, HISTORY), partial(ingest_feed, SPLITS)
        )
        check_outcomes = run_concurrently(
            warehouse.spark,
            lambda: FactJob.from_raw_layer(warehouse, run_at).build().outcome,
            partial(check_staging, HISTORY),
            partial(check_staging, SPLITS),
        )
        return [outcome for _, outcome in ingest_results] + check_outcomes

    def refresh_securities() -> list[Outcome]:
        # The raw layer keeps only the latest listing, but the snapshot needs every load.
        all_loads_df, ingest_outcome = ingest_feed(LISTING)
        build_outcome = build_dimension(warehouse, stage(all_loads_df, LISTING), run_at)
        return [ingest_outcome, build_outcome, check_staging(LISTING)]

    price_outcomes, security_outcomes = run_concurrently(
        warehouse.spark, refresh_prices, refresh_securities
    )
    return Outcome.of_all(
        [*price_outcomes, *security_outcomes, check_star_schema(warehouse)]
    )


def add_exchange(job: FactJob, listing_df: DataFrame, venue: Venue) -> Outcome:
    """Register another exchange, and load its board's history and staged listing into both marts.

    Rows and versions of other exchanges are unchanged. Rerunning with the same or newer loads
    brings the exchange up to date.
    """
    warehouse = job.warehouse
    warehouse.accept(venue)
    outcomes = run_concurrently(
        warehouse.spark,
        lambda: replace(job, venue=venue).catch_up().outcome,
        lambda: build_dimension(warehouse, listing_df, job.run_at, venue),
    )
    return Outcome.of_all([*outcomes, check_star_schema(warehouse)])


def trial_build(warehouse: Warehouse, inputs: Inputs, run_at: datetime) -> Outcome:
    """Build every model from scratch and run all quality checks on the written tables.

    This is the acceptance test for a change. It requires an empty warehouse location and writes
    its results to the `trial_checks` report.
    """
    if FileSystem(warehouse.spark, warehouse.root).names_in(warehouse.root):
        raise FileExistsError(
            f"{warehouse.root} is in use; a trial build needs a new folder"
        )
    history_df, listing_df, splits_df = (
        stage(inputs.loads(feed), feed) for feed in FEEDS
    )

    def write_and_read_back(rules: suites.ColumnRules, df: DataFrame) -> DataFrame:
        table = warehouse.table(f"staging/{rules.model}")
        table.replace(df)
        return table.read()

    def build_staging(feed: Feed) -> list[Check]:
        latest_df = stage(
            filter_latest_load_per_path(inputs.loads(feed), feed.path), feed
        )
        staged_df = write_and_read_back(suites.STAGING_RULES[feed], latest_df)
        checks = suites.staging_checks(staged_df, feed)
        if feed is LISTING:
            rules = suites.PREPARED_LISTING_RULES
            checks += rules.bind(
                write_and_read_back(rules, prepare_listing(staged_df, feed.load_key))
            )
        return checks

    def build_prices() -> list[Check]:
        FactJob.from_loads(warehouse, history_df, splits_df, run_at).write()
        return suites.fact_checks(warehouse.fact.read(), history_df, splits_df)

    def build_securities() -> list[Check]:
        write_dimension(warehouse, listing_df, run_at)
        return suites.dimension_checks(
            warehouse.dimension.read(), warehouse.snapshot.read()
        )

    steps = [
        build_prices,
        build_securities,
        *(partial(build_staging, feed) for feed in FEEDS),
    ]
    checks = [
        check
        for step_checks in run_concurrently(warehouse.spark, *steps)
        for check in step_checks
    ]
    checks += suites.star_checks(warehouse.fact.read(), warehouse.dimension.read())
    return run_checks(warehouse, "trial", checks)
