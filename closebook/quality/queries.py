"""Checks, reconciliations and source monitors over inputs or a stored warehouse.

Queries named `check_*` return violations; an empty result means the check passed.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.conventions import SECURITY_PARTITION_KEY
from closebook.models.price_fact import (
    filter_main_board,
    nightly_window_start,
    build_quotes,
    get_rejected_history,
    select_source_rows,
)
from closebook.models.security_dim import (
    with_run_at,
    prepare_listing,
    get_rejected_listing,
    build_observations,
    build_versions_per_board,
)
from closebook.models.splits import get_invalid_splits
from closebook.models.views import ModelViews, Source, get_model_views
from closebook.operators.frames import union_with_label
from closebook.operators.parallel import run_concurrently
from closebook.quality import checks, monitors, reconciliation
from closebook.quality.suites import (
    DIMENSION_RULES,
    FACT_RULES,
    PREPARED_LISTING_RULES,
    SNAPSHOT_RULES,
    STAGING_RULES,
    ColumnRules,
)
from closebook.sources.feeds import FEEDS, HISTORY, LISTING, SPLITS


def check_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate keys in the staging models and the prepared listing."""
    models = _get_staging_models(get_model_views(spark, source))
    return union_with_label(
        "model",
        {
            rules.model: checks.find_duplicate_keys(df, rules.key)
            for rules, df in models.items()
        },
    )


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Return the null count for every required column of every model, including zero counts."""
    views = get_model_views(spark, source)
    models = {**_get_all_models(views), SNAPSHOT_RULES: views.snapshot}
    return union_with_label(
        "model",
        {
            rules.model: checks.count_nulls(df, rules.required)
            for rules, df in models.items()
        },
    )


def check_accepted_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return exchanges, currencies and boards in the marts that the site doesn't expect."""
    views = get_model_views(spark, source)
    return union_with_label(
        "model",
        {
            "fact": checks.find_unaccepted_values(views.fact, FACT_RULES.accepted),
            "dimension": checks.find_unaccepted_values(
                views.dimension, DIMENSION_RULES.accepted
            ),
        },
    )


def check_fact_has_security(spark: SparkSession, source: Source) -> DataFrame:
    """Return fact rows whose ticker is missing from the dimension."""
    views = get_model_views(spark, source)
    return checks.find_orphan_prices(views.fact, views.dimension)


def check_listing_interval_ordered(spark: SparkSession, source: Source) -> DataFrame:
    """Return versions whose listing start date is after their listing end date."""
    return checks.find_reversed_listing_dates(get_model_views(spark, source).dimension)


def check_null_price_means_no_trades(spark: SparkSession, source: Source) -> DataFrame:
    """Return dates on which a security traded but has no official close (warning only)."""
    views = get_model_views(spark, source)
    return checks.find_trades_without_price(
        views.fact, filter_main_board(views.history)
    )


def check_one_open_version(spark: SparkSession, source: Source) -> DataFrame:
    """Return securities without exactly one open version, e.g. those removed from the listing."""
    return checks.find_invalid_open_version_counts(
        get_model_views(spark, source).dimension
    )


def check_versions_do_not_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Return versions that would overlap if the dimension were built from all boards."""
    runs = with_run_at(prepare_listing(get_model_views(spark, source).listing))
    return checks.find_overlapping_versions(build_versions_per_board(runs))


def check_split_ratio_positive(spark: SparkSession, source: Source) -> DataFrame:
    """Return published splits with a zero or negative quantity."""
    return checks.find_non_positive_ratios(
        get_model_views(spark, source).staging(SPLITS)
    )


def check_split_factor_positive(spark: SparkSession, source: Source) -> DataFrame:
    """Return fact rows whose factor isn't positive, e.g. a large reverse split rounded to zero."""
    return checks.find_non_positive_factors(get_model_views(spark, source).fact)


def check_split_factor_matches_source(spark: SparkSession, source: Source) -> DataFrame:
    """Return factors left stale by late or corrected splits after the last nightly merge.

    `first_bad_date` is the date from which the security needs repair.
    """
    views = get_model_views(spark, source)
    window_start = nightly_window_start(views.last_trade_day)
    stale = checks.stale_factors(
        views.fact_after_last_night, views.splits, window_start
    )
    first_bad_date = F.min("trade_date").over(
        Window.partitionBy(*SECURITY_PARTITION_KEY)
    )
    return stale.withColumn("first_bad_date", first_bad_date)


def check_path_matches_file(spark: SparkSession, source: Source) -> DataFrame:
    """Return raw rows whose board or trade date doesn't match their partition path."""
    views = get_model_views(spark, source)
    history = views.current_raw(HISTORY)
    listing = views.current_raw(LISTING)
    mismatches = {
        HISTORY.name: checks.find_path_mismatches(
            history, {"boardid": "board", "tradedate": "dt"}
        ),
        LISTING.name: checks.find_path_mismatches(listing, {"boardid": "board"}),
    }
    return union_with_label("source", mismatches).select(
        "source", "board", "dt", "sec_id", "column_name", "file_value"
    )


def check_price_invariants(spark: SparkSession, source: Source) -> DataFrame:
    """Return history rows with inconsistent prices or volumes."""
    return checks.find_price_rule_violations(
        get_model_views(spark, source).current_raw(HISTORY)
    )


def grain_proof(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each model has exactly one row per key."""
    models = _get_all_models(get_model_views(spark, source))
    return union_with_label(
        "model",
        {
            rules.model: reconciliation.check_grain(df, rules.key)
            for rules, df in models.items()
        },
    )


def fact_staging_parity(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile staging and fact row counts per trade date, accounting for excluded rows."""
    views = get_model_views(spark, source)
    return reconciliation.reconcile_staging_with_fact(
        select_source_rows(views.history), views.fact
    )


def full_vs_incremental_parity(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the incrementally maintained fact table with a full rebuild, per trade date."""
    views = get_model_views(spark, source)
    return reconciliation.reconcile_full_with_incremental(
        views.rebuilt_fact, views.fact_after_last_night
    )


def fact_open_version_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return securities that have prices but no open version to supply a display name."""
    views = get_model_views(spark, source)
    return reconciliation.find_securities_without_open_version(
        views.fact, views.dimension
    )


def open_version_proof(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether the counts of open versions, securities and listing tickers match."""
    views = get_model_views(spark, source)
    return reconciliation.reconcile_open_versions_with_listing(
        views.dimension, views.last_listing
    )


def quarantine_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count source rows rejected by a full build per load, key and reason, to report upstream."""
    views = get_model_views(spark, source)
    history = select_source_rows(views.history)
    runs = with_run_at(views.prepared_listing)
    rejected_by_feed = {
        HISTORY.name: get_rejected_history(history, build_quotes(history)).withColumn(
            "day", F.col("dt")
        ),
        LISTING.name: get_rejected_listing(runs, build_observations(runs)),
        SPLITS.name: get_invalid_splits(views.splits).withColumn(
            "day", F.col("trade_date")
        ),
    }
    return (
        union_with_label("feed", rejected_by_feed)
        .groupBy(
            "feed", "extracted_at", "sec_id", F.col("day").alias("trade_date"), "reason"
        )
        .agg(F.count("*").alias("row_count"))
    )


def data_freshness(spark: SparkSession, source: Source) -> DataFrame:
    """Report the freshness of each raw source and mart."""
    views = get_model_views(spark, source)
    get_arrivals = monitors.latest_arrivals
    return monitors.compute_freshness(
        {
            HISTORY.name: get_arrivals(
                views.current_raw(HISTORY), "board", last_trade_date="dt"
            ),
            LISTING.name: get_arrivals(views.current_raw(LISTING), "board"),
            SPLITS.name: get_arrivals(views.current_raw(SPLITS), "engine"),
            "fact": get_arrivals(
                views.fact,
                "exchange",
                last_trade_date="trade_date",
                last_updated_at="updated_at",
            ),
            "dimension": get_arrivals(
                views.dimension, "exchange", last_updated_at="updated_at"
            ),
        }
    ).select(
        "source",
        "scope",
        "row_count",
        "last_extracted_at",
        "days_behind",
        "last_trade_date",
        "last_updated_at",
    )


def source_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Report added, dropped or renamed source columns before they cause nulls downstream."""
    inputs = get_model_views(spark, source).inputs
    return union_with_label(
        "feed",
        {
            feed.name: monitors.detect_schema_drift(inputs.pages(feed), feed)
            for feed in FEEDS
        },
    )


def history_load_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Report which trade dates were never loaded or loaded too late, for planning backfills."""
    return monitors.build_load_calendar(get_model_views(spark, source).loads(HISTORY))


def history_restatements(spark: SparkSession, source: Source) -> DataFrame:
    """Return the changes introduced by each reload of a trade date."""
    return monitors.detect_restatements(get_model_views(spark, source).history)


def split_source_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the splits added, corrected or withdrawn by each reload."""
    return monitors.detect_split_changes(get_model_views(spark, source).splits)


def _get_staging_models(views: ModelViews) -> dict[ColumnRules, DataFrame]:
    models = {rules: views.staging(feed) for feed, rules in STAGING_RULES.items()}
    prepared_listing = prepare_listing(models[STAGING_RULES[LISTING]], LISTING.load_key)
    return {**models, PREPARED_LISTING_RULES: prepared_listing}


def _get_all_models(views: ModelViews) -> dict[ColumnRules, DataFrame]:
    staging, fact, dimension = run_concurrently(
        views.spark,
        lambda: _get_staging_models(views),
        lambda: views.fact,
        lambda: views.dimension,
    )
    return {**staging, FACT_RULES: fact, DIMENSION_RULES: dimension}
