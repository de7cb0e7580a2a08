"""Data quality check suites for each model, and aggregation of their results."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.conventions import EXCHANGE, DEFAULT_VENUE, ISO_ROUBLE, MAIN_BOARD, Venue
from closebook.models.price_fact import filter_since
from closebook.models.security_dim import SECURITY_DIM
from closebook.models.splits import CurrentSplits
from closebook.operators.frames import union_all
from closebook.quality import checks
from closebook.sources.feeds import HISTORY, LISTING, SPLITS, Feed

ERROR = "error"
WARN = "warn"
PASS = "pass"

STALE_FACTORS = "check_split_factor_matches_source"
WITHDRAWN_FACTORS = "check_no_factor_of_withdrawn_split"


@dataclass(frozen=True)
class Check:
    """A check bound to a DataFrame. Errors block downstream steps; warnings don't.

    `count` is the SQL aggregate that counts the violations in `rows`. Checks bound to the same
    DataFrame are evaluated in a single pass.
    """

    name: str
    model: str
    rows: DataFrame
    severity: str = ERROR
    count: str = "count(*)"


@dataclass(frozen=True, eq=False)
class ColumnRules:
    """The unique key, required columns and accepted values declared for a model.

    `forbidden` maps additional check names to SQL conditions that no row may match.
    """

    model: str
    key: str
    required: Sequence[str]
    accepted: Mapping[str, Sequence[str]] = field(default_factory=dict)
    forbidden: Mapping[str, str] = field(default_factory=dict)

    def accepting(self, venues: Sequence[Venue]) -> "ColumnRules":
        """Return a copy of the rules with accepted exchanges and boards taken from `venues`."""
        venue_values = dict(zip(Venue._fields, zip(*venues)))
        accepted = {
            name: venue_values.get(name, values)
            for name, values in self.accepted.items()
        }
        return replace(self, accepted=accepted)

    def bind(self, df: DataFrame) -> list[Check]:
        """Build the checks for these rules on `df`. All except uniqueness share one scan."""
        null_count_sql = " + ".join(
            f"count(*) - count(`{name}`)" for name in self.required
        )
        counts = {"check_not_null": null_count_sql}
        counts |= {
            name: f"count_if({condition})" for name, condition in self.forbidden.items()
        }
        unaccepted = [
            F.when(~F.col(name).isin(*values), F.col(name)).alias(name)
            for name, values in self.accepted.items()
        ]
        profile = df.groupBy(unaccepted).agg(
            *(F.expr(sql).alias(n) for n, sql in counts.items())
        )
        totals = {name: f"sum({name})" for name in counts}
        if self.accepted:
            totals["check_accepted_values"] = " + ".join(
                map("count(DISTINCT {})".format, self.accepted)
            )
        return [
            Check(
                "check_unique_keys",
                self.model,
                checks.find_duplicate_keys(df, self.key),
            ),
            *(
                Check(name, self.model, profile, count=total)
                for name, total in totals.items()
            ),
        ]


# Each model is named after the query that returns it.
STAGING_RULES = {
    HISTORY: ColumnRules(
        "stg_history", "history_key", ["history_key", "board", "dt", "sec_id"]
    ),
    LISTING: ColumnRules(
        "stg_listing", "listing_key", ["listing_key", "board", "sec_id"]
    ),
    SPLITS: ColumnRules(
        "stg_splits", "split_key", ["split_key", "engine", "trade_date", "sec_id"]
    ),
}
PREPARED_LISTING_RULES = ColumnRules(
    "int_listing", "security_id", ["security_id", "listing_till_date"]
)
SNAPSHOT_RULES = ColumnRules(
    "listing_snapshot_run", "version_id", ["version_id", "security_id"]
)
FACT_RULES = ColumnRules(
    "price_fact_full_build",
    "price_key",
    [
        "price_key",
        "exchange",
        "sec_id",
        "trade_date",
        "currency",
        "extracted_at",
        "updated_at",
    ],
    accepted={"exchange": [EXCHANGE], "currency": [ISO_ROUBLE]},
    forbidden={"check_split_factor_positive": checks.INVALID_FACTOR},
)
DIMENSION_RULES = ColumnRules(
    "security_dim_build",
    "security_key",
    [name for name in SECURITY_DIM.schema.names if name != "full_name"],
    accepted={"exchange": [EXCHANGE], "board": [MAIN_BOARD]},
    forbidden={"check_listing_interval_ordered": checks.REVERSED_DATES},
)


def staging_checks(staged: DataFrame, feed: Feed) -> list[Check]:
    """Build the checks for a feed's staged rows."""
    rules = STAGING_RULES[feed]
    suite = rules.bind(staged)
    if feed is SPLITS:
        invalid_ratios = checks.find_non_positive_ratios(staged)
        suite.append(Check("check_split_ratio_positive", rules.model, invalid_ratios))
    return suite


def fact_checks(
    fact: DataFrame,
    history: DataFrame,
    splits: DataFrame | CurrentSplits,
    window_start: date | None = None,
    venues: Sequence[Venue] = (DEFAULT_VENUE,),
) -> list[Check]:
    """Build the fact table's integrity and source consistency checks, for all dates or a window.

    The key includes the date, so uniqueness in every window implies global uniqueness. A late split
    affects earlier dates, so securities with splits are checked across all of `fact`. For other
    securities, a factor mismatch before the window indicates a withdrawn split and is a warning.
    """
    model = FACT_RULES.model
    windowed_fact = filter_since(fact, window_start)
    venue_history = history.filter(
        F.col("board").isin([venue.board for venue in venues])
    )
    unpriced = checks.find_trades_without_price(
        windowed_fact, filter_since(venue_history, window_start, "dt")
    )
    current_splits = (
        splits if isinstance(splits, CurrentSplits) else CurrentSplits.of(splits)
    )
    mismatches = checks.find_mismatched_factors(fact, current_splits, window_start)
    suite = [
        *FACT_RULES.accepting(venues).bind(windowed_fact),
        Check(STALE_FACTORS, model, mismatches, count="count_if(in_scope)"),
        # A security's first day can have trades but no official close.
        Check("check_null_price_means_no_trades", model, unpriced, WARN),
    ]
    if window_start is not None:
        suite.append(
            Check(WITHDRAWN_FACTORS, model, mismatches, WARN, "count_if(NOT in_scope)")
        )
    return suite


def dimension_checks(
    dimension: DataFrame,
    snapshot: DataFrame,
    venues: Sequence[Venue] = (DEFAULT_VENUE,),
) -> list[Check]:
    """Build the checks for the dimension and its source snapshot."""
    model = DIMENSION_RULES.model
    return [
        *SNAPSHOT_RULES.bind(snapshot),
        *DIMENSION_RULES.accepting(venues).bind(dimension),
        Check(
            "check_one_open_version",
            model,
            checks.find_invalid_open_version_counts(dimension),
        ),
        Check(
            "check_versions_do_not_overlap",
            model,
            checks.find_overlapping_versions(dimension),
        ),
    ]


def star_checks(fact: DataFrame, dimension: DataFrame) -> list[Check]:
    """Build the fact-to-dimension referential integrity checks, covering all trade dates."""
    orphans = checks.find_orphan_prices(fact, dimension)
    return [Check("check_fact_has_security", FACT_RULES.model, orphans)]


def count_violations(suite: Iterable[Check]) -> DataFrame:
    """Return `violations` and `status` for each check and model, as a single query."""
    structs_by_df = defaultdict(list)
    for check in suite:
        structs_by_df[check.rows].append(
            f"""struct('{check.name}' AS check_name, '{check.model}' AS model,
                       '{check.severity}' AS severity, coalesce({check.count}, 0) AS violations)"""
        )
    counts = union_all(
        df.selectExpr(f"array({', '.join(structs)}) AS found").selectExpr(
            "inline(found)"
        )
        for df, structs in structs_by_df.items()
    )
    return with_status(counts)


def with_status(counts: DataFrame) -> DataFrame:
    """Add `status`: 'pass' if there are no violations, otherwise the check's severity."""
    passed = F.col("violations") == 0
    return counts.withColumn(
        "status", F.when(passed, PASS).otherwise(F.col("severity"))
    )
