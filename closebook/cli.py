"""Command-line interface for running a job on a warehouse or a query on an input folder.

The exit code is 0 for success, 1 for failure, and 99 if there was nothing to do.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import SparkSession

from closebook.catalog import QUERIES, READ_ONLY_QUERIES
from closebook.conventions import RELOAD_DAYS, Venue
from closebook.models.price_fact import filter_main_board
from closebook.models.security_dim import prepare_listing
from closebook.models.staging import stage_splits
from closebook.operators.loads import filter_latest_load
from closebook.plans import (
    compaction,
    dimension,
    end_to_end,
    exports,
    ingest,
    night,
    retention,
    stored,
)
from closebook.plans.fact import FactJob, FactRun
from closebook.plans.outcomes import Outcome
from closebook.plans.snapshot import ListingSnapshot
from closebook.plans.warehouse import Warehouse
from closebook.session import build_session
from closebook.sources.feeds import LISTING, SPLITS
from closebook.sources.inputs import Inputs
from closebook.streaming import marts, summaries
from closebook.streaming.ingest import ingest_pages
from closebook.streaming.sinks import run_available_now

STREAMS = (
    "history-ingest",
    "price-fact",
    "listing-versions",
    "night-pairs",
    "last-prices",
    "load-quality",
    "portfolio-values",
)


def ingest_history(
    warehouse: Warehouse, inputs: Inputs, first_day: date, last_day: date | None = None
) -> Outcome:
    """Load the landed history for one trade day or an inclusive date range into the raw layer."""
    pages = inputs.read("history_pages")
    return ingest.ingest_history(warehouse, pages, first_day, last_day).outcome


def reload_listing(warehouse: Warehouse, inputs: Inputs) -> Outcome:
    """Replace each board's raw listing with its latest valid API response."""
    return ingest.ingest(warehouse, inputs.pages(LISTING), LISTING).outcome


def reload_splits(warehouse: Warehouse, inputs: Inputs) -> Outcome:
    """Replace the raw splits with the latest valid API response."""
    return ingest.ingest(warehouse, inputs.pages(SPLITS), SPLITS).outcome


def reload_details(warehouse: Warehouse, inputs: Inputs) -> None:
    """Replace the security details, which provide additional columns the snapshot can track."""
    warehouse.security_details.replace(inputs.read("security_details"))


def compact_history(
    warehouse: Warehouse, target_file_bytes: int = compaction.TARGET_FILE_BYTES
) -> None:
    """Write a copy of the raw history with its daily files compacted into monthly files."""
    compaction.compact_history(warehouse, target_file_bytes)


def build_fact(
    warehouse: Warehouse, run_at: datetime, export_day: date | None = None
) -> Outcome:
    """Rebuild the entire price fact table from the raw layer."""
    return _repair_fact(warehouse, run_at, FactJob.build, export_day)


def merge_fact(warehouse: Warehouse, trade_day: date, run_at: datetime) -> Outcome:
    """Merge a trade day and the previous six days into the fact table, and export the changes."""
    return exports.merge_and_export(
        FactJob.from_raw_layer(warehouse, run_at), trade_day
    ).outcome


def catch_up_fact(
    warehouse: Warehouse,
    run_at: datetime,
    window_start: date | None = None,
    look_back_days: int = RELOAD_DAYS,
    export_day: date | None = None,
) -> Outcome:
    """Merge all data from a start date, or from the fact table's latest date minus a lookback."""
    step = partial(
        FactJob.catch_up, window_start=window_start, look_back_days=look_back_days
    )
    return _repair_fact(warehouse, run_at, step, export_day)


def backfill_fact(
    warehouse: Warehouse, run_at: datetime, export_day: date | None = None
) -> Outcome:
    """Backfill the days whose latest raw load is missing from the fact table."""
    return _repair_fact(warehouse, run_at, FactJob.backfill, export_day)


def repair_fact(
    warehouse: Warehouse, run_at: datetime, export_day: date | None = None
) -> Outcome:
    """Recompute split factors made stale by a late-arriving or corrected split."""
    return _repair_fact(warehouse, run_at, FactJob.repair, export_day)


def _repair_fact(
    warehouse: Warehouse,
    run_at: datetime,
    step: Callable[[FactJob], FactRun],
    export_day: date | None,
) -> Outcome:
    job = FactJob.from_raw_layer(warehouse, run_at)
    if export_day is None:
        return exports.run_for_next_export(job, step).outcome
    return exports.run_and_export(job, step, export_day).outcome


def build_dimension(warehouse: Warehouse, run_at: datetime) -> Outcome:
    """Apply the raw listing to the snapshot, rebuild the dimension, and export it."""
    outcome = dimension.build_dimension(warehouse, warehouse.staged(LISTING), run_at)
    exports.export_securities(warehouse, outcome)
    return outcome


def back_up_snapshot(warehouse: Warehouse, label: str, run_at: datetime) -> None:
    """Copy the snapshot to a dated backup, and print the backup's name."""
    print(ListingSnapshot(warehouse).back_up(label, run_at))


def restore_snapshot(warehouse: Warehouse, backup: str) -> None:
    """Replace the snapshot with a backup."""
    ListingSnapshot(warehouse).restore(backup)


def track_columns(
    warehouse: Warehouse, columns: Sequence[str], run_at: datetime
) -> None:
    """Start tracking the given security details columns in the snapshot."""
    latest_listing = prepare_listing(
        filter_latest_load(filter_main_board(warehouse.staged(LISTING)))
    )
    ListingSnapshot(warehouse).start_tracking(columns, latest_listing, run_at)


def retire_column(warehouse: Warehouse, column: str, run_at: datetime) -> None:
    """Stop tracking a column in the snapshot, keeping its stored values."""
    ListingSnapshot(warehouse).retire(column, run_at)


def run_stream(
    warehouse: Warehouse,
    inputs: Inputs,
    stream: str,
    every_seconds: int | None = None,
    batch_bytes: int | None = None,
) -> None:
    """Run a stream from its checkpoint, either until it has caught up or indefinitely."""
    if batch_bytes and stream in ("price-fact", "listing-versions"):
        raise ValueError(
            f"{stream} needs whole loads, which a batch size would cut apart"
        )
    read_stream = partial(inputs.read_stream, batch_bytes=batch_bytes)
    now = partial(datetime.now, UTC)
    match stream:
        case "history-ingest":
            writer = ingest_pages(warehouse, read_stream("history_pages"))
        case "price-fact":
            splits = stage_splits(inputs.loads(SPLITS))
            writer = marts.upsert_prices(
                warehouse, read_stream("trade_history"), splits, now
            )
        case "listing-versions":
            writer = marts.track_listing(warehouse, read_stream("board_listing"), now)
        case "night-pairs":
            history = read_stream("trade_history")
            splits = read_stream("split_events")
            writer = summaries.track_nightly_load_pairs(warehouse, history, splits)
        case "last-prices":
            writer = summaries.track_last_prices(
                warehouse, read_stream("trade_history")
            )
        case "load-quality":
            writer = summaries.track_load_quality(
                warehouse, read_stream("trade_history")
            )
        case "portfolio-values":
            lots = read_stream("portfolio_lots")
            fact = warehouse.fact.read()
            existing_lots = inputs.read("portfolio_lots")
            writer = summaries.track_portfolio_values(
                warehouse, lots, fact, existing_lots
            )
        case _:
            raise ValueError(f"No stream is called {stream}")
    if every_seconds is None:
        run_available_now(writer)
    else:
        writer.trigger(
            processingTime=f"{every_seconds} seconds"
        ).start().awaitTermination()


def accept(warehouse: Warehouse) -> Outcome:
    """Show the acceptance check results for the stored tables, and fail unless all pass."""
    criteria = stored.evaluate_acceptance_criteria(warehouse)
    criteria.show(truncate=False)
    return (
        Outcome.SUCCESS if criteria.filter("NOT accepted").isEmpty() else Outcome.FAILED
    )


def add_exchange(
    warehouse: Warehouse, exchange: str, board: str, run_at: datetime
) -> Outcome:
    """Add or update an additional exchange in both marts from a board in the raw layer."""
    job = FactJob.from_raw_layer(warehouse, run_at)
    return end_to_end.add_exchange(
        job, warehouse.staged(LISTING), Venue(exchange, board)
    )


def run_query(
    inputs: Inputs,
    query: str,
    warehouse: Warehouse | None = None,
    output: str | None = None,
) -> None:
    """Run a query, and write its result as Parquet or show its first rows.

    The raw layer and marts are read from the warehouse if given, or else derived from the inputs.
    """
    if warehouse and query not in READ_ONLY_QUERIES:
        raise ValueError(f"{query} runs a job in a warehouse of its own")
    source = (
        stored.StoredViews(warehouse, inputs.folder) if warehouse else inputs.folder
    )
    result = QUERIES[query](inputs.spark, source)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def list_queries() -> None:
    """Print the name and description of every query."""
    width = max(map(len, QUERIES))
    for name, query in QUERIES.items():
        print(f"{name:{width}}  {_get_docstring_summary(query)}")


# A command's options are the parameters of its function; those without a default are required.
COMMANDS: dict[str, Callable[..., Outcome | None]] = {
    "night": night.run_nights,
    "refresh": end_to_end.refresh,
    "trial-build": end_to_end.trial_build,
    "accept": accept,
    "add-exchange": add_exchange,
    "publish-raw": end_to_end.publish_raw_layer,
    "ingest-history": ingest_history,
    "reload-listing": reload_listing,
    "reload-splits": reload_splits,
    "reload-details": reload_details,
    "compact-history": compact_history,
    "build-fact": build_fact,
    "merge-fact": merge_fact,
    "catch-up-fact": catch_up_fact,
    "backfill-fact": backfill_fact,
    "repair-fact": repair_fact,
    "build-dimension": build_dimension,
    "back-up-snapshot": back_up_snapshot,
    "restore-snapshot": restore_snapshot,
    "expire-states": retention.expire_states,
    "track-columns": track_columns,
    "retire-column": retire_column,
    "stream": run_stream,
    "query": run_query,
    "queries": list_queries,
}


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def setting(text: str) -> tuple[str, str]:
    """Parse KEY=VALUE into a (key, value) pair."""
    key, value = text.split("=", maxsplit=1)
    return key, value


OPTIONS = {
    "warehouse": {"help": "root folder of the warehouse"},
    "inputs": {"help": "folder that holds the input tables"},
    "run_at": {"type": instant, "help": "time of the run, such as 2026-04-02T00:30"},
    "trade_day": {
        "type": date.fromisoformat,
        "help": "the trade day, such as 2026-04-01",
    },
    "first_day": {"type": date.fromisoformat, "help": "first trade day to load"},
    "last_day": {
        "type": date.fromisoformat,
        "help": "last trade day; the first by default",
    },
    "window_start": {"type": date.fromisoformat, "help": "first trade day to merge"},
    "export_day": {
        "type": date.fromisoformat,
        "help": "release the changes now, in this export",
    },
    "look_back_days": {"type": int, "help": "days to merge before the fact's last day"},
    "target_file_bytes": {"type": int, "help": "size that compacted files aim at"},
    "batch_bytes": {"type": int, "help": "bytes of input files that a batch aims at"},
    "exchange": {"help": "code of the exchange"},
    "board": {"help": "the exchange's main board, as the raw folders name it"},
    "keep_days": {"type": int, "help": "days that it must stay possible to go back"},
    "label": {"help": "what the backup is for"},
    "backup": {"help": "name of the backup"},
    "columns": {
        "nargs": "+",
        "help": "staged names of the columns, such as isin lot_size",
    },
    "column": {"help": "name of the column"},
    "every_seconds": {"type": int, "help": "keep running, with a batch this often"},
    "output": {"help": "new folder for the result"},
}

POSITIONALS = {
    "stream": {"choices": STREAMS},
    "query": {
        "choices": QUERIES,
        "metavar": "QUERY",
        "help": "see the command `queries`",
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = vars(_build_parser().parse_args(argv))
    command = COMMANDS[arguments.pop("command")]
    settings = dict(arguments.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("closebook").setLevel(logging.INFO)
    for name, location_cls in (("warehouse", Warehouse), ("inputs", Inputs)):
        if name in arguments:
            spark = spark or build_session(settings=settings)
            arguments[name] = location_cls(spark, arguments[name])
    return (command(**arguments) or Outcome.SUCCESS).value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="closebook", description=__doc__)
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(function), description=function.__doc__
        )
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name in POSITIONALS:
                subparser.add_argument(parameter.name, **POSITIONALS[parameter.name])
            elif parameter.name in OPTIONS:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    **OPTIONS[parameter.name],
                )
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
