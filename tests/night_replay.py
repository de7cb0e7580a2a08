"""Replay an input directory's nightly runs in order in DuckDB, using the queries' SQL equivalents.

Assumes one load of listing and splits per night, each later than all archived loads.
"""

from collections.abc import Iterator
from datetime import date
from pathlib import Path

import duckdb

from closebook.sql_twins import expand_includes

_TABLES = (
    "trade_history",
    "board_listing",
    "split_events",
    "history_pages",
    "reference_pages",
)
_IS_OPEN = "valid_to = TIMESTAMPTZ '9999-12-31 00:00:00+00'"
_EXPORT_SELECT_SQL = "SELECT price_key, currency, close_price, split_cum_factor"
_NOT_RUN_RESULT = ("not_run", "not_run", None)


class NightReplay:
    """Reference implementation of the warehouse, backed by an in-memory DuckDB database."""

    def __init__(self, input_dir: Path):
        self._database = duckdb.connect()
        self._run("SET TimeZone = 'UTC'")
        for table in _TABLES:
            self._set(f"all_{table}", f"FROM '{input_dir / table}.parquet'")
            self._set(table, f"FROM all_{table}")
        self._set("fact", "{{price_fact_full_build}}")
        self._set("released", "FROM fact")
        self._set("dimension", "{{security_dim_build}}")

    def reports(self) -> Iterator[tuple]:
        """Replay each nightly run and yield its report row."""
        for gate_row in self._run("FROM ({{mart_night_gate}}) ORDER BY trade_date"):
            trade_date, _, reference_status, decision, window_start = gate_row
            run_date_sql = f"DATE '{trade_date}' + 1"
            dim_result = (
                self._update_names(run_date_sql)
                if reference_status == "green"
                else _NOT_RUN_RESULT
            )
            fact_result = (
                self._update_prices(run_date_sql, window_start)
                if decision == "build"
                else _NOT_RUN_RESULT
            )
            [totals] = self._run(
                "SELECT count(*), sum(close_price), sum(split_cum_factor) FROM fact"
            )
            step_results = (
                value for pair in zip(fact_result, dim_result) for value in pair
            )
            yield *gate_row, *step_results, *totals, self._count("FROM dimension")

    def _update_names(self, run_date_sql: str) -> tuple:
        self._set("history_pages", "FROM all_history_pages LIMIT 0")
        self._set(
            "reference_pages",
            f"FROM all_reference_pages WHERE extracted_at::DATE = {run_date_sql}",
        )
        self._run("INSERT INTO board_listing BY NAME FROM ({{listing_reload}})")
        self._set("dimension", "{{security_dim_build}}")
        violation_count = self._count(
            f"""FROM dimension QUALIFY count_if({_IS_OPEN}) OVER (PARTITION BY sec_id) != 1
                OR short_name IS NULL OR price_decimals IS NULL
                OR (listing_from_date <= listing_till_date) IS NOT TRUE"""
        )
        active_listings_sql = (
            f"FROM dimension WHERE {_IS_OPEN} AND listing_till_date = DATE '9999-12-31'"
        )
        return *(
            ("red", "held") if violation_count else ("green", "released")
        ), self._count(active_listings_sql)

    def _update_prices(self, run_date_sql: str, window_start: date) -> tuple:
        in_window = f"trade_date >= DATE '{window_start}'"
        self._set("split_events", "{{splits_reload}}")
        self._set(
            "history_pages",
            f"FROM all_history_pages WHERE extracted_at::DATE <= {run_date_sql}",
        )
        self._set(
            "trade_history",
            "FROM all_trade_history UNION ALL BY NAME ({{history_ingest}})",
        )
        self._set("offered", "FROM ({{price_fact_full_build}}) WHERE " + in_window)
        self._set(
            "fact",
            "FROM offered UNION ALL FROM fact ANTI JOIN offered USING (price_key)",
        )
        self._set("splits", "{{usable_splits}}")
        violation_count = self._count(
            f"""FROM fact WHERE sec_id NOT IN (SELECT sec_id FROM dimension)
                OR {in_window} AND (currency IS DISTINCT FROM 'RUB' OR split_cum_factor <= 0)
                OR ({in_window} OR sec_id IN (SELECT secid FROM split_events)) AND abs(
                    split_cum_factor - (SELECT coalesce(round(product(ratio), 6), 1) FROM splits
                                        WHERE sec_id = fact.sec_id AND split_date <= trade_date)
                ) > 1e-6"""
        )
        changed_row_count = self._count(
            f"{_EXPORT_SELECT_SQL} FROM fact EXCEPT {_EXPORT_SELECT_SQL} FROM released"
        )
        if violation_count:
            return "red", "held", changed_row_count
        self._set("released", "FROM fact")
        return "green", "released", changed_row_count

    def _run(self, statement: str) -> list[tuple]:
        return self._database.execute(expand_includes(statement)).fetchall()

    def _set(self, table: str, query: str) -> None:
        self._run(f"CREATE OR REPLACE TABLE {table} AS {query}")

    def _count(self, query: str) -> int:
        return self._run(f"SELECT count(*) FROM ({query})")[0][0]
