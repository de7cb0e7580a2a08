"""Builders for small test inputs. All tickers, names and prices are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, time, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebook.models.staging import stage_history, stage_listing, stage_splits
from closebook.sources.feeds import HISTORY, LISTING, Feed
from closebook.sources.inputs import SCHEMAS

_ids = count(1)


def day(number: int) -> date:
    """Return the given day of March 2026; out-of-range numbers roll over into other months."""
    return date(2026, 2, 28) + timedelta(days=number)


def night(number: int, minute: int = 0) -> datetime:
    """Return the UTC timestamp `minute` minutes after the end of `day(number)`."""
    return datetime.combine(day(number + 1), time(), UTC) + timedelta(minutes=minute)


def make_trade(secid: str | None, on: int, close: float | None, **overrides) -> dict:
    """Build a trade history row for the main board, extracted the night after the trade date."""
    return {
        "secid": secid,
        "legalcloseprice": close,
        "closeprice": close,
        "currencyid": "SUR",
        "boardid": overrides.get("board", "TQBR"),
        "tradedate": day(on),
        "extracted_at": night(on),
        "market": "shares",
        "board": "TQBR",
        "dt": day(on),
        **overrides,
    }


def make_listing(secid: str | None, on: int, **overrides) -> dict:
    """Build a board listing row for a security, extracted the night after `day(on)`."""
    return {
        "secid": secid,
        "boardid": overrides.get("board", "TQBR"),
        "shortname": f"{secid} short",
        "secname": f"{secid} full",
        "decimals": 2,
        "history_from": day(-100),
        "history_till": day(on),
        "extracted_at": night(on),
        "market": "shares",
        "board": "TQBR",
        **overrides,
    }


def split(
    secid: str | None, on: int, before: int | None, after: int | None, **overrides
) -> dict:
    """Build a split event row, extracted before `day(1)` by default."""
    return {
        "secid": secid,
        "tradedate": day(on),
        "qty_before": before,
        "qty_after": after,
        "extracted_at": night(-1),
        "engine": "stock",
        **overrides,
    }


def make_lot(
    portfolio_id: int, sec_id: str | None, on: int, quantity: int | None, **overrides
) -> dict:
    """Build a purchase lot row, created the night after its open date."""
    return {
        "lot_id": next(_ids),
        "portfolio_id": portfolio_id,
        "exchange": "MOEX",
        "sec_id": sec_id,
        "open_date": day(on),
        "quantity": quantity,
        "created_at": night(on),
        **overrides,
    }


def make_response_body(
    feed: Feed, rows: Iterable[dict], columns: Sequence[str] | None = None
) -> str:
    """Serialize raw rows as an exchange response with the given source columns (default: all)."""
    column_mapping = {field.source_name: field.name for field in feed.fields}
    columns = feed.source_names if columns is None else columns
    data = [[row.get(column_mapping.get(name)) for name in columns] for row in rows]
    return json.dumps({feed.block: {"columns": columns, "data": data}}, default=str)


def page(feed: Feed, on: int, content: str | Iterable[dict], **overrides) -> dict:
    """Build a landed page from a response body or raw rows, extracted the night after `day(on)`."""
    is_board_feed = feed in (HISTORY, LISTING)
    return {
        "page_id": next(_ids),
        "feed": feed.name,
        "engine": "stock",
        "market": "shares" if is_board_feed else "",
        "board": "TQBR" if is_board_feed else "",
        "dt": day(on),
        "extracted_at": night(on),
        "body": (
            content if isinstance(content, str) else make_response_body(feed, content)
        ),
        **overrides,
    }


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and tuples."""
    parsed_schema = StructType.fromDDL(schema)
    records = [dict(zip(parsed_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(_to_arrow_table(parsed_schema, records), parsed_schema)


def make_input_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the given input table."""
    return spark.createDataFrame(_to_arrow_table(SCHEMAS[table], rows), SCHEMAS[table])


def staged_history(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return stage_history(make_input_df(spark, "trade_history", rows))


def staged_listing(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return stage_listing(make_input_df(spark, "board_listing", rows))


def staged_splits(spark: SparkSession, rows: Iterable[dict] = ()) -> DataFrame:
    return stage_splits(make_input_df(spark, "split_events", rows))


def add_file(data_dir: Path, table: str, rows: Iterable[dict]) -> Path:
    """Append one Parquet file to an input table under `data_dir` and return its path."""
    file_path = data_dir / f"{table}.parquet" / f"part-{next(_ids):06d}.parquet"
    file_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(SCHEMAS[table], rows), file_path)
    return file_path


def write_inputs(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to `data_dir`; omitted tables are written empty."""
    for table in SCHEMAS:
        add_file(data_dir, table, tables.get(table, ()))
    return str(data_dir)


def list_data_files(directory: str | Path) -> set[Path]:
    """Return the Parquet files under a directory. File names are unique to each write."""
    return set(Path(directory).rglob("part-*.parquet"))


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
