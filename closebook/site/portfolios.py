"""Compute current portfolio positions and daily portfolio values."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.conventions import SECURITY_PARTITION_KEY, SECURITY_KEY
from closebook.models.star import with_current_version
from closebook.operators.frames import get_shuffle_partitions
from closebook.operators.lookup import Lookup
from closebook.operators.scratch import materialize
from closebook.operators.skew import Salting
from closebook.site.lots import is_opened_in_period, build_opening_periods
from closebook.site.trade_calendar import TradeCalendar

# Number of trading days pivoted into a single row, one column per day.
_BLOCK_DAYS = 16
_SLOTS = range(_BLOCK_DAYS)

# Target (lot, block) pairs per task. Also bounds a task's price rows and partial aggregates.
LOT_BLOCKS_PER_TASK = 8_000_000


def compute_positions(valued_lots: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return one row per portfolio and security, with its name and portfolio `weight`.

    Totals are aggregated and joined back; a window would put a whole portfolio into one task.
    """
    positions = materialize(
        valued_lots.filter("current_quantity IS NOT NULL")
        .groupBy("portfolio_id", *SECURITY_KEY)
        .agg(
            F.count("*").alias("lots"),
            F.sum("current_quantity").alias("current_quantity"),
            F.sum("position_value").alias("position_value"),
        )
    )
    totals = positions.groupBy("portfolio_id").agg(
        F.sum("position_value").alias("portfolio_value")
    )
    positions_with_totals = Lookup(totals, ["portfolio_id"]).join(positions)
    return with_current_version(
        positions_with_totals, dimension, ["short_name"]
    ).selectExpr(
        "portfolio_id",
        *SECURITY_KEY,
        "short_name",
        "lots",
        "current_quantity",
        "position_value",
        "try_divide(position_value, portfolio_value) AS weight",
    )


def compute_daily_values(
    lots: DataFrame, fact: DataFrame, lot_blocks_per_task: int = LOT_BLOCKS_PER_TASK
) -> DataFrame:
    """Compute each portfolio's open lots, unpriced lots and value per trading day.

    A portfolio's series starts at its first lot. Every lot contributes to every later day, so there
    are far more (lot, day) pairs than input or output rows. Days are therefore processed in blocks:
    each lot joins to one price row per block, blocks are aggregated per portfolio, and only the
    aggregates are exploded into daily rows.

    Lots are shuffled once, by portfolio, while the rows are still narrow. The partition count scales
    with the number of lots, and prices are broadcast or replicated to those partitions. Lots fan out
    to blocks in the join, which feeds a partial aggregation over only that task's portfolios.
    """
    fact = materialize(
        fact.select(*SECURITY_KEY, "trade_date", "close_price", "split_cum_factor")
    )
    calendar = TradeCalendar(fact)
    last_block = (calendar.days.count() - 1) // _BLOCK_DAYS
    price_blocks = _build_price_blocks(calendar.with_day_no(fact, "trade_date"))
    prices = Lookup(
        calendar.with_day_no(build_opening_periods(fact), "from_date")
        .selectExpr(
            "*", f"explode(sequence(day_no DIV {_BLOCK_DAYS}, {last_block})) AS block"
        )
        .drop("day_no")
        .join(price_blocks, [*SECURITY_KEY, "block"], "left"),
        SECURITY_KEY,
    )
    salting = Salting(lots, ["portfolio_id"])
    num_lot_blocks = salting.total_rows * (last_block + 1)
    num_tasks = max(
        get_shuffle_partitions(lots), ceil(num_lot_blocks / lot_blocks_per_task)
    )
    # Keep all keys non-null so the joins infer no extra null filters and can reuse one shuffle.
    task_id = F.coalesce(
        F.pmod(F.hash("portfolio_id", "portfolio_salt"), F.lit(num_tasks)), F.lit(0)
    )
    valid_lots = lots.filter(
        "quantity IS NOT NULL AND exchange IS NOT NULL AND sec_id IS NOT NULL"
    )
    salted_lots = salting.scatter(
        calendar.with_day_no(valid_lots, "open_date"), "portfolio_salt"
    )
    partitioned_lots = salted_lots.repartitionById(num_tasks, task_id)

    is_held = is_opened_in_period() & F.expr(f"day_no DIV {_BLOCK_DAYS} <= block")
    if prices.is_broadcast:
        priced_lots = prices.join(partitioned_lots, "inner", is_held)
    else:
        task_prices = _replicate_prices_per_task(
            prices.table, partitioned_lots, task_id
        ).repartitionById(num_tasks, "task")
        same_security = [
            F.col(key) == F.col(f"price_{key}") for key in SECURITY_PARTITION_KEY
        ]
        priced_lots = partitioned_lots.join(
            task_prices.hint("merge"),
            [*same_security, task_id == F.col("task"), is_held],
        )
    priced_lots = priced_lots.selectExpr("*", "quantity / opening_factor AS units")
    return calendar.with_trade_date(_explode_blocks(_sum_blocks(priced_lots))).select(
        "portfolio_id", "trade_date", "open_lots", "unpriced_lots", "portfolio_value"
    )


def _replicate_prices_per_task(
    prices: DataFrame, lots: DataFrame, task_id: Column
) -> DataFrame:
    """Replicate each price block once for every task whose lots can join to it."""
    # Using the same columns as the join lets Spark reuse the lots' shuffle instead of a new scan.
    required_ranges = lots.groupBy(task_id.alias("task"), *SECURITY_KEY).agg(
        F.count("quantity").alias("lots"),
        F.min("day_no").alias("first_day_no"),
        F.min("open_date").alias("first_opened"),
        F.max("open_date").alias("last_opened"),
    )
    return (
        required_ranges.filter("lots > 0")
        .join(prices.hint("merge"), list(SECURITY_PARTITION_KEY))
        .filter("from_date <= last_opened AND first_opened < to_date")
        .filter(f"first_day_no DIV {_BLOCK_DAYS} <= block")
        .select("task", *prices.columns)
        .withColumnsRenamed({key: f"price_{key}" for key in SECURITY_KEY})
    )


def _build_price_blocks(fact: DataFrame) -> DataFrame:
    """Pivot the daily value of one base unit into a single row per security and block."""
    return (
        fact.selectExpr(
            *SECURITY_KEY,
            f"day_no DIV {_BLOCK_DAYS} AS block",
            f"day_no % {_BLOCK_DAYS} AS slot",
            "split_cum_factor * close_price AS worth",
        )
        .groupBy(*SECURITY_KEY, "block")
        .agg(
            *(
                F.expr(f"max(IF(slot = {slot}, worth, NULL)) AS worth_{slot}")
                for slot in _SLOTS
            )
        )
    )


def _sum_blocks(priced_lots: DataFrame) -> DataFrame:
    agg_templates = (
        "count_if(first_slot <= {slot}) AS open_{slot}",
        "count_if(first_slot <= {slot} AND worth_{slot} IS NULL) AS unpriced_{slot}",
        "sum(IF(first_slot <= {slot}, units * worth_{slot}, NULL)) AS value_{slot}",
    )
    return (
        priced_lots.selectExpr("*", f"day_no - block * {_BLOCK_DAYS} AS first_slot")
        .groupBy("portfolio_id", "block")
        .agg(
            *(F.expr(sql.format(slot=slot)) for slot in _SLOTS for sql in agg_templates)
        )
    )


def _explode_blocks(block_sums: DataFrame) -> DataFrame:
    day_structs = ", ".join(
        f"""struct(block * {_BLOCK_DAYS} + {slot} AS day_no, open_{slot} AS open_lots,
                   unpriced_{slot} AS unpriced_lots,
                   coalesce(value_{slot}, 0) AS portfolio_value)""" for slot in _SLOTS
    )
    return block_sums.selectExpr(
        "portfolio_id", f"inline(array({day_structs}))"
    ).filter("open_lots > 0")
