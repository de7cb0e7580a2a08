"""Global running totals without moving the whole table to a single partition."""

import json
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.operators.frames import get_shuffle_partitions

# Ranges are hash-partitioned across tasks, so the load is balanced only with several per task.
_RANGES_PER_TASK = 4


def array_literal(values: Iterable[float], element_type: str = "bigint") -> Column:
    """Build an array literal from a JSON string, so even a long array is a single plan node."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def count_at_most(boundaries: Sequence[int], key: Column) -> Column:
    """Count the ascending `boundaries` that are <= `key` by binary search; 0 for a null key."""
    boundary_array = array_literal(boundaries)
    steps = array_literal(
        (1 << bit for bit in reversed(range(len(boundaries).bit_length()))), "int"
    )

    def advance(acc: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, acc + step - 1) <= key, acc + step
        ).otherwise(acc)

    return F.aggregate(steps, F.lit(0), advance)


def range_partition(df: DataFrame, key: Column) -> Column:
    """Return a partition id that splits an integer key into ascending ranges of similar row count.

    Only the key is read to find the boundaries. They are literals in the expression, so unlike
    `spark_partition_id` it is deterministic across jobs and retries.
    """
    n_ranges = _RANGES_PER_TASK * get_shuffle_partitions(df)
    quantiles = array_literal((i / n_ranges for i in range(1, n_ranges)), "double")
    boundaries = df.agg(F.percentile_approx(key, quantiles, 10 * n_ranges)).first()[0]
    return count_at_most(sorted(set(boundaries or [])), key)


class PrefixSums:
    """Exclusive prefix sums of named integer columns, in key order.

    One pass sums each range partition. Those few totals become offsets, to which a window adds
    the running sum within the partition. `totals` holds the sums over all rows.
    """

    def __init__(self, df: DataFrame, key: Column, **amounts: Column):
        self._key = key
        self._amounts = amounts
        self._partition = range_partition(df, key)
        sums = [F.sum(amount).alias(name) for name, amount in amounts.items()]
        subtotals = {
            row[0]: row for row in df.groupBy(self._partition).agg(*sums).collect()
        }
        partition_ids = range(max(subtotals, default=0) + 1)
        self._offsets = {
            name: list(
                accumulate(
                    (
                        subtotals[i][name] if i in subtotals else 0
                        for i in partition_ids
                    ),
                    initial=0,
                )
            )
            for name in amounts
        }
        self.totals = {name: offsets[-1] for name, offsets in self._offsets.items()}

    def before(self, name: str, tiebreakers: Sequence[Column | str] = ()) -> Column:
        """Sum `name` over preceding rows. Null keys sort first; `tiebreakers` orders equal keys."""
        amount = self._amounts[name]
        window = Window.partitionBy(self._partition).orderBy(self._key, *tiebreakers)
        local_sum = (
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - amount
        )
        return F.get(array_literal(self._offsets[name]), self._partition) + local_sum
