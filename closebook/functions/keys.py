"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(first: Column | str, *others: Column | str) -> Column:
    """Concatenate the key columns with '|', formatting dates as yyyy-MM-dd.

    The key is null if any column is null, so an invalid row can't collide with another row's key.
    """
    parts = [first]
    for column in others:
        parts += [F.lit("|"), column]
    return F.concat(*parts)
