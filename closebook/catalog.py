"""Every query by name. A query takes a session and a folder of inputs and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from closebook.analytics import queries as analytics
from closebook.models import queries as models
from closebook.plans import queries as plans
from closebook.quality import queries as quality
from closebook.site import queries as site
from closebook.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (models, plans, quality, site, analytics, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
    if not name.startswith("_")
}

# These only ask, and so also take the views of a stored warehouse. The others each run a job.
READ_ONLY_QUERIES = {
    name
    for name, query in QUERIES.items()
    if inspect.getmodule(query) not in (plans, streaming)
}
