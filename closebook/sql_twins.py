"""Reference implementations of the queries in plain DuckDB SQL.

Each lives in the `sql` directory next to its query and favours clarity over performance. The tests
validate the Spark results against them. `{{name}}` includes another statement, which picks up any
input table that an enclosing WITH clause has redefined.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_equivalent(name: str) -> bool:
    """Return whether a SQL equivalent exists. Estimates, model scores and timings have none."""
    return name in _SQL_FILES


def get_sql_equivalent(name: str) -> str:
    """Return the self-contained SQL for `name`, which reads views named after the input tables."""
    return expand_includes(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_includes(statement: str) -> str:
    """Recursively expand the `{{name}}` includes in a SQL statement."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"\n{get_sql_equivalent(match[1])}", statement
    )
