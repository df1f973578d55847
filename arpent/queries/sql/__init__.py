"""DuckDB SQL reference implementations of the queries that have exact results.

The statements are written for easy review, not for scale. Tests compare the Spark jobs against
them. A `${path}` placeholder in a statement includes the file `path.sql` from this directory.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    entries = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        entry.removesuffix(".sql") for entry in entries if entry.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a query's SQL and expand its includes. The SQL expects views named after the tables."""
    sql = _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
    return re.sub(r"\$\{([\w/]+)\}", lambda match: load_statement(match[1]), sql)
