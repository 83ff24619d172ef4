"""Reference implementations of the queries in DuckDB SQL, using their default parameters.

The statements in `sql/` favor clarity over scalability, and the tests compare the Spark results against
them. They reference input tables by name. A `{{name}}` placeholder expands to the statement in `name.sql`.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_plain_sql(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def render_plain_sql(name: str) -> str:
    """Return the named SQL statement with its placeholders recursively expanded into subqueries."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{render_plain_sql(match.group(1))})",
        template,
    )
