"""Reference implementations of the named queries in plain DuckDB SQL over the source tables.

The statements favour clarity over speed, and the tests compare each query with its reference SQL.
Within a file, the placeholder `{name}` expands to the statement in `name.sql`.
"""

import re
from importlib.resources import files

_FOLDER = files(__name__)


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with the given name exists."""
    return _FOLDER.joinpath(f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load the named SQL statement, recursively expanding placeholders into subqueries."""
    template = _FOLDER.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
