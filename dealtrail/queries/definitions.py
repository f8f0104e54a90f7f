"""Reference implementations of the queries in plain DuckDB SQL.

The statements in `sql/` favour readability over performance, and the tests compare each query with
its reference. They read the input tables by name. `${name}` expands to the statement in `name.sql`.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def load_sql(name: str) -> str:
    return expand_includes((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def expand_includes(statement: str) -> str:
    return re.sub(r"\$\{(\w+)}", lambda match: f"\n{load_sql(match[1])}", statement)
