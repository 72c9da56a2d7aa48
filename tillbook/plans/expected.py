"""Load the DuckDB reference SQL that defines a query's expected result independently of its Spark code.

Each query's SQL is stored next to it in `<query>.sql`. A `-- uses: a, b` header on the first line lists
the CTEs in `shared/` that it depends on, and `$name` expands to the lambda in `shared/<name>.sql`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "shared"


def load_expected_sql(query: Callable) -> str | None:
    """Return the query's reference SQL as a single statement over the input tables, or None if it has none."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return prepend_shared_ctes(sql_path.read_text()) if sql_path.exists() else None


def prepend_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs that a statement depends on and expand `$name` placeholders."""
    if ctes := [
        f"{name} AS MATERIALIZED (\n{_read_shared_sql(name)})"
        for name in _resolve_dependencies(sql)
    ]:
        sql = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql}\n)"
    return re.sub(r"\$([a-z_]+)", lambda match: _read_shared_sql(match[1]), sql)


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the names of a statement's transitive CTE dependencies in topological order."""
    header = re.match(r"-- uses: (.+)", sql)
    names = header[1].split(", ") if header else []
    return list(
        dict.fromkeys(
            dep
            for name in names
            for dep in [*_resolve_dependencies(_read_shared_sql(name)), name]
        )
    )


def _read_shared_sql(name: str) -> str:
    return (_SHARED_SQL_DIR / f"{name}.sql").read_text()
