"""Reference implementations of the named queries in DuckDB SQL.

The statements favour readability over speed, and the tests compare each query with its reference.
``NAME.sql`` implements the query of that name, and ``shared/`` holds reusable CTEs. A first line
of ``-- uses: a, b`` makes other statements available as CTEs.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"-- uses: (.+)\n")


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def equivalent_sql(name: str) -> str:
    """Build a query's full SQL statement, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _resolve_ctes(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_ctes(name: str) -> dict[str, str]:
    path = files(__name__) / f"{name}.sql"
    sql = (
        path if path.is_file() else files(__name__) / "shared" / f"{name}.sql"
    ).read_text("utf-8")
    uses_match = _USES_PATTERN.match(sql)
    ctes: dict[str, str] = {}
    for dependency in uses_match[1].split(", ") if uses_match else ():
        ctes |= _resolve_ctes(dependency)
    return ctes | {name: sql}
