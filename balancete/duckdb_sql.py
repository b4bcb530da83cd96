"""Load the DuckDB reference queries from the ``.sql`` files next to the jobs.

The queries are written for clarity rather than speed, and the tests compare job output against
them. Each query references the input tables by name. A first line of ``-- uses: a, b`` declares
dependencies on the results of other query files.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def names() -> set[str]:
    """Return the names of all reference queries."""
    return set(_find_sql_files())


def build_query(name: str) -> str:
    """Build a self-contained statement for the named query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _add_cte(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _add_cte(name: str, ctes: dict[str, str]) -> None:
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    first_line = sql.partition("\n")[0]
    if first_line.startswith(_USES_DIRECTIVE):
        for dependency in first_line.removeprefix(_USES_DIRECTIVE).split(","):
            _add_cte(dependency.strip(), ctes)
    ctes.setdefault(name, sql)
