"""Reference implementations of the queries in plain DuckDB SQL, used by the tests to check results.

``<query>.sql`` defines a query, and ``parts/`` holds shared subqueries. A first-line directive like
``-- uses: panel, roster`` includes those files as CTEs. The statements favour readability over
performance and share no code with the library.
"""

from __future__ import annotations

from importlib.resources import files
from string import Template

_USES_DIRECTIVE = "-- uses:"

# Template values for $missing, $whole and $decimal: missing-value tokens and integer/decimal regexes.
_CONSTANTS = {
    "missing": """('', '.', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null',
        'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')""",
    "whole": "'^[[:space:]]*[+-]?[0-9]+[[:space:]]*$'",
    "decimal": "'^[[:space:]]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*$'",
}


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a query or part, reading from views named after the tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _read_sql_file(cte_name)
        first_line = sql.partition("\n")[0]
        if first_line.startswith(_USES_DIRECTIVE):
            for dependency in first_line.removeprefix(_USES_DIRECTIVE).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return Template(f"WITH {definitions}\nSELECT * FROM {name}").safe_substitute(
        _CONSTANTS
    )


def _read_sql_file(name: str) -> str:
    path = files(__name__) / f"{name}.sql"
    return (
        path if path.is_file() else files(__name__) / "parts" / path.name
    ).read_text("utf-8")
