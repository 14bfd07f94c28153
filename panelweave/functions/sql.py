"""Helpers for quoting identifiers and literals in Spark SQL expressions.

Tables have up to a few hundred columns. A SQL string reaches the JVM in a single call, whereas
building the equivalent tree of ``Column`` objects takes dozens.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark replaces ${name} with a config value or environment variable, even inside quotes.
SUBSTITUTION_PREFIX = "${"


def identifier(name: str) -> str:
    """Quote a column name, which may contain anything except :data:`SUBSTITUTION_PREFIX`."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote arbitrary text as a SQL string literal."""
    escaped = (
        text.replace("\\", "\\\\")
        .replace("'", "\\'")
        .replace(SUBSTITUTION_PREFIX, "$\\{")
    )
    return f"'{escaped}'"


def is_one_of(value: str, candidates: Iterable[str]) -> str:
    """Build an ``IN`` predicate over string literals, or ``false`` if ``candidates`` is empty."""
    in_list = ", ".join(map(literal, candidates))
    return f"({value} IN ({in_list}))" if in_list else "false"


def all_present(columns: Iterable[str]) -> str:
    """Build a predicate that is true when all the columns are non-null."""
    return (
        "(" + " AND ".join(f"{identifier(name)} IS NOT NULL" for name in columns) + ")"
    )


def prevent_filter_pushdown(expression: str) -> str:
    """Wrap an expensive expression so that filter pushdown cannot cause it to be evaluated again."""
    return f"explode(array({expression}))"


def parse_exprs(*expressions: str) -> list[Column]:
    """Parse SQL strings into columns, for ``agg`` and other methods that accept only columns."""
    return [F.expr(text) for text in expressions]
