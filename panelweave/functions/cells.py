"""SQL expressions that parse raw string cells to their declared types and detect missing or invalid values.

Spark's built-in casts also accept ``1d``, ``0x1p3`` and ``Infinity``, and throw an exception internally
for every string they reject. A cell's format is therefore validated before it is cast.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from panelweave.functions.sql import is_one_of

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# A number with no exponent and at most 38 integer digits is finite even as a float.
_FINITE_DECIMAL_PATTERN = r"-?[0-9]{1,38}+(?:\.[0-9]*+)?"


def _matches_number_pattern(cell: str, number_pattern: str) -> str:
    # Fast path: most cells are a single digit or a dot, so they can skip the regex.
    pattern = rf"r'\A\s*+{number_pattern}\s*+\z'"
    return f"IF(octet_length({cell}) = 1, contains('0123456789', {cell}), {cell} RLIKE {pattern})"


def is_missing(cell: str, missing_tokens: Sequence[str]) -> str:
    """Check whether a cell is null, empty or an exact match for a missing-value token."""
    return f"({cell} IS NULL OR {is_one_of(cell, ['', *missing_tokens])})"


def is_well_formed(cell: str, data_type: str) -> str:
    """Check whether a cell has valid numeric syntax for ``data_type``, ignoring its range."""
    return _matches_number_pattern(
        cell, _INTEGER_PATTERN if data_type in INTEGER_TYPES else _DECIMAL_PATTERN
    )


def number(cell: str, data_type: str) -> str:
    """Cast a cell to a numeric type, yielding null if it is malformed or out of range."""
    value = f"try_cast({cell} AS {data_type})"
    if data_type in INTEGER_TYPES:
        return f"CASE WHEN {is_well_formed(cell, data_type)} THEN {value} END"
    return (
        f"CASE WHEN {_matches_number_pattern(cell, _FINITE_DECIMAL_PATTERN)} OR ({is_well_formed(cell, data_type)}"
        f" AND abs({value}) < double('Infinity')) THEN {value} END"
    )


def typed(cell: str, data_type: str, missing_tokens: Sequence[str]) -> str:
    """Cast a cell to its declared type. Missing and invalid cells become null; strings are never trimmed."""
    if data_type == "string":
        return f"CASE WHEN NOT {is_missing(cell, missing_tokens)} THEN {cell} END"
    numeric_tokens = [
        token
        for token in missing_tokens
        if re.fullmatch(_DECIMAL_PATTERN, token.strip())
    ]
    if not numeric_tokens:
        return number(cell, data_type)
    return f"CASE WHEN NOT {is_one_of(cell, numeric_tokens)} THEN {number(cell, data_type)} END"


def is_unparseable(cell: str, parsed_value: str, missing_tokens: Sequence[str]) -> str:
    """Check whether ``parsed_value`` is null even though the raw cell is not missing."""
    return f"({parsed_value} IS NULL AND NOT {is_missing(cell, missing_tokens)})"


def parse_integer_lenient(cell: str, data_type: str) -> str:
    """Parse an integer that fits ``data_type``, also accepting decimal notation such as ``2011.0``."""
    value = f"try_cast({cell} AS double)"
    return (
        f"CASE WHEN {is_well_formed(cell, 'double')} AND {value} % 1 = 0"
        f" THEN try_cast({value} AS {data_type}) END"
    )
