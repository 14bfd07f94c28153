"""SQL expressions that split a delimited line into cells, with strict quoting.

Spark's CSV reader silently repairs malformed quoting and drops extra fields. A load that must account
for every line needs to detect both, so lines are split with expressions instead.
"""

from __future__ import annotations

BYTE_ORDER_MARK = "\ufeff"

# Matches one field and its trailing separator (substituted for %1$s). The field is either fully quoted,
# with inner quotes doubled, or contains no quotes. \G stops matching at the first malformed field.
_FIELD_PATTERN = r'\G(?:"((?:[^"]++|"")*+)"|([^"\Q%1$s\E]*+))\Q%1$s\E'


def to_terminated_cells(line: str, separator: str) -> str:
    """Unquote a line's cells and terminate each with a line feed, which cannot occur within a line.

    The result lacks a trailing line feed if and only if the line's quoting is malformed.
    """
    terminated_line = f"concat({line}, {separator})"
    pattern = f"format_string(r'{_FIELD_PATTERN}', {separator})"
    return rf"""CASE
        WHEN contains({line}, '"')
        THEN replace(regexp_replace({terminated_line}, {pattern}, '$1$2\n'), '""', '"')
        ELSE replace({terminated_line}, {separator}, '\n')
    END"""


def pieces(line: str, separator: str) -> str:
    """Split a line into an array of cells plus a final element holding any unparsed remainder."""
    return rf"split({to_terminated_cells(line, separator)}, '\n', -1)"


def has_broken_quoting(parts: str) -> str:
    """Check whether the output of :func:`pieces` has an unparsed remainder."""
    return f"(element_at({parts}, -1) != '')"


def field_count(parts: str) -> str:
    """Count the fields in the :func:`pieces` of a correctly quoted line, including a trailing empty field."""
    return f"(size({parts}) - 1)"


def parse_header_names(header: str, separator: str) -> str:
    """Parse column names from a header line. An empty or badly quoted header yields an empty array."""
    line = rf"regexp_replace({header}, r'\A{BYTE_ORDER_MARK}', '')"
    parts = pieces(line, separator)
    is_valid = f"{line} != '' AND NOT {has_broken_quoting(parts)}"
    return f"slice({parts}, 1, IF({is_valid}, {field_count(parts)}, 0))"
