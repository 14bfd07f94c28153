"""SQL expressions for normalising hand-edited text and formatting numbers for reports."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace. ``trim`` would leave tabs and non-breaking spaces."""
    return (
        rf"regexp_replace({text}, r'\A\p{{IsWhite_Space}}+|\p{{IsWhite_Space}}+\z', '')"
    )


def strip_to_null(text: str) -> str:
    """Strip whitespace and convert an empty result to null."""
    return f"nullif({strip_whitespace(text)}, '')"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only, regardless of locale."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def normalise_integer(text: str) -> str:
    """Remove redundant signs and leading zeros from an integer string of any length. Other text becomes null."""
    return rf"""CASE
        WHEN {text} RLIKE r'\A[+-]?0+\z' THEN '0'
        WHEN {text} RLIKE r'\A[+-]?[0-9]+\z' THEN regexp_replace({text}, r'\A\+?(-?)0*', '$1')
    END"""


def canonical_id(id_expr: str) -> str:
    """Normalise an ID by removing spaces and leading zeros, which vary between exports."""
    return f"trim(LEADING '0' FROM replace({id_expr}, ' ', ''))"


def sampling_digest(id_expr: str, seed: int) -> str:
    """Hash an ID to a deterministic, uniformly distributed sort key. Null IDs also get a key."""
    return f"md5(concat_ws(':', '{seed:d}', {id_expr}))"


def format_signed(value: str, decimals: int) -> str:
    """Format a number with an explicit sign, rounding half to even. ``format_string`` would round half up."""
    pattern = "0." + "0" * decimals
    return f"format_number({value}, '+{pattern};-{pattern}')"
