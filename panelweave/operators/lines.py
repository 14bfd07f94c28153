"""Parse raw lines into typed rows, recording a rejection reason for invalid lines.

All files for a role share one query plan. Each line gets its file's separator and column positions
from a small lookup table, so both can vary between waves without a plan branch per file.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelweave.functions import cells, delimited
from panelweave.functions.sql import (
    SUBSTITUTION_PREFIX,
    prevent_filter_pushdown,
    identifier,
    literal,
)
from panelweave.runtime import local_table
from panelweave.spec import LOAD_COLUMNS, MEMBER_YEAR, PanelSpec, Role

# Column names reserved by the library. Source columns that collide with them are renamed.
_RESERVED_COLUMNS = (
    *LOAD_COLUMNS,
    *MEMBER_YEAR,
    "rejection",
    "accepted",
    "file_role",
    "n_filled",
    "action",
    "registered",
    "row_length",
    "max_panel_length",
    "duplicate_in_wave",
    "is_duplicate",
)

_MALFORMED_QUOTING_EXPR = delimited.has_broken_quoting("pieces")
_TOO_MANY_FIELDS_EXPR = f"{delimited.field_count('pieces')} > n_columns"

# Identifies a header column by its name and the zero-based occurrence index of that name.
HeaderKey = tuple[str, int]


@dataclass(frozen=True)
class FileLayout:
    """Metadata needed to parse one source file."""

    file_id: int
    wave: str
    role: Role
    separator: str
    header: tuple[str, ...]

    def positions(self) -> dict[HeaderKey, int]:
        """Return the zero-based field position of each header column."""
        occurrences: Counter[str] = Counter()
        position_by_key = {}
        for position, name in enumerate(self.header):
            position_by_key[name, occurrences[name]] = position
            occurrences[name] += 1
        return position_by_key

    def spelled_as(self, spec: PanelSpec) -> FileLayout:
        """Return a copy that uses the spec's spelling for columns that differ from it only in ASCII case."""
        canonical_codes = {
            code.encode().lower(): code for code in spec.declared_codes()
        }
        return replace(
            self,
            header=tuple(
                canonical_codes.get(name.encode().lower(), name) for name in self.header
            ),
        )

    def lacking(self, spec: PanelSpec) -> list[str]:
        """Return the variables required by the join but missing from the header, sorted ascending."""
        return sorted(set(spec.required_codes(self.role)) - set(self.header))


def parse_lines(
    lines: DataFrame,
    layouts: Sequence[FileLayout],
    role: Role,
    spec: PanelSpec,
    required_keys: Sequence[str] = (),
) -> DataFrame:
    """Parse the non-empty lines of a role's files into typed rows, aligning columns by name.

    ``lines`` has ``file_id``, ``line_text`` and optionally ``line_id``, which becomes ``record_id``.
    The result has the wave, the union of all files' variables, and ``rejection``, which is null for
    valid lines. Split it with :func:`get_accepted_rows` and :func:`rejected_lines`.
    An otherwise valid line missing any of the ``required_keys`` is rejected as ``no_key``.
    """
    column_names = _resolve_column_names(layouts, role, spec)
    codes = list(column_names.values())
    value_exprs = (
        f"{cells.typed(_cell_expr(index), spec.type_of(code), spec.missing_tokens)} AS value_{index}"
        for index, code in enumerate(codes)
    )
    split_error_expr = f"CASE WHEN {_MALFORMED_QUOTING_EXPR} THEN 'broken_quoting' WHEN {_TOO_MANY_FIELDS_EXPR} THEN 'too_many_fields' END"
    missing_key_expr = " OR ".join(
        ["false", *(f"value_{codes.index(code)} IS NULL" for code in required_keys)]
    )
    rejection = f"""CASE
        WHEN split_fault IS NOT NULL THEN {_rejection_expr("split_fault")}
        WHEN bad_variable IS NOT NULL THEN {_rejection_expr("'bad_cell'", "bad_variable")}
        WHEN {missing_key_expr} THEN {_rejection_expr("'no_key'")}
    END"""
    return (
        _split_lines(lines, layouts, list(column_names))
        .selectExpr("*", *value_exprs)
        .selectExpr(
            "*",
            f"{split_error_expr} AS split_fault",
            f"{_first_invalid_column_expr(codes, spec)} AS bad_variable",
        )
        .selectExpr(
            *(["line_id AS record_id"] if "line_id" in lines.columns else []),
            "wave",
            *(
                f"value_{index} AS {identifier(name)}"
                for index, name in enumerate(codes)
            ),
            f"{prevent_filter_pushdown(rejection)} AS rejection",
        )
    )


def get_accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation."""
    return parsed.where("rejection IS NULL").drop("rejection")


def rejected_lines(parsed: DataFrame, role: Role) -> DataFrame:
    """Return rejected lines verbatim, with the first applicable reason and the leftmost invalid column."""
    line_id_exprs = ["record_id AS line_id"] if "record_id" in parsed.columns else []
    return parsed.where("rejection IS NOT NULL").selectExpr(
        *line_id_exprs, "wave", f"'{role.value}' AS file_role", "rejection.*"
    )


def extract_raw_columns(
    lines: DataFrame, layouts: Sequence[FileLayout], codes: Sequence[str]
) -> DataFrame:
    """Extract the given variables as raw strings from every well-formed line, without validating values."""
    tokenized = _split_lines(lines, layouts, [(code, 0) for code in codes])
    return tokenized.where(
        f"NOT ({_MALFORMED_QUOTING_EXPR} OR {_TOO_MANY_FIELDS_EXPR})"
    ).selectExpr(
        "wave",
        *(
            f"{_cell_expr(index)} AS {identifier(code)}"
            for index, code in enumerate(codes)
        ),
    )


def flag_missing_keys(
    lines: DataFrame, layouts: Sequence[FileLayout], role: Role, spec: PanelSpec
) -> DataFrame:
    """Return each non-empty line's wave and whether the line is well-formed but has a missing or invalid key."""
    codes = list(spec.key_names(role))
    missing_key_expr = " OR ".join(
        f"{cells.typed(_cell_expr(index), spec.type_of(code), spec.missing_tokens)} IS NULL"
        for index, code in enumerate(codes)
    )
    tokenized = _split_lines(lines, layouts, [(code, 0) for code in codes])
    return tokenized.selectExpr(
        "wave",
        f"NOT ({_MALFORMED_QUOTING_EXPR} OR {_TOO_MANY_FIELDS_EXPR}) AND ({missing_key_expr}) AS keyless",
    )


def _split_lines(
    lines: DataFrame, layouts: Sequence[FileLayout], header_keys: list[HeaderKey]
) -> DataFrame:
    """Split each non-empty line into ``pieces``, adding its file's column count and the ``positions`` of ``header_keys``."""
    layout_lookup = local_table(
        lines.sparkSession,
        (
            (
                layout.file_id,
                layout.wave,
                layout.separator,
                len(layout.header),
                list(map(layout.positions().get, header_keys)),
            )
            for layout in layouts
        ),
        "file_id long, wave string, separator string, n_columns int, positions array<int>",
    )
    fields_expr = prevent_filter_pushdown(delimited.pieces("line_text", "separator"))
    non_empty_lines = lines.where("line_text != ''")
    return non_empty_lines.join(F.broadcast(layout_lookup), "file_id").selectExpr(
        "*", f"{fields_expr} AS pieces"
    )


def _cell_expr(index: int) -> str:
    return f"get(pieces, positions[{index}])"


def _rejection_expr(reason: str, variable: str = "string(NULL)") -> str:
    return f"struct({reason} AS reason, {variable} AS variable_code, line_text)"


def _first_invalid_column_expr(codes: Sequence[str], spec: PanelSpec) -> str:
    """Build SQL for the variable code of the line's leftmost non-missing field that fails to cast."""
    invalid_positions = ", ".join(
        f"IF({cells.is_unparseable(_cell_expr(i), f'value_{i}', spec.missing_tokens)}, positions[{i}], NULL)"
        for i, code in enumerate(codes)
        if code in spec.types
    )
    index_expr = f"array_position(positions, array_min(array({invalid_positions}))) - 1"
    return f"get(array({', '.join(map(literal, codes))}), int({index_expr}))"


def _resolve_column_names(
    layouts: Sequence[FileLayout], role: Role, spec: PanelSpec
) -> dict[HeaderKey, str]:
    """Assign unique output names to the role's keys and every column in its files.

    Spark column names are case-insensitive. On a collision, the column gets a numeric suffix, such as
    ``name.1``, and has no declared type. Declared variables take precedence.
    """
    keys = spec.key_names(role)
    header_keys = dict.fromkeys([(code, 0) for code in keys])
    for layout in layouts:
        header_keys.update(dict.fromkeys(layout.positions()))
    used_names = {"", *_RESERVED_COLUMNS}
    column_names = {}
    declared = {(code, 0) for code in [*keys, *spec.types, *spec.measures.values()]}
    for header_key in sorted(
        header_keys, key=lambda header_key: header_key not in declared
    ):
        base_name = header_key[0].replace(SUBSTITUTION_PREFIX, "{")
        candidates = chain(
            [base_name], (f"{base_name}.{suffix}" for suffix in count(1))
        )
        column_names[header_key] = next(
            name for name in candidates if name.lower() not in used_names
        )
        used_names.add(column_names[header_key].lower())
    return {header_key: column_names[header_key] for header_key in header_keys}
