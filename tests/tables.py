"""Helpers for writing small Parquet test datasets from inline rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

WAVE = "21222324"
SENT_AT = datetime(2025, 7, 1)
MONTH_CODES = [f"fi340{letter}" for letter in "abcdefghijkl"]

VARIABLES = {
    "person_roster": """fkimlik hkimlik fk010 altorn fk060 fk060_2 fk060_3 fk060_4 fk070 fk075 fk080
        fk090 fk095 fk100 fk110 fk220 fk230 fk240 fk250""".split(),
    "person_survey": [
        *"fkimlik hkimlik fb010 fb100 fe030 fi010 fi130 fi150 fi190 fi330".split(),
        *MONTH_CODES,
        *"fg010 fg030 fg080 fg140 fs010 fs020".split(),
    ],
    "household_survey": """hkimlik hb010 hb020 hb050 hh010 hh020 hh040 hh060 hh070 hh160 hh170 hh190
        hh200 hh240 he020 he040 he080 he090 he100 he110 hg070 hg110""".split(),
    "household_register": "hkimlik hk010 altorn hk110 hk120 hk130 hk900".split(),
}

_COLUMNS = {
    **{
        name: ["record_id", "wave", "sent_at", *codes]
        for name, codes in VARIABLES.items()
    },
    "wave_catalog": "wave folder file_prefix field_sep released_at".split(),
    "source_files": "file_id wave file_role header_line".split(),
    "source_lines": "line_id file_id line_text".split(),
    "codebook_values": "row_no variable_code variable_name wave value_code value_label".split(),
    "codebook_variables": (
        "row_no variable_name variable_code variable_label topic value_labels".split()
    ),
    "published_sizes": "wave panel_length published".split(),
    "price_index": "entry_id price_year cpi".split(),
}

_TYPES = {
    **dict.fromkeys(
        ["record_id", "file_id", "line_id", "row_no", "published", "entry_id"],
        pa.int64(),
    ),
    **dict.fromkeys(["sent_at", "released_at"], pa.timestamp("us")),
    **dict.fromkeys(["panel_length", "price_year"], pa.int32()),
    "cpi": pa.float64(),
}


def write_tables(folder: Path, **tables: Sequence[dict[str, Any]]) -> str:
    """Write all tables as Parquet, leaving omitted ones empty. Row IDs, wave and sent_at have defaults."""
    folder.mkdir(parents=True, exist_ok=True)
    assert set(tables) <= set(_COLUMNS)
    for name, columns in _COLUMNS.items():
        rows = []
        for row_number, input_row in enumerate(tables.get(name, []), 1):
            assert set(input_row) <= set(columns), input_row
            default_ids = dict.fromkeys(["record_id", "line_id", "row_no"], row_number)
            values = {
                k: v if v is None or k in _TYPES else str(v)
                for k, v in input_row.items()
            }
            rows.append({**default_ids, "wave": WAVE, "sent_at": SENT_AT, **values})
        schema = pa.schema(
            [(column, _TYPES.get(column, pa.string())) for column in columns]
        )
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def parse_rows(header: str, *lines: str, wave: str = WAVE) -> list[dict[str, Any]]:
    """Parse comma-separated lines into row dictionaries for the given wave."""
    columns = header.split(",")
    return [
        {"wave": wave, **dict(zip(columns, line.split(","), strict=True))}
        for line in lines
    ]


def make_delivery_tables(
    files: dict[tuple[str, str], list[str]], separator: str = ","
) -> dict[str, list]:
    """Build the catalog, header and line tables from file lines keyed by (wave, role)."""
    catalog_fields = {
        "file_prefix": "p",
        "field_sep": separator,
        "released_at": SENT_AT,
    }
    return {
        "wave_catalog": [
            {"wave": w, "folder": f"in/{w}", **catalog_fields}
            for w in {w for w, _ in files}
        ],
        "source_files": [
            {
                "file_id": file_id,
                "wave": wave,
                "file_role": role,
                "header_line": lines[0],
            }
            for file_id, ((wave, role), lines) in enumerate(files.items())
        ],
        "source_lines": [
            {"file_id": file_id, "line_text": line}
            for file_id, lines in enumerate(files.values())
            for line in lines[1:]
        ],
    }
