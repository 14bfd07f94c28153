"""Generate a small panel dataset with frequent data quality issues of every kind.

All data, including the corrupted cells and lines, is synthetic test data.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random
from typing import Any

from panelweave.presets import CORE
from panelweave.spec import Role
from tests.tables import MONTH_CODES, VARIABLES

Row = dict[str, Any]

_WAVES = ["06070809", "08091011", "09101112", "17181920"]
_RELEASED = datetime(2025, 7, 15, 9)
_FOLDERS = ["in/plain/", "in/with space/ÇÖĞ", "in/[x]{y}*?", "in/50%25 +#;=&"]
_NULL_MARKERS = [None, "", ".", "NA", "#N/A N/A", "-1.#IND", "null"]
_EDGE_CASE_NUMBERS = [
    *(
        " 2",
        "+1\t",
        "02",
        "-0",
        "-1",
        "99",
        "127",
        "-128",
        "128",
        "40000",
        "2.0",
        "2.",
        ".5",
    ),
    *(
        "1.5E1",
        "1e400",
        "x",
        "1,5",
        " ",
        " .",
        "na",
        "1d",
        "0x10",
        "Infinity",
        "\u00a01",
        "１",
    ),
]
_EDGE_CASE_IDS = ["007", "7", "0 07", "7 ", "000", " ", "é", "￮", "𝄞", "a|b", "0"]
_REMARKS = [
    'said "no", left',
    "a;b,c",
    "\tçay\u2028ve",
    '"',
    '""',
    "x" * 5000 + '"y"' * 3000,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[Row]]:
    """Generate rows for all ten tables, keyed by table name."""
    random = Random(seed)
    role_tables = _generate_role_tables(random)
    return {
        **role_tables,
        **_delivery(random, _generate_role_tables(random)),
        **_generate_codebook(random),
        **_generate_price_index(),
        "published_sizes": [
            {
                "wave": wave,
                "panel_length": length,
                "published": random.choice([0, 30, 1234567]),
            }
            for wave in ("08091011", "30313233")
            for length in (2, 3, 4)
        ],
    }


def _generate_role_tables(random: Random) -> dict[str, list[Row]]:
    tables: dict[str, list[Row]] = {name: [] for name in VARIABLES}
    person_ids = [*_EDGE_CASE_IDS, *(f"{number:04d}" for number in range(100, 160))]
    for wave in _WAVES:
        start_year = 2000 + int(wave[:2])
        for household in range(24):
            for year in [
                *range(start_year, start_year + 4),
                *([start_year + 5] if household == 1 and start_year > 2010 else []),
            ]:
                if random.random() < 0.08:
                    continue
                household_key = {
                    "wave": wave,
                    "hkimlik": f"{'𝄞é0 '[household % 4]}{household}",
                    "year": year,
                }
                for role in (Role.HOUSEHOLD_SURVEY, Role.HOUSEHOLD_REGISTER):
                    tables[role.table] += _generate_record_versions(
                        random, role, household_key
                    )
                extra_member_ids = random.sample(person_ids, random.random() < 0.1)
                for person_id in (
                    person_ids[3 * household : 3 * household + 3 * (household != 5)]
                    + extra_member_ids
                ):
                    parent_id = person_ids[
                        (person_ids.index(person_id) + 1) % len(person_ids)
                    ]
                    relative_ids = {
                        "fk220": parent_id,
                        "fk230": random.choice([person_id, "nobody", *_NULL_MARKERS]),
                    }
                    relative_ids["fk240"] = person_ids[
                        min(person_ids.index(person_id) ^ 1, len(person_ids) - 1)
                    ]
                    for role in (Role.PERSON_ROSTER, Role.PERSON_SURVEY):
                        tables[role.table] += _generate_record_versions(
                            random,
                            role,
                            {**household_key, **relative_ids, "fkimlik": person_id},
                        )
    for name, rows in tables.items():
        rows.append({"wave": "20212223", "hkimlik": "yearless", "sent_at": _RELEASED})
        if name == "person_survey":
            rows.append(
                {
                    "wave": "40414243",
                    "fkimlik": "7",
                    "fb010": 2040,
                    "sent_at": _RELEASED,
                }
            )
        for row, record_id in zip(
            rows, random.sample(range(10**6), len(rows)), strict=True
        ):
            row["record_id"] = record_id
        rows += random.sample(rows, len(rows) // 30)
        random.shuffle(rows)
    return tables


def _generate_record_versions(random: Random, role: Role, key_values: Row) -> list[Row]:
    """Generate a role's records for one key: usually one, sometimes none or an original plus a correction."""
    key_values = {**key_values, CORE.years[role]: key_values["year"]}
    rows = []
    for _ in range(random.choices([0, 1, 2], [1, 25, 1])[0]):
        activity = random.choice([1, 1, 2, 4])
        offset = timedelta(
            days=random.choice([-9, -7, -7, 0, 0, 2]),
            microseconds=random.random() < 0.1,
        )
        row = {"wave": key_values["wave"], "sent_at": _RELEASED + offset}
        for code in VARIABLES[role.table]:
            if code in MONTH_CODES and random.random() < 0.15:
                activity = random.randint(1, 5)
            default_value = (
                activity if code in MONTH_CODES else _generate_valid_value(random, code)
            )
            row[code] = _corrupt_value(
                random, code, key_values.get(code, default_value), code in key_values
            )
        rows.append(row)
    return rows


def _generate_valid_value(random: Random, code: str) -> Any:
    if code == "hk900":
        return random.choice(_REMARKS)
    if code == "fk250":
        return random.choice([1, 0.5, 0.3, 0.3, 0, "1e39"])
    if code.startswith("fk060"):
        return random.choice(
            [0.1, 0.1, 0.2, 0.3, 0.7, 1.1, 0, -1] + [None] * (10 if "_" in code else 0)
        )
    if CORE.type_of(code) == "double":
        return random.choice(
            [0, 100, 101, 101.01, -50.5, 1e7, *random.sample(range(90, 400), 9)]
        )
    return random.randint(1980, 1983) if code == "fk080" else random.randint(1, 3)


def _corrupt_value(random: Random, code: str, value: Any, is_key: bool) -> Any:
    if value is None or random.random() > (0.03 if is_key else 0.05):
        return value
    if is_key and CORE.type_of(code) != "string":
        return random.choice(
            [*_NULL_MARKERS, f"{value}.0", f" {value}", f"{value}.5", f"{value}e0", "x"]
        )
    return random.choice(
        _NULL_MARKERS
        if CORE.type_of(code) == "string"
        else _NULL_MARKERS * 3 + _EDGE_CASE_NUMBERS
    )


def _delivery(
    random: Random, role_tables: dict[str, list[Row]]
) -> dict[str, list[Row]]:
    catalog = [
        {
            "wave": wave,
            "folder": folder,
            "file_prefix": "Pp"[i % 2],
            "released_at": _RELEASED,
        }
        | {"field_sep": ",;"[i % 2]}
        for i, (wave, folder) in enumerate(
            zip([*_WAVES[:3], "30313233"], _FOLDERS, strict=True)
        )
    ]
    files = {}
    for entry in catalog[:3]:
        for role in Role:
            rows = [
                row for row in role_tables[role.table] if row["wave"] == entry["wave"]
            ]
            files[entry["wave"], role] = _generate_csv_lines(
                random, role, rows, entry["field_sep"]
            )
    catalog.append({**catalog[0], "wave": "31323334"})
    files |= {
        ("30313233", Role.PERSON_SURVEY): ["", "a;b", "", '"'],
        ("30313233", Role.PERSON_ROSTER): ['fkimlik;"fk010', "7;2030"],
        ("30313233", Role.HOUSEHOLD_REGISTER): [
            "hkimlik;hk900",
            "hkimlik;hk900",
            " ",
            ";",
            "1;x",
        ]
        * 2,
        ("31323334", Role.HOUSEHOLD_SURVEY): [""],
        ("31323334", Role.HOUSEHOLD_REGISTER): ["\ufeffhkimlik,hk010"],
    }
    line_ids = iter(sorted(random.sample(range(10**6), sum(map(len, files.values())))))
    lines = [
        {"line_id": next(line_ids), "file_id": file_id, "line_text": line}
        for file_id, content in enumerate(files.values())
        for line in content[1:]
    ]
    random.shuffle(lines)
    headers = [
        {
            "file_id": file_id,
            "wave": wave,
            "file_role": role.value,
            "header_line": content[0],
        }
        for file_id, ((wave, role), content) in enumerate(files.items())
    ]
    return {"wave_catalog": catalog, "source_files": headers, "source_lines": lines}


def _generate_csv_lines(
    random: Random, role: Role, rows: list[Row], separator: str
) -> list[str]:
    codes = [
        c
        for c in VARIABLES[role.table]
        if c in CORE.key_names(role) or random.random() < 0.9
    ]
    random.shuffle(codes)
    unexpected_columns = [
        codes[0],
        codes[1].upper(),
        "wave",
        "",
        "a.b `c`",
        f"x{separator}y",
        "rejection",
    ]
    extra_columns = random.sample(unexpected_columns, 3)

    def format_line(cells: list[Any]) -> str:
        def format_field(cell: Any) -> str:
            text = "" if cell is None else str(cell)
            skip_quoting = (
                '"' not in text and separator not in text and random.random() < 0.9
            )
            return text if skip_quoting else '"' + text.replace('"', '""') + '"'

        return separator.join(map(format_field, cells))

    header = format_line(codes + extra_columns)
    lines = [random.choice(["", "\ufeff"]) + header]
    for row in rows:
        cells = [row.get(code) for code in codes] + random.choices(
            ["text", ".", "5"], k=len(extra_columns)
        )
        valid_line = format_line(cells)
        malformed_lines = [
            "",
            header,
            lines[0],
            format_line(cells[:4]),
            valid_line + separator,
            valid_line + '"',
            '"x"' + valid_line,
        ]
        lines.append(
            random.choice(malformed_lines) if random.random() < 0.1 else valid_line
        )
    return lines


def _generate_codebook(random: Random) -> dict[str, list[Row]]:
    names_by_code = {
        "fkimlik": "who",
        "fb010": "hkimlik",
        "hkimlik": " home id",
        "fk090": "sex",
        "fk070": " ",
    }
    names_by_code |= {
        "FK090": "upper",
        " fk075": "padded",
        "fi330": None,
        "hg110": "\u00a0\t",
        None: "Title",
    }
    values = [
        {"variable_code": code, "variable_name": name}
        for code, name in names_by_code.items()
    ]
    labels = ["Yes", " yes ", "NO", "no", "İyi", "i\u0307yi", "\tYes", " ", None]
    values += [
        {"variable_code": code, "variable_name": f"{code}_named", "wave": wave}
        | {"value_code": value, "value_label": random.choice(labels)}
        for code in ("fb100", "hh010", "fk090", "hh070", "zz")
        for wave in [*_WAVES[1:], None]
        for value in ("1", "01", " 2", "3", "2.0", "200", "x", None)
    ]
    label_lists = [
        "1 = Yes | 2 = No",
        '01 = a=b | x = c | 3 | +2 =\u00a0"q" \\ | 1-5 = range',
        f"-0 = zero | -01 = Çok | 2 = | {'9' * 40} = long | 1 = old | 01 = new",
        "free text",
        None,
    ]
    entries = [
        ("sex", "fk090"),
        ("\tsex\u00a0", " fk090"),
        ("gender", "fk090"),
        ("Sex", "fb100"),
    ]
    entries += [
        ("state", "hk110"),
        ("outcome", "hk110"),
        ("state", "hk110"),
        (" ", "hh020"),
    ]
    entries += [
        ("who", None),
        ("fk070", "hh010"),
        ("age", "fk070"),
        ("group", "altorn"),
        (None, None),
    ]
    variables = [
        {
            "variable_name": name,
            "variable_code": code,
            "value_labels": label_lists[i % len(label_lists)],
        }
        | {
            "variable_label": random.choice([" Ünïcode\t", "", None]),
            "topic": random.choice(["T", " "]),
        }
        for i, (name, code) in enumerate(entries)
    ]
    variables.append({"variable_name": "hg110"})
    return {"codebook_values": values, "codebook_variables": variables}


def _generate_price_index() -> dict[str, list[Row]]:
    """Generate a price index with missing years, valid and invalid revisions, and a null CPI for the final year."""
    cpi_values = [
        (year, 100 * 1.1 ** (year - 2015))
        for year in range(2005, 2025)
        if year not in (2008, 2022)
    ]
    cpi_values += [(2009, 50.0), (2024, 250.0), (2024, None), (2023, 0.0), (2006, -1.0)]
    cpi_values += [(2021, float("nan")), (2007, float("inf")), (2025, None)]
    entries = [
        {"entry_id": n, "price_year": year, "cpi": cpi}
        for n, (year, cpi) in enumerate(cpi_values)
    ]
    return {"price_index": entries[::-1]}
