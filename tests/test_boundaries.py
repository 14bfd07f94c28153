"""Edge-case tests that run jobs on small inputs and check hand-calculated results.

All rows, including the malformed ones, are synthetic.
"""

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import timedelta

import pytest

from panelweave.queries import all_queries
from tests.support import assert_equal_unordered
from tests.tables import (
    MONTH_CODES,
    SENT_AT,
    WAVE,
    make_delivery_tables,
    parse_rows,
    write_tables,
)

BANDED, BEFORE = "06070809", "20212223"


@dataclass
class Case:
    tables: dict
    expected: list
    where: str = "true"
    columns: str = "*"


def make_price_rows(*entries):
    return [
        {"entry_id": n, "price_year": year, "cpi": cpi}
        for n, (year, cpi) in enumerate(entries)
    ]


def make_calendar_row(person_id, year, monthly_statuses):
    return {
        "fkimlik": person_id,
        "fb010": year,
        **dict(zip(MONTH_CODES, monthly_statuses, strict=True)),
    }


def fingerprint(*serialized_rows):
    return (
        sum(
            int(hashlib.sha256(row.encode()).hexdigest()[:15], 16)
            for row in serialized_rows
        )
        % 2**60
    )


# Covers a person who moved, a duplicate response, an unregistered household, a malformed year and two empty households.
JOIN_TABLES = {
    "person_roster": parse_rows(
        "fkimlik,hkimlik,fk010,fk060_2,fk060_4,altorn",
        *(
            "a,h1,2024,0,.,1",
            "a,h2,2024,.,.,1",
            "b,h1,2024,.,5,1",
            "c,h9,2024,.,.,2",
            "d,h1,2023.0,.,.,1",
        ),
    ),
    "person_survey": parse_rows(
        "fkimlik,hkimlik,fb010,fg010", "b,h1,2024,10", "b,h1,2024,20", "z,h1,2024,30"
    ),
    "household_survey": parse_rows("hkimlik,hb010,hg110", "h1,2024,100", "h3,2024,300"),
    "household_register": parse_rows(
        "hkimlik,hk010,altorn", "h1,2024,7", "h2,2024,8", "h3,2024,9", "h4,2024,9"
    ),
}

# A wage record and a roster record arrive one microsecond after the release.
LATE_ARRIVAL = {"sent_at": SENT_AT + timedelta(microseconds=1)}
REVISION_TABLES = {
    "wave_catalog": [{"released_at": SENT_AT}],
    "household_register": parse_rows("hkimlik,hk010", "h,2024", "e,2024"),
    "person_roster": [
        {"fkimlik": "a", "hkimlik": "h", "fk010": 2024},
        {"fkimlik": "b", "hkimlik": "e", "fk010": 2024, "fk090": 1, **LATE_ARRIVAL},
    ],
    "person_survey": [
        {
            "fkimlik": "a",
            "hkimlik": "h",
            "fb010": 2024,
            "fg010": 5,
            "fs010": 1,
            **LATE_ARRIVAL,
        }
    ],
    "codebook_values": parse_rows(
        "variable_code,variable_name,value_code,value_label", "fg010,wage,, "
    ),
}

CALENDAR_TABLES = {
    "person_survey": [
        make_calendar_row("a", 2023, "111111111144"),
        make_calendar_row("a", 2024, "41111.111111"),
        make_calendar_row("b", 2024, "111111111444"),
        make_calendar_row("c", 2024, "144444111111"),
    ]
}

PERSON_HEADER = "fkimlik,hkimlik,fk010,fk070,fk090"
WAVE_OVERLAP_TABLES = {
    "person_roster": [
        *parse_rows(PERSON_HEADER, "a,h,2009,5,1", "b,h,2009,5,2", wave=BANDED),
        *parse_rows(PERSON_HEADER, "a,h,2009,30,2", wave="08091011"),
        *parse_rows(PERSON_HEADER, "a,h,2009,30,1", wave="09101112"),
    ],
    "person_survey": parse_rows("fkimlik,fb010,fg010", "a,2009,9", wave=BANDED),
    "household_survey": parse_rows(
        "hkimlik,hb010,hg110", "h,2009,100", wave="09101112"
    ),
}

FOLLOW_UP_TABLES = {
    "person_roster": parse_rows(
        "fkimlik,hkimlik,fk010,fk060_4",
        *("a,h,2021,.", "a,h,2022,.", "a,.,2023,.", "a,g,2024,0"),
        *("b,h,2021,.", "b,h,2023,.", "b,h,2024,5", "c,h,2024,.", "d,h,2019,."),
    ),
    "person_survey": parse_rows("fkimlik,fb010,fi010,fg140", "a,2022,4,7"),
}

FAMILY_TABLES = {
    "person_roster": parse_rows(
        "fkimlik,fk010,fk080,fk220,fk230,fk240",
        "a,2024,1990,b,x,a",
        "b,2024,1990,.,.,c",
        "c,2024,1960,.,.,.",
    ),
    "person_survey": parse_rows(
        "fkimlik,fb010,fe030,fi010,fg140",
        "a,2024,3,1,10",
        "x,2024,2,6,5",
        "c,2023,1,1,1",
    ),
}

# Five single-person households. The median income is 100 in every year.
INCOME_HISTORIES = {
    "a": (10, 10, 10, 10),
    "b": (10, 100, 10, 10),
    "c": (100, 10, 100, 300),
    "d": (200, 100, 100, 100),
    "e": (300, 100, 100, 200),
}
YEARLY_INCOMES = [
    (name, year, amount)
    for name, incomes in INCOME_HISTORIES.items()
    for year, amount in enumerate(incomes, 2021)
]
INCOME_TABLES = {
    "person_roster": parse_rows(
        "fkimlik,hkimlik,fk010,fk060,fk060_4,fk250",
        *(f"{name},{name},{year},1,1,1" for name, year, _ in YEARLY_INCOMES),
    ),
    "household_survey": [
        {"hkimlik": name, "hb010": year, "hg110": amount}
        for name, year, amount in YEARLY_INCOMES
    ],
    "price_index": make_price_rows(
        (2021, 100), (2022, 50), (2022, 200), (2022, None), (2023, 0), (2024, 10)
    ),
}

CASES = {
    "table_sizes": Case(JOIN_TABLES, [(WAVE, 5, 3, 2, 4, 6), ("total", 5, 3, 2, 4, 6)]),
    "duplicate_keys": Case(
        JOIN_TABLES,
        [
            (WAVE, 2, 2024, "a", 2, 2, "several_households"),
            (WAVE, 4, 2024, "b", 2, 1, "repeated_record"),
            (WAVE, None, 2024, None, 2, 2, "no_person"),
        ],
    ),
    "duplicate_case_files": Case(
        JOIN_TABLES
        | {
            "person_roster": JOIN_TABLES["person_roster"]
            + parse_rows("fkimlik,hkimlik,fk010", "a,h1,2023", "e,h1,2023"),
            "household_register": JOIN_TABLES["household_register"]
            + parse_rows("hkimlik,hk010", "h1,2023"),
        },
        [
            ("a", "h1", 2023, None, False),
            ("a", "h1", 2024, None, True),
            ("a", "h2", 2024, None, True),
            ("b", "h1", 2024, 10, True),
            ("b", "h1", 2024, 20, True),
        ],
        columns="individual_id household_id survey_year wage key_repeats",
    ),
    "panel_keeping_roster": Case(
        JOIN_TABLES,
        [
            (WAVE, "a", "h1", 2024, True, 2, None, 100, 1, 7),
            (WAVE, "a", "h2", 2024, True, 2, None, None, 1, 8),
            (WAVE, "b", "h1", 2024, True, 4, 10, 100, 1, 7),
            (WAVE, "b", "h1", 2024, True, 4, 20, 100, 1, 7),
            (WAVE, "c", "h9", 2024, False, None, None, None, 2, None),
            (WAVE, "d", "h1", None, False, None, None, None, 1, None),
        ],
    ),
    "join_loss_audit": Case(JOIN_TABLES, [(WAVE, 1, 4, 3, 2, 1, 2)]),
    "people_lost_in_join": Case(
        JOIN_TABLES,
        [
            (WAVE, "c", 2024, 1, "unregistered_household"),
            (WAVE, "d", 2023, 1, "unreadable_year"),
        ],
    ),
    "panel_fingerprint": Case(
        JOIN_TABLES,
        [
            (
                WAVE,
                6,
                fingerprint(
                    *(
                        "a|h1|2024|2|true||||",
                        "a|h2|2024|2|true||||",
                        "b|h1|2024|4|true||||",
                    ),
                    *(
                        "b|h1|2024|4|true||||",
                        "|h3|2024||true||||",
                        "|h4|2024||true||||",
                    ),
                ),
            )
        ],
    ),
    "variable_coverage": Case(
        JOIN_TABLES,
        [
            (WAVE, "fkimlik", 6, 4, 400 / 6, False),
            (WAVE, "hg110", 6, 3, 50, False),
            (WAVE, "fk090", 6, 0, 0, True),
        ],
        where="variable_code IN ('fkimlik', 'hg110', 'fk090')",
    ),
    "deflate_panel": Case(
        JOIN_TABLES
        | {
            "price_index": make_price_rows(
                (2024, 50), (2025, 100), (2026, float("nan"))
            )
        },
        [("a", 2025, 2, None, 200), ("b", 2025, 2, 20, 200), ("b", 2025, 2, 40, 200)],
        where="household_id = 'h1'",
        columns="individual_id base_year deflator real_wage real_hh_income",
    ),
    "validation_evidence": Case(
        JOIN_TABLES
        | {"published_sizes": [{"wave": BEFORE, "panel_length": 2, "published": 7}]},
        [
            ("wave_range", WAVE, None, None, 6, 0, "PASSED"),
            ("raw_counts", WAVE, None, None, 2, 2, "FAILED"),
            ("published_sizes", BEFORE, None, None, 1, 1, "FAILED"),
            ("null_keys", WAVE, None, None, 24, 4, "FLAG"),
            ("duplicates", WAVE, None, None, 6, 6, "INFO"),
            ("share_drift", WAVE, None, 10, 0, 0, "NOT_CHECKED"),
            ("share_drift", BEFORE, None, 10, 0, 0, "NOT_CHECKED"),
        ],
        where="n_compared > 0 OR check_name = 'share_drift'",
    ),
    "release_diff": Case(
        REVISION_TABLES,
        [
            (WAVE, "a", "h", 2024, "changed", 1, 1),
            (WAVE, "b", "e", 2024, "added", 0, 1),
            (WAVE, None, "e", 2024, "removed", 1, 0),
        ],
    ),
    "publish_next_release": Case(
        REVISION_TABLES,
        [
            ("v1", "", "initial", "all", None, None, None, 2, 4),
            ("v2", "v1", "revision", "fs010, wage", 1, 1, 1, 2, 4),
        ],
        columns="""version previous_version change_type variables_affected
            n_added n_removed n_changed n_rows n_codebook_cells""",
    ),
    "raw_file_roster_counts": Case(
        make_delivery_tables(
            {
                (WAVE, "fk"): [
                    *(
                        "fk070,fk010,fkimlik",
                        "old,2024,a",
                        "1,2024.0,a ",
                        "1,2024,a",
                        "1,2023",
                    ),
                    *("1,2023.5,b", "1,2024,c,surplus", '1,2024,c"', ""),
                ]
            }
        ),
        [(WAVE, 2024, 3, 2), (WAVE, 2023, 1, 0)],
    ),
    "check_delivery": Case(
        make_delivery_tables(
            {
                (WAVE, "fk"): ["FKIMLIK,hkimlik,fk010,fk060_3", "a,h,2024,1"],
                (WAVE, "h"): [
                    "HB010,HKimlik,hb010",
                    "2024,h,x",
                    "2024.0,h,2024",
                    "2024",
                    "",
                    "2024,.,1,2",
                    'x"',
                ],
                (WAVE, "hk"): [""],
            }
        ),
        [
            (WAVE, "f", "absent", None, None, None),
            (WAVE, "fk", "blocked", "fk060_2, fk060_4", 1, 0),
            (WAVE, "h", "ready", None, 5, 2),
            (WAVE, "hk", "empty", "hk010, hkimlik", 0, 0),
        ],
    ),
    "header_drift": Case(
        make_delivery_tables(
            {
                (BANDED, "h"): ["\ufeffa,b"],
                (BEFORE, "h"): ['a"'],
                (WAVE, "h"): ['"B",a,a'],
            }
        ),
        [("h", WAVE, "B", BANDED, "added"), ("h", WAVE, "b", BANDED, "dropped")],
    ),
    "reissue_preview": Case(
        make_delivery_tables(
            {(WAVE, "hk"): ["hkimlik,hk010,hk110,hk120", "h,2024,2,11", "new,2024,1,1"]}
        )
        | {
            "household_register": parse_rows(
                "hkimlik,hk010,hk110,hk120,hk130", "h,2024,1,.,11"
            )
        },
        [
            ("hk", WAVE, "hk110", 1, 1, 0, 0),
            ("hk", WAVE, "hk120", 1, 0, 1, 0),
            ("hk", WAVE, "hk130", 1, 0, 0, 1),
        ],
        where="variable_code LIKE 'hk1%'",
    ),
    "missing_token_profile": Case(
        {
            "household_register": [
                {"hk900": cell} for cell in (".", ".", "NA", "na", " .", "", None)
            ]
        },
        [(".", 2), ("NA", 1), ("(empty)", 1), ("(null)", 1)],
        where="variable_code = 'hk900'",
        columns="token n_cells",
    ),
    "bad_cell_report": Case(
        {
            "household_register": [
                {"record_id": record_id, "hk010": " 2024 ", "hk110": cell}
                for record_id, cell in (
                    (1, "200"),
                    (1, "200"),
                    (2, "2.0"),
                    (3, " "),
                    (4, "-128"),
                    (5, "NA"),
                )
            ]
        },
        [
            (1, "hk110", "200", "out_of_range"),
            (2, "hk110", "2.0", "malformed"),
            (3, "hk110", " ", "malformed"),
        ],
        columns="record_id variable_code cell_text reason",
    ),
    "labelled_frequencies": Case(
        {
            "codebook_variables": [
                {
                    "variable_name": "sex",
                    "variable_code": "fk090",
                    "value_labels": "1 = Male",
                }
            ],
            "person_roster": parse_rows("fk090", "1", " 1", "01", "9", "."),
        },
        [
            ("person_roster", "fk090", WAVE, 1, "sex", "Male", 3, 75),
            ("person_roster", "fk090", WAVE, 9, "sex", None, 1, 25),
        ],
    ),
    "answer_distribution_drift": Case(
        {
            "household_survey": [
                *parse_rows("hb020", ".", wave=BANDED),
                *parse_rows("hb020", *"1112", wave=BEFORE),
                *parse_rows("hb020", *"23"),
            ]
        },
        [("hb020", BEFORE, BANDED, 0, 4, None), ("hb020", WAVE, BEFORE, 4, 2, 0.75)],
        where="variable_code = 'hb020'",
    ),
    "activity_spells": Case(
        CALENDAR_TABLES,
        [
            (WAVE, "a", 2023, 1, 1, 10, False, True),
            (WAVE, "a", 2023, 11, 4, 3, True, True),
            (WAVE, "a", 2024, 2, 1, 4, True, False),
            (WAVE, "a", 2024, 7, 1, 6, False, False),
        ],
        where="individual_id = 'a'",
    ),
    "unemployment_survival": Case(
        CALENDAR_TABLES, [(WAVE, 3, 3, 1, 1, 2 / 3), (WAVE, 5, 1, 1, 0, 0)]
    ),
    "calendar_seam_effect": Case(
        CALENDAR_TABLES,
        [(WAVE, 1, 1, 0, 0, 0), (WAVE, 2, 4, 2, 50, 6.5)],
        where="month < 3",
    ),
    "activity_transitions": Case(
        {
            "person_roster": parse_rows(
                "fkimlik,fk010,fk060_2", "a,2024,3", "b,2024,1", "c,2024,0", "d,2024,1"
            ),
            "person_survey": parse_rows(
                "fkimlik,fb010,fi010",
                *(
                    "a,2023,1",
                    "a,2024,1",
                    "b,2023,1",
                    "b,2024,4",
                    "c,2023,1",
                    "c,2024,4",
                    "d,2024,4",
                ),
            ),
        },
        [(WAVE, 1, 1, 1, 3, 0.75), (WAVE, 1, 4, 1, 1, 0.25)],
    ),
    "job_loss_event_study": Case(
        {
            "person_survey": parse_rows(
                "fkimlik,fb010,fi010,fg140",
                *(
                    "a,2022,5,10",
                    "a,2023,1,50",
                    "a,2024,4,20",
                    "b,2023,2,50",
                    "b,2024,4,40",
                ),
                *(
                    "c,2022,5,40",
                    "c,2023,1,50",
                    "c,2024,1,110",
                    "d,2023,1,50",
                    "d,2024,2,130",
                ),
                *("e,2023,1,50", "e,2024,6,0"),
            ),
            "price_index": make_price_rows((2022, 100), (2023, 100), (2024, 200)),
        },
        [(WAVE, 2024, 2022, 1, 1, -60, None), (WAVE, 2024, 2024, 2, 2, -90, 200**0.5)],
    ),
    "overlap_conflicts": Case(
        WAVE_OVERLAP_TABLES, [("a", 2009, "fk090", 3, 2, "1", "1")]
    ),
    "unique_person_years": Case(
        WAVE_OVERLAP_TABLES,
        [
            ("a", 2009, "09101112", 3, "h", 1, 30, None, 100),
            ("b", 2009, BANDED, 1, "h", 2, None, None, None),
        ],
    ),
    "person_history_conflicts": Case(
        {
            "person_roster": parse_rows(
                "fkimlik,fk010,fk070,fk080,fk090",
                "a,2021,30,1991,1",
                "a,2023,33,.,2",
                "a,2024,36,1988,2",
            )
        },
        [
            (WAVE, "a", 2023, "sex_changed", 2021, 1, 2),
            (WAVE, "a", 2024, "age_jump", 2023, 33, 36),
        ],
    ),
    "balanced_panel_wide": Case(
        FOLLOW_UP_TABLES, [(WAVE, "a", 0, None, 4, None, None, None, 7, None, None, 2)]
    ),
    "participation_patterns": Case(
        FOLLOW_UP_TABLES,
        [
            (WAVE, "1111", 4, 1),
            (WAVE, "1011", 4, 1),
            (WAVE, "0001", 0, 1),
            (WAVE, "0000", 0, 1),
        ],
    ),
    "cohort_retention": Case(
        FOLLOW_UP_TABLES,
        [
            (WAVE, 2021, 2021, 2, 2, 2, 100),
            (WAVE, 2021, 2022, 2, 1, 1, 50),
            (WAVE, 2021, 2023, 2, 2, 1, 100),
            (WAVE, 2021, 2024, 2, 2, 1, 100),
            (WAVE, 2024, 2024, 1, 1, 1, 100),
        ],
    ),
    "weight_diagnostics": Case(
        {
            "person_roster": [
                *parse_rows("fkimlik,fk010,fk060_2", "a,2023,2", wave=BEFORE),
                *parse_rows(
                    "fkimlik,fk010,fk060_2",
                    "a,2024,1",
                    "b,2024,3",
                    "c,2024,0",
                    "d,2024,-1",
                ),
            ]
        },
        [
            (BEFORE, 2, 0, 1, 2, 2, 2, 1, None),
            (WAVE, 2, 1, 2, 4, 2, 3, 1.25, 2),
            *(
                (wave, length, 0, 0, *[None] * 5)
                for wave in (BEFORE, WAVE)
                for length in (3, 4)
            ),
        ],
    ),
    "id_spelling_variants": Case(
        {
            "person_roster": [
                *parse_rows("fkimlik", "0 12", wave=BANDED),
                *parse_rows("fkimlik", "12", "12", "012a"),
            ]
        },
        [("0 12", "12", 2, 1, BANDED, BANDED), ("12", "12", 2, 2, WAVE, WAVE)],
    ),
    "family_pointer_audit": Case(
        FAMILY_TABLES,
        [
            (WAVE, "a", 2024, "father", "b", "parent_not_older"),
            (WAVE, "a", 2024, "mother", "x", "dangling"),
            (WAVE, "a", 2024, "spouse", "a", "self"),
            (WAVE, "b", 2024, "spouse", "c", "not_returned"),
        ],
    ),
    "attach_relatives": Case(
        FAMILY_TABLES,
        [
            (WAVE, "a", 2024, 3, 1, 10, None, None, None, 2, 6, 5, None, None, None),
            *((WAVE, person_id, 2024, *[None] * 12) for person_id in "bc"),
        ],
    ),
    "household_composition": Case(
        {
            "person_roster": parse_rows(
                "fkimlik,hkimlik,fk010,fk070,fk110",
                *(
                    "a,h,2023,14,1",
                    "b,h,2023,64,.",
                    "a,h,2024,15,5",
                    "a,g,2024,15,2",
                    "b,h,2024,65,1",
                ),
            )
        },
        [
            (WAVE, "h", 2023, 2, 0, 0, 1, 0, None),
            (WAVE, "h", 2024, 1, 1, 0, 0, 1, -1),
            (WAVE, "g", 2024, 1, 0, 1, 0, 0, None),
        ],
    ),
    "deprivation_cube": Case(
        {
            "household_survey": parse_rows(
                "hkimlik,hb010,hb020,he080,he090,he100,he020",
                "a,2024,1,2,2,2,1",
                "b,2024,.,2,2,2,3",
            )
        },
        [
            (0, WAVE, 1, None, 1, 4, 100),
            (0, WAVE, None, None, 1, 3, 0),
            (7, None, None, None, 2, 3.5, 50),
        ],
        where="group_level IN (0, 7)",
    ),
    "persistent_poverty": Case(INCOME_TABLES, [(WAVE, 5, 60, 40, 20)]),
    "income_mobility": Case(
        INCOME_TABLES,
        [
            (WAVE, 1, 1, 2, 2, 1),
            (WAVE, 3, 5, 1, 1, 1),
            (WAVE, 4, 3, 1, 1, 1),
            (WAVE, 5, 4, 1, 1, 1),
        ],
    ),
    "anchored_poverty": Case(
        INCOME_TABLES,
        [
            (WAVE, 2021, 2021, 5, 1, 60, 40),
            (WAVE, 2022, 2021, 5, 2, 120, 100),
            (WAVE, 2023, 2021, 5, None, None, None),
            (WAVE, 2024, 2021, 5, 0.1, 6, 0),
        ],
    ),
    "poverty_or_exclusion": Case(
        {
            "person_roster": parse_rows(
                "fkimlik,hkimlik,fk010,fk060,fk250,fk070",
                *("a,poor,2024,1,1,70", "b,rich,2024,2,1,70", "c,deprived,2024,1,1,70"),
                *("d,jobless,2024,1,1,30", "e,.,2024,5,1,70"),
            ),
            "person_survey": [make_calendar_row("d", 2024, "444444444411")],
            "household_survey": parse_rows(
                "hkimlik,hb010,hg110,he080,he090,he100,he110",
                *(
                    "poor,2024,10,1,1,1,1",
                    "rich,2024,100,1,1,1,1",
                    "deprived,2024,.,2,2,2,2",
                ),
            ),
        },
        [(WAVE, 2024, 5, 100 / 3, 25, 100, 60, 3, 2, 4, 1)],
    ),
    "income_outliers": Case(
        {
            "household_survey": [
                {"hkimlik": n, "hb010": 2024, "hg110": n}
                for n in (0, 1, 10, 100, 1000, 10**9)
            ]
        },
        [(WAVE, "1000000000", 2024, 1e9, 0.6745 * 7)],
    ),
    "mean_income_standard_errors": Case(
        {
            "person_roster": parse_rows(
                "fkimlik,hkimlik,fk010,fk060", "a,h,2024,1", "b,h,2024,1", "c,g,2024,2"
            ),
            "person_survey": parse_rows(
                "fkimlik,fb010,fg140", "a,2024,10", "b,2024,30", "c,2024,40"
            ),
        },
        [(WAVE, 2024, 3, 2, 30, 10)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently, since a single job leaves most cores idle on inputs this small."""
    queries = all_queries()
    root = tmp_path_factory.mktemp("cases")

    def run_case(name):
        case = CASES[name]
        result_df = queries[name](
            spark.newSession(), write_tables(root / name, **case.tables)
        )
        return result_df.where(case.where).select(*case.columns.split()).collect()

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_case, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    assert_equal_unordered(
        list(map(tuple, results[name].result())), CASES[name].expected
    )
