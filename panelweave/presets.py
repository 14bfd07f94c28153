"""Predefined panel specs for the household income questionnaire."""

from __future__ import annotations

from panelweave.spec import PanelSpec, Role

# Missing-value tokens: the agency's ".", plus those exported by spreadsheets and statistics tools.
MISSING_TOKENS = (
    ".",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Maps the measure names used by checks and analyses to source variable codes.
_MEASURES = {
    "weight": "fk060",
    "panel_weight_2y": "fk060_2",
    "panel_weight_3y": "fk060_3",
    "panel_weight_4y": "fk060_4",
    "age": "fk070",
    "birth_month": "fk075",
    "birth_year": "fk080",
    "sex": "fk090",
    "tie_to_head": "fk095",
    "member_state": "fk110",
    "father_id": "fk220",
    "mother_id": "fk230",
    "spouse_id": "fk240",
    "needs_share": "fk250",
    "schooling": "fe030",
    "wage": "fg010",
    "business_income": "fg030",
    "pension": "fg080",
    "personal_income": "fg140",
    "activity": "fi010",
    "weekly_hours": "fi150",
    "years_worked": "fi330",
    **{
        f"month_{month}": f"fi340{letter}"
        for month, letter in enumerate("abcdefghijkl", 1)
    },
    "urban_rural": "hb020",
    "household_kind": "hb050",
    "late_bills": "he020",
    "getting_by": "he040",
    "can_pay_trip": "he080",
    "can_pay_meals": "he090",
    "can_pay_sudden_bill": "he100",
    "can_pay_heating": "he110",
    "shared_income": "hg070",
    "hh_income": "hg110",
    "tenure": "hh020",
    "rent": "hh040",
    "rooms": "hh060",
    "floor_space": "hh070",
    "telephone": "hh160",
    "television": "hh170",
    "washer": "hh200",
    "car": "hh240",
    "household_state": "hk110",
    "remark": "hk900",
}


def _build_type_map(**codes_by_type: str) -> dict[str, str]:
    return {
        code: dtype for dtype, codes in codes_by_type.items() for code in codes.split()
    }


# The core questionnaire, with lowercase codes matching the stored role tables.
CORE = PanelSpec(
    person="fkimlik",
    household="hkimlik",
    years={
        Role.PERSON_SURVEY: "fb010",
        Role.PERSON_ROSTER: "fk010",
        Role.HOUSEHOLD_SURVEY: "hb010",
        Role.HOUSEHOLD_REGISTER: "hk010",
    },
    types=_build_type_map(
        tinyint="""
            altorn fb100 fe030 fi010 fi130 fi150 fi190 fi330 fi340a fi340b fi340c fi340d fi340e
            fi340f fi340g fi340h fi340i fi340j fi340k fi340l fk070 fk075 fk090 fk095 fk100 fk110
            fs010 fs020 hb020 hb050 he020 he040 he080 he090 he100 he110 hh010 hh020 hh060 hh160
            hh170 hh190 hh200 hh240 hk110 hk120 hk130
        """,
        smallint="fb010 fk010 fk080 hb010 hh070 hk010",
        float="fk250",
        double="fg010 fg030 fg080 fg140 fk060 fk060_2 fk060_3 fk060_4 hg070 hg110 hh040",
    ),
    measures=_MEASURES,
    missing_tokens=MISSING_TOKENS,
    banded_age_waves=("06070809",),
)

# The full questionnaire, with uppercase codes matching the agency's source files.
FULL = PanelSpec(
    person=CORE.person.upper(),
    household=CORE.household.upper(),
    years={role: code.upper() for role, code in CORE.years.items()},
    types=_build_type_map(
        tinyint="""
            ALTORN FB100 FB110 FE030 FI010 FI020 FI030 FI040 FI050 FI070 FI080 FI085 FI100 FI120
            FI130 FI140 FI145 FI150 FI180 FI190 FI210 FI240 FI255 FI256 FI320 FI330 FI340A FI340B
            FI340C FI340D FI340E FI340F FI340G FI340H FI340I FI340J FI340K FI340L FK070 FK075 FK090
            FK095 FK100 FK110 FK120 FK140 FK160 FK170 FK180 FK210 FM010 FS010 FS020 FS030 HB020
            HB050 HE010 HE020 HE030 HE040 HE060 HE070 HE080 HE090 HE100 HE110 HE120 HE130 HH010
            HH020 HH060 HH080 HH090 HH100 HH110 HH120 HH130 HH140 HH150 HH160 HH170 HH180 HH190
            HH200 HH210 HH220 HH230 HH240 HK110 HK120 HK130 HS010 HS020
        """,
        smallint="FB010 FK010 FK080 FK150 FK190 HB010 HH030 HH070 HK010",
        float="FK250",
        double="""
            FG010 FG020 FG030 FG040 FG070 FG080 FG085 FG090 FG100 FG110 FG120 FG125 FG130 FG140
            FI110 FI250 FK060 FK060_2 FK060_3 FK060_4 HE050 HG010 HG020 HG030A HG030N HG040 HG050A
            HG050N HG060A HG060N HG065 HG065N HG070 HG080 HG085 HG090A HG090N HG095 HG095N HG100
            HG103 HG105 HG110 HG120 HG130 HH040 HH050
        """,
    ),
    measures={name: code.upper() for name, code in _MEASURES.items()},
    missing_tokens=MISSING_TOKENS,
    banded_age_waves=CORE.banded_age_waves,
)

PRESETS = {"core": CORE, "full": FULL}
