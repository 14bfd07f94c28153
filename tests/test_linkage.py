"""Test record linkage on hand-written cases and measure its accuracy on masked IDs."""

from panelweave.analysis.identity import link_people
from panelweave.operators.columns import replace_columns
from panelweave.queries.people import link_people_across_waves
from panelweave.sources.warehouse import Warehouse
from panelweave.spec import Role
from tests.support import assert_rows_equal, stated
from tests.tables import parse_rows, write_tables

HEADER = "fkimlik,hkimlik,fk010,fk080,fk075,fk090,fk095,fk230,fk240"


def test_records_link_on_expected_match_key(spark, tmp_path):
    # The people and their corrupted IDs are synthetic test data.
    valid_records = [
        "0101,01,2021,1970,3,1,1,.,0102",
        "0102,01,2021,1972,5,2,2,.,0101",
        "0103,01,2021,2000,7,1,3,0102,.",
        "0104,01,2021,2005,9,2,3,0102,.",
        "0105,01,2021,2005,9,2,3,0102,.",
    ]
    corrupted_cases = {
        "01 01,0 1,2022,.,.,1,1,.,.": ("misspelt", "0101", "id_and_household"),
        "103,07,2022,2000,7,1,1,.,.": ("misspelt", "0103", "id_and_sex"),
        "102,09,2022,1940,1,1,1,.,.": ("misspelt", None, None),
        ".,01,2023,1972,5,2,2,.,.": ("missing", "0102", "birth_date"),
        ".,08,2024,1970,.,1,1,.,102": ("missing", "0101", "spouse"),
        ".,08,2024,2000,.,1,3,0102,.": ("missing", "0103", "mother_and_birth_year"),
        ".,01,2022,.,.,2,2,.,.": ("missing", "0102", "head_or_spouse"),
        ".,01,2023,2005,9,2,3,0102,.": ("missing", None, None),
        ".,01,2024,1990,1,2,2,.,0101": ("missing", None, None),
    }
    roster = [
        {**row, "record_id": n}
        for n, row in enumerate(parse_rows(HEADER, *corrupted_cases, *valid_records))
    ]
    result = link_people_across_waves(
        spark, write_tables(tmp_path, person_roster=roster * 2)
    )
    assert_rows_equal(
        result.select("record_id", "damage", "linked_id", "matched_on"),
        [(n, *expected) for n, expected in enumerate(corrupted_cases.values())],
    )


def test_linkage_recovers_masked_ids(spark, samples):
    roster = Warehouse(spark, str(samples / "sf0.1")).rows(Role.PERSON_ROSTER)
    mask_condition = "pmod(xxhash64(record_id), 50) = 0"
    ground_truth = roster.where(
        f"{mask_condition} AND individual_id IS NOT NULL"
    ).select("record_id", "individual_id")
    masked_roster = replace_columns(
        roster, {"individual_id": f"IF({mask_condition}, NULL, individual_id)"}
    )
    links = (
        link_people(masked_roster)
        .select("record_id", "linked_id")
        .join(ground_truth, "record_id")
        .toPandas()
    )

    matched = links.dropna()
    is_correct = matched.linked_id.str.replace(" ", "").astype(int) == (
        matched.individual_id.str.replace(" ", "").astype(int)
    )
    assert is_correct.mean() > 0.99
    assert len(matched) / len(links) > 0.85


def test_each_record_with_missing_id_is_listed_once(spark, tables):
    roster = stated(tables, "roster")
    result = (
        link_people_across_waves(spark, tables)
        .where("damage = 'missing'")
        .select("record_id")
    )
    assert_rows_equal(
        result, [(n,) for n in set(roster.record_id[roster.individual_id.isna()])]
    )
