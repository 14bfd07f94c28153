"""Test edge cases of the income metrics against hand-computed values."""

from fractions import Fraction
from random import Random

from panelweave.queries import incomes
from tests.support import assert_rows_equal
from tests.tables import WAVE, parse_rows, write_tables


def write_one_person_households(output_dir, *amounts):
    roster_lines = (f"{n},{n},2024,0.1,1" for n in range(len(amounts)))
    roster = parse_rows("fkimlik,hkimlik,fk010,fk060,fk250", *roster_lines)
    households = [
        {"hkimlik": n, "hb010": 2024, "hg110": amount}
        for n, amount in enumerate(amounts)
    ]
    return write_tables(output_dir, person_roster=roster, household_survey=households)


def test_income_at_poverty_line_is_not_counted_as_poor(spark, tmp_path):
    tables = write_one_person_households(tmp_path, -20, 60, 100, 200, 300, 400)
    assert_rows_equal(
        incomes.poverty_rates(spark, tables), [(WAVE, 2024, 6, 60, 100 / 6, 80)]
    )


def test_real_growth_requires_both_endpoints_cpi_and_positive_base_income(
    spark, tmp_path
):
    no_cpi_wave = "20212223"
    incomplete_wave = "22232425"
    amounts = [
        (WAVE, 2021, 0),
        (WAVE, 2021, 100),
        (WAVE, 2022, 9999),
        (WAVE, 2024, 50),
        (WAVE, 2024, 300),
    ]
    amounts += [
        (no_cpi_wave, 2020, 10),
        (no_cpi_wave, 2023, 20),
        (incomplete_wave, 2022, 10),
    ]
    tables = write_tables(
        tmp_path,
        person_roster=[
            {
                "wave": wave,
                "fkimlik": n,
                "hkimlik": n,
                "fk010": year,
                "fk060": 1,
                "fk250": 1,
            }
            for n, (wave, year, _) in enumerate(amounts)
        ],
        household_survey=[
            {"wave": wave, "hkimlik": n, "hb010": year, "hg110": amount}
            for n, (wave, year, amount) in enumerate(amounts)
        ],
        price_index=[
            {"entry_id": n, "price_year": year, "cpi": cpi}
            for n, (year, cpi) in enumerate(
                [(2021, 90.0), (2021, 100.0), (2023, 160.0), (2024, 200.0), (2024, 0.0)]
            )
        ],
    )
    expected = [(WAVE, decile, 2024, 0, 50, None) for decile in range(1, 6)]
    expected += [(WAVE, decile, 2024, 200, 300, 50) for decile in range(6, 10)]
    expected += [(no_cpi_wave, decile, 2024, None, 25, None) for decile in range(1, 10)]
    assert_rows_equal(incomes.real_income_growth(spark, tables), expected)


def test_gini_edge_cases(spark, tmp_path):
    cases = [
        ("equal", [7.7] * 4, 0),
        ("one has all", [0, 0, 0, 8], 0.75),
        ("in debt", [-9, 1], None),
    ]
    for name, amounts, gini in cases:
        result = incomes.income_gini(
            spark, write_one_person_households(tmp_path / name, *amounts)
        )
        assert_rows_equal(result.select("gini"), [(gini,)])


def test_reconciliation_accepts_gap_at_tolerance_and_handles_large_amounts(
    spark, tmp_path
):
    household_lines = [
        "one,2024,1.2,2.2",
        "percent,2024,101.97,103",
        "over,2024,101.96,103",
    ]
    household_lines += ["huge,2024,.,1e30", "huge and off,2024,.,1e30"]
    person_lines = ["a,huge,2024,1e30", "b,huge and off,2024,2e30"]
    tables = write_tables(
        tmp_path,
        household_survey=parse_rows("hkimlik,hb010,hg070,hg110", *household_lines),
        person_survey=parse_rows("fkimlik,hkimlik,fb010,fg140", *person_lines),
    )
    result = incomes.income_reconciliation(spark, tables)
    assert_rows_equal(
        result.select("household_id", "gap"), [("over", 1.04), ("huge and off", -1e30)]
    )


def test_reconciliation_is_exact_at_any_magnitude(spark, tmp_path):
    rng = Random(1)
    amounts = [
        f"{sign}{size}"
        for sign in "+-"
        for size in "0 1 0.1 1.1 99 100 1e-300 1e18 1.5e300 123.456".split()
    ]
    cases = [
        ["1.00000000001", "0"],
        ["50", "1e18", "-1e18", "50"],
        ["1", "-1e-300"],
        ["1e300", "9.9e299", "-1e-9"],
    ]
    cases += [rng.choices(amounts, k=rng.randint(2, 5)) for _ in range(1500)]
    tables = write_tables(
        tmp_path,
        household_survey=[
            {"hkimlik": n, "hb010": 2024, "hg110": c[0], "hg070": c[1]}
            for n, c in enumerate(cases)
        ],
        person_survey=[
            {"fkimlik": f"{n}-{member}", "hkimlik": n, "fb010": 2024, "fg140": amount}
            for n, case in enumerate(cases)
            for member, amount in enumerate(case[2:])
        ],
    )
    expected = {}
    for household_id, (reported, *components) in enumerate(
        map(Fraction, case) for case in cases
    ):
        if abs(gap := reported - sum(components)) > max(1, abs(reported) / 100):
            expected[household_id] = (
                str(household_id),
                float(sum(components)),
                float(gap),
            )
    assert [household_id in expected for household_id in range(4)] == [
        True,
        False,
        True,
        True,
    ]
    result = incomes.income_reconciliation(spark, tables)
    assert_rows_equal(
        result.select("household_id", "expected", "gap"), expected.values()
    )
