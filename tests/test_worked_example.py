"""Tests on an eleven-row panel with hand-calculated expected values."""

import pytest

from panelweave.operators import assemble, drift, keys, people, sizes
from panelweave.presets import CORE
from panelweave.queries import checks
from panelweave.runtime import checkpointed
from panelweave.sources.warehouse import Warehouse
from tests.support import assert_rows_equal
from tests.tables import parse_rows, write_tables

OLD, NEW = "06070809", "21222324"
ROSTER_HEADER = "fkimlik,hkimlik,fk010,fk070,fk090,fk060_2,fk060_3,fk060_4"


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("example"),
        person_roster=[
            *parse_rows(
                ROSTER_HEADER,
                "p1,h1,2023,40,1,.,.,.",
                "p1,h1,2024,41,1,1.5,2.5,3.5",
                "p2,h1,2024,38,2,1.5,0,.",
                "p3,h1,2024,20,2,1.5,.,.",
                "p3,h2,2024,20,2,.,.,.",
                "p4,h2,2024,5,.,.,.,.",
                "p5,h9,2024,60,1,1.5,.,.",
            ),
            *parse_rows(
                ROSTER_HEADER,
                "p3,h1,2009,7,2,1.0,.,.",
                "0 7,h1,2005,3,1,1.0,.,.",
                wave=OLD,
            ),
        ],
        person_survey=[
            *parse_rows(
                "fkimlik,hkimlik,fb010,fg010", "p1,h1,2024,100", "p8,h1,2024,50"
            ),
            *parse_rows("fkimlik,hkimlik,fb010,fg010", "p3,h1,2009,NA", wave=OLD),
        ],
        household_survey=[
            *parse_rows(
                "hkimlik,hb010,hg110", "h1,2024,1000", "h2,2024,3000", "h3,2024,9000"
            ),
            *parse_rows("hkimlik,hb010,hb020,hg110", "h1,2009,1,500", wave=OLD),
        ],
        household_register=[
            *parse_rows(
                "hkimlik,hk010", "h1,2023", "h1,2024", "h2,2024", "h3,2024", "h4,2024"
            ),
            *parse_rows("hkimlik,hk010", "h1,2005", "h1,2009", "h5,2009", wave=OLD),
        ],
        published_sizes=[
            {"wave": NEW, "panel_length": 2, "published": 3},
            {"wave": NEW, "panel_length": 3, "published": 1},
            {"wave": NEW, "panel_length": 4, "published": 2450},
        ],
    )


@pytest.fixture(scope="module")
def panel(spark, example):
    return checkpointed(Warehouse(spark, example).headline_panel())


def test_household_register_determines_panel_rows(panel):
    columns = [
        "individual_id",
        "household_id",
        "survey_year",
        "max_panel_length",
        "is_duplicate",
    ]
    assert_rows_equal(
        panel.select(*columns, "wage", "hh_income"),
        [
            ("p1", "h1", 2023, 4, False, None, None),
            ("p1", "h1", 2024, 4, False, 100, 1000),
            ("p2", "h1", 2024, 3, False, None, 1000),
            ("p3", "h1", 2024, 2, True, None, 1000),
            ("p3", "h2", 2024, 2, True, None, 3000),
            ("p4", "h2", 2024, None, False, None, 3000),
            (None, "h3", 2024, None, True, None, None),
            (None, "h4", 2024, None, True, None, None),
            ("p3", "h1", 2009, 2, True, None, 500),
            ("0 7", "h1", 2005, 2, False, None, None),
            (None, "h5", 2009, None, True, None, None),
        ],
    )
    assert assemble.filter_person_rows(panel).count() == 8


def test_key_checks(panel):
    counts_df = people.key_counts(panel)
    assert_rows_equal(keys.duplicate_summary(counts_df), [(4, 2, 1, 6)])
    assert_rows_equal(keys.out_of_range_counts(counts_df), [(OLD, 2006, 2009, 1)])
    assert_rows_equal(
        keys.duplicate_examples(counts_df),
        [(1, NEW, 2, 2024, "p3"), (2, NEW, None, 2024, None)],
    )


def test_duplicate_flags_can_be_recomputed_from_panel_rows(panel):
    row_flags_df = keys.flag_duplicate_rows(
        panel.withColumnRenamed("is_duplicate", "expected")
    )
    id_flags_df = keys.flag_duplicate_ids(
        row_flags_df, row_flags_df.where("key_repeats")
    )
    counts_df = id_flags_df.selectExpr(
        "count_if(key_repeats)", "count_if(is_duplicate = expected)"
    )
    assert_rows_equal(counts_df, [(4, 11)])


def test_sample_sizes(panel):
    assert_rows_equal(
        sizes.panel_length_pivot(panel),
        [(OLD, 2, None, None, 2, 5), (NEW, 1, 1, 1, 3, 5)],
    )
    assert_rows_equal(
        sizes.cumulative_sample_sizes(sizes.count_people_by_panel_length(panel)),
        [(OLD, 2, 2), (OLD, 3, 0), (OLD, 4, 0), (NEW, 2, 3), (NEW, 3, 2), (NEW, 4, 1)],
    )


def test_profiles_skip_nulls_and_age_bands(panel):
    assert_rows_equal(
        drift.wave_profile(panel, CORE),
        [(OLD, 1, 2009, 2, 100, None, 100), (NEW, 2, 2024, 7, 75, 24.8, None)],
    )
    two_year_profile_df = drift.snapshot_profile(
        drift.get_latest_snapshot(panel), CORE
    ).where("max_panel_length = 2")
    assert_rows_equal(
        two_year_profile_df,
        [(OLD, 2, 1, 100, None, 100, 500), (NEW, 2, 2, 100, 20, None, 2000)],
    )


def test_validation_report_describes_findings_and_writes_tables(
    spark, example, tmp_path
):
    report_df = checks.validate_panel(spark, example, output=str(tmp_path))
    published_sizes_message = f"{NEW} pl=4: got 1, expected 2,450 (delta -2,449); {NEW} pl=3: got 2, expected 1 (delta +1)"
    deltas = {2: "-60.0", 3: "+20.0", 4: "+40.0"}
    share_drift_message = "; ".join(
        f"{n}-year share: {OLD}→{NEW}: {delta} points" for n, delta in deltas.items()
    )
    assert_rows_equal(
        report_df,
        [
            ("wave_range", "FAILED", 1, f"{OLD}: 1 rows outside [2006, 2009]"),
            ("raw_counts", "FAILED", 1, f"{NEW} 2024: 4 in the panel, 5 on the roster"),
            ("published_sizes", "FAILED", 2, published_sizes_message),
            ("null_keys", "FLAG", 7, "max_panel_length: 4, individual_id: 3"),
            ("duplicates", "INFO", 4, "4 rows share 2 keys of 1 people"),
            ("share_drift", "FLAG", 3, share_drift_message),
            ("metric_drift", "FLAG", 1, f"pct_female: {OLD}→{NEW}: -25.00"),
        ],
    )
    written_tables = {path.stem for path in tmp_path.iterdir()}
    assert written_tables >= {
        "report",
        "sample_sizes",
        "duplicate_examples",
        "snapshot_profile",
    }
    assert written_tables >= {row.check_name for row in report_df.collect()}


def test_shares_round_half_to_even_and_drift_compares_doubles(spark):
    counts_df = spark.createDataFrame(
        [(OLD, 2, 1), (OLD, 3, 15)], ["wave", "max_panel_length", "n_rows"]
    )
    assert_rows_equal(
        drift.panel_length_shares(counts_df).select("pct"), [(6.2,), (93.8,), (0,)]
    )
    rows = [(OLD, 2, 20.0), (NEW, 2, 30.0), (OLD, 3, 10.1), (NEW, 3, 20.1)]
    shares_df = spark.createDataFrame(rows, ["wave", "panel_length", "pct"])
    assert_rows_equal(drift.share_drift(shares_df).select("panel_length"), [(3,)])


def test_metric_drift_does_not_compare_across_null_values(spark):
    rows = [
        ("01020304", 30.0),
        ("02030405", None),
        ("03040506", 50.0),
        ("09101112", 51.5),
    ]
    profile_df = spark.createDataFrame(rows, "wave string, mean_age double")
    drift_df = drift.metric_drift(profile_df, {"mean_age": 1.0})
    assert_rows_equal(drift_df.select("wave", "delta"), [("09101112", 1.5)])
