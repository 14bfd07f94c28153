"""Tests for updates to stored tables: crash recovery, new waves, reissued files and the changelog."""

import json

import pytest
from pyspark.sql import functions as F

from panelweave.operators.assemble import build_panel
from panelweave.operators.records import get_current_records
from panelweave.plans.panel_store import (
    IncompletePanelError,
    PanelStore,
    registered_waves,
)
from panelweave.plans.reissue import apply_reissue
from panelweave.presets import CORE
from panelweave.queries.panel import build_panel as build_and_store
from panelweave.queries.panel import add_newest_wave, release_diff
from panelweave.sources.commits import CommitLog, VersionedTable
from panelweave.sources.warehouse import Warehouse
from panelweave.spec import PERSON_YEAR, Role
from tests.support import assert_rows_equal, stated
from tests.tables import WAVE, make_delivery_tables, parse_rows, write_tables


def assert_store_matches_panel(store, roles):
    expected_df = build_panel(roles, CORE)
    assert_rows_equal(store.read().select(*expected_df.columns), expected_df.collect())


def inject_roster_failure(roles, condition):
    """Return role tables whose roster raises an error when a row matching `condition` is evaluated."""
    failing_age_col = F.expr(f"IF({condition}, raise_error('executor lost'), fk070)")
    return {
        **roles,
        Role.PERSON_ROSTER: roles[Role.PERSON_ROSTER].withColumn(
            "fk070", failing_age_col
        ),
    }


def test_failed_build_resumes_without_reprocessing_completed_waves(
    spark, odd, tmp_path
):
    roles = Warehouse(spark, odd).headline_roles()
    root = str(tmp_path)
    waves = registered_waves(roles)
    store = PanelStore(spark, root, CORE)
    with pytest.raises(Exception, match="executor lost"):
        store.build(
            inject_roster_failure(roles, f"wave = '{waves[2]}'"), waves_per_step=2
        )
    with pytest.raises(IncompletePanelError):
        store.read()

    store.build(inject_roster_failure(roles, f"wave < '{waves[2]}'"))
    assert store.joined_in_run() == {
        wave: 1 if wave < waves[2] else 2 for wave in waves
    }
    assert_store_matches_panel(store, roles)

    files_before = sorted(tmp_path.rglob("*"))
    store.build(inject_roster_failure(roles, "true"))
    assert sorted(tmp_path.rglob("*")) == files_before


def test_merge_wave_updates_duplicate_flags_only_in_affected_waves(spark, tmp_path):
    waves = ["06070809", "08091011", WAVE]

    def make_roles(dir_name, *latest_wave_lines):
        wave_lines = zip(
            waves, (["a,h,2009"], ["b,h,2009"], latest_wave_lines), strict=True
        )
        input_dir = write_tables(
            tmp_path / dir_name,
            person_roster=[
                r
                for w, lines in wave_lines
                for r in parse_rows("fkimlik,hkimlik,fk010", *lines, wave=w)
            ],
            household_register=[
                {"wave": w, "hkimlik": "h", "hk010": 2009} for w in waves
            ],
        )
        return Warehouse(spark, input_dir).headline_roles()

    def get_wave_dirs():
        return CommitLog(spark, str(tmp_path / "store")).latest().state["visible"]

    store = PanelStore(spark, str(tmp_path / "store"), CORE)
    roles_with_duplicates = make_roles("twice", "b,h,2009", "b,h,2009")
    store.build(
        {
            role: df.where(f"wave < '{WAVE}'").drop("fk090")
            for role, df in roles_with_duplicates.items()
        }
    )
    pre_merge_df = store.read()
    dirs_before = get_wave_dirs()

    store.merge_wave(roles_with_duplicates, WAVE)
    assert_store_matches_panel(store, roles_with_duplicates)
    assert [dirs_before[wave] == get_wave_dirs()[wave] for wave in waves[:2]] == [
        True,
        False,
    ]
    assert_rows_equal(pre_merge_df.select("is_duplicate"), [(False,), (False,)])

    files_before = sorted(tmp_path.rglob("*"))
    runs_before = store.joined_in_run()
    store.merge_wave(
        {role: df.repartition(2) for role, df in roles_with_duplicates.items()}, WAVE
    )
    assert (sorted(tmp_path.rglob("*")), store.joined_in_run()) == (
        files_before,
        runs_before,
    )

    corrected_roles = make_roles("corrected", "b,h,2009")
    store.merge_wave(corrected_roles, WAVE)
    assert_store_matches_panel(store, corrected_roles)


def test_new_wave_with_inherited_duplicate_flag_is_written_once(spark, tmp_path):
    old_wave = "20212223"
    header = "fkimlik,hkimlik,fk010"
    input_dir = write_tables(
        tmp_path / "in",
        person_roster=[
            *parse_rows(header, "a,h,2023", "a,h,2023", wave=old_wave),
            *parse_rows(header, "a,h,2023", "b,h,2023"),
        ],
        household_register=[
            {"wave": wave, "hkimlik": "h", "hk010": 2023} for wave in (old_wave, WAVE)
        ],
    )
    summary_df = add_newest_wave(spark, input_dir, output=str(tmp_path / "store"))
    assert_rows_equal(summary_df, [(old_wave, 2, 1, 2, 2), (WAVE, 2, 2, None, 1)])
    assert len(list(tmp_path.rglob("wave_label=*"))) == 2


def test_reissue_upserts_whole_rows_and_is_idempotent(spark, tmp_path):
    lines = [
        "fkimlik,fk010,fk070,extra",
        "a,2024,30,x",
        "b,2024,1,y",
        "b,2024,.,y",
        "d,2024,4,z",
    ]
    # Two synthetic invalid lines that should be quarantined.
    lines += [".,2024,5,keyless", "c,2024,old,bad"]
    existing_rows = parse_rows(
        "fkimlik,fk010,fk070,fk080",
        "a,2024,30,1994",
        "b,2024,40,1984",
        "c,2024,50,1974",
    )
    input_dir = write_tables(
        tmp_path / "in",
        person_roster=existing_rows,
        **make_delivery_tables({(WAVE, "fk"): lines}),
    )
    warehouse = Warehouse(spark, input_dir)
    role = Role.PERSON_ROSTER
    roster = VersionedTable(spark, str(tmp_path / "roster"))
    roster.replace(get_current_records(warehouse.typed(role), PERSON_YEAR))
    expected_rows = [
        ("a", 30, None, "x"),
        ("b", None, None, "y"),
        ("c", 50, 1974, None),
        ("d", 4, None, "z"),
    ]

    for actions in (
        "unchanged updated kept inserted",
        "unchanged unchanged kept unchanged",
    ):
        quarantine_dir = str(tmp_path / actions)
        apply_reissue(
            roster, warehouse.delivery(), role, CORE, ["fk070"], quarantine_dir
        )
        assert_rows_equal(
            roster.read().select("individual_id", "fk070", "fk080", "extra", "action"),
            [
                (*row, action)
                for row, action in zip(expected_rows, actions.split(), strict=True)
            ],
        )
        quarantined_df = spark.read.parquet(quarantine_dir).select(
            "reason", "line_text"
        )
        assert_rows_equal(
            quarantined_df, [("no_key", lines[-2]), ("bad_cell", lines[-1])]
        )


def test_changelog_counts_each_change_type(spark, odd, tmp_path):
    release_diff(spark, odd, output=str(tmp_path))
    entry = json.loads((tmp_path / "changelog.json").read_text())
    expected = stated(odd, "release_diff").change.value_counts()
    assert len(expected) == 3 and all(
        entry[f"n_{change_type}"] == n for change_type, n in expected.items()
    )


def test_stored_panel_has_all_columns_readable_names_and_row_counts(
    spark, sample, tmp_path
):
    build_and_store(spark, sample, output=str(tmp_path))
    columns = spark.read.parquet(str(tmp_path / "panel.parquet")).columns
    assert len(columns) == 72
    assert {"altorn_x", "altorn_y", "hk110", "wage_income", "survey_year"} <= set(
        columns
    )
    expected_sizes = stated(sample, "table_sizes")
    counts_df = spark.read.parquet(str(tmp_path / "row_counts.parquet"))
    assert dict(counts_df.collect()) == dict(
        zip(expected_sizes.wave, expected_sizes.n_panel, strict=True)
    )


def test_commit_from_stale_base_version_fails(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    base = log.latest()
    log.commit(base, folder="first")
    with pytest.raises(FileExistsError):
        log.commit(base, folder="second")
    assert log.latest().state == {"folder": "first"}
