"""Test that tables that grow with the survey are not broadcast, fully buffered or needlessly shuffled."""

import re

import pyarrow as pa
import pytest

from panelweave.operators import joins, keys
from panelweave.operators.assemble import build_panel, registered_roster
from panelweave.operators.joins import (
    HotKeys,
    selective_semi_join,
    salted_join,
    split_by_bloom_filter,
)
from panelweave.operators.versions import find_changed_keys
from panelweave.plans import release
from panelweave.plans.manifest import ReleaseInfo
from panelweave.plans.panel_store import PanelStore
from panelweave.presets import CORE
from panelweave.queries import checks, panel
from panelweave.queries.sql import build_statement
from panelweave.runtime import local_table
from panelweave.settings import overriding, reuse_shuffles
from panelweave.sources import annotated
from panelweave.sources.warehouse import Warehouse
from panelweave.spec import Role
from tests.support import (
    LARGE_TABLE_CONF,
    assert_frame_matches_table,
    assert_rows_equal,
    run_sql,
)
from tests.tables import WAVE, parse_rows, write_tables
from tests.test_scale import (
    HOT_KEY_ROW_COUNT,
    get_partition_sizes,
    get_query_plan,
    make_skewed_roles,
)


@pytest.fixture(scope="module")
def survey(tmp_path_factory):
    """Write tables with a registered one-person household, an unregistered one and one with no members."""
    return write_tables(
        tmp_path_factory.mktemp("survey"),
        person_roster=parse_rows(
            "fkimlik,hkimlik,fk010,fk070,fk090,fk060_3",
            "a,h,2024,30,2,1",
            "b,x,2024,40,1,1",
        ),
        person_survey=parse_rows("fkimlik,hkimlik,fb010,fg010", "a,h,2024,7"),
        household_survey=parse_rows("hkimlik,hb010,hb020,hg110", "h,2024,1,9"),
        household_register=parse_rows("hkimlik,hk010", "h,2024", "e,2024"),
        published_sizes=[{"panel_length": 3, "published": 2}],
    )


def test_panel_fingerprint_avoids_broadcast(spark, survey, capsys):
    result = panel.panel_fingerprint(spark, survey)
    assert "Broadcast" not in get_query_plan(result, capsys)
    assert_rows_equal(result.select("wave", "n_rows"), [(WAVE, 2)])


def test_salted_join_avoids_broadcast(spark, capsys):
    joined = salted_join(
        spark.range(9), spark.range(3), ["id"], "inner", HotKeys(left={1: 2})
    )
    assert "Broadcast" not in get_query_plan(joined, capsys)


def test_wave_profile_avoids_broadcast(spark, survey, capsys):
    result = checks.wave_profile(spark, survey)
    assert "Broadcast" not in get_query_plan(result, capsys)
    assert_rows_equal(result, [(WAVE, 1, 2024, 2, 100.0, 30.0, 100.0)])


def test_panel_keeping_roster_avoids_broadcast(spark, survey, capsys):
    result = panel.panel_keeping_roster(spark, survey)
    assert "Broadcast" not in get_query_plan(result, capsys)
    assert_rows_equal(
        result.select("individual_id", "registered", "max_panel_length"),
        [("a", True, 3), ("b", False, 3)],
    )


def test_person_analysis_rows_avoids_broadcast(spark, survey, capsys):
    result = panel.person_analysis_rows(spark, survey)
    assert "Broadcast" not in get_query_plan(result, capsys)
    assert_rows_equal(result, [(WAVE, "a", "h", 2024, 3, False, 30, None, 2, 7.0, 9.0)])


def test_people_lost_in_join_does_not_broadcast_register(spark, survey, capsys):
    result = checks.people_lost_in_join(spark, survey)
    assert "Broadcast" not in get_query_plan(result, capsys)
    assert_rows_equal(result, [(WAVE, "b", 2024, 1, "unregistered_household")])


def test_cumulative_sample_sizes_does_not_broadcast_register(spark, survey, capsys):
    result = checks.cumulative_sample_sizes(spark, survey)
    assert "Broadcast" not in get_query_plan(result, capsys)
    assert_rows_equal(result, [(WAVE, 2, 1), (WAVE, 3, 1), (WAVE, 4, 0)])


def test_reconcile_published_does_not_broadcast_households(spark, survey, capsys):
    result = checks.reconcile_published(spark, survey)
    assert not any(
        "Broadcast" in line and "household_id" in line
        for line in get_query_plan(result, capsys).splitlines()
    )
    assert_rows_equal(result, [(WAVE, 3, 2, 1, -1, True)])


@pytest.mark.parametrize(
    ("hot_role", "hot_person", "n_rows"),
    [
        (Role.HOUSEHOLD_REGISTER, 0, 1000),
        (Role.PERSON_ROSTER, "-id - 1", 1000 + HOT_KEY_ROW_COUNT),
        (Role.PERSON_ROSTER, "NULL", 1000 + HOT_KEY_ROW_COUNT),
    ],
)
def test_large_roster_register_join_uses_many_small_partitions(
    spark, monkeypatch, hot_role, hot_person, n_rows
):
    monkeypatch.setattr(joins, "_ROWS_PER_TASK", n_rows // 25)
    sizes = get_partition_sizes(
        registered_roster(make_skewed_roles(spark, hot_role, hot_person), CORE)
    )
    assert sum(sizes) == n_rows and len(sizes) == 25 and max(sizes) < 0.15 * n_rows


@pytest.mark.parametrize(
    "query",
    [checks.reconcile_published, checks.panel_length_pivot, panel.latest_snapshot],
)
def test_panel_lengths_are_independent_of_partition_size(
    spark, odd, monkeypatch, query
):
    monkeypatch.setattr(
        joins,
        "_ROWS_PER_TASK",
        Warehouse(spark, odd).table("person_roster").count() // 10,
    )
    assert_frame_matches_table(
        query(spark, odd), run_sql(odd, build_statement(query.__name__))
    )


def test_find_changed_keys_detects_value_null_duplicate_and_schema_changes(spark):
    unchanged = [(None, 1, 1), (None, 2, 2), (0, None, None)]
    old = [
        *unchanged,
        (1, 1, 1),
        (2, 5, None),
        (3, 1, 1),
        (4, 1, 1),
        (6, 1, 1),
        (6, 1, 1),
        (6, 2, 2),
        (7, 1, 1),
    ]
    new = [
        *unchanged,
        (1, 1, 2),
        (2, None, 5),
        (3, 1, 1),
        (3, 1, 1),
        (5, 1, 1),
        (6, 1, 1),
        (6, 2, 2),
        (6, 2, 2),
    ]
    before_df = local_table(spark, old, "k int, a int, b int")
    after_df = local_table(
        spark,
        [*((*row, None) for row in new), (7, 1, 1, 1)],
        "k int, a int, b int, c int",
    )
    assert_rows_equal(find_changed_keys(before_df, after_df, ["k"]), zip(range(1, 8)))


def test_selective_semi_join_is_exact_with_saturated_bloom_filter(spark, monkeypatch):
    df = spark.range(1000).selectExpr("nullif(id, 0) AS k")
    keys_df = spark.range(50).selectExpr("int(nullif(id, 0)) AS k")
    assert [part.count() for part in split_by_bloom_filter(df, keys_df)] == [50, 950]
    monkeypatch.setattr(joins, "SMALL_TABLE_ROWS", 1)
    assert_rows_equal(selective_semi_join(df, keys_df), keys_df.collect())


@pytest.mark.parametrize(
    ("age_name", "affected", "n_compared"),
    [("age", "age", 1), ("years", "age, years", 100)],
)
def test_release_diff_compares_columns_only_for_changed_rows(
    spark, tmp_path, monkeypatch, age_name, affected, n_compared
):
    def write_version(version, age_expr, age_column):
        key_exprs = (
            f"'{WAVE}' AS wave",
            "string(id) AS individual_id",
            "'h' AS household_id",
            "2024S AS survey_year",
        )
        df = spark.range(100).selectExpr(
            *key_exprs,
            f"{age_expr} AS fk070",
            "2Y AS max_panel_length",
            "false AS is_duplicate",
        )
        published = release.Release(spark, str(tmp_path / version), df.columns)
        df.withColumnRenamed("fk070", age_column).write.parquet(
            published.path(release.PANEL)
        )
        return published

    def spy_changed_columns(before, after, n_keys):
        compared_counts.extend([before.count(), after.count()])
        return changed_columns(before, after, n_keys)

    compared_counts = []
    changed_columns = release.changed_columns
    monkeypatch.setattr(release, "changed_columns", spy_changed_columns)
    versions = write_version("v1", "30Y", "age"), write_version(
        "v2", "IF(id = 7, 31Y, 30Y)", age_name
    )
    (entry,) = release._changelog(*versions, ReleaseInfo("v2"), CORE)
    assert (entry["variables_affected"], entry["n_changed"], entry["n_added"]) == (
        affected,
        1,
        0,
    )
    assert compared_counts == [n_compared, n_compared]


def test_shuffle_reuse_builds_same_panel_with_one_shuffle_per_role(spark, odd, capsys):
    roles = Warehouse(spark, odd).typed_roles()
    expected = build_panel(roles, CORE).toArrow()
    with reuse_shuffles(spark):
        panel_df = build_panel(roles, CORE)
        shuffle_keys = re.findall(
            r"Exchange hashpartitioning\((\w+)", get_query_plan(panel_df, capsys)
        )
        assert_frame_matches_table(panel_df, expected)
    # Three shuffles of a few columns move person attributes to households; four handle households with no members.
    assert shuffle_keys.count("_place") == 5 and len(shuffle_keys) == 5 + 3 + 4


@pytest.mark.parametrize(
    ("hot_role", "hot_person"),
    [
        (Role.PERSON_ROSTER, "-id - 1"),
        (Role.PERSON_ROSTER, "NULL"),
        (Role.HOUSEHOLD_SURVEY, 0),
    ],
)
def test_hot_key_is_spread_across_partitions_with_shuffle_reuse(
    spark, hot_role, hot_person
):
    with overriding(spark, LARGE_TABLE_CONF), reuse_shuffles(spark):
        sizes = get_partition_sizes(
            build_panel(make_skewed_roles(spark, hot_role, hot_person), CORE)
        )
    assert sum(sizes) == 1000 + HOT_KEY_ROW_COUNT and max(sizes) < 0.3 * sum(sizes)


def test_duplicate_flag_update_joins_only_rows_with_duplicate_ids(
    spark, tmp_path, monkeypatch
):
    old_wave = "20212223"
    header = "fkimlik,hkimlik,fk010"
    old_rows = parse_rows(
        header, *(f"{person},h,2023" for person in range(50)), wave=old_wave
    )
    tables = write_tables(
        tmp_path / "in",
        person_roster=[*old_rows, *parse_rows(header, "7,h,2023", "7,h,2023")],
        household_register=[
            {"wave": wave, "hkimlik": "h", "hk010": 2023} for wave in (old_wave, WAVE)
        ],
    )

    def spy_flag_duplicate_ids(df, duplicated):
        joined_counts.append(df.count())
        return flag_duplicate_ids(df, duplicated)

    joined_counts = []
    flag_duplicate_ids = keys.flag_duplicate_ids
    monkeypatch.setattr(keys, "flag_duplicate_ids", spy_flag_duplicate_ids)
    store = PanelStore(spark, str(tmp_path / "store"), CORE)
    store.build(Warehouse(spark, tables).headline_roles(), waves_per_step=1)
    flag_counts = store.read().groupBy("wave", "is_duplicate").count()
    assert_rows_equal(
        flag_counts, [(old_wave, False, 49), (old_wave, True, 1), (WAVE, True, 2)]
    )
    assert joined_counts == [3, 1]


def test_writer_memory_is_bounded_for_large_partition(tmp_path):
    allocated_bytes = []
    baseline_bytes = pa.total_allocated_bytes()
    megabyte = 2**20

    def generate_batches():
        for batch_index in range(100):
            allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
            yield pa.record_batch({"id": pa.repeat(batch_index, megabyte // 8)})

    schema = pa.schema({"id": pa.int64()})
    n_rows = annotated._write_file(
        f"file:{tmp_path}", 0, schema, annotated._iter_row_groups(generate_batches())
    )
    assert n_rows == 100 * megabyte // 8 and max(allocated_bytes) < 24 * megabyte


def test_single_batch_build_does_not_reread_waves_to_flag_duplicates(
    spark, survey, tmp_path, monkeypatch
):
    store = PanelStore(spark, str(tmp_path), CORE)
    with monkeypatch.context() as patch:
        patch.setattr(
            PanelStore, "_rows", lambda *_: pytest.fail("the stored waves were read")
        )
        store.build(Warehouse(spark, survey).headline_roles())
    assert_rows_equal(
        store.read().select("household_id", "is_duplicate"),
        [("h", False), ("e", False)],
    )
