"""Scalability tests: data skew handling, column pruning and session state cleanup."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from panelweave import runtime
from panelweave.analysis import weights
from panelweave.analysis.histories import unique_person_years
from panelweave.analysis.income import equivalised_income, household_incomes
from panelweave.operators.assemble import (
    assemble_keeping_roster,
    assemble_panel,
    build_panel,
)
from panelweave.operators.joins import find_hot_keys, null_safe_join, salted_join
from panelweave.operators.row_counts import person_year_counts
from panelweave.presets import CORE
from panelweave.queries import checks, households, streams
from panelweave.queries.sql import build_statement
from panelweave.settings import overriding, recommended_settings
from panelweave.sources.warehouse import Warehouse
from panelweave.spec import Role
from tests.support import (
    LARGE_TABLE_CONF,
    SKEW_JOIN_CONF,
    assert_frame_matches_table,
    assert_rows_equal,
    run_sql,
)

HOT_KEY_ROW_COUNT = 40_000


def get_query_plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def get_partition_sizes(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def make_skewed_roles(spark, hot_role, hot_person):
    """Build role tables for 1,000 one-person households, with household 0 as a hot key in `hot_role`."""

    def make_role_df(role, row_count, person_expr, household_expr):
        keys = [f"string({person_expr}) AS individual_id"] if role.lists_people else []
        keys += [
            f"string({household_expr}) AS household_id",
            "smallint(2024 + id * 0) AS survey_year",
        ]
        return spark.range(0, row_count, numPartitions=8).selectExpr(
            "'21222324' AS wave", *keys
        )

    roles = {role: make_role_df(role, 1000, "id", "id") for role in Role}
    roles[hot_role] = roles[hot_role].union(
        make_role_df(hot_role, HOT_KEY_ROW_COUNT, hot_person, 0)
    )
    return {role: runtime.checkpointed(df) for role, df in roles.items()}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    def make_join_input(id_col, *key_ranges):
        key_expr = (
            "CASE "
            + " ".join(f"WHEN id < {end} THEN {key}" for end, key in key_ranges)
            + " END AS key"
        )
        return spark.range(0, key_ranges[-1][0], numPartitions=3).selectExpr(
            key_expr, f"id AS {id_col}"
        )

    left_df = make_join_input(
        "l", (30_000, "NULL"), (60_000, 1), (60_002, 2), (60_003, 4), (60_004, 5)
    )
    right_df = make_join_input(
        "r", (30_000, 2), (60_000, 3), (60_002, "NULL"), (60_003, 4)
    )
    key_counts = [
        (None, 30_000, 2),
        (1, 30_000, 0),
        (2, 2, 30_000),
        (3, 0, 30_000),
        (4, 1, 1),
        (5, 1, 0),
    ]
    hot_keys = find_hot_keys(
        {
            "test": runtime.local_table(
                spark, key_counts, "key int, n_left long, n_right long"
            )
        }
    )["test"]
    assert (len(hot_keys.left), len(hot_keys.right)) == (2, 2)
    salted_df = salted_join(left_df, right_df, ["key"], how, hot_keys)
    assert_frame_matches_table(
        salted_df, null_safe_join(left_df, right_df, ["key"], how).toArrow()
    )


@pytest.mark.parametrize("assemble", [build_panel, assemble_keeping_roster])
@pytest.mark.parametrize(
    ("hot_role", "hot_person"),
    [
        (Role.PERSON_ROSTER, "-id - 1"),
        (Role.PERSON_ROSTER, "NULL"),
        *((role, 0) for role in Role),
    ],
)
def test_hot_key_in_any_role_is_spread_across_partitions(
    spark, assemble, hot_role, hot_person
):
    with overriding(spark, LARGE_TABLE_CONF):
        panel_df = assemble(make_skewed_roles(spark, hot_role, hot_person), CORE)
        sizes = get_partition_sizes(panel_df)
    assert sum(sizes) == 1000 + HOT_KEY_ROW_COUNT and max(sizes) < 0.3 * sum(sizes)


@pytest.mark.parametrize(
    "assemble", [assemble_panel, build_panel, assemble_keeping_roster]
)
def test_join_fan_out_from_single_partition_is_spread_across_partitions(
    spark, assemble
):
    def make_role_df(role, row_count):
        person_keys = ["string(id) AS individual_id"] if role.lists_people else []
        keys = (
            "'21222324' AS wave",
            *person_keys,
            "string(NULL) AS household_id",
            "2024S AS survey_year",
        )
        return runtime.checkpointed(
            spark.range(0, row_count, numPartitions=1).selectExpr(*keys)
        )

    roles = {
        role: make_role_df(role, row_count)
        for role, row_count in zip(Role, (0, 2000, 50, 50), strict=True)
    }
    sizes = get_partition_sizes(assemble(roles, CORE))
    assert sum(sizes) == 2000 * 50 * 50 and max(sizes) < 0.3 * sum(sizes)


def test_build_panel_scans_each_role_at_most_three_times(
    spark, sample, capsys, monkeypatch
):
    plans = []
    original_checkpoint = type(spark.range(0)).checkpoint

    def checkpoint_spy(df):
        plans.append(get_query_plan(df, capsys))
        return original_checkpoint(df)

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", checkpoint_spy)
    with overriding(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        panel_df = build_panel(Warehouse(spark, sample).typed_roles(), CORE)
        plans.append(get_query_plan(panel_df, capsys))
    assert ["".join(plans).count(f"/{role.table}.parquet") for role in Role] == [
        2,
        2,
        2,
        3,
    ]


def test_person_year_counts_avoid_join_explosion(spark):
    roles = {role: make_skewed_roles(spark, role, 0)[role] for role in Role}
    counts_df = person_year_counts(roles, CORE).where("individual_id = '0'")
    assert_rows_equal(counts_df.select("n_rows"), [((HOT_KEY_ROW_COUNT + 1) ** 4,)])


def test_aqe_uses_skew_join_for_collective_household(spark, capsys):
    roles = make_skewed_roles(spark, Role.PERSON_ROSTER, "-id - 1")
    roster_df = roles[Role.PERSON_ROSTER].selectExpr(
        "*", "1.0 AS needs_share", "1.0 AS weight"
    )
    household_df = roles[Role.HOUSEHOLD_SURVEY].selectExpr("*", "1.0 AS hh_income")
    with overriding(spark, SKEW_JOIN_CONF):
        income_df = equivalised_income(
            roster_df, household_incomes(roster_df, household_df)
        )
        for df in (income_df, person_year_counts(roles, CORE)):
            df.toArrow()
            assert "skew=true" in get_query_plan(df, capsys)


def make_collective_household(spark):
    """Return roster, person survey and household survey DataFrames with nearly everyone in one household."""
    roles = make_skewed_roles(spark, Role.PERSON_ROSTER, "-id - 1")
    return (
        roles[Role.PERSON_ROSTER].selectExpr(
            "*", "1 AS sex", "40 AS age", "2D AS weight", "1D AS panel_weight_4y"
        ),
        roles[Role.PERSON_SURVEY].selectExpr("*", "1D AS wage"),
        roles[Role.HOUSEHOLD_SURVEY].selectExpr(
            "*", "1D AS hh_income", "1 AS urban_rural"
        ),
    )


def test_person_year_deduplication_spreads_collective_household_across_partitions(
    spark,
):
    with overriding(spark, SKEW_JOIN_CONF):
        sizes = get_partition_sizes(
            runtime.checkpointed(
                unique_person_years(*make_collective_household(spark), CORE)
            )
        )
    assert sum(sizes) == 1000 + HOT_KEY_ROW_COUNT and max(sizes) < 0.3 * sum(sizes)


def test_raking_spreads_collective_household_across_partitions(spark):
    roster_df, _, household_df = make_collective_household(spark)
    with overriding(spark, SKEW_JOIN_CONF):
        raked_df = weights.rake_panel_weights(roster_df, household_df, CORE)
        sizes = get_partition_sizes(raked_df.where("raked_weight = 2"))
    assert sum(sizes) == 1000 + HOT_KEY_ROW_COUNT and max(sizes) < 0.3 * sum(sizes)


def test_records_are_partially_deduplicated_before_shuffle(spark, sample, capsys):
    plan = get_query_plan(Warehouse(spark, sample).current(Role.PERSON_ROSTER), capsys)
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)


def test_sample_sizes_scan_only_key_and_weight_columns(spark, sample, capsys):
    with overriding(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_query_plan(checks.cumulative_sample_sizes(spark, sample), capsys)
    scanned_columns = set(re.findall(r"(\w+):string", plan))
    assert scanned_columns == {
        "wave",
        "fkimlik",
        "hkimlik",
        "fk010",
        "hk010",
        "fk060_2",
        "fk060_3",
        "fk060_4",
    }


def test_panel_plan_avoids_python_udfs_nested_loops_and_single_partition(
    spark, sample, capsys
):
    plan = get_query_plan(Warehouse(spark, sample).headline_panel(), capsys)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_only_small_tables_are_broadcast_or_collected(spark, capsys):
    with overriding(spark, LARGE_TABLE_CONF):
        for max_rows, expect_broadcast in ((10, True), (9, False)):
            joined_df = spark.range(99).join(
                runtime.broadcast_if_small(spark.range(10), max_rows), "id"
            )
            assert (
                "Broadcast" in get_query_plan(joined_df, capsys)
            ) == expect_broadcast
    with pytest.raises(ValueError, match="more than 9 rows"):
        runtime.collect_small(spark.range(10), "the test table", max_rows=9)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_creates_checkpoint_dir_unless_configured():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    default_dir = runtime.get_shared_folder(
        SimpleNamespace(sparkContext=context, conf={})
    )
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert runtime.get_shared_folder(configured_session) == "hdfs:///shared"
    assert checkpoint_dirs == [default_dir, "hdfs:///shared"]


def test_jobs_restore_session_conf_and_stop_streams(spark, odd):
    original_conf = spark.conf.getAll
    households.household_sample(spark, odd).collect()
    streams.stream_panel_length(spark, odd).collect()
    assert spark.conf.getAll == original_conf and not spark.streams.active
    with overriding(spark, LARGE_TABLE_CONF), recommended_settings(spark):
        assert (
            spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None)
            is None
        )


def test_results_do_not_depend_on_aqe_or_ansi_mode(spark, odd):
    with overriding(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.ansi.enabled": "false"},
    ):
        assert_frame_matches_table(
            checks.snapshot_profile(spark, odd),
            run_sql(odd, build_statement("snapshot_profile")),
        )


def test_dates_use_utc_regardless_of_session_time_zone(spark, odd):
    non_utc_conf = {
        "spark.sql.session.timeZone": "Pacific/Honolulu",
        "spark.sql.parquet.inferTimestampNTZ.enabled": "false",
    }
    with overriding(spark, non_utc_conf):
        actual_df = streams.stream_daily_quality(spark, odd)
        assert_frame_matches_table(
            actual_df, run_sql(odd, build_statement("stream_daily_quality"))
        )
