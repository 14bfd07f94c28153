"""Tests for weight raking and the stored household sample, with a row-level raking reference implementation."""

import pandas as pd

from panelweave.queries.households import household_sample
from panelweave.queries.people import rake_panel_weights
from panelweave.sources.warehouse import Warehouse
from panelweave.spec import Role
from tests.support import assert_frame_matches_table, assert_rows_equal, run_sql
from tests.tables import WAVE, parse_rows, write_tables


def reference_raked_weights(records):
    age_group = pd.cut(records.years_of_age.astype(float), [-200, 14, 64, 200])
    margins = [
        values.astype(str) for values in (records.fk090, age_group, records.hb020)
    ]
    weights = records.fk060_4[records.fk060_4 > 0].copy()
    for _ in range(20):
        for margin in margins:
            for category in margin.unique():
                target = records.fk060[(margin == category) & (records.fk060 > 0)].sum()
                category_mask = margin[weights.index] == category
                if target and category_mask.any():
                    weights[category_mask] *= target / weights[category_mask].sum()
    return weights


def test_raking_preserves_weights_for_category_without_target(spark, tmp_path):
    roster_rows = parse_rows(
        "fkimlik,fk010,fk060,fk060_4", "a,2024,0,3", "b,2024,-1,5", "c,2024,.,0"
    )
    actual_df = rake_panel_weights(
        spark, write_tables(tmp_path, person_roster=roster_rows)
    )
    assert_rows_equal(actual_df, [(WAVE, "a", 3, 3), (WAVE, "b", 5, 5)])


def test_sample_preserves_all_rows_of_sampled_households(spark, odd, tmp_path):
    household_sample(spark, odd, output=str(tmp_path))
    sampled_ids_sql = f"SELECT household_id FROM '{tmp_path}/sample.parquet/*.parquet'"
    for role in Role:
        expected = run_sql(
            odd, f"FROM {role.table} WHERE hkimlik IN ({sampled_ids_sql})"
        )
        assert expected.num_rows > 0
        assert_frame_matches_table(
            Warehouse(spark, str(tmp_path)).table(role.table), expected
        )
