"""Check that sketch estimates are within their error bounds of the exact values."""

from itertools import combinations

import numpy as np
import pytest

from panelweave.analysis import sketches
from panelweave.queries import estimates
from tests.support import stated


def is_within_tolerance(estimate, exact, scale):
    return abs(estimate - exact) <= max(2, 0.05 * scale)


def load_amounts(tables_dir, codes):
    cells = stated(tables_dir, "role_cells")
    years = cells[cells.variable_code.isin(["fb010", "hb010"])]
    years = years[["table_name", "record_id", "number"]].drop_duplicates()
    amounts = cells[cells.variable_code.isin(codes) & (cells.number.fillna(0) != 0)]
    return amounts.merge(years.rename(columns={"number": "year"}))


def test_distinct_people(spark, tables):
    roster = stated(tables, "roster").dropna(subset=["individual_id", "survey_year"])
    groups = {
        ("year", *key): rows for key, rows in roster.groupby(["wave", "survey_year"])
    }
    groups |= {("wave", wave, None): rows for wave, rows in roster.groupby("wave")}
    groups["all", None, None] = roster
    actual = estimates.approx_distinct_people(spark, tables).collect()
    assert len(actual) == len(groups)
    for *key, n_rows, approx_people in actual:
        person_ids = groups[tuple(key)].individual_id
        assert n_rows == len(person_ids) and is_within_tolerance(
            approx_people, person_ids.nunique(), person_ids.nunique()
        )


def test_wave_overlap(spark, tables):
    roster = stated(tables, "roster").dropna(subset=["individual_id"])
    ids_by_wave = {
        wave: set(rows.individual_id) for wave, rows in roster.groupby("wave")
    }
    actual = estimates.approx_wave_overlap(spark, tables).collect()
    assert sorted(row[:2] for row in actual) == list(
        combinations(sorted(ids_by_wave), 2)
    )
    for a, b, approx_union, approx_intersection in actual:
        union_size = len(ids_by_wave[a] | ids_by_wave[b])
        assert is_within_tolerance(
            approx_union, union_size, union_size
        ) and is_within_tolerance(
            approx_intersection, len(ids_by_wave[a] & ids_by_wave[b]), union_size
        )


def test_estimates_stay_accurate_when_cardinality_exceeds_sketch_size(spark):
    def make_wave_df(wave, start, end):
        return spark.range(start, end).selectExpr(
            f"'{wave}' AS wave", "2020 AS survey_year", "string(id) AS individual_id"
        )

    earlier_df = make_wave_df("17181920", 0, 200_000)
    later_df = make_wave_df("18192021", 120_000, 300_000)
    overlap = sketches.approx_wave_overlap(earlier_df.union(later_df)).first()
    assert is_within_tolerance(
        overlap.approx_union, 300_000, 300_000
    ) and is_within_tolerance(overlap.approx_shared, 80_000, 300_000)
    partial_sketches_df = sketches.people_sketches(earlier_df).union(
        sketches.people_sketches(later_df)
    )
    overall = (
        sketches.approx_distinct_people(partial_sketches_df)
        .where("group_level = 'all'")
        .first()
    )
    assert overall.n_rows == 380_000 and is_within_tolerance(
        overall.approx_people, 300_000, 300_000
    )


def test_income_quantiles(spark, tables):
    amounts = load_amounts(
        tables, ["fg010", "fg030", "fg080", "fg140", "hh040", "hg070", "hg110"]
    )
    groups = {
        key: np.sort(rows.number)
        for key, rows in amounts.groupby(["variable_code", "wave", "year"])
    }
    actual = estimates.approx_income_quantiles(spark, tables).collect()
    assert len(actual) == len(groups)
    for row in actual:
        values = groups[row[:3]]
        rank_tolerance = 0.005 * row.n_values + 1
        assert row.n_values == len(values)
        for probability, quantile in zip((0.1, 0.5, 0.9, 0.99), row[4:], strict=True):
            min_rank = values.searchsorted(quantile, "left") + 1
            max_rank = values.searchsorted(quantile, "right")
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= probability * len(values)
                <= max_rank + rank_tolerance
            )


def test_heaped_amounts(spark, tables):
    amounts = load_amounts(tables, ["fg010", "fg030", "fg080", "hh040"])
    totals = amounts.groupby(["variable_code", "wave"]).size().to_dict()
    actual = {
        row[:3]: row for row in estimates.approx_heaped_amounts(spark, tables).collect()
    }
    exact_counts = amounts.groupby(["variable_code", "wave", "number"]).size().to_dict()
    assert {
        key for key, n in exact_counts.items() if n >= 0.02 * totals[key[:2]]
    } <= set(actual)
    for key, row in actual.items():
        assert (
            row.n_values == totals[key[:2]] and exact_counts[key] >= 0.01 * row.n_values
        )
        assert row.approx_count == pytest.approx(
            exact_counts[key], abs=0.005 * row.n_values
        )


def test_detects_heaped_amounts_when_cardinality_exceeds_sketch_size(spark):
    amount_expr = "CASE WHEN id % 50 = 0 THEN 500 WHEN id % 125 = 1 THEN 700 ELSE id + 0.5D END AS amount"
    amounts_df = spark.range(500_000).selectExpr(
        "'fg010' AS variable_code", "'06070809' AS wave", amount_expr
    )
    (heavy_hitter,) = sketches.approx_heaped_amounts(amounts_df).collect()
    assert heavy_hitter.amount == 500 and heavy_hitter.approx_count == pytest.approx(
        10_000, abs=2500
    )
