"""Test models against reference least-squares fits, synthetic clusters and held-out rows."""

from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from panelweave.queries import models
from tests.support import assert_rows_equal, stated
from tests.tables import MONTH_CODES, WAVE, write_tables

HOUSEHOLD_YEAR_KEY = ["wave", "household_id", "survey_year"]


@pytest.fixture(params=["large", "odd", "empty"])
def tables(request, samples):
    return (
        str(samples / "sf0.1")
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def test_attrition(spark, tables, tmp_path):
    result = models.attrition_model(spark, tables, output=str(tmp_path))
    households = stated(tables, "current_homes")
    observed_keys = set(
        households[HOUSEHOLD_YEAR_KEY].itertuples(index=False, name=None)
    )
    eligible = households[
        households.year_of_wave.between(1, 3) & (households.survey_year > 2017)
    ]
    latest_waves = eligible.groupby(["household_id", "survey_year"]).wave.max()
    assert_rows_equal(
        result.drop("probability"),
        [
            (h, year, wave, (wave, h, year + 1) not in observed_keys)
            for (h, year), wave in latest_waves.items()
        ],
    )
    scored = result.toPandas()
    assert scored.probability.between(0, 1).all()
    if len(scored) >= 5000:
        n_dropped = scored.dropped_out.sum()
        n_retained = (~scored.dropped_out).sum()
        auc = (
            (
                scored.probability.rank()[scored.dropped_out].sum()
                - n_dropped * (n_dropped + 1) / 2
            )
            / n_dropped
            / n_retained
        )
        assert auc > 0.65
        assert scored.probability.mean() == pytest.approx(
            scored.dropped_out.mean(), abs=0.015
        )
        report = spark.read.parquet(str(tmp_path / "quality.parquet")).first()
        assert report.area_under_roc == pytest.approx(auc, abs=1e-3)
        assert len(PipelineModel.load(str(tmp_path / "model")).stages) == 2


def test_imputation(spark, tables, tmp_path):
    result = models.impute_household_income(
        spark, tables, output=str(tmp_path)
    ).toPandas()
    households = stated(tables, "current_homes")
    merged = households.merge(result, on=HOUSEHOLD_YEAR_KEY, validate="1:1")
    assert len(merged) == len(households) == len(result)
    is_held_out = (
        merged.household_id.str.replace("[^0-9]", "", regex=True)
        .str[-1:]
        .isin(["0", "5"])
    )
    split = np.where(
        merged.hg110 > 0, np.where(is_held_out, "test", "train"), "imputed"
    )
    assert (merged.row_use == split).all() and merged.reported.equals(merged.hg110)
    assert (np.isfinite(merged.predicted) & (merged.predicted > 0)).all()

    imputed = spark.read.parquet(str(tmp_path / "households.parquet")).toPandas()
    imputed = merged.merge(imputed, on=HOUSEHOLD_YEAR_KEY, how="left")
    assert (imputed.income_imputed == (split == "imputed")).all()
    assert (
        imputed.hh_income
        == imputed.predicted.where(split == "imputed", imputed.reported)
    ).all()

    train = merged[split == "train"]
    test = merged[split == "test"]
    if len(test) >= 500:
        yearly_log_means = np.log(train.reported).groupby(train.survey_year).mean()
        baseline = test.survey_year.map(yearly_log_means).fillna(
            np.log(train.reported).mean()
        )
        rmses = [
            np.sqrt(np.mean((np.log(test.reported) - prediction) ** 2))
            for prediction in (np.log(test.predicted), baseline)
        ]
        assert rmses[0] < 0.7 * rmses[1]
        assert_rows_equal(
            spark.read.parquet(str(tmp_path / "test_error.parquet")),
            [(len(test), *rmses)],
        )


def test_imputation_does_not_leak_held_out_incomes(spark, tmp_path):
    def predict_incomes(name, held_out_income):
        households = [
            {"hkimlik": n, "hb010": 2024, "hh060": n % 4 + 1}
            | {"hg110": 1000 * (n % 4 + 1) if n % 5 else held_out_income}
            for n in range(40)
        ]
        tables = write_tables(tmp_path / name, household_survey=households)
        return models.impute_household_income(spark, tables).select(
            "household_id", "predicted"
        )

    assert_rows_equal(
        predict_incomes("low", 1), predict_incomes("high", 10**9).collect()
    )


@pytest.mark.parametrize("source", ["sample", "odd", "empty"])
def test_fixed_effects_match_ols_with_person_dummies(spark, request, source):
    tables = request.getfixturevalue(source)
    responses = stated(tables, "current_answers")
    responses["months"] = responses[MONTH_CODES].isin([1, 2]).sum(axis=1)
    responses = responses[
        responses.year_of_wave.between(1, 4)
        & (responses.fg010 > 0)
        & (responses.months > 0)
    ]
    responses = responses.dropna(subset=["fi150"])
    expected = []
    for wave, wave_df in responses[
        responses.duplicated(["wave", "individual_id"], keep=False)
    ].groupby("wave"):
        regressors = [
            wave_df.fi150,
            np.log(wave_df.months),
            wave_df.year_of_wave,
            pd.get_dummies(wave_df.individual_id),
        ]
        design_matrix = np.column_stack(regressors).astype(float)
        coefficients, _, rank, _ = np.linalg.lstsq(design_matrix, np.log(wave_df.fg010))
        slopes = (
            coefficients[:3].tolist() if rank == design_matrix.shape[1] else [None] * 3
        )
        expected.append((wave, len(wave_df), wave_df.individual_id.nunique(), *slopes))
    assert_rows_equal(models.wage_fixed_effects(spark, tables), expected)


@pytest.mark.parametrize(
    ("hours", "months"),
    [([40, 20, 35], [7, 7, 7]), ([10, 20, 30], [3, 12, 7])],
    ids=["flat", "in step"],
)
def test_fixed_effects_are_null_when_rank_deficient(spark, tmp_path, hours, months):
    responses = [
        {
            "fkimlik": person,
            "fb010": 2021 + t,
            "fi150": hours[t],
            "fg010": 100 + person * t,
        }
        | dict.fromkeys(MONTH_CODES[: months[t] - person], 1)
        for person in range(3)
        for t in range(3)
    ]
    result = models.wage_fixed_effects(
        spark, write_tables(tmp_path, person_survey=responses)
    )
    assert_rows_equal(result, [(WAVE, 9, 3, None, None, None)])


def test_segments_converge_to_compact_clusters(spark, tables, tmp_path):
    result = models.living_condition_segments(
        spark, tables, output=str(tmp_path)
    ).toPandas()
    households = stated(tables, "current_homes")
    merged = households.merge(result, on=HOUSEHOLD_YEAR_KEY, validate="1:1")
    assert len(merged) == len(households) == len(result)
    if merged.empty:
        return
    deprivation_flags = (
        merged[["he080", "he090", "he100", "he110", "hh160", "hh170", "hh200", "hh240"]]
        == 2
    )
    features = np.column_stack([deprivation_flags, merged.he020.isin([1, 2])]).astype(
        float
    )
    assert (merged.n_hardships == features.sum(axis=1)).all() and set(
        merged.segment
    ) == set(range(5))
    centroids = np.array(
        [features[merged.segment == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(merged)), merged.segment]
    assert np.allclose(assigned_sq_distances, sq_distances.min(axis=1))
    if len(merged) >= 1000:
        assert (
            assigned_sq_distances.sum()
            < 0.6 * ((features - features.mean(axis=0)) ** 2).sum()
        )
    saved_segments = pd.read_parquet(tmp_path / "segments.parquet").sort_values(
        "segment"
    )
    assert saved_segments.n_records.tolist() == np.bincount(merged.segment).tolist()
    assert np.allclose(saved_segments.iloc[:, 2:], centroids)


def test_fewer_patterns_than_segments(spark, tmp_path):
    households = [{"hkimlik": n, "hb010": 2024, "he080": n % 2 + 1} for n in range(4)]
    result = models.living_condition_segments(
        spark, write_tables(tmp_path, household_survey=households)
    )
    assert_rows_equal(result.select("n_hardships", "segment"), [(0, 0), (1, 1)] * 2)


def test_career_clustering_separates_synthetic_sequences(spark, tmp_path):
    rng = Random(5)
    transitions = {
        "full-time employee": (1, 1),
        "studying → full-time employee": (5, 1),
        "full-time employee → studying": (1, 5),
        "unemployed → retired": (4, 6),
    }
    responses, sequences = [], {}
    for label, (before, after) in transitions.items():
        for person in (f"{label}/{number}" for number in range(40)):
            n_years = rng.randint(2, 4)
            transition_month = 6 * n_years + rng.randint(-2, 2)
            months = [before] * transition_month + [after] * (
                12 * n_years - transition_month
            )
            months[rng.randrange(len(months))] = rng.choice([7, 99, None])
            sequences[person] = "".join(
                {99: "?", None: ""}.get(m, str(m)) for m in months
            )
            responses += [
                {"fkimlik": person, "fb010": 2021 + year}
                | dict(zip(MONTH_CODES, months[12 * year :], strict=False))
                for year in reversed(range(n_years))
            ]
    responses.append({"fkimlik": "never observed", "fb010": 2024})
    tables = write_tables(tmp_path / "tables", person_survey=responses)

    people = models.activity_sequence_types(
        spark, tables, output=str(tmp_path)
    ).collect()

    assert {person.individual_id: person.sequence for person in people} == sequences
    assert all(
        person.individual_id.startswith(f"{person.career_label}/") for person in people
    )
    clusters = spark.read.parquet(str(tmp_path / "careers.parquet")).collect()
    assert {row.career: row.n_people for row in clusters} == Counter(
        person.career for person in people
    )
    assignments = {(person.career, person.sequence) for person in people}
    assert all((row.career, row.typical_sequence) in assignments for row in clusters)


def test_career_clustering_covers_everyone_with_an_observed_month(spark, tables):
    spells = stated(tables, "activity_spells")
    month_counts = spells.groupby(["wave", "individual_id"]).n_months.sum()
    result = models.activity_sequence_types(spark, tables).where("career IS NOT NULL")
    lengths = result.selectExpr("wave", "individual_id", "length(sequence)")
    assert_rows_equal(lengths, [(*person, n) for person, n in month_counts.items()])
