"""Compare the distributed bootstrap with a reference that resamples households in memory."""

import numpy as np
import pandas as pd
import pytest

from panelweave.analysis.bootstrap import bootstrap_poverty_intervals
from tests.support import assert_rows_equal


def statistics(income, weight):
    order = np.argsort(income)
    poverty_line = (
        0.6 * income[order][np.searchsorted(np.cumsum(weight[order]), weight.sum() / 2)]
    )
    weighted_abs_diff_sum = weight @ np.abs(income[:, None] - income) @ weight
    return {
        "poverty_line": poverty_line,
        "pct_poor": 100 * weight[income < poverty_line].sum() / weight.sum(),
        "gini": weighted_abs_diff_sum / (2 * weight.sum() * (weight @ income)),
    }


def test_intervals_match_classical_bootstrap_regardless_of_partitioning(spark):
    rng, size = np.random.default_rng(1), 400
    income = rng.lognormal(10, 0.7, size)
    weight = rng.uniform(1, 5, size)
    households = pd.DataFrame(
        {"household_id": map(str, range(size)), "income": income, "weight": weight}
    )
    df = spark.createDataFrame(
        households.assign(wave="21222324", survey_year=2024, n_people=1)
    )
    resample_counts = rng.multinomial(size, np.full(size, 1 / size), 1500)
    reference_stats = pd.DataFrame(
        statistics(income, weight * counts) for counts in resample_counts
    )

    intervals = bootstrap_poverty_intervals(df, replicates=600).collect()

    assert len(intervals) == 3
    for row in intervals:
        values = reference_stats[row.statistic]
        assert row.estimate == pytest.approx(statistics(income, weight)[row.statistic])
        assert row.standard_error == pytest.approx(values.std(), rel=0.15)
        bounds = values.quantile([0.025, 0.975]).tolist()
        assert [row.lower_bound, row.upper_bound] == pytest.approx(
            bounds, abs=values.std() / 2
        )
    assert_rows_equal(
        bootstrap_poverty_intervals(df.repartition(3), replicates=600, slice_rows=7),
        intervals,
    )
