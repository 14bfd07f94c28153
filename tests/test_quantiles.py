"""Test distributed quantile selection against a reference that fully sorts each group."""

from fractions import Fraction
from itertools import accumulate
from random import Random
from statistics import median

import pytest

from panelweave.operators.quantiles import exact_median, weighted_quantiles


@pytest.fixture(scope="module")
def groups():
    rng = Random(7)
    values_by_group = {
        "skewed": [rng.lognormvariate(10, 1) for _ in range(2001)],
        "nearly equal": [1e6 + rng.random() ** 8 * 1e-3 for _ in range(2000)],
        "heaped": [500.0] * 900 + [rng.uniform(499, 501) for _ in range(1100)],
        "both signs": [
            0.0,
            -0.0,
            5e-324,
            -1e308,
            1e308,
            *(rng.gauss(0, 1) for _ in range(500)),
        ],
        "single": [3.0],
    }
    weighted_groups = {
        name: [(value, Fraction(rng.randint(1, 30), 10)) for value in values]
        for name, values in values_by_group.items()
    }
    # In the null group, cumulative weights hit every decile exactly; floating-point sums of 0.1 would miss them.
    return {
        **weighted_groups,
        None: [(float(value), Fraction(1, 10)) for value in range(30)],
    }


@pytest.fixture(scope="module")
def rows(spark, groups):
    value_rows = [
        (name, v, float(w)) for name, pairs in groups.items() for v, w in pairs
    ]
    null_rows = [("single", None, 1.0), ("no values", None, 1.0)]
    return spark.createDataFrame(
        value_rows + null_rows, "name string, x double, w double"
    ).cache()


@pytest.mark.parametrize("max_sorted_rows", [10**6, 3])
def test_weighted_quantiles(rows, groups, max_sorted_rows):
    def reference_quantile(pairs, probability):
        values, weights = zip(*sorted(pairs), strict=True)
        target_weight = probability * sum(weights)
        return next(
            v
            for v, cum_weight in zip(values, accumulate(weights), strict=True)
            if cum_weight >= target_weight
        )

    deciles = [1, 3, 5, 8, 9, 10]
    probabilities = {f"q{n}": n / 10 for n in deciles}
    result = weighted_quantiles(
        rows, ["name"], "x", "w", probabilities, max_sorted_rows
    )
    assert {name: quantiles for name, *quantiles in result.collect()} == {
        name: [reference_quantile(pairs, Fraction(n, 10)) for n in deciles]
        for name, pairs in groups.items()
    }


@pytest.mark.parametrize("max_sorted_rows", [10**6, 3])
def test_exact_median(rows, groups, max_sorted_rows):
    result = exact_median(rows, ["name"], "x", "middle", max_sorted_rows)
    assert dict(result.collect()) == {
        name: median(v for v, _ in pairs) for name, pairs in groups.items()
    }
