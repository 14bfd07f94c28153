"""Data quality checks for reported income: reconciliation, outlier detection and sampling error."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelweave.analysis.income import WAVE_YEAR
from panelweave.functions import exact
from panelweave.functions.sql import prevent_filter_pushdown, parse_exprs
from panelweave.operators.joins import null_safe_join
from panelweave.operators.quantiles import exact_median
from panelweave.runtime import broadcast_if_small, checkpointed
from panelweave.spec import HOUSEHOLD_YEAR, PERSON_YEAR

# Iglewicz and Hoaglin's modified z-score: the standard normal's median absolute deviation, and their threshold.
_NORMAL_MAD = 0.6745
OUTLIER_SCORE_THRESHOLD = 3.5


def income_reconciliation(
    person_survey: DataFrame, household_survey: DataFrame
) -> DataFrame:
    """Find households whose income differs from the sum of its components by more than 1 and more than 1%.

    Arithmetic is exact for amounts of any magnitude, so a difference equal to the tolerance is not flagged.
    """
    household_amounts = household_survey.where("hh_income IS NOT NULL").selectExpr(
        *HOUSEHOLD_YEAR,
        "stack(2, 'reported', hh_income, 'shared', shared_income) AS (kind, amount)",
    )
    member_amounts = person_survey.selectExpr(
        *HOUSEHOLD_YEAR, "'member' AS kind", "personal_income AS amount"
    )
    digits, exponent = exact.digits_and_exponent("text")
    limb_sums = (
        household_amounts.union(member_amounts)
        .selectExpr("*", "string(coalesce(amount, 0D)) AS text")
        .selectExpr("*", f"{digits} AS digits", f"{exponent} AS exponent")
        .selectExpr("*", exact.explode_limbs("digits", "exponent"))
        .groupBy(*HOUSEHOLD_YEAR, "place")
        .agg(
            *parse_exprs(
                "sum(IF(kind = 'reported', limb, 0)) AS stated",
                "sum(IF(kind = 'reported', 0, limb)) AS parts",
                "max(amount) FILTER (WHERE kind = 'reported') AS reported",
                "count_if(kind = 'member') AS member_limbs",
                "count_if(kind = 'member' AND amount IS NULL) AS unknown_limbs",
            )
        )
    )
    households = limb_sums.groupBy(*HOUSEHOLD_YEAR).agg(
        *parse_exprs(
            "max(reported) AS reported",
            f"sum(member_limbs) DIV {exact.NUM_LIMBS} AS n_members",
            f"sum(unknown_limbs) DIV {exact.NUM_LIMBS} AS n_unknown",
            "map_from_entries(collect_list(struct(place, struct(stated, parts)))) AS sums",
            "sequence(greatest(max(place), 0), least(min(place), 0)) AS places",
        )
    )
    reported, expected = (
        f"CAST(coalesce(sums[place].{name}, 0) AS decimal(20, 0))"
        for name in ("stated", "parts")
    )
    abs_diff = f"IF(gap.digits < 0, -1, 1) * ({reported} - {expected})"
    excess_exprs = (
        f"{abs_diff} - int(place = 0)",
        f"100 * {abs_diff} - IF(reported < 0, -1, 1) * {reported}",
    )
    return (
        households.where("reported IS NOT NULL")
        .selectExpr(
            "*",
            f"{prevent_filter_pushdown(exact.total('places', f'{reported} - {expected}'))} AS gap",
        )
        .where(
            " AND ".join(
                f"{exact.total('places', excess)}.digits > 0" for excess in excess_exprs
            )
        )
        .selectExpr("*", f"{exact.total('places', expected)} AS expected")
        .selectExpr(
            *HOUSEHOLD_YEAR,
            "reported",
            *(f"{exact.as_double(name)} AS {name}" for name in ("expected", "gap")),
            "n_members",
            "n_unknown",
        )
    )


def income_outliers(
    household_survey: DataFrame, threshold: float = OUTLIER_SCORE_THRESHOLD
) -> DataFrame:
    """Find outliers among positive incomes, using the modified z-score of log income per wave and year."""
    incomes = checkpointed(
        household_survey.where("hh_income > 0").selectExpr(
            *HOUSEHOLD_YEAR, "hh_income", "ln(hh_income) AS log_income"
        )
    )
    for value_expr, name in (
        ("log_income", "centre"),
        ("abs(log_income - centre)", "spread"),
    ):
        medians = broadcast_if_small(exact_median(incomes, WAVE_YEAR, value_expr, name))
        incomes = null_safe_join(incomes, medians, WAVE_YEAR)
    score_expr = f"try_divide({_NORMAL_MAD}D * (log_income - centre), spread) AS score"
    return incomes.selectExpr(*HOUSEHOLD_YEAR, "hh_income", score_expr).where(
        f"abs(score) > {threshold}D"
    )


def mean_income_standard_errors(
    roster: DataFrame, person_survey: DataFrame
) -> DataFrame:
    """Compute weighted mean personal income per wave and year, with a household-clustered standard error."""
    sampled = roster.where("household_id IS NOT NULL AND weight > 0")
    responses = person_survey.where("personal_income IS NOT NULL")
    households = checkpointed(
        sampled.select(*PERSON_YEAR, "household_id", "weight")
        .join(responses.select(*PERSON_YEAR, "personal_income"), list(PERSON_YEAR))
        .groupBy(*HOUSEHOLD_YEAR)
        .agg(
            *parse_exprs(
                "count(*) AS n",
                "sum(weight) AS weight",
                "sum(weight * personal_income) AS amount",
            )
        )
    )
    means = households.groupBy(*WAVE_YEAR).agg(
        *parse_exprs("sum(amount) / sum(weight) AS mean_income")
    )
    sum_of_squares = "sum(pow(amount - mean_income * weight, 2))"
    return (
        null_safe_join(households, broadcast_if_small(means), WAVE_YEAR)
        .groupBy(*WAVE_YEAR)
        .agg(
            *parse_exprs(
                "sum(n) AS n_people",
                "count(*) AS n_households",
                "max(mean_income) AS mean_income",
                f"sqrt(try_divide(count(*), count(*) - 1) * {sum_of_squares}) / sum(weight) AS standard_error",
            )
        )
    )
