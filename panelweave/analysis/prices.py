"""Inflation adjustment to base-year prices, and metrics that compare incomes across years."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelweave.analysis.histories import value_in_wave_year
from panelweave.analysis.income import WAVE_YEAR, income_deciles, poverty_lines
from panelweave.analysis.labour import FULL_TIME, PART_TIME, UNEMPLOYED
from panelweave.functions.sql import parse_exprs, identifier
from panelweave.functions.waves import (
    FIRST_YEAR,
    IN_LABEL_YEARS,
    WAVE_SPAN,
    YEAR_OF_WAVE,
)
from panelweave.operators.joins import null_safe_join
from panelweave.runtime import collect_small
from panelweave.spec import PanelSpec

MONEY_MEASURES = (
    "wage",
    "business_income",
    "pension",
    "personal_income",
    "rent",
    "shared_income",
    "hh_income",
)


@dataclass(frozen=True)
class PriceIndex:
    """Available price levels by year, and the base year used to deflate amounts."""

    levels: Mapping[int, float]
    base_year: int | None

    @classmethod
    def from_index(
        cls, price_index: DataFrame, base_year: int | None = None
    ) -> PriceIndex:
        """Load each year's latest valid CPI entry. The base year defaults to the latest year that has one."""
        valid_entries = price_index.where("cpi > 0 AND cpi < double('inf')")
        latest_cpi = valid_entries.groupBy("price_year").agg(
            *parse_exprs("max_by(cpi, entry_id)")
        )
        levels = dict(collect_small(latest_cpi, "the list of price levels"))
        return cls(
            levels, max(levels, default=None) if base_year is None else base_year
        )

    def level(self, year_expr: str) -> str:
        """Build an expression that looks up a year's price level, or null if it is missing."""
        entries = ", ".join(
            f"{year}, {level!r}D" for year, level in self.levels.items()
        )
        return f"CAST(map({entries}) AS map<int, double>)[int({year_expr})]"

    def base(self) -> str:
        """Build an expression for the base year, or null if it is unset."""
        return f"int({'NULL' if self.base_year is None else self.base_year})"

    def deflator(self) -> str:
        """Build an expression for the factor that converts ``survey_year`` prices to base-year prices."""
        return f"({self.level(self.base())} / {self.level('survey_year')})"


def deflate(panel: DataFrame, prices: PriceIndex, spec: PanelSpec) -> DataFrame:
    """Add ``base_year``, ``deflator`` and a ``real_`` column for each monetary measure present."""
    codes = {
        name: spec.measures[name]
        for name in MONEY_MEASURES
        if spec.measures[name] in panel.columns
    }
    real_exprs = (
        f"{identifier(code)} * deflator AS real_{name}" for name, code in codes.items()
    )
    with_deflator = panel.selectExpr(
        "*", f"{prices.base()} AS base_year", f"{prices.deflator()} AS deflator"
    )
    return with_deflator.selectExpr("*", *real_exprs)


def anchored_poverty(distribution: DataFrame, prices: PriceIndex) -> DataFrame:
    """Compute the weighted percent below the inflation-adjusted first-year poverty line, per wave and year."""
    anchor_lines = poverty_lines(
        distribution.where(f"survey_year = {FIRST_YEAR}")
    ).drop("survey_year")
    return (
        null_safe_join(distribution, anchor_lines, ["wave"], "left")
        .selectExpr(
            "*", f"{prices.level('survey_year')} / {prices.level(FIRST_YEAR)} AS ratio"
        )
        .groupBy(*WAVE_YEAR)
        .agg(
            *parse_exprs(
                f"smallint({FIRST_YEAR}) AS anchor_year",
                "sum(n_people) AS n_people",
                "max(ratio) AS price_ratio",
                "max(ratio * poverty_line) AS anchored_line",
                "100 * sum(weight * int(income < ratio * poverty_line)) / sum(weight) AS pct_poor",
            )
        )
    )


def real_income_growth(distribution: DataFrame, prices: PriceIndex) -> DataFrame:
    """Compute the percent growth of each real income decile between a wave's first and last years.

    Deciles are cross-sectional, so this compares ranks and does not track individuals. Waves missing
    either year are omitted. Amounts are null for a year without a price level, and growth is null when
    the first-year decile is not positive.
    """
    real_income = f"cut_point * {prices.deflator()}"
    agg_exprs = parse_exprs(
        f"{value_in_wave_year(1, real_income)} AS first_income",
        f"{value_in_wave_year(WAVE_SPAN, real_income)} AS last_income",
        "count(*) AS n_years",
    )
    deciles = income_deciles(distribution.where(f"{YEAR_OF_WAVE} IN (1, {WAVE_SPAN})"))
    paired_deciles = (
        deciles.groupBy("wave", "decile").agg(*agg_exprs).where("n_years = 2")
    )
    return paired_deciles.selectExpr(
        "wave",
        "decile",
        f"{prices.base()} AS base_year",
        "first_income",
        "last_income",
        "CASE WHEN first_income > 0 THEN 100 * (last_income / first_income - 1) END AS pct_growth",
    )


def job_loss_event_study(person_survey: DataFrame, prices: PriceIndex) -> DataFrame:
    """Estimate the difference-in-differences effect of job loss on real income, per wave and event year.

    Employees who stayed employed are the controls. The year before the event is the baseline for all
    other years of the wave. A person has at most four current records in a wave's label years, so these
    are collected into a map and compared within one row.
    """
    in_employee_codes = f"IN ({FULL_TIME}, {PART_TIME})"
    year_entry = f"struct(survey_year, struct(activity, personal_income * {prices.deflator()} AS income))"
    cohorts = (
        person_survey.where(IN_LABEL_YEARS)
        .groupBy("individual_id", "wave")
        .agg(*parse_exprs(f"map_from_entries(collect_list({year_entry})) AS years"))
        .selectExpr("*", "explode(years) AS (event_year, event)")
        .selectExpr(
            "*",
            "years[smallint(event_year - 1)] AS baseline",
            f"event.activity = {UNEMPLOYED} AS lost",
        )
        .where(
            f"baseline.activity {in_employee_codes} AND (lost OR event.activity {in_employee_codes})"
        )
    )
    changes = (
        cohorts.selectExpr("*", "explode(years) AS (survey_year, seen)")
        .selectExpr("*", "seen.income - baseline.income AS change")
        .where("survey_year != event_year - 1 AND change IS NOT NULL")
    )
    treated = "IF(lost, change, NULL)"
    controls = "IF(lost, NULL, change)"
    variance = " + ".join(
        f"try_divide(var_samp({group}), count({group}))"
        for group in (treated, controls)
    )
    agg_exprs = parse_exprs(
        f"count({treated}) AS n_losses",
        f"count({controls}) AS n_controls",
        f"avg({treated}) - avg({controls}) AS effect",
        f"sqrt({variance}) AS standard_error",
    )
    return (
        changes.groupBy("wave", "event_year", "survey_year")
        .agg(*agg_exprs)
        .where("least(n_losses, n_controls) > 0")
    )
