"""Jobs for income distribution, poverty and income data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelweave.analysis import (
    bootstrap,
    exclusion,
    income,
    income_quality,
    inequality,
    prices,
)
from panelweave.runtime import checkpointed
from panelweave.sources.warehouse import Warehouse
from panelweave.spec import PERSON_YEAR, Role


def equivalised_income(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each member their household's equivalised disposable income."""
    roster_df, household_survey_df = _load_roster_and_households(spark, tables)
    people_df = income.equivalised_income(
        roster_df, income.household_incomes(roster_df, household_survey_df)
    )
    return people_df.select(*PERSON_YEAR, "household_id", "needs", "income", "weight")


def income_deciles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact weighted deciles of equivalised income for every wave and year."""
    return income.income_deciles(_build_income_distribution(spark, tables))


def poverty_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the poverty line, poverty rate and poverty gap per wave and year."""
    return income.poverty_rates(_build_income_distribution(spark, tables))


def anchored_poverty(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate poverty against each wave's first-year poverty line, adjusted for inflation."""
    price_index = prices.PriceIndex.from_index(
        Warehouse(spark, tables).table("price_index")
    )
    return prices.anchored_poverty(
        _build_income_distribution(spark, tables), price_index
    )


def real_income_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the inflation-adjusted growth of low and high incomes over each wave."""
    price_index = prices.PriceIndex.from_index(
        Warehouse(spark, tables).table("price_index")
    )
    return prices.real_income_growth(
        _build_income_distribution(spark, tables), price_index
    )


def job_loss_event_study(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate real income changes around a job loss, using employees who stay employed as controls."""
    warehouse = Warehouse(spark, tables)
    price_index = prices.PriceIndex.from_index(warehouse.table("price_index"))
    return prices.job_loss_event_study(
        warehouse.current(Role.PERSON_SURVEY), price_index
    )


def poverty_or_exclusion(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate poverty together with deprivation and very low work intensity, which income alone misses."""
    warehouse = Warehouse(spark, tables)
    return exclusion.poverty_or_exclusion(
        warehouse.current(Role.PERSON_ROSTER),
        warehouse.current(Role.PERSON_SURVEY),
        warehouse.current(Role.HOUSEHOLD_SURVEY),
        warehouse.spec,
    )


def income_gini(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the weighted Gini coefficient of income per wave and year."""
    return inequality.income_gini(_build_income_distribution(spark, tables))


def bootstrap_poverty_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the poverty line, poverty rate and Gini by resampling households."""
    return bootstrap.bootstrap_poverty_intervals(
        _build_income_distribution(spark, tables)
    )


def persistent_poverty(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate how many people are poor once, persistently or throughout a wave's four years."""
    return income.persistent_poverty(*_load_roster_and_households(spark, tables))


def income_mobility(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate transitions between income quintiles from a wave's first year to its last."""
    return income.income_mobility(*_load_roster_and_households(spark, tables))


def income_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Find households whose income does not match the sum of their members' incomes."""
    warehouse = Warehouse(spark, tables)
    person_survey_df = warehouse.current(Role.PERSON_SURVEY)
    household_survey_df = warehouse.current(Role.HOUSEHOLD_SURVEY)
    return income_quality.income_reconciliation(person_survey_df, household_survey_df)


def income_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Flag income outliers within each wave and year, such as values with a misplaced decimal point."""
    return income_quality.income_outliers(
        Warehouse(spark, tables).current(Role.HOUSEHOLD_SURVEY)
    )


def mean_income_standard_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Compute standard errors of mean personal income, clustered by household."""
    warehouse = Warehouse(spark, tables)
    roster_df = warehouse.current(Role.PERSON_ROSTER)
    person_survey_df = warehouse.current(Role.PERSON_SURVEY)
    return income_quality.mean_income_standard_errors(roster_df, person_survey_df)


def _load_roster_and_households(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    warehouse = Warehouse(spark, tables)
    return warehouse.current(Role.PERSON_ROSTER), warehouse.current(
        Role.HOUSEHOLD_SURVEY
    )


def _build_income_distribution(spark: SparkSession, tables: str) -> DataFrame:
    household_incomes_df = income.household_incomes(
        *_load_roster_and_households(spark, tables)
    )
    return checkpointed(income.income_distribution(household_incomes_df))
