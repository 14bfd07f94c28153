"""Jobs that fit a model on the panel."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from panelweave.models import attrition, careers, imputation, segments, wages
from panelweave.runtime import checkpointed, new_work_path
from panelweave.sources.storage import Storage, store_table
from panelweave.sources.warehouse import Warehouse
from panelweave.spec import Role


def attrition_model(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Train a household attrition model on the years through 2017 and score the later years.

    Saves the fitted model and its evaluation metrics on those held-out years.
    """
    warehouse = Warehouse(spark, tables)
    output_dir = output or new_work_path(spark, "attrition")
    roster_df = warehouse.current(Role.PERSON_ROSTER)
    household_survey_df = warehouse.current(Role.HOUSEHOLD_SURVEY)
    examples_df = checkpointed(
        attrition.build_attrition_examples(
            roster_df, household_survey_df, warehouse.spec
        )
    )
    train_filter = f"survey_year <= {attrition.LAST_TRAINING_YEAR}"
    model = attrition.fit_attrition(examples_df.where(train_filter))
    if model is not None:
        model.save(f"{output_dir}/model")
    predictions_df = attrition.predict_attrition(
        model, examples_df.where(f"NOT {train_filter}")
    )
    store_table(
        attrition.evaluate_attrition(predictions_df), f"{output_dir}/quality.parquet"
    )
    return predictions_df


def nonresponse_weights(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Derive nonresponse weights for retained households from the saved attrition model's probabilities.

    Writes the weights and a report per wave and year alongside the model.
    """
    warehouse = Warehouse(spark, tables)
    output_dir = output or new_work_path(spark, "nonresponse")
    attrition_model(spark, tables, output=output_dir)
    model_exists = Storage(spark, output_dir).exists(f"{output_dir}/model")
    model = PipelineModel.load(f"{output_dir}/model") if model_exists else None
    roster_df = warehouse.current(Role.PERSON_ROSTER)
    household_survey_df = warehouse.current(Role.HOUSEHOLD_SURVEY)
    weights_df = checkpointed(
        attrition.nonresponse_weights(
            model, roster_df, household_survey_df, warehouse.spec
        )
    )
    store_table(weights_df.where("stayed"), f"{output_dir}/weights.parquet")
    store_table(
        attrition.weight_report(weights_df), f"{output_dir}/weight_report.parquet"
    )
    return weights_df


def impute_household_income(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Predict every household's income to impute missing values and evaluate on held-out households.

    Writes the household table with missing incomes imputed and flagged, and a test error report.
    """
    warehouse = Warehouse(spark, tables)
    output_dir = output or new_work_path(spark, "imputation")
    household_survey_df = checkpointed(warehouse.current(Role.HOUSEHOLD_SURVEY))
    predictions_df = checkpointed(
        imputation.predict_incomes(
            warehouse.current(Role.PERSON_SURVEY), household_survey_df
        )
    )
    store_table(
        imputation.fill_incomes(household_survey_df, predictions_df),
        f"{output_dir}/households.parquet",
    )
    store_table(
        imputation.imputation_error(predictions_df), f"{output_dir}/test_error.parquet"
    )
    return predictions_df.drop("baseline")


def wage_fixed_effects(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a wage regression with person fixed effects for each wave."""
    return wages.wage_fixed_effects(
        Warehouse(spark, tables).current(Role.PERSON_SURVEY)
    )


def living_condition_segments(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Cluster household-years into five segments of similar hardship and write the centroids."""
    clustering = segments.living_condition_segments(
        Warehouse(spark, tables).current(Role.HOUSEHOLD_SURVEY)
    )
    store_table(
        clustering.segments,
        f"{output or new_work_path(spark, 'segments')}/segments.parquet",
    )
    return clustering.members


def activity_sequence_types(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Cluster monthly activity sequences into career types and write a summary of each type.

    Returns one row per wave and person with the sequence, its career type and the distance to that type.
    """
    person_survey_df = Warehouse(spark, tables).current(Role.PERSON_SURVEY)
    clustering = careers.cluster_careers(careers.activity_sequences(person_survey_df))
    store_table(
        clustering.types, f"{output or new_work_path(spark, 'careers')}/careers.parquet"
    )
    return clustering.people
