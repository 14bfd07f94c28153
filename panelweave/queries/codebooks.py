"""Jobs that parse the codebook and apply it to survey answers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelweave.functions.sql import is_one_of
from panelweave.operators import answers, codebook
from panelweave.operators.columns import get_categorical_columns
from panelweave.runtime import (
    checkpointed,
    collect_small,
    run_concurrently,
    new_work_path,
)
from panelweave.sources.storage import store_table
from panelweave.sources.warehouse import Warehouse
from panelweave.spec import SURVEYS, Role


def codebook_rename_map(spark: SparkSession, tables: str) -> DataFrame:
    """Map each source variable code to a readable column name."""
    return codebook.codebook_rename_map(
        Warehouse(spark, tables).table("codebook_values")
    )


def parse_value_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the codebook's ``code = label`` lists into one row per answer code."""
    return codebook.parse_value_labels(
        Warehouse(spark, tables).table("codebook_variables")
    )


def variable_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    """Clean the variable sheet, deduplicate it by name and add each column's JSON metadata."""
    sheet = Warehouse(spark, tables).table("codebook_variables")
    columns = [
        "variable_name",
        "source_code",
        "variable_label",
        "topic",
        "n_value_labels",
    ]
    return codebook.variable_dictionary(sheet).select(
        *columns, "first_row_no", "codebook_json"
    )


def labelled_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Compute labelled frequencies per categorical variable and wave, including unlabelled codes."""
    warehouse = Warehouse(spark, tables)
    dictionary = codebook.variable_dictionary(warehouse.table("codebook_variables"))
    counts = answers.count_answers(warehouse.raw_roles(), warehouse.spec)
    return answers.labelled_frequencies(counts, dictionary)


def answer_distribution_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure each variable's distribution drift between waves to detect undocumented recoding."""
    warehouse = Warehouse(spark, tables)
    counts = answers.count_answers(warehouse.raw_roles(SURVEYS), warehouse.spec)
    return answers.answer_distribution_drift(counts)


def harmonise_value_codes(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Recode all waves of both surveys to the latest coding scheme and write the results.

    Returns cell counts by variable, wave, original value and recoded value.
    """
    warehouse = Warehouse(spark, tables)
    folder = output or new_work_path(spark, "harmonised")
    surveys = warehouse.typed_roles(SURVEYS)
    categorical_codes = [
        code
        for table in surveys.values()
        for code in get_categorical_columns(table, warehouse.spec)
    ]
    sheet = warehouse.table("codebook_values").where(
        is_one_of("variable_code", categorical_codes)
    )
    crosswalk = checkpointed(answers.build_code_crosswalk(sheet))
    code_rows = collect_small(
        crosswalk.select("variable_code").distinct(), "the list of variables"
    )
    codes = [row.variable_code for row in code_rows]

    def store_recoded(role: Role) -> None:
        recoded = answers.recode_answers(surveys[role], crosswalk, codes)
        store_table(recoded, f"{folder}/{role.table}.parquet")

    run_concurrently(spark, {role: partial(store_recoded, role) for role in SURVEYS})
    counts = answers.count_answers(warehouse.raw_roles(SURVEYS), warehouse.spec)
    return answers.recoding_report(counts, crosswalk)
