"""Frequency counts, drift detection and recoding for categorical answers across waves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelweave.functions import cells
from panelweave.functions.sql import parse_exprs, identifier, literal
from panelweave.functions.text import ascii_lower
from panelweave.operators.codebook import deduplicate_by_source_code
from panelweave.operators.columns import (
    get_categorical_columns,
    melt,
    union_by_name,
    replace_columns,
)
from panelweave.operators.joins import null_safe_join
from panelweave.runtime import broadcast_if_small
from panelweave.spec import PanelSpec, Roles


def count_answers(raw_roles: Roles, spec: PanelSpec) -> DataFrame:
    """Count cells by table, categorical variable, wave and ``answer``, including null answers.

    Raw strings are aggregated first so that only each variable's few distinct values are cast.
    """
    group_cols = ["table_name", "variable_code", "wave"]
    raw_values = union_by_name(
        melt(
            raw_df,
            [f"'{role.table}' AS table_name", "wave"],
            get_categorical_columns(raw_df, spec),
            "cell",
        )
        for role, raw_df in raw_roles.items()
    )
    return (
        raw_values.groupBy(*group_cols, "cell")
        .count()
        .groupBy(
            *group_cols,
            *parse_exprs(
                f"{cells.typed('cell', 'tinyint', spec.missing_tokens)} AS answer"
            ),
        )
        .agg(*parse_exprs("sum(count) AS n_cells"))
    )


def labelled_frequencies(counts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return answer frequencies for variables with value labels. Unlisted answers get a null label."""
    entries = (
        deduplicate_by_source_code(dictionary)
        .where("n_value_labels > 0")
        .selectExpr("source_code AS variable_code", "variable_name", "value_labels")
    )
    return (
        counts.where("answer IS NOT NULL")
        .join(entries, "variable_code")
        .selectExpr(
            "table_name",
            "variable_code",
            "wave",
            "answer",
            "variable_name",
            "value_labels[string(answer)] AS value_label",
            "n_cells",
            "100 * n_cells / sum(n_cells) OVER (PARTITION BY table_name, variable_code, wave) AS pct",
        )
    )


def answer_distribution_drift(counts: DataFrame) -> DataFrame:
    """Compute the total variation distance between each variable's answers in adjacent waves.

    Each wave's distribution is a map with at most 256 entries, so it fits in a single row.
    """
    wave_window = "OVER (PARTITION BY table_name, variable_code ORDER BY wave)"
    abs_diffs_expr = """map_values(map_zip_with(previous_cells, cells, (answer, before, after) ->
        abs(coalesce(before, 0) / n_previous - coalesce(after, 0) / n_current)))"""
    return (
        counts.selectExpr(
            "*", "IF(answer IS NULL, NULL, struct(answer, n_cells)) AS given"
        )
        .groupBy("table_name", "variable_code", "wave")
        .agg(
            *parse_exprs(
                "map_from_entries(collect_list(given)) AS cells",
                "coalesce(sum(given.n_cells), 0) AS n_current",
            )
        )
        .selectExpr(
            "*",
            f"lag(wave) {wave_window} AS previous_wave",
            f"lag(n_current) {wave_window} AS n_previous",
            f"lag(cells) {wave_window} AS previous_cells",
        )
        .where("previous_wave IS NOT NULL")
        .selectExpr(
            "variable_code",
            "wave",
            "previous_wave",
            "n_previous",
            "n_current",
            f"""CASE WHEN n_previous > 0 AND n_current > 0
                THEN least(aggregate({abs_diffs_expr}, 0D, (total, gap) -> total + gap) / 2, 1D)
                END AS distance""",
        )
    )


def build_code_crosswalk(value_sheet: DataFrame) -> DataFrame:
    """Map each variable, wave and ``old_value`` in the codebook to the latest coding scheme.

    Values are matched by label, ignoring surrounding spaces and ASCII case. ``new_value`` is the
    smallest matching value, or null if the label is absent from the latest scheme.
    """
    schemes = (
        value_sheet.selectExpr(
            "row_no",
            "variable_code",
            "wave",
            f"{cells.number('value_code', 'tinyint')} AS old_value",
            f"{ascii_lower('trim(value_label)')} AS label",
        )
        .dropna()
        .where("label != ''")
        .groupBy("variable_code", "wave", "old_value")
        .agg(*parse_exprs("max_by(label, row_no) AS label"))
        .selectExpr(
            "*", "wave = max(wave) OVER (PARTITION BY variable_code) AS is_newest"
        )
    )
    return schemes.selectExpr(
        "variable_code",
        "wave",
        "old_value",
        "min(IF(is_newest, old_value, NULL)) OVER (PARTITION BY variable_code, label) AS new_value",
    )


def recode_answers(
    df: DataFrame, crosswalk: DataFrame, codes: Sequence[str]
) -> DataFrame:
    """Recode the given variables of a typed DataFrame. Unmapped answers become null."""
    lookup_cols = {
        code: f"_recode_{index}"
        for index, code in enumerate(codes)
        if code in df.columns
    }
    if not lookup_cols:
        return df
    map_exprs = (
        f"""map_from_entries(collect_list(struct(old_value, new_value))
            FILTER (WHERE variable_code = {literal(code)})) AS {lookup_col}"""
        for code, lookup_col in lookup_cols.items()
    )
    wave_maps = broadcast_if_small(
        crosswalk.groupBy("wave").agg(*parse_exprs(*map_exprs)), max_rows=1000
    )
    recode_exprs = {
        code: f"{lookup_col}[{identifier(code)}]"
        for code, lookup_col in lookup_cols.items()
    }
    return replace_columns(
        null_safe_join(df, wave_maps, ["wave"], "left"), recode_exprs
    ).drop(*lookup_cols.values())


def recoding_report(counts: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Report cell counts per ``old_value`` to ``new_value`` mapping for the crosswalk's variables."""
    join_keys = ["variable_code", "wave", "old_value"]
    return (
        counts.where("answer IS NOT NULL")
        .withColumnRenamed("answer", "old_value")
        .join(
            crosswalk.select("variable_code").distinct(), "variable_code", "left_semi"
        )
        .join(crosswalk, join_keys, "left")
        .select(*join_keys, "new_value", "n_cells")
    )
