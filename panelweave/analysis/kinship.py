"""Family relationships derived from the roster's father, mother and spouse IDs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from panelweave.functions.sql import parse_exprs, identifier
from panelweave.operators.graphs import shortest_paths
from panelweave.operators.joins import null_safe_join
from panelweave.runtime import checkpointed
from panelweave.spec import PERSON_YEAR


def family_pointer_audit(roster: DataFrame) -> DataFrame:
    """Find self-references, dangling IDs, non-reciprocal spouse links and parents no older than their child."""
    people = checkpointed(
        roster.select(*PERSON_YEAR, "birth_year", "father_id", "mother_id", "spouse_id")
    )
    links = people.selectExpr(
        *PERSON_YEAR,
        "birth_year",
        """stack(3, 'father', father_id, 'mother', mother_id, 'spouse', spouse_id)
           AS (relation, target_id)""",
    ).where("target_id IS NOT NULL")
    targets = people.selectExpr(
        "wave",
        "survey_year",
        "individual_id AS target_id",
        "birth_year AS target_birth_year",
        "spouse_id AS target_spouse_id",
        "true AS found",
    )
    problem_expr = """CASE
        WHEN target_id = individual_id THEN 'self'
        WHEN found IS NULL THEN 'dangling'
        WHEN relation = 'spouse' AND NOT (target_spouse_id <=> individual_id) THEN 'not_returned'
        WHEN relation != 'spouse' AND target_birth_year >= birth_year THEN 'parent_not_older'
    END"""
    return (
        null_safe_join(links, targets, ["wave", "survey_year", "target_id"], "left")
        .selectExpr(*PERSON_YEAR, "relation", "target_id", f"{problem_expr} AS problem")
        .where("problem IS NOT NULL")
    )


def ancestor_links(roster_rows: DataFrame) -> DataFrame:
    """Return every recorded person-ancestor pair and the number of generations between them."""
    parent_edges = roster_rows.selectExpr(
        "individual_id", "explode(array(father_id, mother_id))"
    )
    return shortest_paths(parent_edges).toDF(
        "individual_id", "ancestor_id", "generations"
    )


def attach_relatives(
    roster: DataFrame, person_survey: DataFrame, answer_columns: Mapping[str, str]
) -> DataFrame:
    """Return the survey answers of each person and their father, mother and spouse per roster person-year.

    ``answer_columns`` maps output names to survey columns. A relative's columns are prefixed with the
    relation. Null IDs are filtered out before the join, since they would skew it onto a single task.
    """
    relative_ids = {
        f"{name}_": f"nullif({name}_id, individual_id)"
        for name in ("father", "mother", "spouse")
    }
    id_by_prefix = {"": "individual_id", **relative_ids}
    stack_args = ", ".join(
        f"'{prefix}', {id_expr}" for prefix, id_expr in id_by_prefix.items()
    )
    links = roster.selectExpr(
        *PERSON_YEAR, f"stack({len(id_by_prefix)}, {stack_args}) AS (prefix, target_id)"
    )
    fields = ", ".join(
        f"{identifier(column)} AS {identifier(name)}"
        for name, column in answer_columns.items()
    )
    answers = person_survey.selectExpr(
        "wave",
        "individual_id AS target_id",
        "survey_year",
        f"struct({fields}) AS answers",
    )
    agg_exprs = (
        f"first(answers.{identifier(name)}) FILTER (WHERE prefix = '{prefix}') AS {identifier(prefix + name)}"
        for prefix in id_by_prefix
        for name in answer_columns
    )
    joined = null_safe_join(
        links.where("target_id IS NOT NULL"),
        answers,
        ["wave", "target_id", "survey_year"],
        "left",
    )
    return joined.groupBy(*PERSON_YEAR).agg(*parse_exprs(*agg_exprs))
