"""Report each release check's coverage per wave, to distinguish a pass from a check that compared nothing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from panelweave.functions.sql import parse_exprs, literal
from panelweave.functions.waves import IN_LABEL_YEARS
from panelweave.operators.columns import union_by_name
from panelweave.operators.drift import (
    metric_changes,
    panel_length_shares,
    share_changes,
)
from panelweave.operators.findings import CHECKS
from panelweave.spec import PANEL_KEY

NOT_CHECKED = "NOT_CHECKED"


def key_strata(key_counts: DataFrame) -> DataFrame:
    """Sum key counts across people, keeping only whether the ID is null, and add an ``n_duplicated`` row count.

    The result has a few rows per wave and can replace the key counts wherever people are not
    identified or counted.
    """
    masked_id_expr = "IF(individual_id IS NULL, NULL, '') AS individual_id"
    agg_exprs = parse_exprs(
        "sum(n_rows) AS n_rows", "sum(IF(n_rows > 1, n_rows, 0)) AS n_duplicated"
    )
    return key_counts.groupBy(
        *parse_exprs("wave", "max_panel_length", "survey_year", masked_id_expr)
    ).agg(*agg_exprs)


def validation_evidence(
    waves: DataFrame,
    summaries: Mapping[str, DataFrame],
    share_threshold: float,
    metric_thresholds: Mapping[str, float],
) -> DataFrame:
    """Return the previous wave, threshold, comparison and violation counts, and status per check and wave.

    ``summaries`` must contain ``key_strata``, ``raw_counts``, ``published_sizes`` and ``wave_profile``.
    The result covers their waves plus those in ``waves``. Each drift metric is a separate check.
    """
    strata = summaries["key_strata"]

    def select_counts(
        df: DataFrame,
        check: str,
        compared: str,
        violations: str,
        previous_wave: str = "NULL",
    ) -> DataFrame:
        exprs = (
            check,
            "wave",
            f"string({previous_wave})",
            f"bigint({compared})",
            f"bigint({violations})",
        )
        return df.selectExpr(*exprs).toDF(
            "check_name", "wave", "previous_wave", "compared", "violations"
        )

    null_count_expr = " + ".join(f"int({name} IS NULL)" for name in PANEL_KEY)
    share_deltas = share_changes(panel_length_shares(strata)).where("delta IS NOT NULL")
    metric_deltas = metric_changes(summaries["wave_profile"], metric_thresholds).where(
        "delta IS NOT NULL"
    )
    check_counts = [
        select_counts(
            strata.where("survey_year IS NOT NULL"),
            "'wave_range'",
            "n_rows",
            f"IF({IN_LABEL_YEARS}, 0, n_rows)",
        ),
        select_counts(summaries["raw_counts"], "'raw_counts'", "1", "mismatch"),
        select_counts(
            summaries["published_sizes"], "'published_sizes'", "1", "mismatch"
        ),
        select_counts(
            strata,
            "'null_keys'",
            f"{len(PANEL_KEY)} * n_rows",
            f"({null_count_expr}) * n_rows",
        ),
        select_counts(strata, "'duplicates'", "n_rows", "n_duplicated"),
        select_counts(
            share_deltas,
            "'share_drift'",
            "1",
            f"abs(delta) > {share_threshold}D",
            "previous_wave",
        ),
        select_counts(
            metric_deltas, "metric", "1", "abs(delta) > threshold", "previous_wave"
        ),
        waves.select("wave"),
    ]

    thresholds = {"share_drift": share_threshold, **metric_thresholds}
    severities = {name: check.severity for name, check in CHECKS.items()}
    severities |= dict.fromkeys(metric_thresholds, severities.pop("metric_drift"))
    stack_args = ", ".join(
        f"{literal(name)}, '{severity}', double({thresholds.get(name, 'NULL')})"
        for name, severity in severities.items()
    )
    check_filter = "FILTER (WHERE check_name = name)"
    return (
        union_by_name(check_counts)
        .selectExpr(
            "*",
            f"stack({len(severities)}, {stack_args}) AS (name, severity, threshold)",
        )
        .groupBy("name", "wave", "severity", "threshold")
        .agg(
            *parse_exprs(
                f"max(previous_wave) {check_filter} AS previous_wave",
                f"coalesce(sum(compared) {check_filter}, 0) AS n_compared",
                f"coalesce(sum(violations) {check_filter}, 0) AS n_violations",
            )
        )
        .selectExpr(
            "name AS check_name",
            "wave",
            "previous_wave",
            "threshold",
            "n_compared",
            "n_violations",
            f"""CASE WHEN n_compared = 0 THEN '{NOT_CHECKED}' WHEN n_violations = 0 THEN 'PASSED'
                     ELSE severity END AS status""",
        )
    )
