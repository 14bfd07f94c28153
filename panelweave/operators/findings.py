"""Format the findings of the release checks as a single human-readable report."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelweave.functions.sql import literal
from panelweave.functions.text import format_signed
from panelweave.operators.columns import union_by_name
from panelweave.operators.drift import METRIC_THRESHOLDS
from panelweave.spec import PANEL_KEY


@dataclass(frozen=True)
class CheckSpec:
    """Reporting rules for one check's result table.

    All fields except ``severity`` and ``separator`` are SQL evaluated against that table.

    Attributes:
        severity: Status reported when the check has violations.
        wording: Expression that formats one finding as a message.
        order: Sort order of the findings.
        is_finding: Predicate that selects the rows to report.
        violations: Number of violations that one finding represents.
        separator: Delimiter between messages.
    """

    severity: str
    wording: str
    order: str
    is_finding: str = "true"
    violations: str = "1"
    separator: str = "; "


def _array_position_expr(column: str, names: tuple[str, ...]) -> str:
    return f"array_position(array({', '.join(map(literal, names))}), {column})"


CHECKS = {
    "wave_range": CheckSpec(
        severity="FAILED",
        wording="""format_string('%s: %d rows outside [%d, %d]',
            wave, n_outside, first_year, last_year)""",
        order="wave",
        violations="n_outside",
    ),
    "raw_counts": CheckSpec(
        severity="FAILED",
        wording="""format_string('%s %d: %s in the panel, %s on the roster', wave, survey_year,
            coalesce(string(n_pooled), 'no rows'), coalesce(string(n_raw), 'no rows'))""",
        order="wave, survey_year",
        is_finding="mismatch",
    ),
    "published_sizes": CheckSpec(
        severity="FAILED",
        wording="""format_string('%s pl=%d: got %,d, expected %,d (delta %+,d)',
            wave, panel_length, observed, published, delta)""",
        order="wave, panel_length DESC",
        is_finding="mismatch",
    ),
    "null_keys": CheckSpec(
        severity="FLAG",
        wording="format_string('%s: %d', column_name, n_null)",
        order=_array_position_expr("column_name", PANEL_KEY),
        is_finding="n_null > 0",
        violations="n_null",
        separator=", ",
    ),
    "duplicates": CheckSpec(
        severity="INFO",
        wording="format_string('%d rows share %d keys of %d people', n_rows, n_keys, n_people)",
        order="n_rows",
        is_finding="n_rows > 0",
        violations="n_rows",
    ),
    "share_drift": CheckSpec(
        severity="FLAG",
        wording=f"""format_string('%d-year share: %s→%s: %s points',
            panel_length, previous_wave, wave, {format_signed("delta", 1)})""",
        order="wave, panel_length",
    ),
    "metric_drift": CheckSpec(
        severity="FLAG",
        wording=f"""format_string('%s: %s→%s: %s',
            metric, previous_wave, wave, {format_signed("delta", 2)})""",
        order=f"wave, {_array_position_expr('metric', tuple(METRIC_THRESHOLDS))}",
    ),
}


def describe_findings(check_results: Mapping[str, DataFrame]) -> DataFrame:
    """Return one summary row per check, given result tables keyed by their name in :data:`CHECKS`.

    The columns are ``check_name``, ``status``, ``n_violations``, ``n_findings`` and ``detail``,
    which is null if there are no findings. Each input has at most a few rows per wave and year.
    """
    return union_by_name(
        _summarize_check(name, CHECKS[name], df) for name, df in check_results.items()
    )


def _summarize_check(name: str, check: CheckSpec, df: DataFrame) -> DataFrame:
    listagg_expr = f"listagg({check.wording}, {literal(check.separator)})"
    return df.where(check.is_finding).selectExpr(
        f"{literal(name)} AS check_name",
        f"IF(count(*) = 0, 'PASSED', {literal(check.severity)}) AS status",
        f"coalesce(sum({check.violations}), 0) AS n_violations",
        "count(*) AS n_findings",
        f"{listagg_expr} WITHIN GROUP (ORDER BY {check.order}) AS detail",
    )
