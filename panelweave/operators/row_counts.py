"""Compute the four-table join's output size, row loss and fan-out from per-key row counts.

Rows are counted per key and the counts multiplied, so these metrics stay cheap even when duplicate
keys make the join itself explode.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelweave.functions.sql import parse_exprs
from panelweave.operators.columns import union_by_name
from panelweave.operators.joins import HotKeys, salted_join
from panelweave.operators.people import with_row_panel_length
from panelweave.runtime import checkpointed, local_table
from panelweave.spec import (
    HOUSEHOLD_YEAR,
    MEMBER_YEAR,
    PERSON_YEAR,
    PanelSpec,
    Role,
    Roles,
)

_ROLE_COUNT_COLUMNS = {
    Role.PERSON_ROSTER: "n_roster",
    Role.PERSON_SURVEY: "n_person_survey",
    Role.HOUSEHOLD_SURVEY: "n_household_survey",
    Role.HOUSEHOLD_REGISTER: "n_register",
}

# A left join emits a row even when there is no match.
_MEMBER_ROW_COUNT_EXPR = "n_roster * greatest(n_person_survey, 1)"
_HOUSEHOLD_FANOUT_EXPR = "n_register * greatest(n_household_survey, 1)"


@dataclass(frozen=True)
class RoleCounts:
    """Per-key row counts for each role.

    Attributes:
        members: ``n_roster``, ``n_person_survey`` and ``row_length`` per member-year on the roster.
        households: ``n_household_survey``, ``n_register`` and ``n_member_rows`` per household-year.
            ``n_member_rows`` is the row count of the roster joined to the person survey. Checkpointed
            counts also have ``n_person_survey``, which includes rows with no roster match.
    """

    members: DataFrame
    households: DataFrame

    @classmethod
    def stored(cls, roles: Roles, spec: PanelSpec) -> RoleCounts:
        """Compute the counts in one column-pruned scan per role and checkpoint them for reuse."""
        people = checkpointed(_person_counts(roles, spec))
        counts = people.selectExpr(
            *HOUSEHOLD_YEAR,
            f"{_MEMBER_ROW_COUNT_EXPR} AS n_member_rows",
            "n_person_survey",
        )
        return cls(
            people.where("n_roster > 0"),
            checkpointed(_with_household_role_counts(counts, roles)),
        )

    def person_years(self, hot_keys: HotKeys = HotKeys()) -> DataFrame:
        """Return the panel's ``n_rows``, ``n_households`` and ``row_length`` per wave, person and year."""
        registered_df = self.households.where("n_register > 0").selectExpr(
            *HOUSEHOLD_YEAR,
            "n_member_rows = 0 AS memberless",
            f"IF(n_member_rows = 0, n_register, {_HOUSEHOLD_FANOUT_EXPR}) AS copies",
        )
        matched_df = salted_join(
            self.members, registered_df, HOUSEHOLD_YEAR, "inner", hot_keys
        )
        agg_exprs = parse_exprs(
            f"sum(copies * coalesce({_MEMBER_ROW_COUNT_EXPR}, 1)) AS n_rows",
            "count(household_id) AS n_households",
            "max(row_length) AS row_length",
        )
        return (
            union_by_name([matched_df, registered_df.where("memberless")])
            .groupBy(*PERSON_YEAR)
            .agg(*agg_exprs)
        )


def person_year_counts(roles: Roles, spec: PanelSpec) -> DataFrame:
    """Compute :meth:`RoleCounts.person_years` in a single query plan, without checkpointing."""
    # person_years only checks whether a household has members, so the roster alone is enough.
    roster_counts = roles[Role.PERSON_ROSTER].selectExpr(
        *HOUSEHOLD_YEAR, "1L AS n_member_rows"
    )
    member_counts = _person_counts(roles, spec).where("n_roster > 0")
    return RoleCounts(
        member_counts, _with_household_role_counts(roster_counts, roles)
    ).person_years()


def table_sizes(roles: Roles) -> DataFrame:
    """Return row counts per wave for each role and for the panel, plus a ``total`` row."""
    n_panel_expr = f"IF(n_roster = 0, n_register, n_member_rows * {_HOUSEHOLD_FANOUT_EXPR}) AS n_panel"
    counts = _household_counts(roles).selectExpr(
        "wave", *_ROLE_COUNT_COLUMNS.values(), n_panel_expr
    )
    return rollup_by_wave(counts)


def rollup_by_wave(counts: DataFrame) -> DataFrame:
    """Sum counts by wave and add a grand total row whose wave is ``total``."""
    exploded_df = _sum_by_key(counts, ["wave"]).withColumn(
        "wave", *parse_exprs("explode(array(wave, 'total'))")
    )
    default_total_df = local_table(counts.sparkSession, [["total"]], "wave string")
    return _sum_by_key(union_by_name([exploded_df, default_total_df]), ["wave"])


def join_loss_audit(roles: Roles) -> DataFrame:
    """Count stored rows with no match in another role, per wave. Each row is counted once."""
    unmatched_counts = _household_counts(roles).selectExpr(
        "wave",
        "n_survey_off_roster",
        "n_roster_no_survey",
        "IF(n_household_survey = 0, n_roster, 0) AS n_roster_no_household",
        "IF(n_register = 0, n_roster, 0) AS n_roster_unregistered",
        "IF(n_roster = 0 OR n_register = 0, n_household_survey, 0) AS n_household_unused",
        "IF(n_roster = 0, n_register, 0) AS n_household_only",
    )
    return _sum_by_key(unmatched_counts, ["wave"])


def count_rows_per_household(roles: Roles) -> DataFrame:
    """Count each household's rows in each role, across all waves and years."""
    key = ["household_id"]
    return _sum_by_key(
        union_by_name(
            _select_unit_counts(roles, role, key) for role in _ROLE_COUNT_COLUMNS
        ),
        key,
    )


def _household_counts(roles: Roles) -> DataFrame:
    """Return role row counts and person-level join counts per household-year, including null keys."""
    people = union_by_name(
        _select_unit_counts(roles, role, MEMBER_YEAR)
        for role in Role
        if role.lists_people
    )
    member_counts = _sum_by_key(people, MEMBER_YEAR).selectExpr(
        "*",
        f"{_MEMBER_ROW_COUNT_EXPR} AS n_member_rows",
        "IF(n_roster = 0, n_person_survey, 0) AS n_survey_off_roster",
        "IF(n_person_survey = 0, n_roster, 0) AS n_roster_no_survey",
    )
    return _with_household_role_counts(member_counts.drop("individual_id"), roles)


def _person_counts(roles: Roles, spec: PanelSpec) -> DataFrame:
    roster = with_row_panel_length(roles[Role.PERSON_ROSTER], spec)
    roster_counts = roster.selectExpr(*MEMBER_YEAR, "1L AS n_roster", "row_length")
    return (
        union_by_name(
            [roster_counts, _select_unit_counts(roles, Role.PERSON_SURVEY, MEMBER_YEAR)]
        )
        .groupBy(*MEMBER_YEAR)
        .agg(
            *parse_exprs(
                *_sum_exprs("n_roster", "n_person_survey"),
                "max(row_length) AS row_length",
            )
        )
    )


def _with_household_role_counts(counts: DataFrame, roles: Roles) -> DataFrame:
    household_counts = (
        _select_unit_counts(roles, role, HOUSEHOLD_YEAR)
        for role in Role
        if not role.lists_people
    )
    return _sum_by_key(union_by_name([counts, *household_counts]), HOUSEHOLD_YEAR)


def _select_unit_counts(roles: Roles, role: Role, key: Sequence[str]) -> DataFrame:
    return roles[role].selectExpr(*key, f"1L AS {_ROLE_COUNT_COLUMNS[role]}")


def _sum_exprs(*count_cols: str) -> list[str]:
    return [f"coalesce(sum({name}), 0) AS {name}" for name in count_cols]


def _sum_by_key(counts: DataFrame, key: Sequence[str]) -> DataFrame:
    return counts.groupBy(*key).agg(
        *parse_exprs(*_sum_exprs(*(c for c in counts.columns if c not in key)))
    )
