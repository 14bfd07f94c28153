"""Join the four role tables across all waves into one person-year panel.

Each role is unioned across waves first and ``wave`` is part of every join key, so the number of
joins is independent of the number of waves. Joins are null-safe and duplicate keys fan out;
validation checks report null and duplicate keys afterwards.

Key counts are computed up front in one narrow scan per role. They determine the hot keys of each
join, the households without members, and each person's panel length and flags.

Each role's variables are packed into a single struct during the joins. Spark copies a struct as a
block of bytes, which avoids reading and writing every column again at each step.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelweave.functions.sql import parse_exprs, identifier, is_one_of
from panelweave.operators.columns import mask_incomparable, union_by_name, rename
from panelweave.operators.joins import (
    HotKeys,
    find_hot_keys,
    repartition_for_joins,
    shuffle_semi_join,
    salted_join,
    shuffle_join,
)
from panelweave.operators.keys import flag_duplicate_ids
from panelweave.operators.people import (
    PERSON_WAVE_KEY,
    compute_person_attributes,
    with_row_panel_length,
)
from panelweave.operators.row_counts import RoleCounts
from panelweave.runtime import checkpointed
from panelweave.settings import is_shuffle_reuse_enabled
from panelweave.spec import HOUSEHOLD_YEAR, MEMBER_YEAR, PanelSpec, Role, Roles

NO_HOT_KEYS = HotKeys()

_WAVE_HOUSEHOLD_KEY = ("wave", "household_id")

# Above this household join fan-out, partitioning by person may not be enough to remove the skew.
_MAX_PLAIN_COPIES = 8

# The panel's keys, derived columns and most commonly used measures.
HEADLINE_COLUMNS = (
    *MEMBER_YEAR,
    "max_panel_length",
    "is_duplicate",
    "age",
    "sex",
    "panel_weight_2y",
    "panel_weight_3y",
    "panel_weight_4y",
    "wage",
    "urban_rural",
    "hh_income",
    "household_state",
)


def disambiguate_shared_variables(roles: Roles) -> dict[Role, DataFrame]:
    """Drop load metadata columns and add suffixes to variables that appear in multiple roles.

    A variable in two roles becomes ``name_x`` and ``name_y``, in :class:`Role` order.
    A variable in more than two roles gets each role's file suffix.
    """
    tables = {role: roles[role].drop("record_id", "sent_at") for role in Role}
    occurrences_by_code = defaultdict(list)
    for role, table in tables.items():
        for code in set(table.columns) - set(MEMBER_YEAR):
            occurrences_by_code[code.lower()].append((role, code))
    rename_maps: dict[Role, dict[str, str]] = {role: {} for role in Role}
    for occurrences in occurrences_by_code.values():
        if len(occurrences) > 1:
            suffixes = (
                "xy"
                if len(occurrences) == 2
                else [role.value for role, _ in occurrences]
            )
            for (role, code), suffix in zip(occurrences, suffixes, strict=True):
                rename_maps[role][code] = f"{code}_{suffix}"
    return {role: rename(table, rename_maps[role]) for role, table in tables.items()}


def join_roster(
    roster: DataFrame, person_survey: DataFrame, hot_keys: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Left-join the person survey to the roster. Survey rows with no roster match are dropped."""
    return salted_join(roster, person_survey, MEMBER_YEAR, "left", hot_keys)


def join_household(
    df: DataFrame, household_survey: DataFrame, hot_keys: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Left-join the household survey on the household-year key."""
    return salted_join(df, household_survey, HOUSEHOLD_YEAR, "left", hot_keys)


def join_register(
    people: DataFrame,
    register: DataFrame,
    how: str = "inner",
    hot_keys: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Join the register to person rows. Only a ``left`` join keeps unregistered households."""
    return salted_join(people, register, HOUSEHOLD_YEAR, how, hot_keys)


def find_memberless_households(
    register: DataFrame, counts: RoleCounts, hot_keys: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Return the register rows of households with no roster members in that year."""
    memberless_keys = counts.households.where("n_member_rows = 0").select(
        *HOUSEHOLD_YEAR
    )
    return salted_join(register, memberless_keys, HOUSEHOLD_YEAR, "inner", hot_keys)


def assemble_panel(roles: Roles, spec: PanelSpec) -> DataFrame:
    """Join typed role tables into person-year rows for registered households, with ``row_length``.

    Equivalent to left-joining both surveys to the roster and right-joining the register: a
    memberless household yields a row with only its register values. This is implemented as an inner
    join plus a union with the memberless rows, because salting a collective dwelling across tasks
    replicates its register row. The two household tables are joined first so that person rows are
    shuffled by household only once.
    """
    tables = _pack_roles(roles, spec)
    counts = RoleCounts.stored(roles, spec)
    hot_keys = _find_join_hot_keys(counts, "answers", "homes", "members")
    memberless = find_memberless_households(
        tables[Role.HOUSEHOLD_REGISTER], counts, hot_keys["homes"]
    )
    return _unpack_columns(union_by_name([_members(tables, hot_keys), memberless]))


def assemble_keeping_roster(roles: Roles, spec: PanelSpec) -> DataFrame:
    """Join typed role tables, keeping every roster row and excluding memberless households.

    ``registered`` indicates whether the row's household is in the register.
    """
    tables = _pack_roles(roles, spec)
    hot_keys = _find_join_hot_keys(
        RoleCounts.stored(roles, spec), "answers", "housed", "registered"
    )
    people = join_roster(
        tables[Role.PERSON_ROSTER], tables[Role.PERSON_SURVEY], hot_keys["answers"]
    )
    with_household = join_household(
        people, tables[Role.HOUSEHOLD_SURVEY], hot_keys["housed"]
    )
    register = tables[Role.HOUSEHOLD_REGISTER].withColumn("registered", F.lit(True))
    joined = join_register(with_household, register, "left", hot_keys["registered"])
    return _unpack_columns(
        joined.withColumn("registered", F.expr("registered IS NOT NULL"))
    )


def registered_roster(roles: Roles, spec: PanelSpec) -> DataFrame:
    """Return the roster rows of registered households, with ``row_length``.

    These have the same people and weights as the panel, so person counts need neither survey table.
    """
    households = roles[Role.HOUSEHOLD_REGISTER].select(*HOUSEHOLD_YEAR)
    roster = with_row_panel_length(roles[Role.PERSON_ROSTER], spec)
    return shuffle_semi_join(roster, households)


def build_flagged_panel(
    roles: Roles, spec: PanelSpec, external_duplicates: DataFrame | None = None
) -> DataFrame:
    """Like :func:`build_panel`, but keep ``duplicate_in_wave`` so that flags can be recomputed.

    ``external_duplicates`` lists people flagged as duplicates because of waves outside ``roles``.
    Person attributes are added to the roster before the other joins widen and fan out its rows.

    Within :func:`panelweave.settings.reuse_shuffles`, all joins share one shuffle by household,
    unless skew from a single person or a duplicate record requires salting each join separately.
    """
    tables = _pack_roles(roles, spec)
    counts = RoleCounts.stored(roles, spec)
    reuse_checks = (
        ("dwellings", "copies")
        if is_shuffle_reuse_enabled(counts.members.sparkSession)
        else ()
    )
    hot_keys = _find_join_hot_keys(
        counts, "answers", "homes", "members", "people", "nobody", *reuse_checks
    )
    person_attrs = compute_person_attributes(counts.person_years(hot_keys["members"]))
    if external_duplicates is not None:
        flagged_attrs = flag_duplicate_ids(
            person_attrs.withColumnRenamed("is_duplicate", "here"), external_duplicates
        )
        person_attrs = flagged_attrs.withColumn(
            "is_duplicate", F.expr("here OR is_duplicate")
        ).drop("here")
    person_attrs = checkpointed(person_attrs)

    roster = tables[Role.PERSON_ROSTER].drop("row_length")
    if reuse_checks and all(
        hot_keys[name] == NO_HOT_KEYS
        for name in ("answers", "homes", "people", "copies")
    ):
        memberships = counts.members.select(
            *_WAVE_HOUSEHOLD_KEY, "individual_id"
        ).distinct()
        member_attrs = shuffle_join(memberships, person_attrs, PERSON_WAVE_KEY)
        members = _join_members_with_person_attributes(
            {**tables, Role.PERSON_ROSTER: roster}, member_attrs, hot_keys["dwellings"]
        )
    else:
        flagged_roster = salted_join(
            roster, person_attrs, PERSON_WAVE_KEY, "left", hot_keys["people"]
        )
        members = _members({**tables, Role.PERSON_ROSTER: flagged_roster}, hot_keys)
    memberless = find_memberless_households(
        tables[Role.HOUSEHOLD_REGISTER], counts, hot_keys["homes"]
    )
    flagged_memberless = salted_join(
        memberless,
        person_attrs.where("individual_id IS NULL"),
        ["wave"],
        "left",
        hot_keys["nobody"],
    )
    return _unpack_columns(union_by_name([members, flagged_memberless]))


def build_panel(roles: Roles, spec: PanelSpec) -> DataFrame:
    """Build the full-width panel with ``max_panel_length`` and ``is_duplicate``.

    Variables keep their source codes as column names.
    """
    return build_flagged_panel(roles, spec).drop("duplicate_in_wave")


def filter_person_rows(panel: DataFrame) -> DataFrame:
    """Drop panel rows with a null ``individual_id``."""
    return panel.where("individual_id IS NOT NULL")


def split_age_bands(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Move banded ages from ``age`` to ``age_band`` so that they are not averaged by mistake."""
    is_banded_wave = is_one_of("wave", spec.banded_age_waves)
    with_age_band = df.selectExpr(
        "*", f"CASE WHEN {is_banded_wave} THEN age END AS age_band"
    )
    return mask_incomparable(with_age_band, "age", spec.banded_age_waves)


def _members(tables: Roles, hot_keys: Mapping[str, HotKeys]) -> DataFrame:
    people = join_roster(
        tables[Role.PERSON_ROSTER], tables[Role.PERSON_SURVEY], hot_keys["answers"]
    )
    households = join_household(
        tables[Role.HOUSEHOLD_REGISTER],
        tables[Role.HOUSEHOLD_SURVEY],
        hot_keys["homes"],
    )
    return join_register(people, households, "inner", hot_keys["members"])


def _join_members_with_person_attributes(
    tables: Roles, member_attrs: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Like :func:`_members`, but also join ``member_attrs`` and shuffle each table only once."""

    def repartition_by_household(df: DataFrame) -> DataFrame:
        return repartition_for_joins(
            df, _WAVE_HOUSEHOLD_KEY, hot_keys.left, "individual_id"
        )

    partitioned = {
        role: repartition_by_household(table) for role, table in tables.items()
    }
    join_keys = [*_WAVE_HOUSEHOLD_KEY, "individual_id"]
    partitioned[Role.PERSON_ROSTER] = shuffle_join(
        partitioned[Role.PERSON_ROSTER],
        repartition_by_household(member_attrs),
        join_keys,
        "left",
    )
    return _members(partitioned, defaultdict(HotKeys)).drop("_place")


def _find_join_hot_keys(counts: RoleCounts, *join_names: str) -> dict[str, HotKeys]:
    """Find the hot keys of the named joins from the expected row counts per key on each side."""

    def select_household_counts(n_left: str, n_right: str) -> DataFrame:
        return counts.households.selectExpr(
            *HOUSEHOLD_YEAR, f"{n_left} AS n_left", f"{n_right} AS n_right"
        )

    def sum_counts_by_key(df: DataFrame, n_left: str, *key_cols: str) -> DataFrame:
        return df.groupBy(*key_cols).agg(
            *parse_exprs(f"sum({n_left}) AS n_left", "1 AS n_right")
        )

    survey_fanout = "greatest(n_household_survey, 1)"
    household_fanout = f"n_register * {survey_fanout}"
    estimated_rows = (
        f"n_member_rows * greatest({household_fanout}, 1) + n_person_survey"
    )
    counts_by_join = {
        "answers": counts.members.selectExpr(
            *MEMBER_YEAR, "n_roster AS n_left", "n_person_survey AS n_right"
        ),
        "homes": select_household_counts("n_register", "n_household_survey"),
        "members": select_household_counts("n_member_rows", household_fanout),
        "copies": select_household_counts(
            f"IF({household_fanout} > {_MAX_PLAIN_COPIES}, n_member_rows, 0)",
            household_fanout,
        ),
        "dwellings": sum_counts_by_key(
            counts.households, estimated_rows, *_WAVE_HOUSEHOLD_KEY
        ),
        "housed": select_household_counts("n_member_rows", "n_household_survey"),
        "registered": select_household_counts(
            f"n_member_rows * {survey_fanout}", "n_register"
        ),
        "people": sum_counts_by_key(counts.members, "n_roster", *PERSON_WAVE_KEY),
        "nobody": sum_counts_by_key(
            counts.households.where("n_member_rows = 0"), "n_register", "wave"
        ),
    }
    return find_hot_keys({name: counts_by_join[name] for name in join_names})


def _pack_roles(roles: Roles, spec: PanelSpec) -> dict[Role, DataFrame]:
    roster = with_row_panel_length(roles[Role.PERSON_ROSTER], spec)
    disambiguated = disambiguate_shared_variables({**roles, Role.PERSON_ROSTER: roster})
    return {role: _pack_columns(table, role) for role, table in disambiguated.items()}


def _pack_columns(df: DataFrame, role: Role) -> DataFrame:
    top_level_cols = [
        name for name in (*MEMBER_YEAR, "row_length") if name in df.columns
    ]
    struct_fields = ", ".join(
        identifier(name) for name in df.columns if name not in top_level_cols
    )
    return df.selectExpr(*top_level_cols, f"struct({struct_fields}) AS {role.table}")


def _unpack_columns(df: DataFrame) -> DataFrame:
    struct_cols = [role.table for role in Role]
    derived_cols = [
        name for name in df.columns if name not in (*MEMBER_YEAR, *struct_cols)
    ]
    return df.selectExpr(
        *MEMBER_YEAR, *(f"{struct_col}.*" for struct_col in struct_cols), *derived_cols
    )
