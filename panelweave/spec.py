"""Core definitions for a rotating panel: the four roles, key columns and questionnaire schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame

PERSON_YEAR = ("wave", "individual_id", "survey_year")
HOUSEHOLD_YEAR = ("wave", "household_id", "survey_year")
MEMBER_YEAR = ("wave", "individual_id", "household_id", "survey_year")

# The panel's logical key. It is checked, not enforced.
PANEL_KEY = ("wave", "max_panel_length", "survey_year", "individual_id")

# Supported panel lengths: the number of years a wave can follow a person.
PANEL_LENGTHS = (2, 3, 4)

# Load metadata columns of a role table, as opposed to respondent data.
LOAD_COLUMNS = ("record_id", "wave", "sent_at")


class Role(Enum):
    """One of the four file types in a wave. The value is the filename suffix."""

    PERSON_SURVEY = "f"
    PERSON_ROSTER = "fk"
    HOUSEHOLD_SURVEY = "h"
    HOUSEHOLD_REGISTER = "hk"

    @property
    def table(self) -> str:
        """The name of the table that stores this role's rows for all waves."""
        return self.name.lower()

    @property
    def lists_people(self) -> bool:
        """Whether a row describes a person rather than a household."""
        return self in (Role.PERSON_SURVEY, Role.PERSON_ROSTER)

    @property
    def record_key(self) -> tuple[str, ...]:
        """The key columns on which a correction supersedes an earlier row."""
        return PERSON_YEAR if self.lists_people else HOUSEHOLD_YEAR


# One DataFrame per role.
Roles = Mapping[Role, DataFrame]

# The roles that hold survey responses, as opposed to tracking who was visited.
SURVEYS = (Role.PERSON_SURVEY, Role.HOUSEHOLD_SURVEY)


@dataclass(frozen=True)
class PanelSpec:
    """Schema and parsing configuration for a questionnaire.

    Attributes:
        person: variable code of the person ID.
        household: variable code of the household ID.
        years: variable code of the survey year for each role.
        types: declared Spark type of each numeric variable. All other variables are strings.
        measures: mapping from the readable names used by checks and analyses to variable codes.
        missing_tokens: strings treated as null, in addition to the empty string.
        banded_age_waves: waves whose age variable holds age bands instead of years.
    """

    person: str
    household: str
    years: Mapping[Role, str]
    types: Mapping[str, str]
    measures: Mapping[str, str]
    missing_tokens: tuple[str, ...]
    banded_age_waves: tuple[str, ...] = ()

    def type_of(self, code: str) -> str:
        """Return a variable's declared Spark type, defaulting to string."""
        return self.types.get(code, "string")

    def key_names(self, role: Role) -> dict[str, str]:
        """Map a role's key variable codes to their standard column names."""
        person_key = {self.person: "individual_id"} if role.lists_people else {}
        return {
            **person_key,
            self.household: "household_id",
            self.years[role]: "survey_year",
        }

    def required_codes(self, role: Role) -> list[str]:
        """Return the variable codes required to join a role: its keys, plus panel weights for the roster."""
        panel_lengths = PANEL_LENGTHS if role is Role.PERSON_ROSTER else ()
        return [
            *self.key_names(role),
            *(self.measures[f"panel_weight_{n}y"] for n in panel_lengths),
        ]

    def declared_codes(self) -> list[str]:
        """Return every variable code referenced by this spec."""
        return [
            self.person,
            self.household,
            *self.years.values(),
            *self.types,
            *self.measures.values(),
        ]
