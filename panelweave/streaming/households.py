"""Household streaming jobs: upsert survey responses and join the register to the roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelweave.operators.columns import (
    has_valid_keys_expr,
    rename_measures,
    union_by_name,
    cast_role_table,
)
from panelweave.operators.joins import null_safe_join
from panelweave.operators.records import get_latest_per_key
from panelweave.runtime import collect_small
from panelweave.sources.commits import VersionedTable
from panelweave.spec import HOUSEHOLD_YEAR, MEMBER_YEAR, PanelSpec, Role
from panelweave.streaming.job import StreamJob, deduplicate_stream
from panelweave.streaming.tables import BatchTable

MATCH_HOURS = 168

# Time buckets are as wide as the match window, so matching records fall in the same or adjacent buckets.
_WEEK_BUCKET_EXPR = f"floor(timestampdiff(HOUR, TIMESTAMP_NTZ '0001-01-01 00:00:00', sent_at) / {MATCH_HOURS})"


class HouseholdUpsert(StreamJob):
    """Keep the latest survey record per household-year by ``sent_at``, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str, spec: PanelSpec):
        super().__init__(spark, folder, spec)
        self.households = BatchTable(spark, f"{folder}/households", self._latest)
        self.quarantine = BatchTable(spark, f"{folder}/quarantine")

    def changes(self, household_survey_df: DataFrame) -> DataFrame:
        """Pass rows through unchanged so that quarantined rows keep their raw values."""
        return household_survey_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        role = Role.HOUSEHOLD_SURVEY
        has_valid_keys = has_valid_keys_expr(role, self.spec)
        self.quarantine.merge(batch_df.where(f"NOT {has_valid_keys}"), batch_id)
        self.households.merge(
            cast_role_table(batch_df.where(has_valid_keys), role, self.spec), batch_id
        )

    def result(self) -> DataFrame:
        return self.households.read()

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, HOUSEHOLD_YEAR, "struct(sent_at, record_id)")


class RegisterMatch(StreamJob):
    """Join roster and register records of the same household-year sent within a week of each other.

    A stream-stream join would keep both inputs in state indefinitely, with all rows of a large
    household in one partition. Records are appended to a table instead. Each batch joins its new
    records to the stored ones, reading only the weeks that can match, in a join that Spark can split.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: PanelSpec):
        super().__init__(spark, folder, spec)
        self._records = BatchTable(spark, f"{folder}/records", sort_by=["week"])
        self.matches = BatchTable(spark, f"{folder}/matches")
        self.unmatched = VersionedTable(spark, f"{folder}/unmatched")

    def changes(self, roster_df: DataFrame, register_df: DataFrame) -> DataFrame:
        """Union and deduplicate the roster and register streams."""
        people_df = cast_role_table(roster_df, Role.PERSON_ROSTER, self.spec)
        households_df = rename_measures(
            cast_role_table(register_df, Role.HOUSEHOLD_REGISTER, self.spec), self.spec
        )
        metadata_columns = ["record_id", "sent_at"]
        tagged_streams = [
            people_df.selectExpr("true AS on_roster", *metadata_columns, *MEMBER_YEAR),
            households_df.selectExpr(
                "false AS on_roster",
                *metadata_columns,
                *HOUSEHOLD_YEAR,
                "household_state",
            ),
        ]
        return deduplicate_stream(union_by_name(tagged_streams))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._records.merge(
            batch_df.selectExpr(
                "*", f"{batch_id}L AS batch_id", f"{_WEEK_BUCKET_EXPR} AS week"
            ),
            batch_id,
        )
        self.matches.merge(self.new_matches(batch_id), batch_id)

    def new_matches(self, batch_id: int) -> DataFrame:
        """Join the batch's roster records to the full register, and its register records to the earlier roster."""
        records_df = self._records.unfolded()
        candidate_weeks = F.expr("explode(sequence(week - 1, week + 1))")
        new_df = records_df.where(f"batch_id = {batch_id}").withColumn(
            "week", candidate_weeks
        )
        weeks = [
            week
            for (week,) in collect_small(
                new_df.select("week").distinct(), "the weeks of a batch"
            )
        ]
        candidates_df = records_df.where(F.col("week").isin(weeks))
        join_inputs = (new_df, candidates_df), (
            candidates_df.where(f"batch_id < {batch_id}"),
            new_df,
        )
        joined_df = union_by_name(
            null_safe_join(
                _select_roster_records(left),
                _select_register_records(right),
                [*HOUSEHOLD_YEAR, "week"],
            )
            for left, right in join_inputs
        )
        matches_df = joined_df.where(
            f"abs(registered_at - sent_at) <= INTERVAL {MATCH_HOURS} HOURS"
        )
        return matches_df.select(
            "roster_record_id", "register_record_id", *MEMBER_YEAR, "household_state"
        )

    def finish(self) -> None:
        """Treat the input as complete and write the unmatched roster records."""
        roster_df = _select_roster_records(self._records.unfolded()).select(
            "roster_record_id", *MEMBER_YEAR
        )
        matched_ids_df = self.matches.read().select("roster_record_id").distinct()
        self.unmatched.replace(
            roster_df.join(matched_ids_df, "roster_record_id", "left_anti")
        )

    def result(self) -> DataFrame:
        """Return the matches plus the unmatched records written by :meth:`finish`."""
        return union_by_name([self.matches.read(), self.unmatched.read()])


def _select_roster_records(records_df: DataFrame) -> DataFrame:
    return records_df.where("on_roster").selectExpr(
        "record_id AS roster_record_id", *MEMBER_YEAR, "sent_at", "week"
    )


def _select_register_records(records_df: DataFrame) -> DataFrame:
    return records_df.where("NOT on_roster").selectExpr(
        "record_id AS register_record_id",
        *HOUSEHOLD_YEAR,
        "sent_at AS registered_at",
        "week",
        "household_state",
    )
