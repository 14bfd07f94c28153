"""Streaming roster monitors. Results are independent of batching, arrival order and restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelweave.functions.sql import all_present, parse_exprs
from panelweave.functions.waves import IN_LABEL_YEARS
from panelweave.operators.columns import order_id_columns_first, cast_role_table
from panelweave.operators.joins import null_safe_join
from panelweave.operators.people import with_row_panel_length
from panelweave.operators.records import get_latest_per_key
from panelweave.runtime import broadcast_if_small
from panelweave.spec import MEMBER_YEAR, PERSON_YEAR, PanelSpec, Role
from panelweave.streaming.job import StreamJob, deduplicate_stream
from panelweave.streaming.tables import BatchTable


def _make_sum_reducer(*key_columns: str) -> Callable[[DataFrame], DataFrame]:
    def sum_by_key(df: DataFrame) -> DataFrame:
        sum_exprs = (
            f"sum({name}) AS {name}" for name in df.columns if name not in key_columns
        )
        return df.groupBy(*key_columns).agg(*parse_exprs(*sum_exprs))

    return sum_by_key


def _make_latest_reducer(
    key_columns: Sequence[str],
) -> Callable[[DataFrame], DataFrame]:
    return lambda df: get_latest_per_key(df, key_columns, "batch_id")


class RosterCounts(StreamJob):
    """Maintain exact running counts of records and people per wave and year."""

    def __init__(self, spark: SparkSession, folder: str, spec: PanelSpec):
        super().__init__(spark, folder, spec)
        sum_reducer = _make_sum_reducer("wave", "survey_year")
        self.counts = BatchTable(spark, f"{folder}/counts", sum_reducer, max_segments=1)

    def changes(self, roster_df: DataFrame) -> DataFrame:
        """Emit each record ID and person ID the first time it appears in a wave and year."""
        ids_df = cast_role_table(roster_df, Role.PERSON_ROSTER, self.spec).selectExpr(
            "wave",
            "survey_year",
            "stack(2, record_id, NULL, NULL, individual_id) AS (record_id, individual_id)",
        )
        return deduplicate_stream(ids_df.where("survey_year IS NOT NULL"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        increments_df = batch_df.groupBy("wave", "survey_year").agg(
            *parse_exprs(
                "count(record_id) AS n_records", "count(individual_id) AS n_people"
            )
        )
        self.counts.merge(increments_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read().selectExpr("*", f"{IN_LABEL_YEARS} AS in_range")


class DuplicateAlerts(StreamJob):
    """Alert on each person listed in multiple households in the same wave and year.

    An alert is written by the batch that contains the second household, and again by each later batch
    that changes it. Each person-year keeps a few aggregates in keyed state, so batches never scan history.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: PanelSpec):
        super().__init__(spark, folder, spec)
        self.alerts = BatchTable(
            spark, f"{folder}/alerts", _make_latest_reducer(PERSON_YEAR)
        )

    def changes(self, roster_df: DataFrame) -> DataFrame:
        """Emit updated aggregates for each person-year with a new record or household in the batch."""
        valid_df = cast_role_table(roster_df, Role.PERSON_ROSTER, self.spec).where(
            all_present(MEMBER_YEAR)
        )
        stack_expr = (
            "stack(2, record_id, NULL, NULL, household_id) AS (record_id, household_id)"
        )
        agg_exprs = parse_exprs(
            "int(count(household_id)) AS n_households",
            "min(household_id) AS lowest_household",
            "max(household_id) AS highest_household",
            "count(record_id) AS n_records",
        )
        distinct_ids_df = valid_df.selectExpr(*PERSON_YEAR, stack_expr).dropDuplicates()
        return distinct_ids_df.groupBy(*order_id_columns_first(PERSON_YEAR)).agg(
            *agg_exprs
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        alerts_df = batch_df.where("n_households > 1").selectExpr(
            "*", f"{batch_id}L AS batch_id"
        )
        self.alerts.merge(alerts_df, batch_id)

    def result(self) -> DataFrame:
        household_columns = ["n_households", "lowest_household", "highest_household"]
        return self.alerts.read().select(*PERSON_YEAR, *household_columns, "n_records")


class PanelLengths(StreamJob):
    """Track each person's panel length and year range per wave, with only a few state values per key."""

    def __init__(self, spark: SparkSession, folder: str, spec: PanelSpec):
        super().__init__(spark, folder, spec)
        self.people = BatchTable(
            spark, f"{folder}/people", _make_latest_reducer(["wave", "individual_id"])
        )

    def changes(self, roster_df: DataFrame) -> DataFrame:
        """Emit updated aggregates for each person in the batch."""
        lengths_df = with_row_panel_length(
            cast_role_table(roster_df, Role.PERSON_ROSTER, self.spec), self.spec
        )
        return (
            lengths_df.where("individual_id IS NOT NULL")
            .groupBy("wave", "individual_id")
            .agg(
                *parse_exprs(
                    "max(row_length) AS max_panel_length",
                    "min(survey_year) AS first_year",
                    "max(survey_year) AS last_year",
                    "size(collect_set(survey_year)) AS n_years",
                )
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.people.merge(
            batch_df.selectExpr("*", f"{batch_id}L AS batch_id"), batch_id
        )

    def result(self) -> DataFrame:
        return self.people.read().drop("batch_id")


class DailyQuality(StreamJob):
    """Count records, null keys, out-of-range years and post-release rows per wave and sent date."""

    def __init__(
        self, spark: SparkSession, folder: str, spec: PanelSpec, catalog: DataFrame
    ):
        super().__init__(spark, folder, spec)
        self._releases = broadcast_if_small(catalog.select("wave", "released_at"))
        sum_reducer = _make_sum_reducer("wave", "sent_date")
        self.days = BatchTable(spark, f"{folder}/days", sum_reducer, max_segments=1)

    def changes(self, roster_df: DataFrame) -> DataFrame:
        """Emit deduplicated records with a 0/1 flag for each data quality metric."""
        typed_df = cast_role_table(roster_df, Role.PERSON_ROSTER, self.spec)
        flagged_df = null_safe_join(
            typed_df, self._releases, ["wave"], "left"
        ).selectExpr(
            "record_id",
            "wave",
            "date(sent_at) AS sent_date",
            f"int(NOT {all_present(MEMBER_YEAR)}) AS n_null_key",
            f"IF(NOT {IN_LABEL_YEARS}, 1, 0) AS n_out_of_range",
            "IF(sent_at > released_at, 1, 0) AS n_after_release",
        )
        return deduplicate_stream(flagged_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.merge(
            batch_df.selectExpr("1 AS n_records", "*").drop("record_id"), batch_id
        )

    def result(self) -> DataFrame:
        return self.days.read()
