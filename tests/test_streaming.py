"""Tests for streaming job results after each micro-batch and after a batch is replayed."""

from datetime import timedelta

import pytest

from panelweave.presets import CORE
from panelweave.queries.sql import build_statement
from panelweave.settings import overriding
from panelweave.sources.commits import CommitLog
from panelweave.sources.warehouse import Warehouse
from panelweave.streaming.backfill import backfill
from panelweave.streaming.households import HouseholdUpsert, RegisterMatch
from panelweave.streaming.lines import LineIngest
from panelweave.streaming.roster import (
    DailyQuality,
    DuplicateAlerts,
    PanelLengths,
    RosterCounts,
)
from panelweave.streaming.tables import BatchTable
from tests.support import (
    SKEW_JOIN_CONF,
    assert_frame_matches_table,
    assert_rows_equal,
    run_sql,
)
from tests.tables import SENT_AT, WAVE, make_delivery_tables, write_tables


class StreamingJobHarness:
    """Feed rows to a streaming job, restarting it from its checkpoint for each delivery."""

    def __init__(self, job, folder, *tables):
        self.job = job
        self.folder = folder
        self.tables = tables
        self.deliveries = 0

    def send(self, *rows_per_table):
        self.deliveries += 1
        input_tables = dict(zip(self.tables, rows_per_table, strict=True))
        write_tables(self.folder / str(self.deliveries), **input_tables)
        self.run()

    def run(self):
        spark = self.job.spark
        first_delivery = Warehouse(self.job.spark, str(self.folder / "1"))
        streams = [
            spark.readStream.schema(first_delivery.table(name).schema).parquet(
                f"{self.folder}/*/{name}.parquet"
            )
            for name in self.tables
        ]
        self.job.start(*streams, state_partitions=2).awaitTermination()

    def send_and_crash_after_storing(self, *rows_per_table):
        """Fail after the sink write but before Spark commits the batch, then restart to replay it."""
        original_store = self.job.store

        def store_and_crash(batch_df, batch_id):
            original_store(batch_df, batch_id)
            raise RuntimeError("power cut")

        self.job.store = store_and_crash
        with pytest.raises(Exception, match="power cut"):
            self.send(*rows_per_table)
        self.job.store = original_store
        self.run()


def make_roster_row(record_id, individual_id, household_id, **overrides):
    return {
        "record_id": record_id,
        "fkimlik": individual_id,
        "hkimlik": household_id,
        "fk010": 2024,
        **overrides,
    }


def test_roster_counts_deduplicate_across_batches_and_recover_from_crash(
    spark, tmp_path
):
    job = RosterCounts(spark, str(tmp_path / "job"), CORE)
    harness = StreamingJobHarness(job, tmp_path / "in", "person_roster")
    harness.send(
        [
            make_roster_row(1, "a", "h"),
            make_roster_row(1, "a", "h"),
            make_roster_row(2, ".", "h"),
        ]
    )
    assert_rows_equal(job.result(), [(WAVE, 2024, 2, 1, True)])
    harness.send_and_crash_after_storing(
        [
            make_roster_row(1, "a", "h"),
            make_roster_row(3, "a", "h"),
            make_roster_row(4, "b", "h"),
        ]
    )
    assert_rows_equal(job.result(), [(WAVE, 2024, 4, 2, True)])
    harness.send(
        [make_roster_row(4, "b", "h"), make_roster_row(5, "b", "h", fk010=2025)]
    )
    assert_rows_equal(
        job.result(), [(WAVE, 2024, 4, 2, True), (WAVE, 2025, 1, 1, False)]
    )


def test_duplicate_alert_is_emitted_on_second_household_and_updated(spark, tmp_path):
    job = DuplicateAlerts(spark, str(tmp_path / "job"), CORE)
    harness = StreamingJobHarness(job, tmp_path / "in", "person_roster")
    harness.send([make_roster_row(1, "a", "h2"), make_roster_row(2, "a", "h2")])
    assert_rows_equal(job.result(), [])
    harness.send_and_crash_after_storing(
        [make_roster_row(3, "a", "h3"), make_roster_row(1, "a", "h2")]
    )
    assert_rows_equal(job.result(), [(WAVE, "a", 2024, 2, "h2", "h3", 3)])
    harness.send([make_roster_row(4, "a", "h1"), make_roster_row(5, "a", ".")])
    assert_rows_equal(job.result(), [(WAVE, "a", 2024, 3, "h1", "h3", 4)])


def test_person_state_persists_across_restarts(spark, tmp_path):
    job = PanelLengths(spark, str(tmp_path / "job"), CORE)
    harness = StreamingJobHarness(job, tmp_path / "in", "person_roster")
    harness.send([make_roster_row(1, "a", "h", fk060_3=0)])
    harness.send(
        [
            make_roster_row(2, "a", "h", fk010=2021, fk060_2=1),
            make_roster_row(3, "a", "h"),
        ]
    )
    assert_rows_equal(job.result(), [(WAVE, "a", 3, 2021, 2024, 2)])


def test_late_row_is_counted_by_event_date(spark, tmp_path):
    catalog_df = spark.createDataFrame(
        [(WAVE, SENT_AT)], "wave string, released_at timestamp_ntz"
    )
    job = DailyQuality(spark, str(tmp_path / "job"), CORE, catalog_df)
    harness = StreamingJobHarness(job, tmp_path / "in", "person_roster")
    next_year = SENT_AT + timedelta(days=365)
    harness.send(
        [make_roster_row(1, "a", "h"), make_roster_row(2, "b", "h", sent_at=next_year)]
    )
    harness.send(
        [make_roster_row(3, ".", "h", fk010=1999), make_roster_row(1, "a", "h")]
    )
    assert_rows_equal(
        job.result(),
        [(WAVE, SENT_AT.date(), 2, 1, 1, 0), (WAVE, next_year.date(), 1, 0, 0, 1)],
    )


def test_upsert_keeps_latest_valid_record(spark, tmp_path):
    def make_survey_row(record_id, days, income, year=2024):
        sent_at = SENT_AT + timedelta(days)
        return {
            "record_id": record_id,
            "hkimlik": "h",
            "hb010": year,
            "hg110": income,
            "sent_at": sent_at,
        }

    job = HouseholdUpsert(spark, str(tmp_path / "job"), CORE)
    harness = StreamingJobHarness(job, tmp_path / "in", "household_survey")
    harness.send([make_survey_row(1, days=5, income=100)])
    harness.send_and_crash_after_storing(
        [make_survey_row(2, 1, 200), make_survey_row(3, 9, 300, year="2024.0")]
    )
    assert_rows_equal(job.result().select("record_id", "hg110"), [(1, 100)])
    assert_rows_equal(
        job.quarantine.read().select("record_id", "hb010"), [(3, "2024.0")]
    )
    harness.send([make_survey_row(4, days=5, income=".")])
    assert_rows_equal(job.result().select("record_id", "hg110"), [(4, None)])


def test_records_match_regardless_of_arrival_order(spark, tmp_path):
    def make_register_row(record_id, household_id, **time_offset):
        sent_at = SENT_AT + timedelta(**time_offset)
        return {
            "record_id": record_id,
            "hkimlik": household_id,
            "hk010": 2024,
            "sent_at": sent_at,
        }

    job = RegisterMatch(spark, str(tmp_path / "job"), CORE)
    harness = StreamingJobHarness(
        job, tmp_path / "in", "person_roster", "household_register"
    )
    harness.send(
        [make_roster_row(1, "a", "h1"), make_roster_row(2, "b", "h2")],
        [make_register_row(1, ".", days=-7)],
    )
    harness.send_and_crash_after_storing(
        [make_roster_row(3, "c", "NA"), make_roster_row(1, "a", "h1")],
        [
            make_register_row(2, "h1", days=7),
            make_register_row(3, "h2", days=7, microseconds=1),
            make_register_row(1, ".", days=-7),
        ],
    )
    id_columns = ["roster_record_id", "register_record_id"]
    assert_rows_equal(job.matches.read().select(*id_columns), [(1, 2), (3, 1)])
    job.finish()
    assert_rows_equal(job.result().select(*id_columns), [(1, 2), (3, 1), (2, None)])


def make_match_records(
    spark, start_id, row_count, on_roster_expr, household_expr, day_offset_expr
):
    return spark.range(
        start_id, start_id + row_count, numPartitions=min(row_count // 100 + 1, 8)
    ).selectExpr(
        f"{on_roster_expr} AS on_roster",
        "id AS record_id",
        f"timestampadd(DAY, {day_offset_expr}, TIMESTAMP_NTZ '2025-01-01 00:00:00') AS sent_at",
        f"'{WAVE}' AS wave",
        "string(id) AS individual_id",
        f"string({household_expr}) AS household_id",
        "2024S AS survey_year",
        "1Y AS household_state",
    )


def test_late_batches_emit_each_match_once_and_compact_segments(spark, tmp_path):
    job = RegisterMatch(spark, str(tmp_path), CORE)
    for batch_id in range(30):
        job.store(
            make_match_records(
                spark, 4 * batch_id, 4, "id % 2 = 0", "id % 3", "id * 37 % 200"
            ),
            batch_id,
        )
    expected_pairs = [
        (roster_id, register_id)
        for roster_id in range(0, 120, 2)
        for register_id in range(1, 120, 2)
        if roster_id % 3 == register_id % 3
        and abs(roster_id * 37 % 200 - register_id * 37 % 200) <= 7
    ]
    assert_rows_equal(
        job.matches.read().select("roster_record_id", "register_record_id"),
        expected_pairs,
    )
    for table in ("records", "matches"):
        assert (
            len(CommitLog(spark, str(tmp_path / table)).latest().state["segments"]) == 2
        )


def test_register_match_uses_skew_join_for_collective_household(
    spark, tmp_path, capsys
):
    job = RegisterMatch(spark, str(tmp_path), CORE)
    job.store(
        make_match_records(
            spark, 0, 40_000, "id >= 1000", "IF(id < 2000, id % 1000, 0)", 0
        ),
        0,
    )
    with overriding(spark, SKEW_JOIN_CONF):
        matches_df = job.new_matches(0)
        assert len(matches_df.toArrow()) == 39_000
        matches_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_line_ingest_is_idempotent_on_batch_replay(spark, tmp_path):
    delivery_dir = write_tables(
        tmp_path / "files", **make_delivery_tables({(WAVE, "hk"): ["hkimlik,hk010"]})
    )
    job = LineIngest(
        spark, str(tmp_path / "job"), CORE, Warehouse(spark, delivery_dir).delivery()
    )
    # The malformed and empty lines are synthetic test data.
    lines = [
        {"file_id": 0, "line_text": text}
        for text in ("h,2024", "h,2024", "h,never", "")
    ]
    StreamingJobHarness(
        job, tmp_path / "in", "source_lines"
    ).send_and_crash_after_storing(lines)
    assert_rows_equal(job.result(), [(WAVE, "hk", 2, 1, 4, 1)])


@pytest.mark.parametrize("instalments", [1, 5])
def test_result_is_independent_of_batching_and_arrival_order(
    spark, odd, tmp_path, instalments
):
    roster_df = Warehouse(spark, odd).table("person_roster")
    shuffled_df = roster_df.selectExpr(
        "*", "hash(monotonically_increasing_id()) AS arrival"
    )
    job = DuplicateAlerts(spark, str(tmp_path), CORE)
    backfill(job, [shuffled_df], "arrival", instalments)
    assert (
        CommitLog(spark, str(tmp_path / "alerts")).latest().state["batch_id"]
        == instalments - 1
    )
    assert_frame_matches_table(
        job.result(), run_sql(odd, build_statement("stream_duplicate_alerts"))
    )


def test_segment_compaction_preserves_table_contents(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").sum("n").toDF("key", "n")

    table = BatchTable(spark, str(tmp_path), sum_by_key, max_segments=2)
    for batch_id in (0, 1, 2, 2, 3):
        table.merge(spark.range(4).selectExpr("id % 2 AS key", "1L AS n"), batch_id)
    assert_rows_equal(table.read(), [(0, 8), (1, 8)])
    assert table.unfolded().count() == 4
