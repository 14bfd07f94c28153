"""Test publishing: file contents as seen by external readers, and atomic replacement of releases."""

import hashlib
import json
import time
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from panelweave import cli
from panelweave.plans.manifest import ReleaseInfo
from panelweave.plans.release import get_current_release, write_release
from panelweave.queries import checks, releases
from panelweave.queries.sql import build_statement
from panelweave.sources import annotated
from panelweave.sources.annotated import write_annotated
from panelweave.sources.sheets import scan_codebook
from tests.support import assert_frame_matches_table, assert_rows_equal, run_sql, stated


def list_data_files(release):
    return sorted(Path(release.path("panel")).glob("*.parquet"))


def reference_digest(release):
    digests = sorted(
        hashlib.sha256(path.read_bytes()).hexdigest()
        for path in list_data_files(release)
    )
    return hashlib.sha256("".join(digests).encode()).hexdigest()


@pytest.fixture(scope="module")
def published(spark, sample, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("release") / "yayın [1] 100%20")
    info = ReleaseInfo("2.1", created_at=datetime(2026, 5, 1, tzinfo=UTC))
    summary = releases.release_manifest(spark, sample, output=output, info=info).first()
    return get_current_release(spark, output), summary


def test_check_statuses(spark, tables):
    report = checks.validate_panel(spark, tables).drop("detail")
    assert_frame_matches_table(
        report, run_sql(tables, build_statement("check_statuses"))
    )


def test_metadata_is_readable_by_arrow_and_spark(published):
    release, _ = published
    for path in list_data_files(release):
        parquet_file = pq.ParquetFile(path)
        sex_metadata = (
            parquet_file.schema_arrow.field("sex").metadata[b"codebook"].decode()
        )
        assert sex_metadata == release.table().schema["sex"].metadata["codebook"]
        assert json.loads(sex_metadata)["source_code"] == "fk090"
        assert not parquet_file.schema_arrow.field("is_duplicate").metadata
        assert parquet_file.metadata.row_group(0).column(0).compression == "SNAPPY"
        assert parquet_file.metadata.metadata[b"waves"].startswith(
            b"06070809 | 08091011 | "
        )
    expected_keys = (
        "dataset source_org waves created_at git_commit codebook_ref manifest_sidecar"
    )
    assert list(release.dataset_metadata()) == expected_keys.split()


def test_manifest_matches_files(published, sample):
    release, summary = published
    panel = stated(sample, "release_from_files")
    files = stated(sample, "file_checksums")
    duplicates = panel[
        panel.duplicated(["wave", "survey_year", "individual_id"], keep=False)
    ]
    assert (summary.version, summary.release_date) == ("2.1", date(2026, 5, 1))
    assert summary.panel_waves.startswith(
        "06070809 (2006–2009) | 08091011 (2008–2011) | "
    )
    assert summary.n_rows == len(panel)
    assert summary.n_files_hashed == files.n_bytes.count()
    assert summary.n_files_not_found == files.n_bytes.isna().sum()
    assert summary.null_length == panel.max_panel_length.isna().sum()
    assert summary.null_year == panel.survey_year.isna().sum()
    assert summary.null_person == panel.individual_id.isna().sum()
    assert summary.n_duplicate_rows == len(duplicates)
    assert summary.n_duplicate_ids == duplicates.individual_id.nunique()
    assert summary.published_status == "FAILED"
    assert summary.output_sha256 == reference_digest(release)

    manifest = json.loads(Path(release.folder, "manifest.json").read_text())
    assert list(manifest) == ["dataset", "provenance", "schema", "changelog", "quality"]
    sources = manifest["provenance"]["raw_sources"]
    manifest_digests = {
        name: digest
        for wave in sources
        for name, digest in wave["files_sha256"].items()
    }
    assert manifest_digests == dict(zip(files.file_name, files.sha256, strict=True))
    assert list(manifest["quality"]["known_issues"]) == [
        "household_only_rows",
        "age_bands",
    ]
    assert manifest["schema"]["n_cols"] == len(release.table().columns)
    assert list(manifest["schema"]["weight_variables"]) == [
        f"panel_weight_{n}y" for n in (2, 3, 4)
    ]


def test_validation_evidence_matches_report_totals_and_appears_in_manifest(published):
    release, _ = published
    violations = dict(
        release.table("validation/evidence")
        .groupBy("check_name")
        .sum("n_violations")
        .collect()
    )
    violations["metric_drift"] = sum(
        map(violations.pop, ["pct_female", "mean_age", "pct_urban"])
    )
    assert violations == dict(
        release.table("validation/report")
        .select("check_name", "n_violations")
        .collect()
    )
    drift = release.manifest().first().quality.validation["metric_drift"]
    assert drift.thresholds == {"pct_female": 2.0, "mean_age": 1.0, "pct_urban": 3.0}
    assert drift.waves_skipped["mean_age"][:2] == ["06070809", "08091011"]
    assert drift.waves_compared["pct_female"][0] == "08091011"


def test_release_includes_codebook_and_quarantine(spark, published, sample):
    release, _ = published
    codebook = scan_codebook(spark, f"{release.folder}/codebook")
    assert_frame_matches_table(codebook.values, run_sql(sample, "FROM codebook_values"))
    assert_frame_matches_table(
        codebook.variables, run_sql(sample, "FROM codebook_variables")
    )
    rejected_sql = (
        f"SELECT * EXCLUDE (line_id) FROM ({build_statement('rejected_lines')})"
    )
    assert_frame_matches_table(
        release.table("quarantine"), run_sql(sample, rejected_sql)
    )


def test_output_checksum(spark, odd, tmp_path):
    result = releases.output_checksum(spark, odd, output=tmp_path.as_uri())
    release = get_current_release(spark, str(tmp_path))
    sizes = [path.stat().st_size for path in list_data_files(release)]
    assert_rows_equal(
        result, [(reference_digest(release), len(sizes), sum(sizes), True)]
    )


def test_verify_reports_altered_missing_and_unexpected_files(spark, tmp_path):
    release = write_release(spark.range(0, 30, numPartitions=3), str(tmp_path))
    assert cli.main(["verify", str(tmp_path)]) == 0
    altered, renamed, intact = list_data_files(release)
    # Simulate a corrupted release.
    altered.write_bytes(altered.read_bytes()[::-1])
    renamed.rename(renamed.with_name("other.parquet"))
    assert dict(release.verify().select("file_name", "state").collect()) == {
        altered.name: "altered",
        renamed.name: "missing",
        "other.parquet": "unexpected",
        intact.name: "intact",
    }
    assert cli.main(["verify", str(tmp_path)]) == 1


def test_current_release_is_replaced_only_after_successful_write(spark, tmp_path):
    def count_rows_via_pointer():
        return pq.read_table(
            tmp_path / json.loads((tmp_path / "current.json").read_text())["panel"]
        ).num_rows

    output = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        get_current_release(spark, output)
    write_release(spark.range(3), output)
    with pytest.raises(Exception, match="disk full"):
        write_release(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('disk full')) id"),
            output,
        )
    assert (
        get_current_release(spark, output).table().count()
        == count_rows_via_pointer()
        == 3
    )
    write_release(spark.range(5), output)
    assert (
        get_current_release(spark, output).table().count()
        == count_rows_via_pointer()
        == 5
    )


def test_unrelated_file_at_pointer_path_is_not_overwritten(spark, tmp_path):
    (tmp_path / "current.json").write_text("mine")
    with pytest.raises(FileExistsError):
        write_release(spark.range(3), str(tmp_path))
    assert (tmp_path / "current.json").read_text() == "mine"


def test_failed_write_attempt_leaves_no_partial_output(spark, tmp_path, monkeypatch):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            time.sleep(1)
            raise OSError("executor lost")

    monkeypatch.setattr(annotated, "_ROW_GROUP_BYTES", 1)
    df = spark.range(0, 200_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id long"
    )
    assert write_annotated(df, str(tmp_path / "out"), {}) == 200_000
    assert sorted(pq.read_table(tmp_path / "out")["id"].to_pylist()) == list(
        range(200_000)
    )


def test_nulls_are_counted_even_in_files_without_statistics(spark, tmp_path):
    table = pa.table({"remark": ["x" * 10_000, None, None], "age": [1, 2, None]})
    for with_statistics in (True, False):
        pq.write_table(
            table,
            tmp_path / f"{with_statistics}.parquet",
            2,
            write_statistics=with_statistics,
        )
    column_stats = annotated.describe_release(spark, str(tmp_path))
    assert_rows_equal(
        column_stats.select("column_name", "n_rows", "n_null"),
        [("remark", 6, 4), ("age", 6, 2)],
    )


def test_write_annotated_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_annotated(spark.range(1), str(tmp_path), {})


def test_cli_publishes_raw_files_with_csv_metadata(spark, tmp_path, capsys):
    # Synthetic source files for a single person.
    files = {
        "raw/ilk dalga/Q06070809_fk.csv": "FKIMLIK;HKIMLIK;FK010;FK060_3;FK150;FK060_2;FK060_4\r\n0 1;01;2009;2;1999",
        "raw/ilk dalga/Q06070809_f.csv": "FB010;HKIMLIK;FKIMLIK;FG125\r\n2009;01;0 1;.\r\n",
        "raw/ilk dalga/Q06070809_h.csv": "HKIMLIK;HB010;HG030A\r\n01;2009;12.5\r\n",
        "raw/ilk dalga/Q06070809_hk.csv": "hkimlik;Hk010\r\n01;2009\r\n",
        "waves.csv": "wave,folder,file_prefix,field_sep\n06070809,ilk dalga/,Q,;\n",
        "sizes.csv": "wave,panel_length,published\n06070809,3,1\n",
        "book/codebook_values.csv": (
            "Variable code,Variable name,Wave,Value code,Note (v1.2)\nFKIMLIK,person,all,1,x\nFKIMLIK,other\n"
        ),
        "book/codebook_variables.csv": (
            'Variable name,Variable code,Variable label (EN)\nperson,FKIMLIK,"Who,\n""exactly"""\n'
        ),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())
    paths = {
        "input": "raw",
        "output": "out",
        "codebook": "book",
        "catalog": "waves.csv",
    }
    options = [
        f"--{key}={tmp_path / name}"
        for key, name in {**paths, "published": "sizes.csv"}.items()
    ]
    options += [
        "--version=2",
        "--previous-version=1",
        "--git-commit=abc",
        "--rationale=Asked for.",
    ]

    assert cli.main(["release", "--strict", *options]) == 0

    release = get_current_release(spark, str(tmp_path / "out"))
    assert release.folder in capsys.readouterr().out
    columns = [
        "wave",
        "person",
        "HKIMLIK",
        "FB010",
        "FK150",
        "FG125",
        "HG030A",
        "max_panel_length",
    ]
    assert_rows_equal(
        release.table().select(*columns),
        [("06070809", "0 1", "01", 2009, 1999, None, 12.5, 3)],
    )
    column_metadata = json.loads(release.table().schema["person"].metadata["codebook"])
    assert column_metadata["label"] == 'Who,\n"exactly"'
    manifest = release.manifest().first()
    assert (manifest.dataset.previous_version, manifest.provenance.commit) == (
        "1",
        "abc",
    )
    assert {check.status for check in manifest.quality.validation.values()} == {
        "PASSED"
    }
    assert manifest.quality.validation["published_sizes"].note is None
    assert manifest.quality.validation["metric_drift"].note == "Nothing was compared."
    assert [(entry.type, entry.rationale) for entry in manifest.changelog] == [
        ("revision", "Asked for.")
    ]
    values = scan_codebook(spark, f"{release.folder}/codebook").values
    assert_rows_equal(
        values.select("wave", "value_code", "`Note (v1.2)`"),
        [("all", "1", "x"), (None, None, None)],
    )

    (tmp_path / "raw/ilk dalga/Q06070809_h.csv").write_text("HOME;HB010\n01;2009\n")
    paths_before = sorted((tmp_path / "out").rglob("*"))
    assert cli.main(["release", *options]) == 1
    assert "Q06070809_h.csv lacks HKIMLIK" in capsys.readouterr().err
    assert sorted((tmp_path / "out").rglob("*")) == paths_before


def test_cli_lists_and_runs_jobs(spark, sample, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "table_sizes: Count the rows" in capsys.readouterr().out
    assert (
        cli.main(
            ["run", "rejected_lines", f"--tables={sample}", f"--output={tmp_path}"]
        )
        == 0
    )
    assert {path.stem for path in tmp_path.iterdir()} == {
        "quarantine",
        "rejected_lines",
    }
