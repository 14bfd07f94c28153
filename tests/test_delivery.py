"""Tests for parsing, writing, checksumming and loading delivery files. Malformed lines are synthetic."""

import hashlib
from itertools import product
from pathlib import Path

import pytest

from panelweave.functions import delimited
from panelweave.operators.assemble import build_panel
from panelweave.plans.ingest import (
    MissingJoinColumnsError,
    RejectedLineError,
    ingest,
    load_report,
)
from panelweave.presets import CORE, FULL
from panelweave.settings import overriding
from panelweave.sources.checksums import file_checksums
from panelweave.sources.delivery import ExpectedFile, FileDelivery, load_waves
from panelweave.sources.warehouse import Warehouse
from panelweave.spec import Role
from tests.support import assert_rows_equal
from tests.tables import WAVE, make_delivery_tables, write_tables

COMPLETE_DELIVERY_FILES = {
    (WAVE, "f"): ["fkimlik,hkimlik,fb010", "p,h,2024"],
    (WAVE, "fk"): [
        "fkimlik,hkimlik,fk010,fk070,fk060_2,fk060_3,fk060_4",
        "p,h,2024,30",
    ],
    (WAVE, "h"): ["hkimlik,hb010", "h,2024"],
    (WAVE, "hk"): ["hkimlik,hk010", "h,2024"],
}


def make_table_delivery(spark, base_dir, files):
    return Warehouse(
        spark, write_tables(base_dir / "tables", **make_delivery_tables(files))
    ).delivery()


def reference_split_line(line, separator):
    """Parse a line into fields one character at a time, returning None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character * (character != '"')
        elif character == separator:
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + character, "plain"
    return None if state == "quoted" else fields


@pytest.mark.parametrize("separator", [",", ";", "|", "\t"])
def test_line_splitting_matches_reference_parser(spark, separator):
    lines = [
        "".join(chars)
        for n in range(8)
        for chars in product(['"', separator, "$"], repeat=n)
    ]
    lines.append('"' + f'a""{separator}' * 100_000 + '"')
    df = spark.createDataFrame(
        [(line, separator) for line in lines], "line string, sep string"
    )
    split_df = df.selectExpr("line", f"{delimited.pieces('line', 'sep')} AS pieces")
    for line, tokens, is_malformed in split_df.selectExpr(
        "*", delimited.has_broken_quoting("pieces")
    ).collect():
        assert (None if is_malformed else tokens[:-1]) == reference_split_line(
            line, separator
        ), line


@pytest.mark.parametrize(
    ("partitions", "lines_per_part"), [(1, 1000), (3, 1000), (8, 1000), (2, 20)]
)
def test_files_round_trip_byte_for_byte(
    spark, tmp_path, monkeypatch, partitions, lines_per_part
):
    monkeypatch.setattr("panelweave.sources.delivery.LINES_PER_PART", lines_per_part)
    lines = [
        "\ufeffhkimlik,hk900",
        *(f"\ufeff{n},ç {n}" if n % 7 else "" for n in range(1, 500)),
    ]
    content = "".join(f"{line}\n" for line in lines).encode()
    delivery = make_table_delivery(
        spark, tmp_path, {(WAVE, "hk"): lines, (WAVE, "h"): [""]}
    )
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": partitions,
    }
    with overriding(spark, shuffle_conf):
        file_delivery = delivery.lay_out(str(tmp_path / "files"))

    output_path = tmp_path / "files" / "in" / WAVE / f"p{WAVE}_hk.csv"
    part_files = sorted(output_path.glob("[!.]*"))
    assert len(part_files) > partitions
    assert b"".join(map(Path.read_bytes, part_files)) == content
    assert_rows_equal(
        file_checksums(file_delivery).select("file_role", "sha256", "n_bytes"),
        [
            ("hk", hashlib.sha256(content).hexdigest(), len(content)),
            ("h", hashlib.sha256().hexdigest(), 0),
            ("f", "file-not-found", None),
            ("fk", "file-not-found", None),
        ],
    )
    loaded_df = load_waves(file_delivery, CORE)[Role.HOUSEHOLD_REGISTER].select(
        "hkimlik", "hk900"
    )
    assert_rows_equal(
        loaded_df, [(f"\ufeff{n}", f"ç {n}") for n in range(500) if n % 7]
    )


def test_only_first_line_is_treated_as_header_across_input_splits(spark, tmp_path):
    file = ExpectedFile(WAVE, Role.HOUSEHOLD_REGISTER, "", "p", ";")
    (tmp_path / file.name).write_bytes(b"hkimlik;hk900\r\n1;x\r\n" * 100)
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        loaded_df = load_waves(FileDelivery(spark, str(tmp_path), [file]), CORE)[
            file.role
        ]
        assert_rows_equal(
            loaded_df.groupBy("hk900").count(), [("hk900", 99), ("x", 100)]
        )


def test_load_raises_on_file_spark_treats_as_hidden(spark, tmp_path):
    file = ExpectedFile(WAVE, Role.HOUSEHOLD_REGISTER, "", "_", ",")
    (tmp_path / file.name).write_text("hkimlik\n1\n")
    with pytest.raises(OSError, match="skips names"):
        load_waves(FileDelivery(spark, str(tmp_path), [file]), CORE)


def test_colliding_columns_are_suffixed_and_kept_as_strings(spark, tmp_path):
    lines = ["HK110,hkimlik,hk010,hk110,hk110,wave", "a,h,2024,1,b,c"]
    delivery = make_table_delivery(spark, tmp_path, {(WAVE, "hk"): lines})
    assert load_waves(delivery, CORE)[Role.HOUSEHOLD_REGISTER].first().asDict() == {
        "record_id": 1,
        "wave": WAVE,
        "hkimlik": "h",
        "hk010": 2024,
        "HK110.1": "a",
        "hk110": 1,
        "hk110.2": "b",
        "wave.1": "c",
    }


def test_ingest_loads_or_quarantines_every_non_empty_line(spark, tmp_path):
    roster_lines = [
        *COMPLETE_DELIVERY_FILES[WAVE, "fk"],
        "",
        "short",
        "p,h,x,200",
        "p,h,2024,1,,,,",
        'p",h,x,1,2',
    ]
    delivery = make_table_delivery(
        spark, tmp_path, {**COMPLETE_DELIVERY_FILES, (WAVE, "fk"): roster_lines}
    )
    result = ingest(delivery, CORE, str(tmp_path / "out"))
    assert_rows_equal(
        result.quarantine.select("reason", "variable_code", "line_text"),
        [
            ("bad_cell", "fk010", "p,h,x,200"),
            ("too_many_fields", None, "p,h,2024,1,,,,"),
            ("broken_quoting", None, 'p",h,x,1,2'),
        ],
    )
    expected_counts = [("f", 1, 0), ("fk", 2, 3), ("h", 1, 0), ("hk", 1, 0)]
    assert_rows_equal(load_report(result, delivery).drop("wave"), expected_counts)


def test_full_questionnaire_is_loaded_and_joined(spark, tmp_path):
    role_by_prefix = {
        "FK": Role.PERSON_ROSTER,
        "HK": Role.HOUSEHOLD_REGISTER,
        "H": Role.HOUSEHOLD_SURVEY,
    }
    answers = {
        code: n % 100
        for n, code in enumerate(FULL.types)
        if code not in FULL.years.values()
    }
    row_by_role = {role: dict.fromkeys(FULL.key_names(role), 2024) for role in Role}
    for code, value in answers.items():
        row_by_role[
            role_by_prefix.get(code[:2])
            or role_by_prefix.get(code[0], Role.PERSON_SURVEY)
        ][code] = value
    files = {
        (WAVE, r.value): [",".join(row), ",".join(map(str, row.values()))]
        for r, row in row_by_role.items()
    }

    result = ingest(
        make_table_delivery(spark, tmp_path, files),
        FULL,
        str(tmp_path / "out"),
        strict=True,
    )
    panel_df = build_panel(result.roles(FULL), FULL).select(*answers)

    assert dict(panel_df.dtypes) == {code: FULL.types[code] for code in answers}
    assert_rows_equal(panel_df, [answers.values()])


def test_strict_ingest_raises_on_invalid_cell_or_missing_file(spark, tmp_path):
    def ingest_strict(name, files):
        delivery = make_table_delivery(spark, tmp_path / name, files)
        return ingest(delivery, CORE, str(tmp_path / name / "out"), strict=True)

    assert (
        ingest_strict("clean", COMPLETE_DELIVERY_FILES)
        .tables[Role.PERSON_ROSTER]
        .count()
        == 1
    )
    with pytest.raises(RejectedLineError, match="bad_cell in hb010"):
        ingest_strict(
            "bad",
            {**COMPLETE_DELIVERY_FILES, (WAVE, "h"): ["hkimlik,hb010", "h,2024.0"]},
        )
    assert [path.name for path in (tmp_path / "bad" / "out").iterdir()] == [
        "quarantine.parquet"
    ]
    with pytest.raises(FileNotFoundError, match=f"p{WAVE}_hk.csv"):
        ingest_strict(
            "absent",
            {
                key: lines
                for key, lines in COMPLETE_DELIVERY_FILES.items()
                if key[1] != "hk"
            },
        )


def test_strict_ingest_reports_all_non_empty_files_missing_join_keys(spark, tmp_path):
    files_missing_keys = {
        (WAVE, "h"): ["HKIMLIK,HB010", "h,2024"],
        (WAVE, "hk"): ["hk010", "2024"],
        (WAVE, "f"): ["x", ""],
    }
    message = f"^p{WAVE}_h.csv lacks hb010, hkimlik; p{WAVE}_hk.csv lacks hkimlik$"
    with pytest.raises(MissingJoinColumnsError, match=message):
        ingest(
            make_table_delivery(
                spark, tmp_path, COMPLETE_DELIVERY_FILES | files_missing_keys
            ),
            CORE,
            str(tmp_path / "out"),
            strict=True,
        )
    assert not (tmp_path / "out").exists()


def test_as_files_supports_special_characters_in_names_and_cleans_up(spark, tmp_path):
    tables = make_delivery_tables(COMPLETE_DELIVERY_FILES)
    tables["wave_catalog"][0]["file_prefix"] = "Ç a+b%20[1]'"
    with Warehouse(
        spark, write_tables(tmp_path, **tables)
    ).delivery().as_files() as file_delivery:
        assert_rows_equal(
            load_waves(file_delivery, CORE)[Role.HOUSEHOLD_SURVEY], [(WAVE, "h", 2024)]
        )
    assert not Path(file_delivery.root.removeprefix("file:")).exists()


def test_rejects_catalog_path_outside_delivery_root():
    with pytest.raises(ValueError, match="leaves the delivery"):
        ExpectedFile(WAVE, Role.PERSON_ROSTER, "a/../../b", "p", ",").path("/delivery")
