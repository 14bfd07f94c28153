"""Tests for variable names, descriptions and value labels from manually edited codebook sheets."""

import json

import pandas as pd
import pytest

from panelweave.operators import codebook
from panelweave.queries.codebooks import harmonise_value_codes
from panelweave.sources.sheets import scan_codebook
from tests.support import assert_rows_equal
from tests.tables import parse_rows, write_tables


def make_variable_sheet(spark, *rows):
    string_columns = (
        "variable_name",
        "variable_code",
        "variable_label",
        "topic",
        "value_labels",
    )
    schema = ", ".join(["row_no long", *(f"{name} string" for name in string_columns)])
    return spark.createDataFrame(
        [(row_number, *row) for row_number, row in enumerate(rows)], schema
    )


def make_rename_map(spark, *pairs):
    rows = [(row_number, *pair) for row_number, pair in enumerate(pairs)]
    sheet_df = spark.createDataFrame(
        rows, "row_no long, variable_code string, variable_name string"
    )
    return codebook.codebook_rename_map(sheet_df)


def test_parses_value_labels(spark):
    expected = {
        "1 = Yes | 2 = No": {"1": "Yes", "2": "No"},
        "01 = a=b | x = c | 3": {"1": "a=b"},
        "1 = old | 01 = new": {"1": "new"},
        "-1 = Çok | 2 = | -0 = none": {"-1": "Çok", "2": "", "0": "none"},
        "1-5 = scale": None,
        "continuous": None,
    }
    sheet_df = make_variable_sheet(
        spark, *((text, None, None, None, text) for text in expected)
    )
    parsed_df = codebook.variable_dictionary(sheet_df).select(
        "variable_name", "value_labels"
    )
    assert dict(parsed_df.collect()) == expected


def test_renaming_is_simultaneous_case_sensitive_and_uses_first_mapping(spark):
    rename_map = make_rename_map(
        spark, ("a", "b"), ("b", "c"), ("a", "late"), ("D", "upper"), ("e", " ")
    )
    df = spark.createDataFrame([(1, 2, 3, 4)], ["a", "b", "d", "e"])
    assert codebook.rename_from_codebook(df, rename_map).columns == ["b", "c", "d", "e"]


def test_renaming_raises_on_column_name_collision(spark):
    df = spark.createDataFrame([(1, 2)], ["a", "b"])
    with pytest.raises(ValueError, match="same name"):
        codebook.rename_from_codebook(df, make_rename_map(spark, ("a", "B")))


def test_column_metadata_matches_by_name_then_by_last_added_name_for_code(spark):
    sheet_df = make_variable_sheet(
        spark,
        ("age", "fk070", "first", "People", None),
        ("state", "hk110", "older name", None, None),
        ("outcome", "hk110", "Sonuç", None, "1 = Var"),
        ("\tage ", "fk070", "second", " ", None),
        ("state", "hk110", "older name, edited", None, None),
        ("other", "age", "matches by code only", None, None),
    )
    df = spark.createDataFrame([(1, 2, 3)], ["age", "hk110", "unknown"])
    schema = codebook.annotate_columns(
        df, codebook.variable_dictionary(sheet_df)
    ).schema
    assert json.loads(schema["age"].metadata["codebook"]) == {
        "label": "second",
        "source_code": "fk070",
    }
    assert schema["hk110"].metadata == {
        "codebook": '{"label":"Sonuç","source_code":"hk110","value_labels":{"1":"Var"}}'
    }
    assert schema["unknown"].metadata == {}


def test_workbook_sheets_are_read_in_row_order(spark, tmp_path, monkeypatch):
    # The workbook parser is an optional dependency, so stub its output with synthetic sheets.
    shared_columns = {
        "Variable code": ["FK090", float("nan"), "FK090"],
        "Variable name": ["sex", "Title", "gender"],
    }
    sheets = {
        "Value labels by wave": pd.DataFrame({**shared_columns, 2024: ["a", "b", "c"]}),
        "Variable labels by wave": pd.DataFrame(
            {**shared_columns, "Topic": ["People", None, None]}
        ),
    }
    monkeypatch.setattr(
        pd, "read_excel", lambda content, sheet_name, dtype: sheets[sheet_name]
    )
    (tmp_path / "book.xlsx").touch()
    workbook = scan_codebook(spark, str(tmp_path / "book.xlsx"))
    assert_rows_equal(
        codebook.codebook_rename_map(workbook.values), [("FK090", "sex", 1, True)]
    )
    assert_rows_equal(
        workbook.variables.select("row_no", "topic"),
        [(1, "People"), (2, None), (3, None)],
    )


def test_both_surveys_are_written_with_latest_value_codes(spark, tmp_path):
    old_wave = "06070809"
    header = "variable_code,value_code,value_label"
    tables_dir = write_tables(
        tmp_path / "tables",
        codebook_values=[
            *parse_rows(
                header,
                "fb100,1,Married",
                "fb100,2,Single",
                "fb100,3,Engaged",
                wave=old_wave,
            ),
            *parse_rows(header, "fb100,1, single", "fb100,2,MARRIED"),
        ],
        person_survey=[
            *parse_rows(
                "fkimlik,fb100,fe030", "a,1,1", "b,2,2", "c,3,3", wave=old_wave
            ),
            *parse_rows("fkimlik,fb100,fe030", "d,1,4"),
            *parse_rows("fkimlik,fb100,fe030", "e,1,5", wave="10111213"),
        ],
        household_survey=parse_rows("hkimlik,hh010", "h,4"),
    )
    harmonise_value_codes(spark, tables_dir, output=str(tmp_path))
    person_df = spark.read.parquet(str(tmp_path / "person_survey.parquet"))
    assert_rows_equal(
        person_df.select("individual_id", "fb100", "fe030"),
        [("a", 2, 1), ("b", 1, 2), ("c", None, 3), ("d", 1, 4), ("e", None, 5)],
    )
    assert (
        spark.read.parquet(str(tmp_path / "household_survey.parquet")).first().hh010
        == 4
    )
