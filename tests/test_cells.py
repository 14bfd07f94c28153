"""Tests for cell parsing and text formatting. The malformed values are synthetic."""

import pytest

from panelweave.functions import text
from panelweave.functions.sql import literal
from panelweave.operators import columns
from panelweave.presets import CORE, FULL, MISSING_TOKENS
from tests.support import assert_rows_equal


def make_cells_df(spark, cells):
    return spark.createDataFrame(
        [(cell, cell) for cell in cells], "wave string, cell string"
    )


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            "tinyint",
            {"7": 7, " +03\t": 3, "-128": -128, "0" * 30 + "1": 1},
            [
                "128",
                "2.0",
                "x",
                " ",
                "-",
                "1 1",
                "1\x00",
                "\u00a01",
                "１",
                "1Y",
                ".",
                "",
                None,
            ],
        ),
        (
            "double",
            {".5": 0.5, "2.": 2, " 1.5E3\n": 1500, "1e-400": 0, "1" + "0" * 40: 1e40},
            [
                "1e400",
                "9" * 400,
                "1,5",
                "1d",
                "0x1p3",
                "Infinity",
                "NaN",
                "e5",
                "1e",
                ".",
            ],
        ),
        ("float", {"0.5": 0.5}, ["1e39", "9" * 39]),
        (
            "string",
            {" 007 ": " 007 ", "na": "na", " .": " ."},
            ["", None, *MISSING_TOKENS],
        ),
    ],
)
def test_apply_types_casts_valid_values_and_nulls_invalid_ones(
    spark, data_type, good, bad
):
    typed_df = columns.apply_types(
        make_cells_df(spark, [*good, *bad]), {"cell": data_type}, MISSING_TOKENS
    )
    assert dict(typed_df.dtypes)["cell"] == data_type
    assert_rows_equal(typed_df, [*good.items(), *((cell, None) for cell in bad)])


def test_numeric_missing_token_becomes_null(spark):
    typed_df = columns.apply_types(
        make_cells_df(spark, ["-9", "9"]), {"cell": "tinyint"}, ["-9"]
    )
    assert_rows_equal(typed_df, [("-9", None), ("9", 9)])


def test_coerce_numeric_parses_years_leniently(spark):
    expected = {"2006": 2006, "2006.0": 2006, " 2.006e3": 2006}
    expected |= dict.fromkeys(["2006.5", "x", "40000", "1e400", "2006d"])
    assert_rows_equal(
        columns.coerce_numeric(make_cells_df(spark, expected), "cell"), expected.items()
    )


def test_format_signed_matches_python_formatting(spark):
    values = [0.125, 0.375, -1.375, 2.675, 1.115, 1234.5, -3.0]
    df = spark.createDataFrame([(value,) for value in values], "value double")
    assert_rows_equal(
        df.selectExpr(text.format_signed("value", 2)), [(f"{v:+.2f}",) for v in values]
    )


def test_sql_literal_preserves_special_characters(spark):
    special_text = 'it\'s \\n `x` "y" ${env:HOME} %_ \n'
    assert spark.range(1).selectExpr(literal(special_text)).first()[0] == special_text


def test_waves_are_unioned_by_column_name(spark):
    first_df = spark.createDataFrame([(1, "x")], "a tinyint, b string")
    second_df = spark.createDataFrame([(2.5, 3)], "c double, a tinyint")
    union_df = columns.union_waves({"06070809": first_df, "08091011": second_df})
    assert dict(union_df.dtypes) == {
        "a": "tinyint",
        "b": "string",
        "wave": "string",
        "c": "double",
    }
    assert_rows_equal(
        union_df, [(1, "x", "06070809", None), (3, None, "08091011", 2.5)]
    )


def test_full_preset_extends_core_schema():
    assert len(FULL.types) == 150
    assert all(
        FULL.types[code.upper()] == data_type for code, data_type in CORE.types.items()
    )
