"""Check the panel's logical key for out-of-range years, nulls and duplicates.

``key_counts`` is always the output of :func:`panelweave.operators.people.key_counts`. Nulls compare
equal throughout, so two household-only rows in the same wave and year are duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelweave.functions.sql import parse_exprs
from panelweave.functions.text import sampling_digest
from panelweave.functions.waves import FIRST_YEAR, IN_LABEL_YEARS, LAST_YEAR
from panelweave.operators.columns import melt, union_by_name
from panelweave.operators.joins import null_safe_join, split_by_bloom_filter
from panelweave.spec import PANEL_KEY

EXAMPLE_COUNT = 30
EXAMPLE_SEED = 42


def with_wave_year_range(df: DataFrame) -> DataFrame:
    """Add ``first_year`` and ``last_year`` from each row's wave label."""
    return df.selectExpr(
        "*", f"{FIRST_YEAR} AS first_year", f"{LAST_YEAR} AS last_year"
    )


def out_of_range_counts(key_counts: DataFrame) -> DataFrame:
    """Count rows outside the label's year range for each wave that has any. Null years are ignored."""
    out_of_range = key_counts.where(f"NOT {IN_LABEL_YEARS}").groupBy("wave")
    counts = with_wave_year_range(
        out_of_range.agg(*parse_exprs("sum(n_rows) AS n_outside"))
    )
    return counts.select("wave", "first_year", "last_year", "n_outside")


def null_profile(
    key_counts: DataFrame, columns: Sequence[str] = PANEL_KEY
) -> DataFrame:
    """Return one row per key column with the number of panel rows in which it is null."""
    null_counts = key_counts.selectExpr(
        *(
            f"coalesce(sum(n_rows) FILTER (WHERE {name} IS NULL), 0) AS {name}"
            for name in columns
        )
    )
    return melt(null_counts, [], columns, "n_null").selectExpr(
        "variable_code AS column_name",
        "n_null",
        "IF(n_null = 0, 'PASSED', 'FLAG') AS status",
    )


def duplicate_keys(key_counts: DataFrame) -> DataFrame:
    """Return the keys that occur more than once, each with its likely cause."""
    return key_counts.where("n_rows > 1").selectExpr(
        "*",
        """CASE WHEN individual_id IS NULL THEN 'no_person'
                WHEN n_households > 1 THEN 'several_households'
                ELSE 'repeated_record' END AS cause""",
    )


def duplicate_summary(key_counts: DataFrame) -> DataFrame:
    """Return one row counting duplicate rows, duplicate keys, affected people and all rows of those people."""
    people = key_counts.groupBy("individual_id").agg(
        *parse_exprs(
            "sum(n_rows) FILTER (WHERE n_rows > 1) AS duplicated_rows",
            "count_if(n_rows > 1) AS duplicated_keys",
            "sum(n_rows) AS all_rows",
        )
    )
    return people.where("duplicated_keys > 0").selectExpr(
        "coalesce(sum(duplicated_rows), 0) AS n_rows",
        "coalesce(sum(duplicated_keys), 0) AS n_keys",
        "count(individual_id) AS n_people",
        "coalesce(sum(all_rows), 0) AS n_flagged_rows",
    )


def sample_duplicate_ids(
    key_counts: DataFrame, size: int = EXAMPLE_COUNT, seed: int = EXAMPLE_SEED
) -> DataFrame:
    """Deterministically sample up to ``size`` people with duplicates, each with their smallest duplicate key."""
    other_key_cols = [name for name in PANEL_KEY if name != "individual_id"]
    nulls_last_fields = ", ".join(f"{name} IS NULL, {name}" for name in other_key_cols)
    return (
        duplicate_keys(key_counts)
        .groupBy("individual_id")
        .agg(*parse_exprs(f"min(struct({nulls_last_fields})) AS smallest"))
        .orderBy(*parse_exprs(sampling_digest("individual_id", seed), "individual_id"))
        .limit(size)
        .selectExpr(*(f"smallest.{name}" for name in other_key_cols), "individual_id")
    )


def duplicate_examples(
    key_counts: DataFrame, size: int = EXAMPLE_COUNT, seed: int = EXAMPLE_SEED
) -> DataFrame:
    """Return the :func:`sample_duplicate_ids` sample, numbered in key order for display."""
    order_by = ", ".join(f"{name} NULLS LAST" for name in PANEL_KEY)
    sample = sample_duplicate_ids(key_counts, size, seed)
    return sample.selectExpr(
        f"row_number() OVER (ORDER BY {order_by}) AS example_no", *PANEL_KEY
    )


def filter_by_person_ids(rows: DataFrame, people: DataFrame) -> DataFrame:
    """Keep the rows whose ``individual_id`` is in ``people``. A null ID matches rows with no person."""
    return null_safe_join(
        rows, people.select("individual_id"), ["individual_id"], "left_semi"
    )


def flag_duplicate_rows(rows: DataFrame, key: Sequence[str] = PANEL_KEY) -> DataFrame:
    """Add ``key_repeats``, true for every row with a duplicate key, including the first occurrence."""
    repeated_keys = rows.groupBy(*key).count().where("count > 1").select(*key)
    return _flag_matching_rows(rows, repeated_keys, "key_repeats")


def flag_duplicate_ids(rows: DataFrame, duplicated: DataFrame) -> DataFrame:
    """Set ``is_duplicate`` on every row, across all waves, of the people in ``duplicated``."""
    people = duplicated.select("individual_id").distinct()
    return _flag_matching_rows(rows.drop("is_duplicate"), people, "is_duplicate")


def reflag_duplicate_ids(rows: DataFrame, duplicated: DataFrame) -> DataFrame:
    """Apply :func:`flag_duplicate_ids` to stored rows, using a Bloom filter to avoid shuffling most non-matches."""
    candidates, unmatched = split_by_bloom_filter(
        rows, duplicated.select("individual_id")
    )
    flagged = flag_duplicate_ids(candidates, duplicated.hint("merge"))
    return union_by_name([flagged, unmatched.withColumn("is_duplicate", F.lit(False))])


def _flag_matching_rows(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    joined = null_safe_join(
        rows, keys.withColumn(flag_col, F.lit(True)), keys.columns, "left"
    )
    return joined.withColumn(flag_col, F.expr(f"{flag_col} IS NOT NULL"))
