"""Compare table versions, independent of row order and file layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelweave.functions.sql import parse_exprs, identifier, literal
from panelweave.operators.columns import (
    order_id_columns_first,
    union_by_name,
    variables,
)
from panelweave.operators.joins import null_safe_join

# Floating-point columns are excluded so that any tool can reproduce a fingerprint.
FINGERPRINT_COLUMNS = (
    "individual_id",
    "household_id",
    "survey_year",
    "max_panel_length",
    "is_duplicate",
    "age",
    "sex",
    "urban_rural",
    "household_state",
)
_HEX_DIGITS = 15


def panel_fingerprint(
    panel: DataFrame, columns: Sequence[str] = FINGERPRINT_COLUMNS
) -> DataFrame:
    """Return, per wave, the row count and the sum of the first 60 bits of each row's SHA-256, modulo 2^60."""
    string_exprs = ", ".join(
        f"coalesce(string({identifier(name)}), '')" for name in columns
    )
    digest_expr = f"sha2(concat_ws('|', {string_exprs}), 256)"
    numeric_hash = f"CAST(bigint(conv(left({digest_expr}, {_HEX_DIGITS}), 16, 10)) AS decimal(28, 0))"
    return panel.groupBy("wave").agg(
        *parse_exprs(
            "count(*) AS n_rows",
            f"bigint(sum({numeric_hash}) % {16**_HEX_DIGITS}) AS fingerprint",
        )
    )


def bag_digest(rows: DataFrame) -> DataFrame:
    """Return one row with a ``digest`` of the table's schema and data, ignoring row and column order."""
    columns = sorted(rows.columns)
    hash_args = ", ".join(
        f"{name}, {name} IS NULL" for name in map(identifier, columns)
    )
    hash_sum = f"sum(CAST(xxhash64({hash_args}) AS decimal(28, 0)))"
    schema = literal(str(sorted(rows.dtypes)))
    return rows.selectExpr(
        f"sha2(concat_ws(' ', {schema}, count(*), {hash_sum}), 256) AS digest"
    )


def find_changed_keys(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return keys whose row multisets differ in any column. Missing columns are treated as null.

    Only the key and a 64-bit hash of each row are shuffled. Signed hashes of equal multisets sum to zero.
    """
    value_cols = [
        name
        for name in dict.fromkeys([*before.columns, *after.columns])
        if name not in key
    ]

    def hash_rows(rows: DataFrame, sign: int) -> DataFrame:
        present_cols = set(rows.columns)
        value_exprs = (
            identifier(name) if name in present_cols else "NULL" for name in value_cols
        )
        hash_args = "".join(f", {expr}, {expr} IS NULL" for expr in value_exprs)
        return rows.selectExpr(
            *key, f"xxhash64(0{hash_args}) AS digest", f"{sign} AS sign"
        )

    # Sum the high and low 32 bits separately to avoid overflow on duplicate keys.
    delta_exprs = parse_exprs(
        "sum(sign) AS surplus",
        "sum(sign * shiftright(digest, 32)) AS high",
        f"sum(sign * (digest & {2**32 - 1})) AS low",
    )
    deltas = (
        hash_rows(before, -1).union(hash_rows(after, 1)).groupBy(*key).agg(*delta_exprs)
    )
    return deltas.where("surplus != 0 OR high != 0 OR low != 0").select(*key)


def changed_columns(before: DataFrame, after: DataFrame, n_keys: int) -> DataFrame:
    """Return each ``variable_code`` whose set of values, including null, differs for a key in both versions.

    The first ``n_keys`` columns form the key. The rest are matched by name, with missing columns
    treated as null. Only keys whose row hashes differ are compared cell by cell.
    """
    value_cols = list(
        dict.fromkeys([*before.columns[n_keys:], *after.columns[n_keys:]])
    )

    def hash_cells(rows: DataFrame, side_bit: int) -> DataFrame:
        key = ", ".join(f"string({identifier(name)})" for name in rows.columns[:n_keys])
        present_cols = set(rows.columns)
        hashes = ", ".join(
            f"xxhash64({identifier(name) if name in present_cols else 'NULL'})"
            for name in value_cols
        )
        return rows.selectExpr(
            f"to_json(array({key})) AS key",
            f"array({hashes}) AS cells",
            f"{side_bit} AS sides",
        )

    side_mask = parse_exprs("bit_or(sides) AS sides")
    hashed_df = hash_cells(before, 1).union(hash_cells(after, 2))
    row_hashes = hashed_df.groupBy(*parse_exprs("key", "xxhash64(cells)")).agg(
        *side_mask
    )
    changed_keys = (
        row_hashes.groupBy("key")
        .agg(*side_mask, *parse_exprs("min(sides) AS least"))
        .where("sides = 3 AND least < 3")
    )
    return (
        null_safe_join(hashed_df, changed_keys.select("key"), ["key"], "left_semi")
        .selectExpr("key", "sides", "posexplode(cells) AS (position, cell)")
        .groupBy("key", "position", "cell")
        .agg(*side_mask)
        .where("sides < 3")
        .selectExpr(
            f"array({', '.join(map(literal, value_cols))})[position] AS variable_code"
        )
        .distinct()
    )


def diff_versions(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys whose row multisets differ, as ``added``, ``removed`` or ``changed``. Nulls compare equal.

    Identical rows from both versions are grouped and counted, so a key's rows are never joined or collected.
    """
    union_df = union_by_name(
        [
            before.selectExpr("*", "false AS is_after"),
            after.selectExpr("*", "true AS is_after"),
        ]
    )
    return (
        union_df.groupBy(*map(identifier, before.columns))
        .agg(
            *parse_exprs(
                "count_if(NOT is_after) AS old_copies",
                "count_if(is_after) AS new_copies",
            )
        )
        .groupBy(*key)
        .agg(
            *parse_exprs(
                "sum(old_copies) AS n_before",
                "sum(new_copies) AS n_after",
                "bool_or(old_copies != new_copies) AS differs",
            )
        )
        .where("differs")
        .selectExpr(
            *key,
            """CASE WHEN n_before = 0 THEN 'added' WHEN n_after = 0 THEN 'removed'
                    ELSE 'changed' END AS change""",
            "n_before",
            "n_after",
        )
    )


def count_cell_changes(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Count the cell changes :func:`upsert` would make to matched rows, per wave and existing variable.

    A cell is ``changed`` from one value to another, ``filled`` from null or ``blanked`` to null.
    """
    codes = [code for code in variables(existing) if code not in key]
    stack_args = ", ".join(
        f"""{literal(code)}, CASE WHEN old.{name} <=> new.{name} THEN 'same'
            WHEN old.{name} IS NULL THEN 'filled' WHEN new.{name} IS NULL THEN 'blanked'
            ELSE 'changed' END"""
        for code, name in zip(codes, map(identifier, codes), strict=True)
    )
    count_exprs = (
        f"count_if(outcome = '{outcome}') AS n_{outcome}"
        for outcome in ("changed", "filled", "blanked")
    )
    return (
        _join_old_and_new(existing, incoming, key, "inner")
        .selectExpr(
            "wave", f"stack({len(codes)}, {stack_args}) AS (variable_code, outcome)"
        )
        .groupBy("wave", "variable_code")
        .agg(*parse_exprs("count(*) AS n_compared", *count_exprs))
    )


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Overwrite matched rows with incoming rows, including their nulls, and insert rows with new keys.

    Both inputs must have one row per key, and either may have columns the other lacks. ``action`` is
    ``inserted``, ``kept``, ``updated`` if any of ``compare_cols`` changed, or ``unchanged``.
    """
    unchanged_expr = " AND ".join(
        f"old.{name} <=> new.{name}" for name in map(identifier, compare_cols)
    )
    return (
        _join_old_and_new(existing, incoming, key, "full")
        .selectExpr(
            *key,
            "coalesce(new, old) AS merged",
            f"""CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept'
                     WHEN {unchanged_expr} THEN 'unchanged' ELSE 'updated' END AS action""",
        )
        .select(*key, "merged.*", "action")
    )


def _join_old_and_new(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on ``key``, packing each side's values into ``old`` and ``new`` structs with the same schema."""
    old_df = union_by_name([existing, incoming.limit(0)])
    new_df = union_by_name([existing.limit(0), incoming])
    fields = ", ".join(identifier(name) for name in old_df.columns if name not in key)
    old_structs = old_df.selectExpr(*key, f"struct({fields}) AS old")
    return old_structs.join(
        new_df.selectExpr(*key, f"struct({fields}) AS new"),
        order_id_columns_first(key),
        how,
    )
