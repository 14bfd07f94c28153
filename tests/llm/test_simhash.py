"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

from random import Random

import numpy as np
import pytest
import xxhash

from panelweave.llm import buckets, queries, simhash
from panelweave.runtime import local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    reference_component_ids,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def pairwise_within_hamming_distance(fingerprints, max_distance):
    return [
        [((a ^ b) % 2**64).bit_count() <= max_distance for b in fingerprints]
        for a in fingerprints
    ]


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 5])
def test_connected_components_match_brute_force(spark, monkeypatch, distance):
    monkeypatch.setattr(buckets, "RECORDS_PER_BUCKET", 100_000)
    random = Random(distance)
    fingerprints = set()
    for _ in range(40 if distance == 5 else 200):
        value = random.getrandbits(64)
        for n_flips in (0, distance, distance + 1, random.randint(0, distance)):
            value ^= sum(1 << bit for bit in random.sample(range(64), n_flips))
            fingerprints.add(to_signed_int64(value))
    fingerprints = sorted(fingerprints)
    edges = simhash.link_fingerprints(
        local_table(spark, zip(fingerprints), "fingerprint long"), distance
    ).collect()

    actual = np.zeros((len(fingerprints),) * 2, bool)
    for a, b in edges:
        actual[fingerprints.index(a), fingerprints.index(b)] = True
    expected = np.array(pairwise_within_hamming_distance(fingerprints, distance))
    assert expected[actual].all()
    assert reference_component_ids(
        fingerprints, actual | actual.T
    ) == reference_component_ids(fingerprints, expected)


def test_simhash_report_handles_near_duplicates_and_edge_cases(spark, tmp_path):
    random = Random(1)
    base_text = generate_text(random, 400)
    texts = [*EDGE_CASE_TEXTS, "a b c d", "A b C d", generate_text(random, 40_000)]
    texts += [f"{base_text} {generate_text(random, n)}" for n in range(30)]
    ids = random.sample(range(-50, 50), len(texts))
    with_conflicting_columns(documents(spark, zip(ids, texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    fingerprints = list(map(fingerprint, texts))
    component_ids = reference_component_ids(
        ids, pairwise_within_hamming_distance(fingerprints, 3)
    )
    assert 5 < len(set(component_ids)) < len(set(fingerprints))
    assert_rows_equal(
        queries.simhash_groups(spark, tmp_path),
        zip(ids, map("{:016x}".format, fingerprints), component_ids),
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (None, "a b c"),
        (7, "A B C"),
        (5, "d e f"),
        (None, "g h i"),
    ]
    rows += [(9, None), (8, "")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(5, "a b c"), (5, "d e f"), (None, "g h i"), (8, "")],
    )
    groups_df = simhash.find_near_duplicate_groups(docs_df).select(
        "doc_id", "component_id"
    )
    assert_rows_equal(
        groups_df,
        [(5, 5), (5, 5), (None, 5), (7, 5), (5, 5), (None, None), (9, 8), (8, 8)],
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()
