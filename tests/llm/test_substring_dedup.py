"""Test substring deduplication against an in-memory reference that tracks every word n-gram."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from panelweave.llm import buckets, queries, substring_dedup
from panelweave.llm.substring_dedup import remove_repeated_passages
from panelweave.settings import overriding
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SMALL_ARROW_BATCH_CONF,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_frame_matches_table, assert_rows_equal, run_sql


def reference_substring_dedup(rows, width):
    seen, results = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words = (text or "").encode().split()
        ngrams = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(width)
        }
        results[doc_id] = (
            len(words),
            len(removed),
            [word for i, word in enumerate(words) if i not in removed],
        )
        seen.update(ngrams)
    return results


def make_overlapping_corpus(random):
    """Generate (doc_id, text) rows with overlapping, diverging, cyclic and repeated passages."""
    passages = [generate_text(random, 60).split() for _ in range(6)] + [
        ["la"] * 40,
        ["ti", "do"] * 20,
    ]

    def sample_excerpt():
        start = random.randrange(20)
        return " ".join(random.choice(passages)[start : start + random.randint(5, 45)])

    texts = [
        random.choice([" ", "\n", " x\t"]).join(
            sample_excerpt() for _ in range(random.randint(1, 5))
        )
        for _ in range(70)
    ]
    long_text = generate_text(random, 30_000)
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *texts[:5],
        long_text,
        long_text[50_000:150_000],
    ]
    return list(zip(random.sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize(("width", "key_bits"), [(13, 48), (13, 14), (3, 48), (1, 64)])
def test_removes_exactly_the_ngrams_seen_in_earlier_documents(
    spark, monkeypatch, width, key_bits
):
    monkeypatch.setattr(buckets, "RECORDS_PER_BUCKET", 10_000)
    rows = make_overlapping_corpus(Random(width))
    with overriding(spark, SMALL_ARROW_BATCH_CONF):
        deduped_rows = remove_repeated_passages(
            documents(spark, rows), width, key_bits
        ).collect()
    actual = {
        row.doc_id: (row.n_words, row.n_removed, (row.text or "").encode().split())
        for row in deduped_rows
    }
    assert len(deduped_rows) == len(rows)
    assert actual == reference_substring_dedup(rows, width)


def test_processes_all_rows_with_duplicate_ids(spark):
    random = Random(4)
    rows = [
        (random.choice([9, random.randrange(40)]), text)
        for _, text in make_overlapping_corpus(random)
    ]
    expected = [
        (
            doc_id,
            *reference_substring_dedup(
                [*(row for row in rows if row[0] < doc_id), (doc_id, text)], 13
            )[doc_id],
        )
        for doc_id, text in rows
    ]
    deduped_rows = remove_repeated_passages(documents(spark, rows)).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, (row.text or "").encode().split())
        for row in deduped_rows
    ]
    assert sorted(actual) == sorted(expected)


def test_edge_batch_resolves_hash_collisions():
    edges = substring_dedup._EdgeBatch(pa.array(["a b a b c", "b c a"]), 2)
    assert edges.first_equal(np.zeros(6, np.uint64)).tolist() == [0, 1, 0, 3, 3, 5]


def test_whitespace_and_removed_spans_with_null_and_duplicate_ids(spark):
    rows = [
        (1, "a b c  a b c"),
        (2, " x\ta b c\n\ny "),
        (3, "z\na b c\n"),
        (3, "z\na b c\n"),
        (3, "a b c d e f"),
        (None, "a b c d e f"),
        (4, "d e f"),
        (5, None),
    ]
    deduped_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), 3
    )
    assert_rows_equal(
        deduped_df.selectExpr(
            "doc_id", "text", "n_words", "n_removed", "string(removed_spans)", "`a.b`"
        ),
        [
            (1, "a b c  a b c", 6, 0, "[]", "extra"),
            (2, " x\ty ", 5, 3, "[{1, 4}]", "extra"),
            (3, "z", 4, 3, "[{1, 4}]", "extra"),
            (3, "z", 4, 3, "[{1, 4}]", "extra"),
            (3, "d e f", 6, 3, "[{0, 3}]", "extra"),
            (None, "a b c d e f", 6, 0, "[]", "extra"),
            (4, "", 3, 3, "[{0, 3}]", "extra"),
            (5, None, 0, 0, "[]", "extra"),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_report_matches_sql_without_exact_match_fallback(spark, sample, monkeypatch):
    monkeypatch.delattr(substring_dedup, "_repeats_word_for_word")
    assert_frame_matches_table(
        queries.repeated_passages(spark, sample),
        run_sql(sample, queries.REPEATED_PASSAGES_SQL),
    )
