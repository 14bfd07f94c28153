"""Test the pipeline on a corpus with a targeted case for each stage. The benchmark item is synthetic."""

from random import Random

import pytest

import corpus_pipeline
from panelweave.runtime import local_table
from panelweave.sources.storage import store_table
from tests.llm.corpus import (
    SYLLABLES,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(Random(0), 30)


@pytest.fixture
def folder(spark, tmp_path):
    local_table(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, folder):
    random = Random(1)
    clean_rows = [
        (n, generate_text(random, 300, language), language)
        for n, language in enumerate(list(SYLLABLES) * 6)
    ]
    clean_rows += [
        (20, generate_text(random, 30_000), None),
        (None, generate_text(random, 50), None),
    ]
    unique_text = generate_text(random, 200)
    dirty_rows = [
        (30, None, "aa"),
        (31, "12 34", "aa"),
        (
            32,
            " ".join(generate_text(random, 40, language) for language in SYLLABLES),
            None,
        ),
        clean_rows[1],
        (33, clean_rows[0][1].upper(), "aa"),
        (34, unique_text + " " + " ".join(clean_rows[3][1].split()[:60]), "aa"),
        (35, " ".join(clean_rows[6][1].split()[:60]), "aa"),
        (36, generate_text(random, 100) + " " + BENCHMARK_ITEM, "aa"),
    ]
    rows = [(*row, None, None) for row in clean_rows + dirty_rows]
    with_conflicting_columns(local_table(spark, rows, SCHEMA)).write.parquet(
        f"{folder}/documents.parquet"
    )
    expected_tokens = [
        (doc_id, reference_token_ids(text))
        for doc_id, text, *_ in [*clean_rows, (34, unique_text)]
    ]
    assert_rows_equal(
        corpus_pipeline.run(spark, folder),
        [(doc_id, len(ids), ids) for doc_id, ids in expected_tokens],
    )


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("language_id", [1, 1, 4, None]),
        ("simhash_near_dedup", [1, 2, 4, None]),
        ("substring_dedup", [1, 1, 2, 3, 4, None, None]),
        ("benchmark_decontamination", [1, 1, 2, 3, 4, None, None]),
        ("bpe_encoding", [1, 1, 2, 3, 4, None, None]),
    ],
)
def test_stage_handles_nulls_duplicates_and_extra_columns(
    spark, folder, name, kept_ids
):
    random = Random(2)
    text = generate_text(random, 20)
    suffix = generate_text(random, 60)
    rows = [(1, text, "aa", "s", 0)] * 2 + [
        (2, "", "aa", None, 0),
        (3, None, None, "s", None),
        (None,) * 5,
    ]
    rows += [
        (4, f"{text} {suffix}", None, None, None),
        (None, "kalo minu", None, None, None),
    ]
    docs_df = with_conflicting_columns(local_table(spark, rows, SCHEMA)).coalesce(2)
    result_df = store_table(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder), f"{folder}/result"
    )
    assert_rows_equal(result_df.select("doc_id"), zip(kept_ids))
    if name != "bpe_encoding":
        assert result_df.dtypes == docs_df.dtypes[:5]
    if name == "substring_dedup":
        assert_rows_equal(
            result_df.where("doc_id = 4").select("text", "n_chars"),
            [(suffix, len(suffix))],
        )


def test_language_filter_without_labels_keeps_texts_containing_letters(spark, folder):
    docs_df = local_table(
        spark, [(1, "word", None, None, 4), (2, "42", None, None, 2)], SCHEMA
    )
    assert_rows_equal(
        corpus_pipeline.keep_identified_languages(spark, docs_df, folder).select(
            "doc_id"
        ),
        [(1,)],
    )


def test_empty_corpus_returns_no_rows(spark, folder):
    local_table(spark, [], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
