"""Test forward-backward against an enumeration of all label sequences, and evaluate the CRF on held-out text."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from panelweave.llm import queries
from panelweave.llm.crf import CHAIN_WORDS, forward_backward, text_marginals
from panelweave.llm.language_id import (
    identify_languages,
    label_words,
    train_language_crf,
)
from panelweave.runtime import local_table
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        local_table(spark, rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def field(spark):
    random = Random(1)
    rows = [
        (language, generate_text(random, 80, language))
        for language in SYLLABLES
        for _ in range(20)
    ]
    return train_language_crf(
        make_labelled_df(
            spark, [*rows, *rows[:5], (None, "x"), ("dd", None), ("ee", "12 !")]
        )
    )


def test_forward_backward_matches_brute_force():
    random = np.random.default_rng(0)
    lengths = np.array([2, 5, 1, 4])
    potentials = random.random((3, lengths.sum()))
    transitions = random.normal(size=(3, 3))
    marginals = np.zeros_like(potentials)
    transition_counts = np.zeros_like(transitions)
    for word_indices in np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1]):
        paths = list(product(range(3), repeat=len(word_indices)))
        transition_weights = np.exp(
            [sum(transitions[step] for step in pairwise(path)) for path in paths]
        )
        path_weights = transition_weights * [
            potentials[path, word_indices].prod() for path in paths
        ]
        for path, probability in zip(paths, path_weights / np.sum(path_weights)):
            marginals[path, word_indices] += probability
            for step in pairwise(path):
                transition_counts[step] += probability
    for actual, expected in zip(
        forward_backward(potentials, lengths, transitions),
        (marginals, transition_counts),
    ):
        assert np.allclose(actual, expected)


def test_labels_each_word_in_code_switched_text(spark, field):
    random = Random(2)
    true_labels = [
        language
        for language in random.choices(list(SYLLABLES), k=120)
        for _ in range(6)
    ]
    text = " ".join(generate_text(random, 1, language) for language in true_labels)
    mixed_row, null_row = label_words(
        documents(spark, [(1, text + " 42"), (2, None)]), field
    ).collect()
    assert [word.word for word in mixed_row.word_languages] == text.split()
    assert (
        np.mean(
            [
                word.lang == language
                for word, language in zip(mixed_row.word_languages, true_labels)
            ]
        )
        > 0.99
    )
    assert null_row.word_languages == []


def test_learned_transitions_label_unknown_words_from_context(spark, field):
    rows = [(1, "kalo minu qq tako"), (2, "schütz beröng qq pfeit")]
    assert [
        row.word_languages[2].lang
        for row in label_words(documents(spark, rows), field).collect()
    ] == ["aa", "bb"]


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, field):
    random = Random(3)
    long_mixed_text = (
        generate_text(random, 20_000, "aa") + " " + generate_text(random, 60_000, "cc")
    )
    rows = [
        (1, long_mixed_text),
        (None, "SCHÜTZ!! BERÖNG!!"),
        (2, None),
        (2, None),
        (3, ""),
        (4, "12 ?! 😀"),
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, rows, partitions=6)), field
    )
    undetermined = [(doc_id, "und", 0.0) for doc_id in (2, 2, 3, 4)]
    assert field.languages == ["aa", "bb", "cc"]
    assert_rows_equal(
        predictions_df.selectExpr("doc_id", "lang_pred", "round(score, 2)"),
        [(1, "cc", 0.75), (None, "bb", 1.0), *undetermined],
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([("aa", "ka")], ("aa", 1.0))]
)
def test_trains_on_empty_or_single_row_input(spark, rows, expected):
    model = train_language_crf(make_labelled_df(spark, rows))
    predictions_df = identify_languages(documents(spark, [(1, "some text")]), model)
    assert_rows_equal(predictions_df.select("lang_pred", "score"), [expected])
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_classifies_held_out_documents_without_label_leakage(spark, sample, tmp_path):
    docs_df = queries.read_table(spark, sample, "documents")
    report_df = queries.document_languages(spark, sample)
    eval_df = report_df.join(docs_df, "doc_id")
    assert (
        eval_df.where("held_out").selectExpr("avg(int(lang = lang_pred))").first()[0]
        > 0.97
    )

    mislabelled_df = eval_df.selectExpr(
        "doc_id", "text", "if(held_out, 'xx', lang) AS lang"
    ).repartition(3)
    mislabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(
        queries.document_languages(spark, str(tmp_path)), report_df.collect()
    )


@pytest.mark.parametrize("stickiness", [1, 12])
def test_chunked_marginals_match_full_sequence_marginals(stickiness):
    random = np.random.default_rng(stickiness)
    word_counts = np.array([0, 1, CHAIN_WORDS, CHAIN_WORDS + 1, 0, 7 * CHAIN_WORDS + 3])
    potentials = random.uniform(0.9, 1, (3, word_counts.sum()))
    transitions = random.normal(size=(3, 3)) + stickiness * np.eye(3)
    expected, _ = forward_backward(potentials, word_counts, transitions)
    assert text_marginals(potentials, word_counts, transitions) == pytest.approx(
        expected, abs=1e-9
    )
