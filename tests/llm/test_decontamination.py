"""Test benchmark matching against hand-computed results and reference SQL. The benchmark items are synthetic."""

from random import Random

import pytest

from panelweave.llm import decontamination, queries
from panelweave.llm.decontamination import AUTOMATON_BYTES, mark_contamination
from panelweave.runtime import local_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_frame_matches_table, assert_rows_equal, run_sql

LONG_BENCHMARK_ITEM = " ".join(f"w{number}" for number in range(15))
BENCHMARK_ITEMS = [
    (10, LONG_BENCHMARK_ITEM),
    (9, "Où est-ce?"),
    (9, "Où est-ce?"),
    (9, "ici"),
    (2, "est ce"),
    (None, "nameless"),
]
BENCHMARK_ITEMS += [(3, None), (4, " ... ")]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        local_table(spark, items, "item_id long, text string")
    )


@pytest.mark.parametrize("automaton_bytes", [AUTOMATON_BYTES, 70])
def test_hit_spans_use_original_text_offsets(spark, automaton_bytes):
    ngram_suffix = LONG_BENCHMARK_ITEM.upper().replace(" ", " ,\n").partition("W2")[2]
    rows = [
        (1, "😀 é: où EST\t\tce! Ici?"),
        (2, f"x W2{ngram_suffix} y ici"),
        (3, " ".join(LONG_BENCHMARK_ITEM.split()[:12]) + " w12x voici OÙ"),
        (None, "a nameless one"),
        (5, "ici" + " x" * 19),
        (5, "ici" + " x" * 20),
        (6, "x " * 300_000 + "ici"),
        (7, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    marked_df = mark_contamination(
        docs_df, benchmark(spark), automaton_bytes=automaton_bytes
    )
    matched_text_expr = "transform(hit_spans, span -> substring(text, span.start + 1, span.stop - span.start))"
    assert_rows_equal(
        marked_df.selectExpr(
            "doc_id", "n_words", "n_hit", matched_text_expr, "item_ids", "contaminated"
        ),
        [
            (1, 6, 4, ["où EST\t\tce! Ici"], ["2", "9"], True),
            (2, 16, 14, [f"W2{ngram_suffix}", "ici"], ["10", "9"], True),
            (3, 15, 0, [], [], False),
            (None, 3, 1, ["nameless"], [], True),
            (5, 20, 1, ["ici"], ["9"], True),
            (5, 21, 1, ["ici"], ["9"], False),
            (6, 300_001, 1, ["ici"], ["9"], False),
            (7, 0, 0, [], [], False),
        ],
    )


def brute_force_ngram_matches(text, items, width):
    words = text.split()
    matched_positions = set()
    item_ids = set()
    for item_id, item in items:
        ngram_size = min(width, len(item.split()))
        for start in range(len(words) - ngram_size + 1):
            if f" {' '.join(words[start : start + ngram_size])} " in f" {item} ":
                matched_positions.update(range(start, start + ngram_size))
                item_ids.add(str(item_id))
    return len(matched_positions), sorted(item_ids)


@pytest.mark.parametrize(
    ("width", "automaton_bytes"),
    [(13, AUTOMATON_BYTES), (13, 1000), (8, 1000), (1, 1000)],
)
def test_anchor_search_matches_brute_force(spark, monkeypatch, width, automaton_bytes):
    monkeypatch.setattr(decontamination, "_STRETCH_WINDOWS", 10)
    random = Random(width)

    def generate_words(n_words):
        return " ".join(random.choices("abc", k=n_words))

    shared_prefix = generate_words(15)
    items = list(
        enumerate(
            [
                *map(generate_words, (6, 7, 12, 13, 14, 20, 45)),
                *(f"{shared_prefix} {generate_words(9)}" for _ in range(3)),
            ]
        )
    )
    excerpts = [
        " ".join(item.split()[start : start + length])
        for _, item in items
        for start in range(len(item.split()))
        for length in (width - 1, width, width + 4)
    ]
    rows = [
        (i, f"{generate_words(i % 3)} {excerpt} {generate_words(i % 4)}")
        for i, excerpt in enumerate(excerpts)
    ]
    marked_df = mark_contamination(
        documents(spark, rows),
        benchmark(spark, items),
        width,
        automaton_bytes=automaton_bytes,
    )
    assert marked_df.columns[:2] == ["doc_id", "text"]
    assert_rows_equal(
        marked_df.select("doc_id", "n_hit", "item_ids"),
        [
            (doc_id, *brute_force_ngram_matches(text, items, width))
            for doc_id, text in rows
        ],
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert mark_contamination(documents(spark, []), benchmark(spark)).isEmpty()
    marked_df = mark_contamination(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), benchmark(spark, [])
    )
    assert_rows_equal(
        marked_df.select("n_hit", "contaminated"), [(0, False)] * len(EDGE_CASE_TEXTS)
    )


def test_contamination_report_matches_sql(spark, sample, tmp_path):
    documents(spark, enumerate([*EDGE_CASE_TEXTS, LONG_BENCHMARK_ITEM])).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    benchmark(spark, [*BENCHMARK_ITEMS, *enumerate(EDGE_CASE_TEXTS, 20)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    for data_dir in (sample, str(tmp_path)):
        expected = run_sql(data_dir, queries.BENCHMARK_CONTAMINATION_SQL)
        assert any(expected["contaminated"].to_pylist())
        assert_frame_matches_table(
            queries.benchmark_contamination(spark, data_dir), expected
        )
