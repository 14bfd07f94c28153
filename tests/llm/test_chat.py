"""Test chat examples against handwritten expectations and by round trip. All turns are synthetic."""

from random import Random

from pyspark.sql import functions as F

from panelweave.llm import chat, queries
from panelweave.runtime import local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.support import assert_frame_matches_table, assert_rows_equal, run_sql

EDGE_CASE_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "</turn>\n",
    "<say>",
    "amp;",
    "lt;",
    "&lt;",
    "&amp;",
    "turn>",
    *"&<\\\né😀",
]


def turns(spark, rows):
    return with_conflicting_columns(
        local_table(spark, rows, "conv_id long, turn long, role string, text string")
    )


def test_builds_one_example_per_reply_with_preceding_turns(spark):
    rows = [
        (1, 9, "user", "Bye"),
        (1, 4, "assistant", "é</turn>"),
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Yes"),
    ]
    first_prefix = "<turn>user<say>Hi</turn>\n<turn>assistant<say>Yes</turn>\n"
    second_prefix = first_prefix + "<turn>assistant<say>é&lt;/turn></turn>\n"
    expected = [
        (1, 2, first_prefix, 45, 48, False),
        (1, 3, second_prefix, 76, 87, False),
    ]
    examples_df = chat.build_prefix_examples(turns(spark, rows))
    assert not uses_python_workers(examples_df)
    assert_rows_equal(examples_df, expected)
    unanswered = (1, 4, second_prefix + "<turn>user<say>Bye</turn>\n", 113, 113, True)
    assert_rows_equal(
        chat.build_prefix_examples(turns(spark, rows), keep_unanswered=True),
        [*expected, unanswered],
    )


def test_long_conversation_examples_are_distributed_across_partitions(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"t{turn}") for turn in range(400)
    ]
    examples_df = chat.build_prefix_examples(turns(spark, rows))
    actual = examples_df.select(
        "n_turns", chat.extract_trainable_text(), F.spark_partition_id()
    ).collect()
    assert sorted(row[:2] for row in actual) == [
        (turn + 1, f"t{turn}") for turn in range(1, 400, 2)
    ]
    assert len({row[2] for row in actual}) > 4


def test_turns_and_replies_round_trip(spark, sample, tmp_path):
    rng = Random(1)

    def generate_edge_case_text():
        return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 6)))

    rows = [
        (rng.choice([None, *range(60)]), rng.choice([None, *range(9)]), role, text)
        for text in [
            *EDGE_CASE_TEXTS,
            "long " * 100_000,
            *(generate_edge_case_text() for _ in range(600)),
        ]
        for role in [
            rng.choice(
                ["user", "assistant", "assistant", None, generate_edge_case_text()]
            )
        ]
    ]
    turns(spark, rows + rows[:20] + [(99, 0, "user", "alone")]).write.parquet(
        f"{tmp_path}/conversations.parquet"
    )
    for data_dir in (sample, str(tmp_path)):
        expected = run_sql(data_dir, queries.CONVERSATION_DIGESTS_SQL)
        digests_df = queries.chat_example_digests(
            queries.read_table(spark, data_dir, "conversations")
        )
        assert_frame_matches_table(digests_df, expected)


def test_empty_input_returns_no_rows(spark):
    assert queries.chat_example_digests(turns(spark, [])).isEmpty()
