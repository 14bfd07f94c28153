"""Build one chat training example per assistant turn, with all earlier turns as context.

Each turn is rendered as ``<turn>role<say>text</turn>`` followed by a newline. Within roles and texts, the
``<`` of these three markers is escaped as ``&lt;``, and an ``&`` that would be read as an escape as ``&amp;``.
All other characters are preserved, and text cannot inject a turn. Only Spark SQL expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelweave.runtime import get_shuffle_partitions

OPEN, SAY, CLOSE = "<turn>", "<say>", "</turn>"
EXAMPLES_PER_BLOCK = 16

_TURN_END = CLOSE + "\n"
_ESCAPES = (
    ("&amp;", "&amp;amp;"),
    ("&lt;", "&amp;lt;"),
    *((marker, "&lt;" + marker[1:]) for marker in (OPEN, SAY, CLOSE)),
)


def build_prefix_examples(
    turns: DataFrame, trainable_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one example per reply.

    Each example has ``conv_id``, the ``text`` of the first ``n_turns`` turns, and a loss mask from
    ``loss_start`` to ``loss_stop`` (zero-based character offsets, end exclusive) covering only the last
    turn's text. ``is_whole`` flags examples that contain the full conversation. Turns after the last
    reply are dropped unless ``keep_unanswered`` is set, which adds an example for them with an empty mask.

    Null texts and roles are treated as empty strings. Turns are ordered by ``turn`` (nulls last), then
    by role and text. Duplicate rows are separate turns, rows with a null id form one conversation, and
    empty input returns an empty result. The last example spans the full conversation, so each conversation
    must fit in one row. Output size is quadratic in conversation length, so the examples of a long
    conversation are distributed across tasks.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    entries = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", role, text))
    )
    grouped_turns = turns.groupBy("conv_id").agg(entries.alias("entries"))

    def build_target(entry: Column, index: Column) -> Column:
        is_reply = entry.role == trainable_role
        is_target = is_reply | (
            F.lit(keep_unanswered) & (index + 1 == F.size("entries"))
        )
        loss_chars = F.when(is_reply, F.length(escape(entry.text))).otherwise(0)
        return F.when(
            is_target,
            F.struct((index + 1).alias("n_turns"), loss_chars.alias("loss_chars")),
        )

    conversations = grouped_turns.select(
        "conv_id",
        F.transform("entries", _render_turn).alias("rendered"),
        F.array_compact(F.transform("entries", build_target)).alias("targets"),
    )
    examples = (
        _split_target_blocks(conversations)
        .select("conv_id", "rendered", F.inline("targets"))
        .withColumn("text", F.expr("concat_ws('', slice(rendered, 1, n_turns))"))
        .withColumn("loss_stop", F.length("text") - len(_TURN_END))
    )
    return examples.selectExpr(
        "conv_id",
        "n_turns",
        "text",
        "loss_stop - loss_chars AS loss_start",
        "loss_stop",
        "n_turns = size(rendered) AS is_whole",
    )


def escape(text: Column) -> Column:
    """Escape the turn markers in a text. Reversible with :func:`unescape`."""
    for raw, escaped in _ESCAPES:
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """Reverse :func:`escape` to restore the original text."""
    return F.replace(
        F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&")
    )


def parse_turns(text: Column) -> Column:
    """Parse an example into the ``role`` and unescaped ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(F.split_part(turn, F.lit(SAY), F.lit(1)), F.lit(len(OPEN) + 1))
        content = F.split_part(turn, F.lit(SAY), F.lit(2))
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return F.transform(
        F.filter(F.split(text, _TURN_END), lambda turn: turn != ""), parse_turn
    )


def extract_trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(F.expr("substring(text, loss_start + 1, loss_stop - loss_start)"))


def _render_turn(entry: Column) -> Column:
    return F.concat(
        F.lit(OPEN),
        escape(entry.role),
        F.lit(SAY),
        escape(entry.text),
        F.lit(_TURN_END),
    )


def _split_target_blocks(conversations: DataFrame) -> DataFrame:
    """Split ``targets`` into blocks and repartition all but the first, so typical chats avoid another shuffle."""
    block_size = EXAMPLES_PER_BLOCK
    first_blocks = conversations.withColumn("first", F.lit(1))
    remaining_blocks = (
        conversations.where(f"size(targets) > {block_size}")
        .withColumn(
            "first",
            F.expr(f"explode(sequence({block_size + 1}, size(targets), {block_size}))"),
        )
        .repartition(
            get_shuffle_partitions(conversations.sparkSession), "conv_id", "first"
        )
    )
    return first_blocks.union(remaining_blocks).withColumn(
        "targets", F.slice("targets", "first", block_size)
    )
