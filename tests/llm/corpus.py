"""Small test corpora and related helpers. All text is synthetic."""

from __future__ import annotations

import hashlib
import os
from functools import cache
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelweave.llm.tokenizer import DEFAULT_TOKENIZER
from panelweave.runtime import local_table

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "ko", "ri", "se"],
    "bb": ["sch", "ütz", "ber", "öng", "pf", "eit", "wär"],
    "cc": ["да", "ло", "жи", "ву", "ще", "пр"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    " Two  WORDS\n",
    "12 34 ?!",
    "ÉCOLE école İstanbul ΟΔΟΣ straße cafe\u0301 \u0301x",
    "no\u00a0break\u2003em\u3000wide\x1cfile\x85next\x00nul \u00a0 end",
    "it's we'LL 's <|endoftext|>x<|startoftext|> <|ENDOFTEXT|>!! 😀👍🏽 漢字かな",
]

# Small enough to split each partition across multiple Arrow batches.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}

_CONFLICTING_COLUMNS = (
    "score lang_pred n_words n_removed n_hit hit_spans item_ids contaminated fingerprint component count "
    "row_key _key _paths _record _seed _rank _part Shard slot start edges token_ids features word_count "
    "point cells entries rendered n_turns draw a.b odd`name"
).split()


def generate_text(rng: Random, n_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return local_table(spark, rows, "doc_id long, text string").coalesce(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in _CONFLICTING_COLUMNS)
    )


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def library(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = DEFAULT_TOKENIZER) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def reference_component_ids(ids: list[int], adjacency) -> list[int]:
    """Return the minimum ID in each node's connected component, given a boolean adjacency matrix."""
    component_ids: dict[int, int] = {}
    for root in sorted(range(len(ids)), key=ids.__getitem__):
        queue = [root]
        for node in queue:
            if node not in component_ids:
                component_ids[node] = ids[root]
                queue += [
                    neighbor
                    for neighbor, is_adjacent in enumerate(adjacency[node])
                    if is_adjacent and neighbor not in component_ids
                ]
    return [component_ids[node] for node in range(len(ids))]


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
