"""Document- and word-level language identification using the conditional random field in :mod:`.crf`."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelweave.llm.crf import LanguageCRF
from panelweave.llm.frames import WorkerCachedObject, text_or_empty, with_batch_columns
from panelweave.runtime import broadcast_if_small

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 1000
PASSAGES_PER_LANGUAGE = 1000
PASSAGE_WORDS = 24
MAX_LANGUAGES = 256

# To bound passage length in training, a token longer than 64 characters counts as multiple words.
_PASSAGE_PATTERN = rf"(?:\S{{1,64}}\s?){{1,{PASSAGE_WORDS}}}"


def train_language_crf(
    labelled_df: DataFrame,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    passages_per_language: int = PASSAGES_PER_LANGUAGE,
) -> LanguageCRF:
    """Train a CRF on a bounded, deterministic sample of a DataFrame with ``text`` and ``lang`` columns.

    For each language, up to ``texts_per_language`` distinct texts are sampled by hash. Each is split in
    full into passages of :data:`PASSAGE_WORDS` words, and up to ``passages_per_language`` are sampled.
    Rows with a null language or no letters are ignored; if no rows remain, the model has no languages.
    Raises ``ValueError`` if there are more than :data:`MAX_LANGUAGES` languages.
    """
    texts = labelled_df.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna()
    texts = texts.where(F.col("text").rlike(r"\p{L}")).withColumn(
        "draw", F.xxhash64("text")
    )

    # Sample on the hashes alone so that only the sampled texts are shuffled.
    sampled_hashes = broadcast_if_small(
        _sample_per_language(texts, "draw", texts_per_language)
    )
    if sampled_hashes.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    sample_df = texts.join(sampled_hashes, ["lang", "draw"], "left_semi").distinct()

    passages = sample_df.withColumn(
        "passage", F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE_PATTERN), 0))
    )
    rows = sorted(
        _sample_per_language(passages, "passage", passages_per_language).collect()
    )
    return LanguageCRF.fit([row.passage for row in rows], [row.lang for row in rows])


def identify_languages(documents: DataFrame, field: LanguageCRF) -> DataFrame:
    """Add ``lang_pred``, the majority language, and ``score``, the expected fraction of words in it.

    Every word is labelled, so the score of a code-switched text reflects its language mix. Ties are
    broken by language sort order. Null texts and texts with no letters get ``und`` with score 0, as do
    all texts if the model has no languages. Each prediction depends only on that row's text.
    """
    return _apply_model(
        documents, field, _predict_majority_languages, "lang_pred string, score double"
    )


def label_words(documents: DataFrame, field: LanguageCRF) -> DataFrame:
    """Add ``word_languages``: each ``word`` containing a letter, its most likely ``lang`` and its ``probability``.

    Null and empty texts get an empty array.
    """
    schema = (
        "word_languages array<struct<word: string, lang: string, probability: double>>"
    )
    return _apply_model(documents, field, _predict_word_labels, schema)


def _sample_per_language(df: DataFrame, column: str, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` values per ``lang`` by hashing into that many buckets and keeping one from each."""
    bucket = F.expr(f"pmod(xxhash64({column}), {sample_size})")
    min_hash_value = F.expr(
        f"min(struct(xxhash64({column}), {column})).{column} AS {column}"
    )
    return df.groupBy("lang", bucket).agg(min_hash_value).select("lang", column)


def _apply_model(
    documents: DataFrame,
    field: LanguageCRF,
    predict_fn: Callable[[LanguageCRF, pa.Array], Sequence[Any]],
    schema: str,
) -> DataFrame:
    cached_model = WorkerCachedObject(
        documents.sparkSession, lambda params: LanguageCRF(**params), vars(field)
    )
    return with_batch_columns(
        documents,
        lambda texts: predict_fn(cached_model.get(), texts),
        schema,
        text_or_empty(),
    )


def _predict_majority_languages(
    field: LanguageCRF, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    words, marginals = field.label(texts)
    expected_counts = np.array([words.totals(row) for row in marginals]).reshape(
        -1, len(texts)
    )
    return _select_top_language(field, expected_counts / np.maximum(words.counts, 1))


def _predict_word_labels(field: LanguageCRF, texts: pa.Array) -> list[pa.Array]:
    words, marginals = field.label(texts)
    columns = words.vocabulary.take(words.codes), *_select_top_language(
        field, marginals
    )
    labels = pa.StructArray.from_arrays(columns, ["word", "lang", "probability"])
    return [pa.ListArray.from_arrays(np.r_[0, np.cumsum(words.counts)], labels)]


def _select_top_language(
    field: LanguageCRF, scores: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the top language and its score for each column, using ``und`` where no score is positive."""
    padded_scores = np.vstack([np.zeros(scores.shape[1]), scores])
    languages = pa.array([UNDETERMINED, *field.languages])
    return languages.take(padded_scores.argmax(axis=0)), padded_scores.max(axis=0).clip(
        0, 1
    )
