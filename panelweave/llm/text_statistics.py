"""Document-level statistics for text quality filtering, in any language with space-separated words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelweave.llm.arrays import (
    characters,
    mix64,
    concat_ranges,
    runs,
    split_lines,
    split_words,
    start_offsets,
)
from panelweave.llm.frames import text_or_empty, with_batch_columns

STATISTICS = {
    "word_count": "words, which lie between ASCII white space",
    "mean_word_length": "characters in a word",
    "words_per_line": "words in a line that is not empty",
    "letter_share": "letters among the characters of words",
    "digit_share": "digits among the characters of words",
    "symbol_share": "characters of words that are no letter, digit, full stop or comma",
    "upper_share": "capitals among the letters",
    "stops_per_word": "full stops and commas for each word",
    "short_word_share": "words of one to three letters, which are mostly function words",
    "letterless_word_share": "words without a letter",
    "distinct_word_share": "distinct words for each word",
    "top_word_share": "occurrences of the most frequent word for each word",
    "repeated_trigram_share": "runs of three words that repeat an earlier one",
    "repeated_line_share": "lines that repeat an earlier one",
}


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add the :data:`STATISTICS` as doubles. A zero denominator gives 0, so null and empty texts get all zeros."""
    schema = ", ".join(f"{name} double" for name in STATISTICS)
    return with_batch_columns(documents, _compute_statistics, schema, text_or_empty())


def _compute_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    lines = split_lines(texts)
    chars, word_indices = characters(words.vocabulary)

    def count_per_word(char_mask: np.ndarray) -> np.ndarray:
        return np.bincount(word_indices[char_mask], minlength=len(words.vocabulary))

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return words.totals(word_values[words.codes])

    word_letters = count_per_word(np.strings.isalpha(chars))
    n_chars = sum_per_text(count_per_word(np.ones(len(chars), bool)))
    n_letters = sum_per_text(word_letters)
    n_digits = sum_per_text(count_per_word(np.strings.isdigit(chars)))
    n_punctuation = sum_per_text(
        count_per_word(np.isin(chars.view(np.uint32), list(b".,")))
    )

    n_trigrams = np.maximum(words.counts - 2, 0)
    trigram_starts = concat_ranges(start_offsets(words.counts), n_trigrams)
    trigrams = np.zeros(len(trigram_starts), np.uint64)
    for offset in range(3):
        trigrams = mix64(trigrams + 1) + words.codes[trigram_starts + offset].astype(
            np.uint64
        )

    n_distinct_words, top_word_count = _distinct_and_max_counts(
        words.codes, words.counts
    )
    values = {
        "word_count": words.counts.astype(np.float64),
        "mean_word_length": _safe_ratio(n_chars, words.counts),
        "words_per_line": _safe_ratio(words.counts, lines.counts),
        "letter_share": _safe_ratio(n_letters, n_chars),
        "digit_share": _safe_ratio(n_digits, n_chars),
        "symbol_share": _safe_ratio(
            n_chars - n_letters - n_digits - n_punctuation, n_chars
        ),
        "upper_share": _safe_ratio(
            sum_per_text(count_per_word(np.strings.isupper(chars))), n_letters
        ),
        "stops_per_word": _safe_ratio(n_punctuation, words.counts),
        "short_word_share": _safe_ratio(
            sum_per_text((word_letters > 0) & (word_letters <= 3)), words.counts
        ),
        "letterless_word_share": _safe_ratio(
            sum_per_text(word_letters == 0), words.counts
        ),
        "distinct_word_share": _safe_ratio(n_distinct_words, words.counts),
        "top_word_share": _safe_ratio(top_word_count, words.counts),
        "repeated_trigram_share": _safe_ratio(
            n_trigrams - _distinct_and_max_counts(trigrams, n_trigrams)[0], n_trigrams
        ),
        "repeated_line_share": _safe_ratio(
            lines.counts - _distinct_and_max_counts(lines.codes, lines.counts)[0],
            lines.counts,
        ),
    }
    return [values[name] for name in STATISTICS]


def _distinct_and_max_counts(
    codes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct code count and highest code frequency, given ``counts`` codes per text."""
    sorted_codes = np.concatenate(
        [
            np.sort(text_codes)
            for text_codes in np.split(codes, start_offsets(counts)[1:])
        ]
    )
    text_indices = np.repeat(np.arange(len(counts)), counts)
    starts, lengths = runs(text_indices, sorted_codes)
    max_counts = np.zeros(len(counts), np.int64)
    np.maximum.at(max_counts, text_indices[starts], lengths)
    return np.bincount(text_indices[starts], minlength=len(counts)), max_counts


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
