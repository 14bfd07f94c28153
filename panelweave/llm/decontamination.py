"""Detect benchmark questions and answers in documents with an Aho-Corasick automaton.

Each document is normalised and scanned once within its partition, without a shuffle, and matches are
mapped back to offsets in the original text.

An item's sliding windows (word n-grams) overlap, so indexing them all would store each word n times.
To store each word once, items are split into anchors of half a window, so that every window contains
at least one complete anchor. Candidate windows around each matched anchor are then verified exactly.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelweave.llm.arrays import spans_to_mask, find_true_spans
from panelweave.llm.frames import (
    WorkerCachedObject,
    unique_column_name,
    row_key,
    checkpoint_frame,
    text_or_empty,
    with_batch_columns,
)
from panelweave.operators.columns import union_by_name
from panelweave.operators.joins import null_safe_join

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# Each Python worker needs about 60 bytes of memory per byte of benchmark text.
AUTOMATON_BYTES = 4 << 20

# Long items are split into chunks of this many windows, so an item need not fit in one automaton.
_STRETCH_WINDOWS = 1024

# After lowercasing A-Z, a word is a run of anything except ASCII control characters, spaces and punctuation.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPACE = ord(" ")
_NORMALISATION_TABLE = bytes(
    byte if re.match(_WORD_PATTERN, chr(byte)) else _SPACE
    for byte in bytes(range(256)).lower()
)

_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_RESULT_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {_SPANS_TYPE}, item_ids array<string>"
)


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    ``n_hit`` counts how many of its ``n_words`` words fall in a matched window. ``hit_spans`` locates them
    in the original text (zero-based character offsets, end exclusive), and ``item_ids`` lists the matched
    items as sorted strings. A document is ``contaminated`` if it has hits and they cover at least
    ``min_hit_percent`` of its words.

    An item shorter than a window counts as one window. An item may have multiple rows, such as a question
    and its answers. Items with a null id produce hits but are omitted from ``item_ids``. Null and empty
    texts have no words, an empty benchmark produces no hits, and each document row is evaluated independently.

    About ``automaton_bytes`` of normalised items are broadcast at a time. A larger benchmark requires
    multiple passes over the documents, which checkpoint only their hits and produce the same result.
    """
    chunks = checkpoint_frame(_chunk_benchmark(benchmark, window_words))
    n_bytes = chunks.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "stretch", "item_id")))
    ).first()[0]
    n_passes = math.ceil((n_bytes or 1) / automaton_bytes)

    def run_pass(df: DataFrame, pass_index: int) -> DataFrame:
        shard = chunks.where(
            f"pmod(xxhash64(stretch, item_id), {n_passes}) = {pass_index}"
        )
        matcher = WorkerCachedObject(
            df.sparkSession,
            partial(_Matcher, window_words),
            list(map(tuple, shard.collect())),
        )
        inputs = text_or_empty().cast("binary"), *(
            F.coalesce(name, F.array()) for name in ("hit_spans", "item_ids")
        )
        return with_batch_columns(
            df, partial(_scan_batch, matcher), _RESULT_SCHEMA, *inputs
        )

    with_empty_hits = documents.withColumns(
        {
            "hit_spans": F.array().cast(_SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    extra_passes = (
        run_pass(with_empty_hits, pass_index) for pass_index in range(1, n_passes)
    )
    with_prior_hits = (
        _with_hits(documents, extra_passes) if n_passes > 1 else with_empty_hits
    )
    is_contaminated = F.expr(
        f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words"
    )
    return run_pass(with_prior_hits, 0).withColumn("contaminated", is_contaminated)


def _chunk_benchmark(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Normalise the items and split long ones into chunks that overlap enough to preserve every window."""
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)
    chunk_starts = f"sequence(1, greatest(size(words) - {window_words} + 1, 1), {_STRETCH_WINDOWS})"
    return (
        benchmark.select(F.col("item_id").cast("string"), words.alias("words"))
        .where("size(words) > 0")
        .selectExpr("*", f"explode({chunk_starts}) AS first")
        .selectExpr(
            f"array_join(slice(words, first, {_STRETCH_WINDOWS + window_words - 1}), ' ') AS stretch",
            "item_id",
        )
        .distinct()
    )


def _with_hits(documents: DataFrame, pass_results: Iterable[DataFrame]) -> DataFrame:
    """Add ``hit_spans`` and ``item_ids`` merged across all passes, or nulls for documents without hits."""
    join_key = unique_column_name(documents, "key")
    hit_cols = ("hit_spans", "item_ids")
    hits = union_by_name(
        checkpoint_frame(
            df.where("n_hit > 0")
            .select(row_key().alias(join_key), *hit_cols)
            .distinct()
        )
        for df in pass_results
    )
    merged = hits.groupBy(join_key).agg(
        *(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
            for name in hit_cols
        )
    )
    return null_safe_join(
        documents.drop(*hit_cols).withColumn(join_key, row_key()),
        merged,
        [join_key],
        "left",
    ).drop(join_key)


class _Matcher:
    """Aho-Corasick matcher for anchors and short items. Patterns are space-padded to match whole words only."""

    def __init__(self, window_words: int, chunks: Iterable[tuple[str, str | None]]):
        self._width = window_words
        self._anchor = (window_words + 1) // 2
        self._items: dict[bytes, set[str | None] | frozenset[str | None]] = {}
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for chunk, item_id in chunks:
            self._add(chunk.encode().split(b" "), frozenset([item_id]))
        self._automaton.make_automaton()

    def scan(
        self, text: bytes, prior_spans: list[dict[str, int]], item_ids: list[str]
    ) -> tuple[Any, ...]:
        """Scan a text and return its result row, merging in the hits from earlier passes."""
        translated = text.translate(_NORMALISATION_TABLE)
        words = translated.split()
        normalised = b" %b " % b" ".join(words)
        matches = (
            self._automaton.iter(normalised.decode("latin-1")) if self._items else ()
        )
        ends, lengths = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        if not len(ends) and not prior_spans:
            return len(words), 0, [], item_ids

        # Each match ends on a space, so the number of earlier spaces gives its end offset in words.
        space_offsets = np.flatnonzero(np.frombuffer(normalised, np.uint8) == _SPACE)
        starts, stops = self._candidates(
            np.searchsorted(space_offsets, ends), lengths, len(words)
        )
        bounds = zip(
            (space_offsets[starts] + 1).tolist(),
            space_offsets[stops].tolist(),
            strict=True,
        )
        is_match = np.zeros(len(starts), bool)
        matched_windows = set()
        for index, (start, stop) in enumerate(bounds):
            if (window := normalised[start:stop]) in self._items:
                is_match[index] = True
                matched_windows.add(window)
        hit_mask = spans_to_mask(len(words), starts[is_match], stops[is_match])

        # Drop UTF-8 continuation bytes so that offsets count characters in the original text.
        data = np.frombuffer(translated, np.uint8)
        word_starts, word_stops = find_true_spans(data[data & 0xC0 != 0x80] != _SPACE)
        for span in prior_spans:
            hit_mask[
                slice(*np.searchsorted(word_starts, [span["start"], span["stop"]]))
            ] = True
        hit_starts, hit_stops = find_true_spans(hit_mask)
        merged_spans = list(
            zip(
                word_starts[hit_starts].tolist(),
                word_stops[hit_stops - 1].tolist(),
                strict=True,
            )
        )
        matched_ids = set(item_ids).union(*map(self._items.get, matched_windows)) - {
            None
        }
        return len(words), int(hit_mask.sum()), merged_spans, sorted(matched_ids)

    def _add(self, words: list[bytes], item_ids: frozenset[str | None]) -> None:
        step = self._anchor if len(words) >= self._width else len(words)
        for start in range(0, len(words) - step + 1, step):
            # Decoding as Latin-1 maps each UTF-8 byte to one character.
            self._automaton.add_word(
                (b" %b " % b" ".join(words[start : start + step])).decode("latin-1"),
                step,
            )
        for start in range(max(len(words) - self._width + 1, 1)):
            window = b" ".join(words[start : start + self._width])
            # An item's windows share one id set. Allocate a new set only for windows found in multiple items.
            existing_ids = self._items.setdefault(window, item_ids)
            if isinstance(existing_ids, set):
                existing_ids |= item_ids
            elif existing_ids != item_ids:
                self._items[window] = {*existing_ids, *item_ids}

    def _candidates(
        self, stops: np.ndarray, lengths: np.ndarray, n_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return start and stop word offsets of candidate windows: each match, plus the windows around anchors."""
        window_starts = np.unique(
            stops[lengths == self._anchor, None]
            - np.arange(self._anchor, self._width + 1)
        )
        window_starts = window_starts[
            (window_starts >= 0) & (window_starts + self._width <= n_words)
        ]
        return (
            np.r_[stops - lengths, window_starts],
            np.r_[stops, window_starts + self._width],
        )


def _scan_batch(
    matcher: WorkerCachedObject[_Matcher], *columns: pa.Array
) -> Iterator[tuple[Any, ...]]:
    return zip(
        *map(matcher.get().scan, *(column.to_pylist() for column in columns)),
        strict=True,
    )
