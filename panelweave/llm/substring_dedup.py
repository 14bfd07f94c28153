"""Cross-document substring deduplication, using a compacted word-level De Bruijn graph.

A window of k words is an edge from the node of its first k - 1 words to that of its last k - 1, so a
document is a path. A duplicate edge is identified by its source coordinate: the earlier document that
contains it, and the position of its start node in that document.

1. Shuffle edges by hash and assign each later occurrence its source coordinate.
2. Join these edges on their nodes to form walks, which follow a source without branching off.
3. Split each source at the nodes where walks start or end into unitigs: repeated nonbranching paths.
4. Checksum the text at the coordinates of walks and unitigs, and verify each walk against its unitigs.
5. On a mismatch, which means a hash collision, fall back to exact comparison of the affected documents.

Each batch of documents shuffles an edge only once and resolves its own duplicates locally. Even a
passage shared by a third of the corpus therefore causes no skew on any bucket or source document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelweave.llm.arrays import (
    spans_to_mask,
    mix64,
    concat_ranges,
    find_duplicate_indices,
    runs,
    split_words,
    start_offsets,
    find_true_spans,
)
from panelweave.llm.buckets import (
    BLOCK_SCHEMA,
    as_records,
    bucket_count,
    pack_blocks,
    unpack_blocks,
)
from panelweave.llm.frames import (
    unique_column_name,
    map_batches,
    row_key,
    checkpoint_frame,
    staging,
    text_or_empty,
    with_batch_columns,
)
from panelweave.operators.joins import null_safe_join
from panelweave.runtime import broadcast_if_small

WINDOW_WORDS = 13
KEY_BITS = 48

_TYPICAL_WORD_BYTES = 6
_KEY_SEED, _CHECK_SEED = 1, 2
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])

_EDGE_DTYPE = np.dtype([("key", "<u8"), ("doc_id", "<i8"), ("position", "<i4")])

# A run of `edges` edges that duplicates the source from position `node`, offset by `shift` words in the document.
_FRAGMENT_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("source_id", "<i8"),
        ("shift", "<i4"),
        ("node", "<i4"),
        ("edges", "<i4"),
    ]
)
_FRAGMENT_SCHEMA = "doc_id long, source_id long, shift int, node int, edges int"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: int, stop: int>>"
_SOURCE_WINDOW = "OVER (PARTITION BY source_id ORDER BY node)"


def remove_repeated_passages(
    documents: DataFrame, window_words: int = WINDOW_WORDS, key_bits: int = KEY_BITS
) -> DataFrame:
    """Remove from ``text`` every word in a window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. The remaining text keeps its
    spacing. Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (zero-based word
    positions, stop exclusive). Lowering ``key_bits`` shrinks the shuffle and leaves more work to the
    exact comparison in step 5, without changing the result.

    Null texts, empty texts and texts shorter than a window are unchanged, as are passages that repeat
    only within one document. Rows that share an id are not deduplicated against each other, but each is
    deduplicated against smaller ids and acts as a source for larger ones. Rows with a null id are neither
    deduplicated nor used as a source. Empty input returns an empty DataFrame.
    """
    corpus, extra_texts = _deduplicate_by_id(documents)
    with staging(documents.sparkSession) as stage:
        fragments = stage(
            _find_repeated_edges(corpus, window_words, key_bits), "fragments"
        )
        walks = stage(_merge_fragments(fragments), "walks")
        checksums = stage(
            _with_path_checksums(
                corpus, walks.unionByName(_build_unitigs(walks)), window_words
            ),
            "spelled",
        )
        checked_walks = stage(_verify_walks(checksums), "verdicts")

        repeats = checked_walks.where("agrees").select("row_key", "start", "edges")
        collision_ids = checked_walks.where("NOT agrees").selectExpr(
            "explode(array(doc_id, source_id)) AS doc_id"
        )
        if not collision_ids.isEmpty():
            collision_docs = corpus.join(
                broadcast_if_small(collision_ids.distinct()), "doc_id", "left_semi"
            )
            repeats = repeats.union(
                _repeats_word_for_word(collision_docs, window_words)
            )
        if extra_texts is not None:
            repeats = repeats.union(
                _find_extra_text_repeats(corpus, extra_texts, window_words)
            )
        removals = checkpoint_frame(
            repeats.groupBy("row_key").agg(F.collect_list(F.struct("start", "edges")))
        )

    key_col = unique_column_name(documents, "key")
    paths_col = unique_column_name(documents, "paths")
    joined = documents.withColumn(key_col, row_key()).join(
        removals.toDF(key_col, paths_col), key_col, "left"
    )
    inputs = F.col("text").cast("string"), F.col(paths_col)
    return with_batch_columns(
        joined, partial(_remove_batch_repeats, window_words), _RESULT_SCHEMA, *inputs
    ).drop(key_col, paths_col)


def _deduplicate_by_id(documents: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the maximum text per id, which coordinates refer to, and any other distinct texts (or None)."""
    rows = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).dropna()
    duplicate_ids = broadcast_if_small(
        rows.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return rows, None
    candidates = checkpoint_frame(
        rows.join(duplicate_ids, "doc_id", "left_semi").distinct()
    )
    canonical = checkpoint_frame(
        candidates.groupBy("doc_id").agg(F.max("text").alias("text"))
    )
    extras = checkpoint_frame(candidates.subtract(canonical))
    return rows.join(duplicate_ids, "doc_id", "left_anti").union(canonical), (
        None if extras.isEmpty() else extras
    )


def _find_repeated_edges(corpus: DataFrame, width: int, key_bits: int) -> DataFrame:
    """Return fragments covering each document's first occurrence of every edge seen in an earlier document."""
    n_bytes = corpus.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    assign_buckets = partial(
        _bucket_edges, width, key_bits, bucket_count(n_bytes / _TYPICAL_WORD_BYTES)
    )

    def extract_fragments(key: tuple[pa.Scalar], bucket: pa.Table) -> pa.Table:
        is_resolved = key[0].as_py() < 0
        fragments = (
            unpack_blocks(bucket, _FRAGMENT_DTYPE)
            if is_resolved
            else _build_duplicate_fragments(unpack_blocks(bucket, _EDGE_DTYPE))
        )
        return pa.table(
            {
                name: np.ascontiguousarray(fragments[name])
                for name in _FRAGMENT_DTYPE.names
            }
        )

    # Sort so that sources come first and a retried task sees the same batches.
    blocks = map_batches(
        corpus.sortWithinPartitions("doc_id"), assign_buckets, BLOCK_SCHEMA
    )
    return blocks.groupBy("bucket").applyInArrow(extract_fragments, _FRAGMENT_SCHEMA)


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge adjacent fragments into walks. Nodes left unmatched by the join are the walk endpoints."""
    keys = ["doc_id", "source_id", "shift"]
    starts = fragments.selectExpr(*keys, "node", "true AS leaves")
    ends = fragments.selectExpr(*keys, "node + edges AS node", "true AS arrives")
    endpoints = starts.join(ends, [*keys, "node"], "full").where(
        "leaves IS NULL OR arrives IS NULL"
    )
    length = F.expr(
        f"lead(node) OVER (PARTITION BY {', '.join(keys)} ORDER BY node) - node"
    )
    walks = endpoints.withColumn("edges", length).where("leaves")
    return walks.selectExpr(
        "doc_id", "node + shift AS start", "edges", "source_id", "node"
    )


def _build_unitigs(walks: DataFrame) -> DataFrame:
    """Return the segments between a source's branch nodes that walks cover, as paths in the source itself."""
    branch_nodes = (
        walks.selectExpr(
            "source_id", "stack(2, node, 1, node + edges, -1) AS (node, joining)"
        )
        .groupBy("source_id", "node")
        .agg(F.sum("joining").alias("joining"))
    )
    segments = branch_nodes.selectExpr(
        "*",
        f"lead(node) {_SOURCE_WINDOW} - node AS edges",
        f"sum(joining) {_SOURCE_WINDOW} AS n_walks",
    )
    return segments.where("n_walks > 0").selectExpr(
        "source_id AS doc_id", "node AS start", "edges", "source_id", "node"
    )


def _with_path_checksums(corpus: DataFrame, paths: DataFrame, width: int) -> DataFrame:
    """Add a ``checksum`` of the text each path covers. A document has at most two paths per word."""
    path = F.struct("start", "edges", "source_id", "node")
    docs_with_paths = corpus.join(
        paths.groupBy("doc_id").agg(F.collect_list(path).alias("path")), "doc_id"
    )
    checksummed = with_batch_columns(
        docs_with_paths,
        partial(_compute_path_checksums, width),
        "checksum array<long>",
        F.col("text"),
        F.col("path"),
    )
    rows = checksummed.select("doc_id", row_key().alias("row_key"), "path", "checksum")
    exploded = rows.select(
        "doc_id", "row_key", F.inline(F.arrays_zip("path", "checksum"))
    )
    return exploded.select("doc_id", "row_key", "path.*", "checksum")


def _verify_walks(checksums: DataFrame) -> DataFrame:
    """Flag in ``agrees`` whether each walk's checksum equals the XOR of its unitigs' checksums."""
    unitigs = checksums.where("doc_id = source_id").selectExpr(
        "*", f"bit_xor(checksum) {_SOURCE_WINDOW} AS after"
    )
    unitig_starts = unitigs.selectExpr(
        "source_id", "node", "after ^ checksum AS before"
    )
    unitig_ends = unitigs.selectExpr("source_id", "node + edges AS last_node", "after")
    return (
        checksums.where("doc_id != source_id")
        .withColumn("last_node", F.expr("node + edges"))
        .join(unitig_starts, ["source_id", "node"])
        .join(unitig_ends, ["source_id", "last_node"])
        .selectExpr(
            "doc_id",
            "source_id",
            "row_key",
            "start",
            "edges",
            "checksum = (before ^ after) AS agrees",
        )
    )


def _repeats_word_for_word(corpus: DataFrame, width: int) -> DataFrame:
    """Find windows that also occur in an earlier document of ``corpus``, by exact comparison.

    An edge assigned the wrong source first occurs either in that source or in a document assigned the
    same wrong source, so only the documents of walks that failed verification need to be compared.
    """
    return _find_duplicate_windows(_explode_windows(corpus, width))


def _find_extra_text_repeats(
    corpus: DataFrame, extra_texts: DataFrame, width: int
) -> DataFrame:
    """Find later occurrences, in any text, of the windows in ``extra_texts``, which have no coordinates."""
    # The hash is only a prefilter to shrink the shuffle; matching uses the actual words.
    edge_hash = F.xxhash64("edge").alias("hash")
    extra_hashes = broadcast_if_small(
        _explode_windows(extra_texts, width).select(edge_hash).distinct()
    )
    return _find_duplicate_windows(
        _explode_windows(corpus.union(extra_texts), width)
        .select("*", edge_hash)
        .join(extra_hashes, "hash", "left_semi")
    )


def _explode_windows(texts: DataFrame, width: int) -> DataFrame:
    words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0)
    return (
        texts.select("doc_id", row_key().alias("row_key"), words.alias("words"))
        .withColumn(
            "start",
            F.expr(
                f"explode(if(size(words) < {width}, NULL, sequence(0, size(words) - {width})))"
            ),
        )
        .selectExpr(
            "doc_id",
            "row_key",
            "start",
            f"array_join(slice(words, start + 1, {width}), ' ') AS edge",
        )
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    sources = windows.groupBy("edge").agg(F.min("doc_id").alias("source_id"))
    duplicates = null_safe_join(windows, sources, ["edge"]).where("doc_id > source_id")
    return duplicates.selectExpr("row_key", "start", "1 AS edges")


class _EdgeBatch:
    """The edges of a batch of texts, indexed in text order."""

    def __init__(self, texts: pa.Array, width: int):
        self._words = split_words(texts)
        self._width = width
        counts = np.maximum(self._words.counts - width + 1, 0)
        self._first_words = concat_ranges(start_offsets(self._words.counts), counts)
        self.text_starts = start_offsets(counts)
        self.owners = np.repeat(np.arange(len(texts)), counts)
        self.positions = concat_ranges(0, counts)

    def hashes(self, seed: int) -> np.ndarray:
        """Return a 64-bit hash of each edge's words."""
        vocabulary = self._words.vocabulary.cast(pa.binary()).to_pylist()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary, repeat(seed)), np.uint64
        )[self._words.codes]
        window_hashes = np.zeros(max(len(word_hashes) - self._width + 1, 0), np.uint64)
        for offset in range(self._width):
            window_hashes *= _HASH_MULTIPLIER
            window_hashes += word_hashes[offset : offset + len(window_hashes)]
        return mix64(window_hashes[self._first_words])

    def first_equal(self, hashes: np.ndarray) -> np.ndarray:
        """Return, for each edge, the index of the first edge with identical words."""
        first_seen = np.arange(len(hashes))
        pending = find_duplicate_indices(hashes)
        while len(pending):
            starts, lengths = runs(hashes[pending])
            candidates = np.repeat(np.minimum.reduceat(pending, starts), lengths)
            edge_starts = self._first_words[pending]
            candidate_starts = self._first_words[candidates]
            matches = np.ones(len(pending), bool)
            for offset in range(self._width):
                matches &= (
                    self._words.codes[offset:][edge_starts]
                    == self._words.codes[offset:][candidate_starts]
                )
            first_seen[pending[matches]] = candidates[matches]
            pending = pending[~matches]
        return first_seen

    def locate(self, paths: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first edge index and the edge count of every path in the batch."""
        flat_paths = paths.flatten()
        text_offsets = np.repeat(self.text_starts, paths.value_lengths().to_numpy())
        return (
            text_offsets + flat_paths.field("start").to_numpy(),
            flat_paths.field("edges").to_numpy(),
        )


def _bucket_edges(
    width: int, key_bits: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Hash-partition each batch's distinct edges into buckets. Locally resolved fragments get negative buckets."""
    for batch in batches:
        edges = _EdgeBatch(batch["text"], width)
        ids = batch["doc_id"].to_numpy()[edges.owners]
        positions = edges.positions
        hashes = edges.hashes(_KEY_SEED)
        first_seen = edges.first_equal(hashes)

        is_new = first_seen == np.arange(len(first_seen))
        keys = hashes[is_new] >> (64 - key_bits)
        yield pack_blocks(
            as_records(_EDGE_DTYPE, keys, ids[is_new], positions[is_new]),
            mix64(hashes[is_new]) % n_buckets,
        )

        repeats = np.flatnonzero(ids[first_seen] != ids)
        _, unique_indices = np.unique(
            edges.owners[repeats] * len(first_seen) + first_seen[repeats],
            return_index=True,
        )
        repeats = repeats[np.sort(unique_indices)]
        shifts = positions[repeats] - positions[first_seen[repeats]]
        starts, lengths = runs(
            ids[repeats],
            ids[first_seen[repeats]],
            shifts,
            repeats - np.arange(len(repeats)),
        )
        heads = repeats[starts]
        sources = first_seen[repeats[starts]]
        fragments = as_records(
            _FRAGMENT_DTYPE,
            ids[heads],
            ids[sources],
            shifts[starts],
            positions[sources],
            lengths,
        )
        yield pack_blocks(
            fragments, -1 - (mix64(ids[heads]) % n_buckets).astype(np.int64)
        )


def _build_duplicate_fragments(edges: np.ndarray) -> np.ndarray:
    """Build a fragment for each edge whose key occurs in an earlier document, using the earliest as its source."""
    edges = edges.take(find_duplicate_indices(np.ascontiguousarray(edges["key"])))
    edges = edges.take(np.lexsort((edges["position"], edges["doc_id"], edges["key"])))
    sources = edges.take(np.repeat(*runs(edges["key"])))
    shifts = edges["position"] - sources["position"]
    fragments = as_records(
        _FRAGMENT_DTYPE,
        edges["doc_id"],
        sources["doc_id"],
        shifts,
        sources["position"],
        np.ones_like(shifts),
    )
    return fragments[edges["doc_id"] > sources["doc_id"]]


def _compute_path_checksums(
    width: int, texts: pa.Array, paths: pa.ListArray
) -> list[pa.Array]:
    """XOR the edge hashes of each path, using a hash that is independent of the shuffle keys."""
    edges = _EdgeBatch(texts, width)
    prefix_xor = np.r_[
        0, np.bitwise_xor.accumulate(edges.hashes(_CHECK_SEED).view(np.int64))
    ]
    starts, lengths = edges.locate(paths)
    offsets = np.r_[0, np.cumsum(paths.value_lengths().to_numpy())]
    return [
        pa.ListArray.from_arrays(
            offsets, prefix_xor[starts] ^ prefix_xor[starts + lengths]
        )
    ]


def _remove_batch_repeats(
    width: int, texts: pa.Array, paths: pa.ListArray
) -> Iterator[tuple[Any, ...]]:
    """Remove the words covered by the paths, and by later occurrences of their edges in the same text."""
    affected = np.flatnonzero(paths.is_valid())
    edges = _EdgeBatch(texts.take(affected), width)
    edge_keys = edges.owners * len(edges.owners) + edges.first_equal(
        edges.hashes(_KEY_SEED)
    )
    removal_mask = np.isin(
        edge_keys, edge_keys[concat_ranges(*edges.locate(paths.take(affected)))]
    )
    masks_by_row = dict(
        zip(
            affected.tolist(),
            np.split(removal_mask, edges.text_starts[1:]),
            strict=False,
        )
    )
    results = [
        (
            _remove_windows(text, np.flatnonzero(masks_by_row[row]), width)
            if row in masks_by_row
            else (text, len((text or b"").split()), 0, [])
        )
        for row, text in enumerate(texts.cast(pa.binary()).to_pylist())
    ]
    return zip(*results, strict=True)


def _remove_windows(
    text: bytes, window_starts: np.ndarray, width: int
) -> tuple[bytes, int, int, list[tuple[int, int]]]:
    word_starts, _ = find_true_spans(_IS_WORD_BYTE[np.frombuffer(text, np.uint8)])
    removed = spans_to_mask(len(word_starts), window_starts, window_starts + width)
    spans = np.column_stack(find_true_spans(removed))
    bounds = [0, *np.append(word_starts, len(text))[spans.ravel()].tolist(), len(text)]
    cleaned = b"".join(
        text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return (
        cleaned.rstrip() if removed[-1] else cleaned,
        len(removed),
        int(removed.sum()),
        list(map(tuple, spans.tolist())),
    )
