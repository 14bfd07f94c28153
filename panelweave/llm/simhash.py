"""Near-duplicate detection by intersecting the Hamming balls of SimHash fingerprints.

Two fingerprints within Hamming distance ``r`` share a variant halfway between them. Each distinct
fingerprint therefore emits its variants within half the radius, the variants are shuffled, and colliding
fingerprints are verified and linked. Fingerprints are deduplicated first, so the number of collisions
per variant is bounded by the ball size, regardless of how many documents are in a group.

Variants are partitioned by their upper 48 bits. A fingerprint's variants that differ only in the lower
16 bits map to the same bucket, so they are shuffled as a single record and expanded afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelweave.llm.arrays import (
    concat_ranges,
    find_duplicate_indices,
    runs,
    start_offsets,
)
from panelweave.llm.buckets import (
    BLOCK_SCHEMA,
    RECORDS_PER_BUCKET,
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
    text_or_empty,
    with_batch_columns,
)
from panelweave.operators.graphs import connected_components
from panelweave.operators.joins import null_safe_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_BUCKETS_PER_TASK = 4

_LOW_BITS_MASK = 0xFFFF
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# A variant with its upper bits hashed, and the index of the mask that recovers its fingerprint.
_VARIANT_DTYPE = np.dtype([("key", "<u8"), ("mask", "<u2")])


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and the ``component_id`` of its group.

    Text is split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is set in
    more than half of the shingles' XXH64 hashes, so ties give 0. A text shorter than a shingle counts
    as one shingle. Null and empty texts have fingerprint 0, which is matched like any other.

    Fingerprints within Hamming distance ``max_distance`` (0 to 5) are linked. Each connected component
    is identified by its smallest id, or null if all its ids are null. Duplicate rows are preserved,
    and sharing an id does not link rows. Empty input returns an empty DataFrame.
    """
    labelled_df = _assign_components(documents, shingle_words, max_distance)
    component_ids = labelled_df.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return null_safe_join(labelled_df, component_ids, ["component"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls sorted last. Exact duplicates are reduced to one row.
    """
    labelled_df = _assign_components(documents, shingle_words, max_distance)
    key_col = unique_column_name(documents, "key")
    first_row_key = F.expr("min(struct(doc_id IS NULL, doc_id, row_key)).row_key")
    canonical_keys = (
        labelled_df.groupBy("component")
        .agg(first_row_key.alias(key_col))
        .select(key_col)
    )
    keyed_df = documents.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return keyed_df.join(canonical_keys, key_col, "left_semi").drop(key_col)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return enough ``fingerprint`` pairs (``a``, ``b``) within ``max_distance`` to preserve connected components."""
    ball = _HammingBall(max_distance)
    distinct_df = checkpoint_frame(fingerprints.select("fingerprint").distinct())
    n_buckets = bucket_count(distinct_df.count() * ball.mean_size)
    repartitioned_df = distinct_df.repartition(
        math.ceil(n_buckets / _BUCKETS_PER_TASK), "fingerprint"
    )

    def find_bucket_pairs(bucket: pa.Table) -> pa.Table:
        return _find_verified_pairs(
            *ball.unfold(unpack_blocks(bucket, _VARIANT_DTYPE)), max_distance
        )

    variants = map_batches(
        repartitioned_df, partial(_bucket_variants, ball, n_buckets), BLOCK_SCHEMA
    )
    return checkpoint_frame(
        variants.groupBy("bucket")
        .applyInArrow(find_bucket_pairs, "a long, b long")
        .distinct()
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [[_compute_simhash(text, shingle_words) for text in texts.to_pylist()]]

    keyed_df = documents.select("doc_id", "text", row_key().alias("row_key"))
    hashed_df = with_batch_columns(
        keyed_df,
        compute_fingerprints,
        "fingerprint long",
        text_or_empty().cast("binary"),
    )
    fingerprints = checkpoint_frame(hashed_df.drop("text"))
    components = connected_components(link_fingerprints(fingerprints, max_distance))
    labelled_df = null_safe_join(
        fingerprints,
        components.toDF("fingerprint", "component"),
        ["fingerprint"],
        "left",
    )
    return checkpoint_frame(
        labelled_df.withColumn("component", F.coalesce("component", "fingerprint"))
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        repeat(_SEED),
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _half_radius_masks(max_distance: int) -> tuple[np.ndarray, int]:
    """Return the XOR masks in popcount order, and the number of leading masks applied to every fingerprint.

    An odd distance has no midpoint, so one of two fingerprints that far apart must flip an extra bit.
    Their parities differ, and the even-parity one applies the extra masks. A majority of the differing
    bits fall in the same 32-bit half, so only extra masks confined to one half are needed.
    """
    if not 0 <= max_distance <= 5:
        raise ValueError("max_distance must be 0 to 5")

    def build_masks(bits: Iterable[int], n_flips: int) -> list[int]:
        return [
            sum(1 << bit for bit in flipped_bits)
            for flipped_bits in combinations(bits, n_flips)
        ]

    half_radius, is_odd = divmod(max_distance, 2)
    common_masks = [
        mask
        for n_flips in range(half_radius + 1)
        for mask in build_masks(range(64), n_flips)
    ]
    extra_masks = (
        build_masks(range(32), half_radius + 1)
        + build_masks(range(32, 64), half_radius + 1)
        if is_odd
        else []
    )
    return np.array(common_masks + extra_masks, np.uint64), len(common_masks)


class _HammingBall:
    """Encodes fingerprint variants as compact shuffle records and decodes them."""

    def __init__(self, max_distance: int):
        self._masks, n_common = _half_radius_masks(max_distance)
        self.mean_size = (len(self._masks) + n_common) // 2
        # Group masks by their upper bits. Each group's head is the mask with no lower bits set.
        mask_to_index = {mask: index for index, mask in enumerate(self._masks.tolist())}
        group_ids = np.array(
            [mask_to_index[mask & ~_LOW_BITS_MASK] for mask in mask_to_index]
        )
        self._heads = np.unique(group_ids)
        self._members = np.argsort(group_ids, kind="stable")
        group_ids_by_parity = group_ids, group_ids[:n_common]
        self._sizes = np.array(
            [np.bincount(ids, minlength=len(group_ids)) for ids in group_ids_by_parity]
        )

    def fold(self, fingerprints: np.ndarray) -> np.ndarray:
        """Encode one record per variant group, sorted by key so that the leading key bytes compress well."""
        counts = np.count_nonzero(self._sizes, axis=1)[
            np.bitwise_count(fingerprints) % 2
        ]
        head_indices = self._heads[concat_ranges(0, counts)]
        keys = _mix_high_bits(
            np.repeat(fingerprints, counts) ^ self._masks[head_indices],
            _HASH_MULTIPLIER,
        )
        sort_order = np.argsort(keys)
        return as_records(_VARIANT_DTYPE, keys[sort_order], head_indices[sort_order])

    def unfold(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode records into all their variants and the source fingerprint of each."""
        head_indices = records["mask"]
        fingerprints = (
            _mix_high_bits(records["key"], pow(_HASH_MULTIPLIER, -1, 1 << 64))
            ^ self._masks[head_indices]
        )
        counts = self._sizes[np.bitwise_count(fingerprints) % 2, head_indices]
        sources = np.repeat(fingerprints, counts)
        return (
            sources
            ^ self._masks[
                self._members[
                    concat_ranges(start_offsets(self._sizes[0])[head_indices], counts)
                ]
            ],
            sources,
        )


def _mix_high_bits(values: np.ndarray, multiplier: int) -> np.ndarray:
    low_bits = values & _LOW_BITS_MASK
    return (values - low_bits) * multiplier + low_bits


def _bucket_variants(
    ball: _HammingBall, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    chunk_size = max(1, 2 * RECORDS_PER_BUCKET // ball.mean_size)
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            records = ball.fold(
                batch["fingerprint"].slice(start, chunk_size).to_numpy().view(np.uint64)
            )
            yield pack_blocks(records, (records["key"] >> 32) * n_buckets >> 32)


def _find_verified_pairs(
    variants: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.Table:
    """Pair fingerprints that collide on a variant with the fingerprint nearest to that variant.

    At a matching pair's midpoint, the nearest fingerprint is within half the radius of the variant, and
    so within the radius of all the others. A star graph around it has the same connectivity as all pairs.
    """
    collision_indices = find_duplicate_indices(variants)
    candidates = fingerprints[collision_indices]
    collision_indices = collision_indices[
        np.lexsort(
            (
                candidates,
                np.bitwise_count(candidates ^ variants[collision_indices]),
                variants[collision_indices],
            )
        )
    ]
    candidates = fingerprints[collision_indices]
    starts, lengths = runs(variants[collision_indices])
    nearest = np.repeat(candidates[starts], lengths)
    is_match = (candidates != nearest) & (
        np.bitwise_count(candidates ^ nearest) <= max_distance
    )
    pairs = np.sort(
        np.column_stack([candidates[is_match], nearest[is_match]]).view(np.int64),
        axis=1,
    )
    return (
        pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
        .group_by(["a", "b"], use_threads=False)
        .aggregate([])
    )
