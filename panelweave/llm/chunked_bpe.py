"""BPE encoding with chunk-level deduplication across documents, and decoding.

Texts are split by content-defined chunking: a rolling hash picks boundaries from the last few bytes only,
so a shared passage produces the same chunks at any offset. Each chunk that occurs in multiple documents
is encoded once, and its token ids are joined back to all of them. A boundary may fall inside a word, so
the text around each boundary is re-encoded in a window that expands until it matches both adjacent chunks.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelweave.llm.arrays import mix64
from panelweave.llm.frames import (
    WorkerCachedObject,
    map_batches,
    row_key,
    checkpoint_frame,
    staging,
    text_or_empty,
    with_batch_columns,
)
from panelweave.llm.tokenizer import ID_BYTES, Codec, to_id_lists, shared_codec
from panelweave.operators.joins import null_safe_join

CHUNK_BYTES = 512

# Outputs supported by `encode`: token ids as an array or as little-endian 32-bit integers, and decoded text.
OUTPUT_TYPES = {"token_ids": "array<int>", "token_bytes": "binary", "decoded": "string"}

# The gear hash shifts by one bit per byte, so a 16-bit hash has a 16-byte window.
_HASH_BYTES = 16
_GEAR_TABLE = mix64(np.arange(1, 257)).astype(np.uint16)


def encode(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    outputs: Sequence[str] = ("token_ids",),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Encode each row and return ``doc_id``, ``n_tokens`` and the ``outputs`` chosen from :data:`OUTPUT_TYPES`.

    The ids are identical to encoding the whole text, for any mean ``chunk_bytes`` and any tokenizer whose
    tokens never span a word and its trailing space. Null text is treated as empty and has no tokens.
    Rows with null ids and duplicate rows are encoded normally, and empty input returns an empty result.
    """
    codec = shared_codec(documents.sparkSession, tokenizer_path)
    rows = documents.select(
        "doc_id",
        row_key().alias("row_key"),
        text_or_empty().cast("binary").alias("text"),
    )
    # Compress texts before the joins, to about two thirds of their size with shuffle compression alone.
    packed = with_batch_columns(rows, _compress, "packed binary", F.col("text")).drop(
        "text"
    )

    with staging(documents.sparkSession) as stage:
        chunks = stage(_chunk_digests(rows, chunk_bytes), "chunks")
        shared_chunks = stage(
            _encode_shared_chunks(packed, chunks, codec, chunk_bytes), "shared"
        )
        chunks_by_row = null_safe_join(chunks, shared_chunks, ["digest"]).groupBy(
            "row_key"
        )
        reused = checkpoint_frame(
            chunks_by_row.agg(F.collect_list(F.struct("digest", "ids")).alias("reused"))
        )

    schema = ", ".join(
        ["n_tokens long", *(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)]
    )
    assemble = partial(_assemble_outputs, codec, chunk_bytes, outputs)
    encoded = with_batch_columns(
        packed.join(reused, "row_key", "left"),
        assemble,
        schema,
        F.col("packed"),
        F.col("reused"),
    )
    return encoded.select("doc_id", "n_tokens", *outputs)


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, preserving special tokens.

    Null and unknown ids are skipped, and a null or empty array decodes to an empty string.
    """
    codec = shared_codec(encoded.sparkSession, tokenizer_path)
    return with_batch_columns(
        encoded,
        lambda ids: [codec.get().decode(ids)],
        "decoded string",
        F.col("token_ids"),
    )


def find_chunk_bounds(text: bytes, chunk_bytes: int = CHUNK_BYTES) -> list[int]:
    """Return each chunk's start offset, followed by the text length. UTF-8 characters are never split."""
    data = np.frombuffer(text, np.uint8)
    rolling_hash = _GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        rolling_hash[shift:] += rolling_hash[:-shift] << shift
    candidates = np.flatnonzero(rolling_hash[:-1] < (1 << 16) // chunk_bytes) + 1
    # Enforce a minimum gap, since text that repeats every few bytes would otherwise produce tiny chunks.
    has_min_gap = np.diff(candidates, prepend=0) >= _HASH_BYTES
    return [
        0,
        *candidates[has_min_gap & (data[candidates] & 0xC0 != 0x80)].tolist(),
        len(text),
    ]


def _iter_hashed_chunks(
    text: bytes, bounds: Sequence[int]
) -> Iterator[tuple[bytes, bytes]]:
    """Yield the 128-bit digest and the bytes of each chunk."""
    for start, stop in pairwise(bounds):
        chunk = text[start:stop]
        yield xxhash.xxh3_128_digest(chunk), chunk


def _compress(texts: pa.Array) -> list[list[bytes]]:
    return [list(map(zstandard.ZstdCompressor(level=1).compress, texts.to_pylist()))]


def _chunk_digests(rows: DataFrame, chunk_bytes: int) -> DataFrame:
    def compute_digests(texts: pa.Array) -> list[list[list[bytes]]]:
        return [
            [
                list(
                    dict(
                        _iter_hashed_chunks(text, find_chunk_bounds(text, chunk_bytes))
                    )
                )
                for text in texts.to_pylist()
            ]
        ]

    with_digests = with_batch_columns(
        rows, compute_digests, "digests array<binary>", F.col("text")
    )
    deduplicated = with_digests.select("row_key", "digests").dropDuplicates(["row_key"])
    return deduplicated.select("row_key", F.explode("digests").alias("digest"))


def _encode_shared_chunks(
    packed: DataFrame,
    chunks: DataFrame,
    codec: WorkerCachedObject[Codec],
    chunk_bytes: int,
) -> DataFrame:
    """Encode each chunk shared by multiple documents once, returning its ``digest`` and compressed ``ids``."""
    assignments = (
        chunks.groupBy("digest")
        .agg(F.min("row_key").alias("row_key"), F.count("*").alias("n_documents"))
        .where("n_documents > 1")
        .groupBy("row_key")
        .agg(F.collect_list("digest").alias("digests"))
    )

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, list[bytes]]]:
        encode_chunk = codec.get().encode
        compress = zstandard.ZstdCompressor(level=1).compress
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            ids = []
            for text, digests in zip(
                map(decompress, batch["packed"].to_pylist()),
                batch["digests"],
                strict=True,
            ):
                chunks_by_digest = dict(
                    _iter_hashed_chunks(text, find_chunk_bounds(text, chunk_bytes))
                )
                ids += [
                    compress(encode_chunk(chunks_by_digest[digest]))
                    for digest in digests.as_py()
                ]
            yield batch["digests"].flatten(), ids

    source_documents = packed.join(assignments, "row_key").select("packed", "digests")
    return map_batches(
        source_documents, encode_batches, "digest binary, ids binary"
    ).dropDuplicates(["digest"])


def _assemble_outputs(
    shared: WorkerCachedObject[Codec],
    chunk_bytes: int,
    outputs: Sequence[str],
    packed: pa.Array,
    reused: pa.Array,
) -> Iterator[Any]:
    codec = shared.get()
    decompress = zstandard.ZstdDecompressor().decompress
    encoded = []
    for text, shared_chunks in zip(
        map(decompress, packed.to_pylist()), reused.to_pylist(), strict=True
    ):
        ids_by_digest = {
            chunk["digest"]: decompress(chunk["ids"]) for chunk in shared_chunks or ()
        }
        bounds = find_chunk_bounds(text, chunk_bytes)
        encoded_chunks = []
        for digest, chunk in _iter_hashed_chunks(text, bounds):
            if digest not in ids_by_digest:
                ids_by_digest[digest] = codec.encode(chunk)
            encoded_chunks.append(ids_by_digest[digest])
        encoded.append(_join_chunks(codec, text, bounds, encoded_chunks))

    id_lists = to_id_lists(encoded)
    yield id_lists.value_lengths()
    for name in outputs:
        yield (
            codec.decode(id_lists)
            if name == "decoded"
            else {"token_ids": id_lists, "token_bytes": encoded}[name]
        )


def _join_chunks(
    codec: Codec, text: bytes, bounds: Sequence[int], encoded_chunks: Sequence[bytes]
) -> bytes:
    """Concatenate the token ids of a text's chunks, re-encoding a window around each boundary in order.

    Each half of the window must encode to the same ids as the chunk it overlaps, and the full window must
    start and end with the same tokens as its halves. A window that spans later boundaries also repairs them.
    """
    ids, next_chunk = bytearray(encoded_chunks[0]), 1
    while next_chunk < len(encoded_chunks):
        boundary = start = stop = bounds[next_chunk]
        is_aligned, n_words = False, 2
        while not is_aligned:
            for _ in range(n_words):
                start = _word_end_before(text, start)
                stop = _word_end_after(text, stop)
            window_ids = codec.encode(text[start:stop])
            if start == 0 and stop == len(text):
                return window_ids
            last_chunk = bisect_left(bounds, stop) - 1
            left_ids = codec.encode(text[start:boundary])
            right_ids = codec.encode(text[bounds[last_chunk] : stop])
            is_aligned = (
                ids.endswith(left_ids)
                and encoded_chunks[last_chunk].startswith(right_ids)
                and (start == 0 or window_ids[:ID_BYTES] == left_ids[:ID_BYTES])
                and (
                    stop == len(text) or window_ids[-ID_BYTES:] == right_ids[-ID_BYTES:]
                )
            )
            n_words *= 2
        ids[len(ids) - len(left_ids) :] = (
            window_ids + encoded_chunks[last_chunk][len(right_ids) :]
        )
        next_chunk = last_chunk + 1
    return bytes(ids)


def _word_end_before(text: bytes, offset: int) -> int:
    while (offset := text.rfind(b" ", 0, offset)) > 0:
        if _follows_word(text, offset):
            return offset
    return 0


def _word_end_after(text: bytes, offset: int) -> int:
    while (offset := text.find(b" ", offset + 1)) > 0:
        if _follows_word(text, offset):
            return offset
    return len(text)


def _follows_word(text: bytes, offset: int) -> bool:
    return not text[max(offset - 4, 0) : offset].decode(errors="ignore")[-1:].isspace()
