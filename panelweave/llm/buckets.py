"""Pack large numbers of small records into binary blocks to avoid per-row shuffle overhead.

Each task hashes its records into buckets and emits one row per bucket, which Spark then groups. The
bucket count scales with the input size so that each bucket fits in a task's memory.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from panelweave.llm.arrays import runs

BLOCK_SCHEMA = "bucket int, block binary"
RECORDS_PER_BUCKET = 1_000_000


def bucket_count(n_records: float) -> int:
    """Return the number of buckets needed for ``n_records``."""
    return max(1, math.ceil(n_records / RECORDS_PER_BUCKET))


def pack_blocks(
    records: np.ndarray, bucket_ids: np.ndarray
) -> tuple[np.ndarray, list[bytes]]:
    """Serialize records into one block per non-empty bucket, returning the :data:`BLOCK_SCHEMA` columns.

    Blocks are byte-transposed: the first byte of every record, then the second, and so on. The high
    bytes of small numbers then form long runs, which compress well during the shuffle.
    """
    # Pack the bucket ID into the high 32 bits and the record index into the low 32 to make the sort stable.
    sort_keys = np.sort(bucket_ids.astype(np.int64) << 32 | np.arange(len(records)))
    sorted_bucket_ids = sort_keys >> 32
    rows = (
        records.view(np.uint8)
        .reshape(len(records), records.itemsize)
        .take(sort_keys & 0xFFFFFFFF, axis=0)
    )
    starts, lengths = runs(sorted_bucket_ids)
    spans = zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
    return sorted_bucket_ids[starts], [
        rows[start:stop].T.tobytes() for start, stop in spans
    ]


def unpack_blocks(bucket: pa.Table, layout: np.dtype) -> np.ndarray:
    """Deserialize all of a bucket's blocks into a single array of records."""
    blocks = (np.frombuffer(block.as_buffer(), np.uint8) for block in bucket["block"])
    byte_planes = np.hstack([block.reshape(layout.itemsize, -1) for block in blocks])
    return np.ascontiguousarray(byte_planes.T).view(layout).ravel()


def as_records(layout: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field of ``layout``."""
    records = np.empty(len(fields[0]), layout)
    for name, values in zip(layout.names, fields, strict=True):
        records[name] = values
    return records
