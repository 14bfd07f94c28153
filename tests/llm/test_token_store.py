"""Round-trip tests that write token stores and read them back with Spark and PyArrow."""

import struct
import zlib
from itertools import accumulate, chain
from random import Random

import pyarrow.parquet as pq
import pytest

from panelweave.llm import queries
from panelweave.llm.token_store import (
    StorageLayout,
    read_token_range,
    read_tokens,
    write_tokens,
)
from panelweave.settings import overriding
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SMALL_ARROW_BATCH_CONF,
    documents,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

MULTI_FILE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_files_preserve_token_order_and_support_range_reads(
    spark, tmp_path, encoding, stored_as
):
    random = Random(1)
    texts = [
        *(generate_text(random, 400) for _ in range(150)),
        *EDGE_CASE_TEXTS,
        generate_text(random, 30_000),
    ]
    token_ids = [reference_token_ids(text) + [1] for text in texts]
    token_stream = list(chain(*token_ids))
    rows = random.sample(list(enumerate(texts)), len(texts))
    with overriding(spark, MULTI_FILE_CONF | SMALL_ARROW_BATCH_CONF):
        layout = StorageLayout(encoding, row_group_bytes=20_000, page_bytes=8_000)
        write_tokens(
            with_conflicting_columns(documents(spark, rows)),
            str(tmp_path),
            1,
            layout=layout,
        )

    files = [pq.ParquetFile(path) for path in sorted(tmp_path.glob("tokens/*.parquet"))]
    assert [
        doc_tokens
        for file in files
        for doc_tokens in file.read()["token_ids"].to_pylist()
    ] == token_ids
    assert len(files) == 3 and files[0].num_row_groups > 1
    column_chunk = files[0].metadata.row_group(0).column(3)
    assert (
        stored_as in column_chunk.encodings
        and column_chunk.has_offset_index
        and column_chunk.has_column_index
    )

    offsets = list(accumulate(map(len, token_ids), initial=0))
    assert_rows_equal(
        read_tokens(spark, str(tmp_path)),
        zip(range(len(token_ids)), offsets, map(len, token_ids), token_ids),
    )
    for start, stop in (
        (offsets[40] + 5, offsets[90] + 1),
        (len(token_stream), len(token_stream) + 9),
    ):
        range_rows = (
            read_token_range(spark, str(tmp_path), start, stop)
            .orderBy("start")
            .collect()
        )
        assert [
            token_id for row in range_rows for token_id in row.token_ids
        ] == token_stream[start:stop]


def test_sorts_null_ids_last_and_preserves_duplicates(spark, tmp_path):
    write_tokens(
        documents(spark, [(None, "c"), (2, "b"), (2, "b"), (-1, None)]),
        str(tmp_path),
        1,
    )
    stored_df = read_tokens(spark, str(tmp_path)).drop("token_ids")
    assert_rows_equal(stored_df, [(-1, 0, 1), (2, 1, 2), (2, 3, 2), (None, 5, 2)])


def test_empty_input_round_trips(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), None)
    assert read_tokens(spark, str(tmp_path)).isEmpty()


def test_token_digests_match_reference_on_sample(spark, sample):
    expected, offset = [], 0
    for row in sorted(queries.read_table(spark, sample, "documents").collect()):
        token_ids = reference_token_ids(row.text) + [1]
        expected.append(
            (
                row.doc_id,
                offset,
                len(token_ids),
                zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
            )
        )
        offset += len(token_ids)
    assert_rows_equal(queries.stored_token_digests(spark, sample), expected)
