"""Compare chunked BPE encoding and decoding with the tokenizers library run on whole texts."""

import struct
from itertools import pairwise
from pathlib import Path
from random import Random

import pytest

from panelweave.llm import chunked_bpe, queries
from panelweave.llm.frames import WorkerCachedObject
from panelweave.llm.tokenizer import DEFAULT_TOKENIZER, Codec
from panelweave.runtime import local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    library,
    reference_token_ids,
    generate_text,
    sha256,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

TOKENIZERS = [DEFAULT_TOKENIZER, "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    *"aAéÉßİΣÿ1'.!<\u0301漢😀\n\t\x1c\u00a0\u2003",
    " ",
    " ",
    " ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def pack_token_ids(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_joined_chunks_match_reference_for_arbitrary_boundaries(name):
    codec = Codec(Path(tokenizer_path(name)).read_text("utf-8"), memo_words=50)
    rng = Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(2, 60)))
        split_offsets = sorted(
            rng.sample(range(1, len(text)), rng.randint(0, min(len(text) - 1, 8)))
        )
        data = text.encode()
        bounds = [
            0,
            *(len(text[:offset].encode()) for offset in split_offsets),
            len(data),
        ]
        encoded_chunks = [
            codec.encode(data[start:stop]) for start, stop in pairwise(bounds)
        ]
        assert chunked_bpe._join_chunks(
            codec, data, bounds, encoded_chunks
        ) == pack_token_ids(reference_token_ids(text, name)), text


def test_long_words_are_encoded_but_not_cached():
    codec = Codec(Path(tokenizer_path()).read_text("utf-8"))
    text = f"short {'漢字かな' * 200} {'Kalo' * 200}?! short"
    assert codec.encode(text.encode()) == pack_token_ids(reference_token_ids(text))
    assert set(codec._memo) == {b"short", b"?!"}


def test_chunks_are_stable_when_passage_is_shifted():
    passage = generate_text(Random(2), 3000, "bb").encode()

    def get_chunks(text):
        return {
            text[start:stop].decode()
            for start, stop in pairwise(chunked_bpe.find_chunk_bounds(text))
        }

    assert len(get_chunks(passage)) > 20
    assert (
        len(
            get_chunks(passage)
            - get_chunks(b"some other start " + passage + b" and end")
        )
        <= 3
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_shared_passages_and_edge_cases_match_reference(spark, name):
    rng = Random(3)
    passage = generate_text(rng, 300, "bb")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        generate_text(rng, 3000, "cc").replace(" ", ""),
        "la " * 5000,
    ]
    texts += [
        generate_text(rng, n) + passage + generate_text(rng, n) for n in range(12)
    ]
    rows = [
        *enumerate(texts),
        (3, passage),
        (3, passage),
        (None, passage),
        (None, "other"),
    ]
    documents_df = with_conflicting_columns(documents(spark, rows))
    encoded_df = chunked_bpe.encode(documents_df, tokenizer_path(name), chunk_bytes=64)
    expected_ids = [reference_token_ids(text, name) for _, text in rows]
    assert_rows_equal(
        chunked_bpe.decode(encoded_df, tokenizer_path(name)),
        [
            (row[0], len(token_ids), token_ids, library(name).decode(token_ids, False))
            for row, token_ids in zip(rows, expected_ids)
        ],
    )


def test_shared_chunks_are_encoded_once(spark, monkeypatch):
    encoded_bytes = spark.sparkContext.accumulator(0)

    class CountingCodec(Codec):
        def encode(self, text):
            encoded_bytes.add(len(text))
            return super().encode(text)

    class UncachedCodecProvider(WorkerCachedObject):
        def get(self):
            return CountingCodec(self._shared.value["data"])

    tokenizer_json = Path(tokenizer_path()).read_text("utf-8")
    monkeypatch.setattr(
        chunked_bpe,
        "shared_codec",
        lambda *_: UncachedCodecProvider(spark, None, tokenizer_json),
    )
    passage = generate_text(Random(4), 5000)
    chunked_bpe.encode(
        documents(spark, [(n, f"{n} {passage}") for n in range(20)])
    ).collect()
    assert len(passage) < encoded_bytes.value < 5 * len(passage)


def test_decode_skips_invalid_token_ids(spark):
    token_ids = reference_token_ids("hello there")
    rows = [
        (None,),
        ([],),
        ([token_ids[0], None, -4, 10**6, token_ids[1]],),
        ([49407],),
    ]
    decoded_df = chunked_bpe.decode(
        local_table(spark, rows, "token_ids array<int>").coalesce(1)
    )
    assert_rows_equal(
        decoded_df.select("decoded"),
        zip(["", "", "hello</w> there</w>", "<|endoftext|>"]),
    )


def test_empty_input_returns_no_rows(spark):
    assert chunked_bpe.encode(documents(spark, [])).isEmpty()


def test_round_trip_report_matches_reference_on_sample_data(spark, sample):
    expected = []
    for row in queries.read_table(spark, sample, "documents").collect():
        token_ids = reference_token_ids(row.text)
        expected.append(
            (
                row.doc_id,
                len(token_ids),
                sha256(pack_token_ids(token_ids)),
                sha256(library().decode(token_ids, False)),
            )
        )
    assert_rows_equal(queries.bpe_round_trip(spark, sample), expected)
