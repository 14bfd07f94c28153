"""Queries that run the operators on a folder of tables and return one row per document or vector.

Large outputs are summarized by size and digest so that results can be compared across runs or systems.
Constants ending in ``_SQL`` are equivalent queries in plain DuckDB SQL.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelweave.llm import (
    chat,
    chunked_bpe,
    decontamination,
    embedding_dedup,
    language_id,
    quality,
    sharding,
    simhash,
    substring_dedup,
    token_store,
)
from panelweave.llm.frames import checkpoint_frame, text_or_empty, with_batch_columns
from panelweave.llm.text_statistics import with_statistics
from panelweave.runtime import temporary_folder
from panelweave.sources.storage import literal_path

END_OF_DOCUMENT_ID = 1
N_SHARDS = 24


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(literal_path(f"{str(folder).rstrip('/')}/{name}.parquet"))


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's same-label matches at a cosine threshold of 0.93, its group and whether it is kept."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings")
    )


def chat_example_digests(turns: DataFrame) -> DataFrame:
    """Expand conversations into examples and summarize their parsed turns and trainable text per conversation."""

    def format_turn(turn: Column) -> Column:
        return F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))

    parsed_df = chat.build_prefix_examples(turns, keep_unanswered=True).select(
        "conv_id",
        F.when(
            F.col("is_whole"), F.transform(chat.parse_turns(F.col("text")), format_turn)
        ).alias("turns"),
        F.struct("n_turns", chat.extract_trainable_text().alias("text")).alias("reply"),
        F.length("text").alias("n_chars"),
    )
    conversations = parsed_df.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join("turns", ""), 256)).alias("turns_sha256"),
        F.concat_ws("", F.sort_array(F.collect_list("reply"))["text"]).alias("trained"),
        F.sum("n_chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
        "n_examples",
    )


CONVERSATION_DIGESTS_SQL = """
WITH turns AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
sized AS (
    SELECT *, role || chr(10) || text || chr(10) AS lines,
           length('<turn>' || role || '<say>' || text || '</turn>' || chr(10))
           + 3 * len(regexp_extract_all(lines, '<turn>|<say>|</turn>'))
           + 4 * len(regexp_extract_all(lines, '&amp;|&lt;')) AS n_chars
    FROM turns),
prefixes AS (
    SELECT *, row_number() OVER so_far AS place, sum(n_chars) OVER so_far AS prefix_chars,
           role = 'assistant' OR place = count(*) OVER (PARTITION BY conv_id) AS ends_example
    FROM sized WINDOW so_far AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text ROWS UNBOUNDED PRECEDING)),
joined AS (
    SELECT conv_id, count(*) AS n_turns, string_agg(lines, '' ORDER BY place) AS whole,
           coalesce(string_agg(text, '' ORDER BY place) FILTER (role = 'assistant'), '') AS said,
           sum(prefix_chars) FILTER (ends_example) AS n_chars, count(*) FILTER (ends_example) AS n_examples
    FROM prefixes GROUP BY conv_id)
SELECT conv_id, n_turns, sha256(whole) AS turns_sha256, length(said) AS loss_chars, sha256(said) AS loss_sha256,
       n_chars::BIGINT AS formatted_chars, n_examples
FROM joined
"""


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    documents = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = language_id.train_language_crf(documents.where("NOT held_out"))
    return language_id.identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate group, linking at Hamming distance 3 or less."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def stored_token_digests(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read back each one's position, length and CRC-32.

    The store is temporary unless ``output_dir`` is given.
    """

    def compute_checksums(token_lists: pa.ListArray) -> list[list[int]]:
        return [
            [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in token_lists]
        ]

    with temporary_folder(spark) as temp_dir:
        store_dir = output_dir or temp_dir
        token_store.write_tokens(
            read_table(spark, sf_dir, "documents"), store_dir, END_OF_DOCUMENT_ID
        )
        tokens_df = token_store.read_tokens(spark, store_dir)
        return checkpoint_frame(
            with_batch_columns(
                tokens_df, compute_checksums, "ids_crc32 long", F.col("token_ids")
            ).drop("token_ids")
        )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded_df = chunked_bpe.encode(
        read_table(spark, sf_dir, "documents"), outputs=("token_bytes", "decoded")
    )
    return encoded_df.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_bytes, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark, a digest of matched items and a contamination flag."""
    tables = (read_table(spark, sf_dir, name) for name in ("documents", "benchmark"))
    return decontamination.mark_contamination(*tables).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents
          UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)),
windows AS (
    SELECT item_id, least(len(words), 13) AS width,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM texts WHERE doc_id IS NULL AND len(words) > 0),
phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS first,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows) WHERE doc_id IS NOT NULL),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT doc_id, item_id, unnest(range(first, first + width)) AS word FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words removed from each document as duplicates of earlier documents, and hash the remaining text."""
    deduplicated_df = substring_dedup.remove_repeated_passages(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH lists AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS list FROM documents),
words AS (SELECT doc_id, unnest(list) AS word, unnest(range(len(list))) AS place FROM lists),
windows AS (
    SELECT *, if(count(*) OVER ahead = 13, string_agg(word, ' ') OVER ahead, NULL) AS phrase
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (SELECT *, phrase IS NOT NULL AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS seen FROM windows),
marked AS (SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble trained without the 20% ``held_out`` split."""
    documents = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", _in_fold(0, of=5).alias("held_out")
    )
    features_df = checkpoint_frame(with_statistics(documents).drop("text"))
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality").distinct()
    model = quality.fit_rule_ensemble(
        features_df.where("NOT held_out").join(labels, "doc_id")
    )
    return quality.score_quality(features_df, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot with 24 shards, and its shard after scaling to 25.

    ``law`` is ``key``: assignment depends only on id and shard count, and adding a shard moves rows only to it.
    """
    documents = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded_df = sharding.assign_slots(
        sharding.assign_shards(documents, sharding.build_even_layout(N_SHARDS))
    )
    resharded_df = sharding.assign_shards(
        sharded_df, sharding.build_even_layout(N_SHARDS + 1), prefix="grown_"
    )
    return resharded_df.select(
        *documents.columns, "shard", "slot", "grown_shard", "region", "rack"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
