"""From raw documents to token ids: filter by language, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last return only ``DOCUMENT_COLUMNS``. Null ids, languages and sources pass
through every stage, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelweave.llm import (
    chunked_bpe,
    decontamination,
    language_id,
    simhash,
    substring_dedup,
)
from panelweave.llm.frames import staging
from panelweave.llm.queries import read_table
from panelweave.runtime import new_work_path
from panelweave.sources.storage import store_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SHARE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no language covering at least half its words.

    The model is trained on the documents that have a language label. If none are labelled, languages
    cannot be identified, so every document containing a letter is kept.
    """
    model = language_id.train_language_crf(docs)
    is_valid = (
        F.col("score") >= MIN_LANGUAGE_SHARE
        if model.languages
        else F.col("text").rlike(r"\p{L}")
    )
    return (
        language_id.identify_languages(docs, model)
        .where(is_valid)
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster, and deduplicate identical rows."""
    return simhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also appear in an earlier document, and update ``n_chars``.

    Documents with all their words removed are dropped. Those with none removed are kept unchanged, even if empty.
    """
    deduped = substring_dedup.remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS))
    updated = deduped.withColumn(
        "n_chars", F.expr("if(n_removed > 0, length(text), n_chars)")
    )
    return updated.where("n_removed = 0 OR n_removed < n_words").select(
        *DOCUMENT_COLUMNS
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with null or empty text are kept."""
    flagged = decontamination.mark_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return flagged.where("NOT contaminated").select(*DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` for every row. Null or empty text yields no tokens."""
    return chunked_bpe.encode(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging each result as Parquet for the next stage.

    The final result is written to ``output``, which defaults to a new directory under
    ``spark.checkpoint.dir``. Intermediate results are deleted when the run ends.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with staging(spark) as materialise:
        for name, transform in filter_stages:
            docs = materialise(transform(spark, docs, sf_dir), name)
        return store_table(
            final_stage(spark, docs, sf_dir), output or new_work_path(spark, "corpus")
        )
