"""Predefined corpus jobs that read the `documents` table from a landing area.

Each job applies one operator to all documents and reports per-document results. Texts and token ids are
replaced by checksums so that output can be compared cheaply across runs or machines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, lit, regexp_replace, sha2, trim

from catchment.llm.licenses import scan_licenses
from catchment.llm.mixing import plan_mix, round_robin_weights
from catchment.llm.packing import pack_documents
from catchment.llm.quality import COUNT_COLUMNS, evaluate_quality
from catchment.llm.simhash import find_near_duplicate_groups
from catchment.llm.substring_dedup import remove_repeated_words
from catchment.llm.suffix_dedup import remove_repeated_bytes
from catchment.llm.texts import WHITESPACE_PATTERN
from catchment.llm.token_files import read_token_files, write_token_files
from catchment.llm.tokens import resolve_tokenizer_path
from catchment.sources.landing import Landing
from catchment.storage.folders import job_folder

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
PACKED_END_ID = 0
STORED_END_ID = 1

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).read("documents")


def plan_default_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix 1.5 times the size of the corpus, with each source capped at two epochs."""
    return plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS), MIX_SHARE, MAX_EPOCHS)


def plan_default_packing(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return all document chunks with their positions in 2048-token sequences."""
    return pack_documents(
        docs,
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
        PACKED_END_ID,
        SEQUENCE_TOKENS,
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and summarize the result per document."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return plan_default_packing(read_documents(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the thresholds for its language and source."""
    quality_df = evaluate_quality(read_documents(spark, data_dir))
    return quality_df.selectExpr(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules"
    )


def token_file_export(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to compressed files, then read them back and summarize each document."""
    output_dir = job_folder(spark, "token_files", work_dir)
    write_token_files(
        read_documents(spark, data_dir),
        output_dir,
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
        STORED_END_ID,
    )
    return read_token_files(output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its near-duplicate group."""
    return find_near_duplicate_groups(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans that occur in an earlier document and summarize the result per document."""
    normalized_text = trim(
        regexp_replace(coalesce("kept", lit("")), WHITESPACE_PATTERN, " ")
    )
    deduplicated_df = remove_repeated_words(read_documents(spark, data_dir))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default mix."""
    plan_df = plan_default_mix(read_documents(spark, data_dir))
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, by mention or by template match."""
    return scan_licenses(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "array_join(base_labels, ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )
