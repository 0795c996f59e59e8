"""Build training sequences from raw documents: quality filtering, SimHash and substring dedup, mixing and packing.

Every stage takes (spark, docs, sf_dir). All but the last preserve the columns of `docs`, including extra
columns with any name. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from catchment.llm.jobs import read_documents, plan_default_mix, plan_default_packing
from catchment.llm.mixing import apply_mix_plan
from catchment.llm.quality import keep_good_documents
from catchment.llm.simhash import keep_one_per_group
from catchment.llm.substring_dedup import deduplicate_substrings
from catchment.storage.folders import job_folder, own_scratch


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the thresholds for their language and source.

    Null and empty texts are dropped. A null language or source forms its own group, and rows with a null
    or duplicate ID are evaluated like any other.
    """
    return keep_good_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash group.

    Null texts and texts with no words share one group. Duplicate rows are kept once, ties on ID are broken
    by text hash, and a row with a null ID is kept only if every ID in its group is null.
    """
    return keep_one_per_group(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans that appear in an earlier document, and drop documents that become empty.

    Null and empty texts are unchanged. Rows with the same ID are not deduplicated against each other, and rows
    with a null ID are excluded from matching. `n_chars` is recomputed and is null for a null text.
    """
    deduped_df = deduplicate_substrings(docs)
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the mix plan, preserving its ID.

    A null source counts as its own source, and duplicate rows count as separate documents. Texts with no words
    do not count toward their source's target, and a source with no words produces no rows.
    """
    return apply_mix_plan(docs, plan_default_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and its position in a packed sequence.

    A null or empty text yields only the EOS token. Rows with a null or duplicate ID are packed like any other.
    """
    return plan_default_packing(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir`. Each stage reads the previous stage's Parquet output.

    Rerunning with the same `work_dir` resumes after the last completed stage.
    """
    folder = job_folder(spark, "corpus_pipeline", work_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if not (folder / name).exists():
            with own_scratch():
                folder.write_once(name, stage(spark, docs, sf_dir).write.parquet)
        docs = spark.read.parquet((folder / name).path)
    return docs
