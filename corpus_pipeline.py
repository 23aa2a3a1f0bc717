"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the output of the previous stage and the corpus directory.
Every stage except the last preserves the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmill.llm.jaccard_join import drop_near_duplicates
from sessionmill.llm.packing import pack_sequences
from sessionmill.llm.pii import mask_pii
from sessionmill.llm.quality import filter_quality
from sessionmill.llm.token_counts import count_tokens
from sessionmill.sources.shared import create_scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including null and empty texts."""
    return filter_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, including repeated rows, keeping each cluster's lowest id."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. No rows are dropped, and nulls are preserved."""
    return mask_pii(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences. A document without text yields a row with no sequence."""
    return pack_sequences(count_tokens(docs))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", keep_one_of_each),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes Parquet to a new directory named after it under ``output_dir``. The default
    is a shared scratch directory that only lasts for the lifetime of the Spark application.
    """
    output_dir = output_dir or create_scratch_folder(spark).path
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
