"""Queries that run each operator with its standard settings on the full tables of a corpus.

The corpus directory contains ``documents`` (doc_id, text), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding), each as ``<name>.parquet``. Long outputs are reported as hashes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmill.llm.jaccard_join import jaccard_join
from sessionmill.llm.licenses import scan_licenses
from sessionmill.llm.main_text import extract_main_text
from sessionmill.llm.packing import CAPACITIES, pack_sequences
from sessionmill.llm.piece_codec import decode_ids, encode_texts
from sessionmill.llm.pii import find_pii
from sessionmill.llm.pii_patterns import PATTERN_KINDS
from sessionmill.llm.quality import score_quality
from sessionmill.llm.token_counts import count_tokens
from sessionmill.llm.top_k import quantize, search_top_k


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _format_spans(spans: Column) -> Column:
    return F.concat_ws(
        ",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PII per document: pattern match counts by kind, a hash of the matches, and all spans."""
    pattern_spans = F.filter("spans", lambda span: ~span.by_model)

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    return find_pii(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(_format_spans(pattern_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and the counts of blocks removed for repetition and markup."""
    return extract_main_text(_read_table(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_repeat_blocks",
        "n_markup_blocks",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    return decode_ids(encode_texts(_read_table(spark, data_dir, "documents"))).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return byte and token counts per document, flagging those over the maximum sequence length."""
    return count_tokens(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > max(CAPACITIES)).alias("over_limit"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected license, if any, and all matching licenses."""
    return scan_licenses(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "license",
        "dice",
        F.concat_ws(",", "matches.license").alias("licenses"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality signals, quality probability and filter result."""
    return score_quality(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and number of similarity links."""
    return jaccard_join(_read_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document's tokens in the packed training sequences."""
    return pack_sequences(count_tokens(_read_table(spark, data_dir, "documents")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches for every 20th embedding, excluding self-matches.

    Vectors are quantized in steps of 1/64.
    """
    vectors = quantize(_read_table(spark, data_dir, "embeddings"), 64)
    return search_top_k(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


NEAREST_EMBEDDINGS = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.steps, v.steps)::BIGINT AS score
    FROM usable q JOIN usable v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""
