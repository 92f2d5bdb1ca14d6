"""Table access and preset configuration for corpus preparation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from hopyard.llm.mixing import SourceMixer, cycling_weights
from hopyard.llm.quality import QualityModel, fit_quality_model

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_MODEL = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.3
SOURCE_MIX = SourceMixer(cycling_weights((3, 1, 2)), volume=1.5, most_repeats=2)


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_corpus_quality_model(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> QualityModel:
    """Fit the quality model on the corpus labels, excluding the holdout set."""
    return fit_quality_model(
        docs, read_corpus_table(spark, corpus_dir, "labels").filter(~held_out())
    )


def encoding_digests() -> list[Column]:
    """Return the token count and the SHA-256 digests of comma-joined ``ids`` and of ``decoded``."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
