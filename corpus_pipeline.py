"""Convert raw documents into token ids for a training data mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT

Each stage consumes the previous stage's output. Results are materialized as Parquet between
stages, so losing an executor only requires recomputing tasks from the current stage.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from hopyard.llm import presets
from hopyard.llm.boilerplate import drop_boilerplate
from hopyard.llm.frames import unique_column_name
from hopyard.llm.near_duplicates import NearDuplicateDetector
from hopyard.llm.pieces import round_trip
from hopyard.llm.tokenizer import TokenizerFile
from hopyard.session import (
    build_session,
    drop_scratch_tables,
    frees_scratch,
    materialize,
    ensure_min_parallelism,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality model, including null, empty and blank texts."""
    return presets.train_corpus_quality_model(spark, docs, sf_dir).keep_good(
        docs, presets.QUALITY_THRESHOLD
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that repeat within a source, and drop documents left blank as a result.

    Exact duplicate documents count once, so they stay intact for the next stage to deduplicate.
    ``n_chars`` is recomputed for modified texts. Null or empty texts pass through unchanged.
    """
    dropped_count_col = unique_column_name(docs, "dropped")
    cleaned_df = drop_boilerplate(
        docs, site="source", count_as=dropped_count_col, copies_as_one=True
    )
    is_unchanged = col(dropped_count_col) == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    filtered_df = cleaned_df.withColumn("n_chars", n_chars).filter(
        is_unchanged | col("text").rlike(r"\S")
    )
    return filtered_df.drop(dropped_count_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return NearDuplicateDetector(words=5, threshold=0.8).drop(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Oversampled documents repeat with the same id."""
    return presets.SOURCE_MIX.apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning token ids with digests of the ids and the decoded text."""
    model = TokenizerFile.read(presets.PIECE_MODEL)
    encoded_df = round_trip(docs.select("doc_id", "source", "text"), model)
    return encoded_df.select("doc_id", *presets.encoding_digests(), "source", "ids")


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", drop_near_duplicates),
    ("mix", mix_sources),
    ("encode", encode),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces an empty result."""
    docs = ensure_min_parallelism(presets.read_corpus_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        drop_scratch_tables(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline on the corpus directory given on the command line."""
    parser = ArgumentParser(
        description="From raw documents to the token ids of a training mix."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    options = parser.parse_args()
    encoded_df = run(build_session("corpus pipeline"), options.corpus)
    encoded_df.write.parquet(options.output)
    drop_scratch_tables(encoded_df)


if __name__ == "__main__":
    main()
