"""Corpus jobs that run on a folder of tables, with equivalent DuckDB SQL where possible."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length

from hopyard.llm import presets
from hopyard.llm.approximate_search import ApproximateSearch
from hopyard.llm.boilerplate import drop_boilerplate
from hopyard.llm.exact_search import ExactSearch
from hopyard.llm.markup import extract_host, extract_visible_text
from hopyard.llm.near_duplicates import NearDuplicateDetector
from hopyard.llm.pieces import round_trip
from hopyard.llm.presets import read_corpus_table
from hopyard.llm.sharding import record_size, write_shards
from hopyard.llm.token_counts import count_tokens
from hopyard.llm.token_files import TokenFiles
from hopyard.llm.tokenizer import TokenizerFile
from hopyard.session import materialize, ensure_min_parallelism, new_scratch_path

CONTEXT_TOKENS = 4096
SHARDS = 24
NEIGHBOURS = 20


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's word allocation in the data mix. Source weights cycle through 3, 1
    and 2, the budget is 150% of the corpus word count, and no source repeats more than twice.
    """
    return presets.SOURCE_MIX.plan(read_corpus_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    counts_df = count_tokens(
        _texts(spark, folder), TokenizerFile.read(presets.PIECE_MODEL)
    )
    return counts_df.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as binary token files with 0 as the end-of-document id, then read back each
    document's start offset, token count and checksum."""
    files = TokenFiles(new_scratch_path(spark, "tokens"))
    docs = read_corpus_table(spark, folder, "documents")
    files.write(docs, TokenizerFile.read(presets.BYTE_MODEL), end_id=0)
    return files.checksums(files.index(spark)).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for every twentieth vector."""
    return ApproximateSearch(NEIGHBOURS).neighbours(
        *_read_vectors_and_queries(spark, folder)
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the decoded text."""
    encoded_df = round_trip(
        _texts(spark, folder), TokenizerFile.read(presets.PIECE_MODEL)
    )
    return encoded_df.select("doc_id", *presets.encoding_digests())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's quality score and label, excluding held-out labels from training."""
    docs = _texts(spark, folder)
    scored_df = presets.train_corpus_quality_model(spark, docs, folder).score(docs)
    predicted = (
        (col("score") >= presets.QUALITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scored_df.select(
        "doc_id", presets.held_out().alias("held_out"), "score", predicted
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle the corpus into 24 shards balanced by row count and return the shard assignments."""
    docs = read_corpus_table(spark, folder, "documents")
    return write_shards(docs, new_scratch_path(spark, "shards"), SHARDS).select(
        "doc_id",
        record_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 inner products for every twentieth vector, quantising to steps of 1/64."""
    return ExactSearch(NEIGHBOURS, scale=64).neighbours(
        *_read_vectors_and_queries(spark, folder)
    )


TOP_INNER_PRODUCTS_SQL = """
WITH grid AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_dot_product(q.v, d.v)::BIGINT AS score
    FROM grid q JOIN grid d ON q.vec_id % 20 = 0 AND q.vec_id <> d.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's text, dropping lines found on more than 2% of its host's pages."""
    pages = read_corpus_table(spark, folder, "pages")
    texts = pages.select("page_id", extract_host("url"), extract_visible_text("html"))
    materialized_df = materialize(texts.toDF("page_id", "host", "text"), "page-texts")
    return drop_boilerplate(materialized_df, site="host", key="page_id")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents linked by at least 85% Jaccard similarity of their three-word shingles."""
    return NearDuplicateDetector(words=3, threshold=0.85).classes(_texts(spark, folder))


NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([concat_ws(' ', w[i], w[i + 1], w[i + 2])
                   FOR i IN generate_series(1, greatest(len(w) - 2, 1))]) AS shingle
    FROM worded WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n + y.n - common)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reach JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_min_parallelism(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )


def _read_vectors_and_queries(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    vectors = read_corpus_table(spark, folder, "embeddings")
    return vectors, vectors.filter("vec_id % 20 = 0")
