"""The corpus operators with their production settings, each a function of ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.packing import split_into_pieces, pack_pieces
from clickloom.llm.piece_sampling import decode_pieces, sample_pieces
from clickloom.llm.quality import QualityModel, fit_quality
from clickloom.llm.simhash import near_duplicate_groups
from clickloom.llm.supervision import add_predictions
from clickloom.llm.tables import held_out, read_table, training_labels
from clickloom.llm.threshold_search import quantize, top_inner_products
from clickloom.llm.token_counts import count_tokens
from clickloom.llm.token_files import read_token_files, write_token_files
from clickloom.llm.toxicity import ToxicityModel, fit_toxicity
from clickloom.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024
FILE_END_ID = 0
PACKING_END_ID = 2
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the documents in ``data_dir``, excluding held-out labels."""
    return fit_quality(
        read_table(spark, data_dir, "documents"),
        training_labels(spark, data_dir, "quality"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the documents in ``data_dir``, excluding held-out labels."""
    return fit_toxicity(
        read_table(spark, data_dir, "documents"),
        training_labels(spark, data_dir, "toxic"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), BYTE_TOKENIZER, CONTEXT_TOKENS
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by exact integer inner product, excluding self-matches."""
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_inner_products(
        vectors_df.filter(F.col("vec_id") % 50 == 0), vectors_df, k=5
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
SELECT q.vec_id AS query_id,
    row_number() OVER (PARTITION BY q.vec_id ORDER BY list_dot_product(q.vector, v.vector) DESC, v.vec_id)::INT AS rank,
    v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
FROM vectors q JOIN vectors v ON q.vec_id % 50 = 0 AND v.vec_id <> q.vec_id
QUALIFY rank <= 5
"""


def _classify_documents(
    spark: SparkSession, data_dir: str, score: Column, threshold: float
) -> DataFrame:
    scored_df = add_predictions(
        read_table(spark, data_dir, "documents"), score, threshold
    )
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether the toxicity filter rejects it."""
    return _classify_documents(
        spark, data_dir, toxicity_model(spark, data_dir).score(), TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it passes the quality filter."""
    return _classify_documents(
        spark, data_dir, quality_model(spark, data_dir).score(), QUALITY_THRESHOLD
    )


def token_file_index(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the corpus as range-coded token files, and read back each document's offset, length and checksum."""
    output_path = output_path or new_scratch_path(spark, "token-files")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_path,
        BYTE_TOKENIZER,
        FILE_END_ID,
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one SentencePiece encoding per document and check whether it round-trips to the original text."""
    docs_df = read_table(spark, data_dir, "documents")
    encoded_df = docs_df.select(
        "doc_id", "text", sample_pieces("text", "doc_id", PIECE_TOKENIZER).alias("ids")
    )
    is_lossless = decode_pieces("ids", PIECE_TOKENIZER).eqNullSafe(F.col("text"))
    return encoded_df.select(
        "doc_id",
        F.array_size("ids").alias("n_pieces"),
        "ids",
        is_lossless.alias("lossless"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences and return the position of each document piece."""
    pieces_df = split_into_pieces(
        read_table(spark, data_dir, "documents"),
        BYTE_TOKENIZER,
        PACKING_END_ID,
        CONTEXT_TOKENS,
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )
