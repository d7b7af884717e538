"""Build training sequences from raw documents: filter by quality and toxicity, remove near duplicates, then pack.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. The
classifiers are trained on the labelled documents there, so a document's score does not depend on upstream stages.
The first three stages only filter rows and pass any extra columns through unchanged. Every stage returns an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import queries
from clickloom.llm.packing import split_into_pieces, pack_pieces
from clickloom.llm.simhash import drop_near_duplicates
from clickloom.llm.tables import read_table
from clickloom.scratch import IterationCheckpointer


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts. Duplicates are kept."""
    return docs.filter(
        queries.quality_model(spark, sf_dir).score() >= queries.QUALITY_THRESHOLD
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the toxicity classifier. Null texts, empty texts and duplicates are kept."""
    return docs.filter(
        queries.toxicity_model(spark, sf_dir).score() < queries.TOXICITY_THRESHOLD
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group. Null and empty texts form a single group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's pieces with their token ids and sequence positions. Null text is treated as empty."""
    pieces = split_into_pieces(
        docs, queries.BYTE_TOKENIZER, queries.PACKING_END_ID, queries.CONTEXT_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")), queries.CONTEXT_TOKENS
    )


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer("corpus")
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs
