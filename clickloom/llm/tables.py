"""Read corpus tables from a directory where each is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.folders import join_path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{table}.parquet"))


def held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout set, whose labels must be used only for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``label_col`` from the ``labels`` table as ``label``, excluding documents in the holdout set."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )
