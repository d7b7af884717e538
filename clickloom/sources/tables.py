"""Read a shop's tables from a data directory, where each is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.folders import join_path
from clickloom.sources.layouts import CATALOG, EVENTS, ORDERS, Layout

_LINE_ARCHIVES = {
    "events": "event_file_lines",
    "orders": "order_file_lines",
    "catalog": "catalog_file_lines",
}


def _read_table(
    spark: SparkSession, data_dir: str, table: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(join_path(data_dir, f"{table}.parquet"))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events with ``load_date``, the date on which each row was ingested."""
    return _read_table(spark, data_dir, "shop_events", f"{EVENTS.ddl}, load_date date")


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read orders with ``load_date``, one row per ingested version of an order."""
    return _read_table(spark, data_dir, "shop_orders", f"{ORDERS.ddl}, load_date date")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog, one row per listing. A product can have multiple listings."""
    return _read_table(spark, data_dir, "shop_catalog", CATALOG.ddl)


def read_line_archive(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    """Read the archived raw lines of one input's files."""
    return _read_table(
        spark,
        data_dir,
        _LINE_ARCHIVES[layout.name],
        "file_name string, line_no bigint, line_text string",
    )
