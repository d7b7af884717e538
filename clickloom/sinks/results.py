"""Write result tables under a common prefix, using any Spark data source format."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from clickloom.folders import join_path
from clickloom.session import run_concurrently


@dataclass(frozen=True)
class ResultStore:
    """Reads and writes result tables. A result ``name`` is stored as the table ``<prefix>_<name>``.

    By default ``location`` is a directory. For a warehouse connector that takes a table name option instead
    of a path, set ``table_option`` to that option's key and ``location`` to the dataset or schema.
    """

    location: str
    prefix: str = "shop"
    format: str = "parquet"
    mode: str = "overwrite"
    options: Mapping[str, str] = field(default_factory=dict)
    table_option: str | None = None

    def options_for(self, name: str) -> dict[str, str]:
        """Return the data source options for a result, including its path or table name."""
        table = f"{self.prefix}_{name}"
        if self.table_option is None:
            return {**self.options, "path": join_path(self.location, table)}
        return {**self.options, self.table_option: f"{self.location}.{table}"}

    def write(self, name: str, df: DataFrame) -> None:
        df.write.format(self.format).options(**self.options_for(name)).mode(
            self.mode
        ).save()

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.format(self.format).options(**self.options_for(name)).load()

    def export(self, spark: SparkSession, results: Mapping[str, DataFrame]) -> None:
        """Write all results concurrently.

        The export is not atomic across tables. In overwrite mode each table is fully replaced, so a partially
        failed export can be recovered by rerunning it.
        """
        run_concurrently(spark, lambda name: self.write(name, results[name]), results)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class CatalogStore(ResultStore):
    """Stores results as Spark catalog tables, queryable in SQL as ``<location>.<prefix>_<name>``."""

    def table_name(self, name: str) -> str:
        return f"{_quote_identifier(self.location)}.{_quote_identifier(f'{self.prefix}_{name}')}"

    def create_database(self, spark: SparkSession, path: str | None = None) -> None:
        """Create the database if it does not exist, at ``path`` or by default in the warehouse directory."""
        location_clause = "" if path is None else f" LOCATION {str(path)!r}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.location)}{location_clause}"
        )

    def write(self, name: str, df: DataFrame) -> None:
        df.write.format(self.format).options(**self.options).mode(
            self.mode
        ).saveAsTable(self.table_name(name))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(self.table_name(name))

    def export(self, spark: SparkSession, results: Mapping[str, DataFrame]) -> None:
        self.create_database(spark)
        super().export(spark, results)
