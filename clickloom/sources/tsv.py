"""Read unquoted TSV files that have a header.

Spark's CSV reader is unsuitable for these inputs: it applies one file's header to all files, skips lines containing
only tabs, and detects malformed records only in the columns left after column pruning. Instead, files are read as
text, fields are mapped using each file's own header, and lines are validated once, regardless of later projections.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.folders import is_file
from clickloom.functions.parsing import parse_integer, parse_number, parse_time
from clickloom.operators.skew import repeat_rows
from clickloom.scratch import materialize
from clickloom.sources.layouts import (
    CATALOG,
    EVENTS,
    INTEGER,
    NUMBER,
    ORDERS,
    TEXT,
    TIMESTAMP,
    Layout,
)

_PARSERS = {
    INTEGER: parse_integer,
    NUMBER: parse_number,
    TIMESTAMP: parse_time,
    TEXT: lambda text: text,
}


class RawFiles(NamedTuple):
    """The unparsed ``lines`` and ``headers`` of a set of files.

    Both DataFrames have ``file_name``. ``headers`` also has ``header_text``; ``lines`` has ``line_text`` and,
    unless scanned directly from text files, ``line_no``.
    """

    lines: DataFrame
    headers: DataFrame

    @property
    def numbered(self) -> bool:
        return "line_no" in self.lines.columns

    @property
    def is_header(self) -> Column:
        """Whether a line, joined to ``headers``, is the header. Without line numbers, duplicates of it also match."""
        return (
            F.col("line_no") == 1
            if self.numbered
            else F.col("line_text").eqNullSafe(F.col("header_text"))
        )

    def without_headers(self, df: DataFrame) -> DataFrame:
        """Drop each file's first line, keeping any duplicates of it. ``df`` must have an ``is_header`` column."""
        data_lines = df.filter(~F.col("is_header"))
        if self.numbered:
            return data_lines
        header_counts = (
            df.filter("is_header")
            .groupBy(*df.columns)
            .agg(F.count("*").alias("_lines"))
        )
        return data_lines.union(
            repeat_rows(header_counts, F.col("_lines") - 1, "_copy").select(*df.columns)
        )


def split_fields(column: str) -> Column:
    """Split a line on tabs, preserving trailing empty fields."""
    return F.split(column, "\t")


def with_file_name(text_df: DataFrame) -> DataFrame:
    """Add source file metadata to the rows of a batch or streaming text scan."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line_text"),
        (F.col("_metadata.file_block_start") == 0).alias("in_first_block"),
    )


def find_headers(lines: DataFrame) -> RawFiles:
    """Extract each file's first line as its header, in a single pass and without parsing fields."""
    headers = (
        lines.filter("in_first_block")
        .withColumn("position", F.monotonically_increasing_id())
        .groupBy("file_name")
        .agg(F.min_by("line_text", "position").alias("header_text"))
    )
    return RawFiles(lines.drop("in_first_block"), materialize(headers, "headers"))


def read_raw_files(spark: SparkSession, path: str) -> RawFiles:
    """Read a file, or all files under a directory or glob. Large files are split across tasks unless compressed."""
    lines = with_file_name(spark.read.text(str(path), recursiveFileLookup=True))
    if not is_file(spark, str(path)):
        return find_headers(lines)
    first_line = (
        lines.filter("in_first_block")
        .select("file_name", F.col("line_text").alias("header_text"))
        .limit(1)
    )
    return RawFiles(
        lines.drop("in_first_block"), spark.createDataFrame(first_line.toArrow())
    )


def parse_lines(files: RawFiles, layout: Layout) -> DataFrame:
    """Parse each line into the layout's typed columns, plus ``is_header`` and a rejection ``reason`` (null if valid).

    The reasons are ``no_header``, ``field_count`` and ``bad_number``. Empty fields, missing fields and invalid
    timestamps become null. An invalid timestamp does not cause the line to be rejected.
    """
    header = split_fields("header_text")
    field_positions = files.headers.select(
        "file_name",
        "header_text",
        F.size(header).alias("width"),
        *[
            (F.array_position(header, layout.field_name(name)) - 1)
            .cast("int")
            .alias(f"{name}_at")
            for name in layout.columns
        ],
    )
    raw_values = {
        name: F.nullif(F.get("fields", F.col(f"{name}_at")), F.lit(""))
        for name in layout.columns
    }
    bad_number = reduce(
        or_,
        [raw_values[name].isNotNull() & F.isnull(name) for name in layout.numeric],
        F.lit(False),
    )
    reason = (
        F.when(F.col("width").isNull(), "no_header")
        .when(F.size("fields") != F.col("width"), "field_count")
        .when(bad_number, "bad_number")
    )
    # Passing the reason through explode() blocks predicate pushdown. If a filter on it were pushed below the
    # parsing step, the line would be split again for every field reference.
    return (
        files.lines.join(field_positions, "file_name", "left")
        .withColumn("fields", split_fields("line_text"))
        .withColumns(
            {
                name: _PARSERS[dtype](raw_values[name])
                for name, dtype in layout.columns.items()
            }
        )
        .withColumns({"reason": reason, "is_header": files.is_header})
        .select(
            *files.lines.columns,
            *layout.columns,
            "is_header",
            F.explode(F.array("reason")).alias("reason"),
        )
    )


def parse_valid_rows(files: RawFiles, layout: Layout) -> DataFrame:
    """Return the well-formed lines as typed rows, without deduplicating."""
    df = parse_lines(files, layout).filter(F.col("reason").isNull())
    # If a header names a numeric field, its duplicates are rejected as malformed and need no special handling.
    has_numeric_field = F.arrays_overlap(
        split_fields("header_text"), F.lit(layout.numeric)
    )
    skip_duplicate_check = (
        files.numbered or files.headers.filter(~has_numeric_field).isEmpty()
    )
    return (
        df.filter(~F.col("is_header"))
        if skip_duplicate_check
        else files.without_headers(df)
    ).select(*layout.columns)


def rejected_lines(files: RawFiles, layout: Layout) -> DataFrame:
    """Return the non-header lines that ``parse_valid_rows`` drops, with their ``source`` and ``reason``."""
    metadata_columns = files.lines.drop("line_text").columns
    rejected_df = files.without_headers(
        parse_lines(files, layout).filter(F.col("reason").isNotNull())
    )
    return rejected_df.select(
        F.lit(layout.name).alias("source"), *metadata_columns, "reason", "line_text"
    )


def load_events(spark: SparkSession, path: str) -> DataFrame:
    """Load typed events from a file or directory, dropping malformed lines."""
    return parse_valid_rows(read_raw_files(spark, path), EVENTS)


def load_orders(spark: SparkSession, path: str) -> DataFrame:
    """Load typed orders from a file or directory, dropping malformed lines."""
    return parse_valid_rows(read_raw_files(spark, path), ORDERS)


def load_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Load typed catalog listings from a file or directory, dropping malformed lines."""
    return parse_valid_rows(read_raw_files(spark, path), CATALOG)
