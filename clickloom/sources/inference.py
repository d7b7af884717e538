"""Load TSV files that have no declared layout, inferring the schema from all values.

Only lines with the wrong field count are dropped. A value that fails to parse widens its column's type instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.frames import join_null_safe
from clickloom.functions.parsing import is_decimal, parse_integer, parse_time
from clickloom.scratch import materialize
from clickloom.sources.layouts import TEXT
from clickloom.sources.tsv import RawFiles, read_raw_files, split_fields

# Candidate types, narrowest first, each mapped to a parser that returns null for incompatible values.
_PARSERS = {
    "int": lambda text: parse_integer(text).try_cast("int"),
    "bigint": parse_integer,
    "double": lambda text: F.when(is_decimal(text), text.try_cast("double")),
    "timestamp": parse_time,
}


def _filter_complete_lines(files: RawFiles) -> DataFrame:
    """Return the data lines that have as many ``fields`` as their header has ``names``."""
    lines = join_null_safe(
        files.lines,
        files.headers.withColumn("names", split_fields("header_text")),
        ["file_name"],
    )
    data_lines = files.without_headers(lines.withColumn("is_header", files.is_header))
    return data_lines.withColumn("fields", split_fields("line_text")).filter(
        F.size("fields") == F.size("names")
    )


def _infer_narrowest_types(cells: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return the narrowest ``inferred_type`` for each column with at least one non-empty ``text`` value."""
    text = F.col("text")
    candidates = [
        F.when(F.every(parse(text).isNotNull()), dtype)
        for dtype, parse in _PARSERS.items()
    ]
    return (
        cells.filter(text != "")
        .groupBy(*group_keys)
        .agg(F.coalesce(*candidates, F.lit(TEXT)).alias("inferred_type"))
    )


def infer_types(files: RawFiles) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values per file and column, defaulting to ``string``."""
    cells = _filter_complete_lines(files).select(
        "file_name", F.posexplode("fields").alias("pos", "text")
    )
    return (
        files.headers.select(
            "file_name",
            F.posexplode(split_fields("header_text")).alias("pos", "column_name"),
        )
        .join(
            _infer_narrowest_types(cells, ["file_name", "pos"]),
            ["file_name", "pos"],
            "left",
        )
        .fillna({"inferred_type": TEXT})
        .select(
            "file_name",
            (F.col("pos") + 1).alias("field_no"),
            "column_name",
            "inferred_type",
        )
    )


def _typed_cell(column: Column, field: Column) -> Column:
    dtype = column["value_type"]
    text = F.when(field != "", field)
    return F.struct(
        *[
            column[name].alias(name)
            for name in ("field_no", "column_name", "value_type")
        ],
        F.when(dtype.isin("int", "bigint"), text.try_cast("bigint")).alias(
            "long_value"
        ),
        F.when(dtype == "double", text.try_cast("double")).alias("double_value"),
        F.when(dtype == "timestamp", parse_time(text)).alias("time_value"),
        F.when(dtype == TEXT, text).alias("text_value"),
    )


def parse_inferred_rows(
    files: RawFiles, timestamp_fields: Sequence[str] = ()
) -> DataFrame:
    """Parse each complete line into typed ``cells`` using its file's inferred schema, so schemas may differ by file.

    A cell has ``field_no``, ``column_name``, ``value_type`` and its value in ``long_value``, ``double_value``,
    ``time_value`` or ``text_value``. ``timestamp_fields`` are always parsed as timestamps, yielding null if invalid.
    """
    dtype = F.when(
        F.col("column_name").isin(list(timestamp_fields)), "timestamp"
    ).otherwise(F.col("inferred_type"))
    columns = F.sort_array(
        F.collect_list(F.struct("field_no", "column_name", dtype.alias("value_type")))
    )
    schemas = materialize(
        infer_types(files).groupBy("file_name").agg(columns.alias("columns")), "schemas"
    )
    cells = F.zip_with("columns", "fields", _typed_cell).alias("cells")
    metadata_columns = files.lines.drop("line_text").columns
    return join_null_safe(_filter_complete_lines(files), schemas, ["file_name"]).select(
        *metadata_columns, cells
    )


def load_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Load a file or directory as one DataFrame with a merged schema, inferring types across all files.

    Columns are matched by name and are null for files that lack them. Only the schema is collected to the driver.
    """
    files = read_raw_files(spark, path)
    lines = _filter_complete_lines(files)
    cells = lines.select(F.inline(F.arrays_zip("names", "fields"))).toDF("name", "text")
    inferred_types = dict(_infer_narrowest_types(cells, ["name"]).collect())
    header_fields = files.headers.select(
        F.posexplode(split_fields("header_text")).alias("pos", "name")
    )
    ordered_fields = (
        header_fields.groupBy("name")
        .agg(F.min("pos").alias("pos"))
        .orderBy("pos", "name")
        .collect()
    )

    def parse_column(name: str) -> Column:
        text = F.nullif(
            F.get("fields", (F.array_position("names", name) - 1).cast("int")),
            F.lit(""),
        )
        return _PARSERS.get(inferred_types.get(name), lambda x: x)(text).alias(name)

    return lines.select(*[parse_column(row.name) for row in ordered_fields])
