"""Write DataFrames in the TSV format that ``sources.tsv`` reads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.folders import join_path
from clickloom.sources.layouts import LAYOUTS, TEXT, TIMESTAMP, Layout


def _format_field(name: str, dtype: str) -> Column:
    if dtype == TIMESTAMP:
        return F.replace(F.col(name).cast("string"), F.lit(" "), F.lit("T"))
    if dtype == TEXT:
        return F.regexp_replace(name, "[\t\r\n]", " ")
    return F.col(name)


def write_tsv(
    df: DataFrame, layout: Layout, path: str, mode: str = "overwrite"
) -> None:
    """Write the layout's columns as unquoted UTF-8 TSV files, each with a header.

    Nulls are written as empty fields, so empty strings are read back as null. Tabs and line breaks in strings become
    spaces. All other values round-trip, including microseconds and leading or trailing spaces.
    """
    fields = [
        _format_field(name, dtype).alias(layout.field_name(name))
        for name, dtype in layout.columns.items()
    ]
    # The CSV writer quotes values that start with the quote character, so use one that no value can contain.
    df.select(*fields).write.csv(
        str(path),
        mode=mode,
        sep="\t",
        header=True,
        quote="\r",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        lineSep="\n",
    )


def write_inputs(
    events: DataFrame, orders: DataFrame, catalog: DataFrame, input_dir: str
) -> None:
    """Write the batch job's three inputs to ``input_dir``, overwriting them if they exist."""
    for df, layout in zip((events, orders, catalog), LAYOUTS, strict=True):
        write_tsv(df, layout, join_path(input_dir, layout.file_name))
