"""Plans for loading, validating and writing TSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.folders import join_path
from clickloom.functions.frames import union_by_name
from clickloom.scratch import new_scratch_path
from clickloom.session import run_concurrently
from clickloom.sinks.results import ResultStore
from clickloom.sinks.tsv import write_inputs
from clickloom.sources import inference, tsv
from clickloom.sources.layouts import (
    CATALOG,
    EVENTS,
    LAYOUTS,
    ORDERS,
    TIMESTAMP,
    Layout,
)
from clickloom.sources.line_archive import archived_files
from clickloom.sources.tables import (
    read_catalog,
    read_events,
    read_line_archive,
    read_orders,
)


def _read_archived_files(
    spark: SparkSession, data_dir: str, layout: Layout
) -> tsv.RawFiles:
    return archived_files(read_line_archive(spark, data_dir, layout))


def _parse_integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({expr} AS BIGINT) END"


def _is_decimal_sql(expr: str) -> str:
    return rf"regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"


def _parse_number_sql(expr: str) -> str:
    cast_expr = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN {_is_decimal_sql(expr)} AND isfinite({cast_expr}) THEN {cast_expr} END"


def _parse_timestamp_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST(left({expr}, 26) AS TIMESTAMP) END"


def _field_sql(name: str) -> str:
    return f"nullif(fields[list_position(header, '{name}')], '')"


def _data_lines_sql(table: str) -> str:
    return f"""(
        SELECT l.*, string_split(l.line_text, chr(9)) AS fields, string_split(h.line_text, chr(9)) AS header
        FROM {table} l LEFT JOIN {table} h ON h.file_name = l.file_name AND h.line_no = 1
        WHERE l.line_no <> 1)"""


def _reject_reason_sql(*numeric_columns: str) -> str:
    has_invalid_number = " OR ".join(
        f"({_field_sql(name)} IS NOT NULL AND {name} IS NULL)"
        for name in numeric_columns
    )
    return f"""CASE WHEN header IS NULL THEN 'no_header' WHEN len(fields) <> len(header) THEN 'field_count'
                WHEN {has_invalid_number} THEN 'bad_number' END AS reason"""


PARSED_LINES_CTE = f"""
parsed_events AS (
    SELECT *, {_parse_integer_sql(_field_sql("user_id"))} AS user_id, {_parse_timestamp_sql(_field_sql("timestamp"))} AS event_ts,
           {_field_sql("event_type")} AS event_type, {_parse_integer_sql(_field_sql("product_id"))} AS product_id,
           {_field_sql("session_id")} AS session_id, {_field_sql("device")} AS device,
           {_field_sql("referrer")} AS referrer, {_reject_reason_sql("user_id", "product_id")}
    FROM {_data_lines_sql("event_file_lines")}
),
parsed_orders AS (
    SELECT *, {_parse_integer_sql(_field_sql("order_id"))} AS order_id, {_parse_integer_sql(_field_sql("user_id"))} AS user_id,
           {_parse_timestamp_sql(_field_sql("timestamp"))} AS order_ts, {_parse_number_sql(_field_sql("total_amount"))} AS total_amount,
           {_reject_reason_sql("order_id", "user_id", "total_amount")}
    FROM {_data_lines_sql("order_file_lines")}
),
parsed_catalog AS (
    SELECT *, {_parse_integer_sql(_field_sql("product_id"))} AS product_id, {_field_sql("category")} AS category,
           {_field_sql("brand")} AS brand, {_parse_number_sql(_field_sql("price"))} AS price,
           {_reject_reason_sql("product_id", "price")}
    FROM {_data_lines_sql("catalog_file_lines")}
)"""


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the event files into typed rows."""
    return tsv.parse_valid_rows(_read_archived_files(spark, data_dir, EVENTS), EVENTS)


LOAD_EVENTS_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT user_id, event_ts, event_type, product_id, session_id, device, referrer FROM parsed_events WHERE reason IS NULL
"""


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the order files into typed rows."""
    return tsv.parse_valid_rows(_read_archived_files(spark, data_dir, ORDERS), ORDERS)


LOAD_ORDERS_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT order_id, user_id, order_ts, total_amount FROM parsed_orders WHERE reason IS NULL
"""


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the catalog files into typed rows."""
    return tsv.parse_valid_rows(_read_archived_files(spark, data_dir, CATALOG), CATALOG)


LOAD_CATALOG_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT product_id, category, brand, price FROM parsed_catalog WHERE reason IS NULL
"""


def tsv_rejected_lines(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write all rejected lines and their rejection reasons to a quarantine table, and return that table."""
    rejected_dfs = [
        tsv.rejected_lines(_read_archived_files(spark, data_dir, layout), layout)
        for layout in LAYOUTS
    ]
    store = ResultStore(location or new_scratch_path(spark, "quarantine"))
    store.write("rejected_lines", union_by_name(rejected_dfs))
    return store.read(spark, "rejected_lines")


TSV_REJECTED_LINES_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT * FROM (
    SELECT 'events' AS source, file_name, line_no, reason, line_text FROM parsed_events
    UNION ALL SELECT 'orders', file_name, line_no, reason, line_text FROM parsed_orders
    UNION ALL SELECT 'catalog', file_name, line_no, reason, line_text FROM parsed_catalog
) WHERE reason IS NOT NULL
"""


def tsv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each input file to reveal schema drift."""
    return union_by_name(
        inference.infer_types(_read_archived_files(spark, data_dir, layout)).select(
            F.lit(layout.name).alias("source"), "*"
        )
        for layout in LAYOUTS
    )


_CELLS_CTE = """
lines AS (
    SELECT *, string_split(line_text, chr(9)) AS fields FROM (
        SELECT 'events' AS source, * FROM event_file_lines
        UNION ALL SELECT 'orders', * FROM order_file_lines
        UNION ALL SELECT 'catalog', * FROM catalog_file_lines)
),
cells AS (
    SELECT source, file_name, line_no, len(fields) AS width,
           unnest(fields) AS text, generate_subscripts(fields, 1) AS field_no
    FROM lines
)"""

TSV_INFER_SCHEMA_SQL = f"""
WITH {_CELLS_CTE}
SELECT h.source, h.file_name, CAST(h.field_no AS INTEGER) AS field_no, h.text AS column_name,
       CASE WHEN count(v.text) = 0 THEN 'string'
            WHEN count(TRY_CAST({_parse_integer_sql("v.text")} AS INTEGER)) = count(*) THEN 'int'
            WHEN count({_parse_integer_sql("v.text")}) = count(*) THEN 'bigint'
            WHEN bool_and({_is_decimal_sql("v.text")}) THEN 'double'
            WHEN count({_parse_timestamp_sql("v.text")}) = count(*) THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM (SELECT * FROM cells WHERE line_no = 1) h
LEFT JOIN (SELECT * FROM cells WHERE line_no <> 1 AND text <> '') v USING (source, file_name, width, field_no)
GROUP BY h.source, h.file_name, h.field_no, h.text
"""


def tsv_load_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each input line into one row per field using its file's inferred schema, including unknown columns."""

    def parse_cells(layout: Layout) -> DataFrame:
        timestamp_fields = [
            layout.field_name(name)
            for name, dtype in layout.columns.items()
            if dtype == TIMESTAMP
        ]
        rows = inference.parse_inferred_rows(
            _read_archived_files(spark, data_dir, layout), timestamp_fields
        )
        return rows.select(
            F.lit(layout.name).alias("source"),
            "file_name",
            "line_no",
            F.inline("cells"),
        )

    return union_by_name(run_concurrently(spark, parse_cells, LAYOUTS))


TSV_LOAD_INFERRED_SQL = f"""
WITH {_CELLS_CTE},
types AS (
    SELECT *, max(field_no) OVER (PARTITION BY source, file_name) AS width,
           if(source <> 'catalog' AND column_name = 'timestamp', 'timestamp', inferred_type) AS value_type
    FROM ({TSV_INFER_SCHEMA_SQL})
)
SELECT source, file_name, line_no, types.field_no, column_name, value_type,
       CASE WHEN value_type IN ('int', 'bigint') THEN {_parse_integer_sql("text")} END AS long_value,
       CASE WHEN value_type = 'double' THEN TRY_CAST(text AS DOUBLE) END AS double_value,
       CASE WHEN value_type = 'timestamp' THEN {_parse_timestamp_sql("text")} END AS time_value,
       CASE WHEN value_type = 'string' THEN nullif(text, '') END AS text_value
FROM cells JOIN types USING (source, file_name, width, field_no) WHERE line_no <> 1
"""


def tsv_export_roundtrip(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export events, orders and catalog to a TSV input directory for the batch job, then read the events back."""
    location = location or new_scratch_path(spark, "tsv-export")
    write_inputs(
        read_events(spark, data_dir),
        read_orders(spark, data_dir),
        read_catalog(spark, data_dir),
        location,
    )
    return tsv.load_events(spark, join_path(location, EVENTS.file_name))


def _sanitize_field_sql(name: str) -> str:
    return rf"nullif(regexp_replace({name}, '[\t\r\n]', ' ', 'g'), '') AS {name}"


TSV_EXPORT_ROUNDTRIP_SQL = f"""
SELECT user_id, event_ts, {_sanitize_field_sql("event_type")}, product_id, {_sanitize_field_sql("session_id")},
       {_sanitize_field_sql("device")}, {_sanitize_field_sql("referrer")}
FROM shop_events
"""
