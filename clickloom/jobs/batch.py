"""Batch job that reads three tab-separated inputs and writes six result tables."""

import sys
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.folders import join_path
from clickloom.functions.frames import union_by_name
from clickloom.functions.money import money_sum_or_zero
from clickloom.operators.anomalies import flag_anomalies
from clickloom.operators.attribution import last_touch
from clickloom.operators.funnel import daily_funnel
from clickloom.operators.kpis import events_by_type, kpi_snapshot
from clickloom.operators.products import (
    ranking_order,
    count_product_sales,
    filter_product_purchases,
)
from clickloom.scratch import materialize, scratch_scope
from clickloom.session import run_concurrently
from clickloom.sinks.results import ResultStore
from clickloom.sources.layouts import LAYOUTS, Layout
from clickloom.sources.tsv import RawFiles, read_raw_files, parse_valid_rows

# Maps each result table to the column summed for its control total.
CONTROL_COLUMNS = {
    "kpi_snapshot": "total_revenue",
    "events_by_type": "count",
    "top_products": "sold_count",
    "funnel": "views",
    "attribution": "total_amount",
    "anomalies": "purchases",
}


def compute_results(
    events: DataFrame,
    orders: DataFrame,
    catalog: DataFrame,
    run_time: datetime | None = None,
) -> dict[str, DataFrame]:
    """Compute the six result DataFrames, keyed by name.

    All input scans run here and are materialized to scratch tables, so a failure leaves the stored results
    untouched and the export is only a quick copy.
    """
    builders = {
        "kpi_snapshot": lambda: kpi_snapshot(events, orders, run_time),
        "events_by_type": lambda: events_by_type(events),
        "top_products": lambda: count_product_sales(
            filter_product_purchases(events), catalog
        ),
        "funnel": lambda: daily_funnel(events, catalog),
        "attribution": lambda: last_touch(events, orders),
    }
    tables = run_concurrently(
        events.sparkSession, lambda name: materialize(builders[name](), name), builders
    )
    results = dict(zip(builders, tables, strict=True))
    return {
        **results,
        "top_products": results["top_products"].orderBy(*ranking_order()),
        "anomalies": flag_anomalies(results["funnel"]),
    }


def format_preview(title: str, rows: DataFrame, limit: int = 20) -> str:
    """Format the first ``limit`` rows as an aligned text table with a title."""
    cells = [
        rows.columns,
        *[
            ["null" if value is None else str(value) for value in row]
            for row in rows.take(limit)
        ],
    ]
    widths = [max(map(len, column)) for column in zip(*cells, strict=True)]
    lines = ["  ".join(map(str.ljust, line, widths)).rstrip() for line in cells]
    return "\n".join([f"{title}:", *lines, ""])


def _print_to_stderr(text: str) -> None:
    print(text, file=sys.stderr)


def run_batch(
    spark: SparkSession,
    inputs: str | Callable[[Layout], RawFiles],
    output_location: str,
    prefix: str = "shop",
    run_time: datetime | None = None,
    *,
    report: Callable[[str], None] = _print_to_stderr,
    store_type: type[ResultStore] = ResultStore,
    **store_settings,
) -> ResultStore:
    """Load the inputs, overwrite the six prefixed result tables, and report the KPIs and a preview of each result.

    ``inputs`` is either a directory containing ``events.csv``, ``orders.csv`` and ``catalog.csv`` (each a file or a
    directory of files) or a callable that returns each input's raw files. Inputs are parsed once into columnar
    scratch tables, so every result sees the same rows and reads only the columns it needs. The report goes to
    stderr by default. ``store_settings`` are passed to ``store_type``. If the job is interrupted, rerun it.
    """
    store = store_type(output_location, prefix, **store_settings)

    def load_input(layout: Layout) -> DataFrame:
        files = (
            inputs(layout)
            if callable(inputs)
            else read_raw_files(spark, join_path(inputs, layout.file_name))
        )
        return materialize(
            parse_valid_rows(files, layout).drop("session_id"), layout.name
        )

    with scratch_scope(spark):
        results = compute_results(
            *run_concurrently(spark, load_input, LAYOUTS), run_time
        )
        store.export(spark, results)
        for preview in run_concurrently(
            spark, lambda name: format_preview(name, results[name]), results
        ):
            report(preview)
    return store


def control_totals(spark: SparkSession, store: ResultStore) -> DataFrame:
    """Return the ``row_count`` and ``control_total`` of each stored result table, for reconciliation."""

    def compute_totals(name: str) -> DataFrame:
        return store.read(spark, name).agg(
            F.lit(name).alias("result_name"),
            F.count("*").alias("row_count"),
            money_sum_or_zero(F.col(CONTROL_COLUMNS[name]).cast("double")).alias(
                "control_total"
            ),
        )

    return union_by_name(run_concurrently(spark, compute_totals, CONTROL_COLUMNS))
