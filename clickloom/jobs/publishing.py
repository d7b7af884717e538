"""Column profiling and run-to-run change detection for the six published result tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.frames import union_by_name
from clickloom.functions.money import money_sum_or_zero
from clickloom.jobs.batch import CONTROL_COLUMNS
from clickloom.operators.changes import compare_rows, summarize_changes
from clickloom.operators.funnel import SEGMENT
from clickloom.scratch import materialize
from clickloom.session import run_concurrently
from clickloom.sinks.results import ResultStore

# Key columns of each result table.
RESULT_KEYS = {
    "kpi_snapshot": ["run_id"],
    "events_by_type": ["event_type"],
    "top_products": ["product_id", "product_name", "category", "price"],
    "funnel": [*SEGMENT, "event_date"],
    "attribution": ["order_id"],
    "anomalies": [*SEGMENT, "event_date"],
}


def profile_columns(spark: SparkSession, store: ResultStore) -> DataFrame:
    """Profile each stored result in a single pass: column types, row and null counts, and sums of additive columns."""

    def profile_table(result_name: str) -> DataFrame:
        df, profiles = store.read(spark, result_name), []
        for position, (name, dtype) in enumerate(df.dtypes, 1):
            is_additive = dtype in ("bigint", "double") and not name.endswith("_id")
            stats = {
                "result_name": F.lit(result_name),
                "column_no": F.lit(position),
                "column_name": F.lit(name),
                "column_type": F.lit(dtype),
                "row_count": F.count("*"),
                "null_count": F.count_if(df[name].isNull()),
                "control_total": (
                    money_sum_or_zero(df[name].cast("double"))
                    if is_additive
                    else F.lit(None).cast("double")
                ),
            }
            profiles.append(
                F.struct(
                    *[value.alias(stat_name) for stat_name, value in stats.items()]
                )
            )
        return df.agg(F.array(*profiles).alias("columns")).select(F.inline("columns"))

    return union_by_name(map(profile_table, CONTROL_COLUMNS))


def write_changes(
    spark: SparkSession,
    old: Mapping[str, DataFrame],
    new: Mapping[str, DataFrame],
    store: ResultStore,
) -> DataFrame:
    """Write the rows that differ between two runs to ``<result>_changes`` and return row counts by change type."""

    def write_table_changes(result_name: str) -> DataFrame:
        diff = materialize(
            compare_rows(old[result_name], new[result_name], RESULT_KEYS[result_name]),
            "compared",
        )
        store.write(
            f"{result_name}_changes", diff.filter(F.col("change_type") != "unchanged")
        )
        return summarize_changes(diff, CONTROL_COLUMNS[result_name]).select(
            F.lit(result_name).alias("result_name"), "*"
        )

    return union_by_name(run_concurrently(spark, write_table_changes, RESULT_KEYS))
