from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from clickloom.cli import main
from clickloom.jobs import batch
from clickloom.jobs.batch import CONTROL_COLUMNS, compute_results, run_batch
from clickloom.operators.changes import compare_rows, summarize_changes
from clickloom.plans.exports import (
    analytics_batch_run,
    publish_named_tables,
    result_changes,
)
from clickloom.sinks.results import CatalogStore, ResultStore
from clickloom.sources.synthetic import SyntheticShop
from tests.compare import assert_rows_equal
from tests.shops import Event, CatalogEntry, Order, ShopDataset, day

RUN_TIME = datetime(2024, 7, 1, 12)
SHOP = SyntheticShop(event_rows=6000, order_rows=900, products=2, users=31)


@pytest.fixture(scope="module")
def input_folder(spark, tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("inputs"))
    main(
        [
            "generate",
            input_dir,
            "--event-rows=6000",
            "--order-rows=900",
            "--products=2",
            "--users=31",
        ]
    )
    return input_dir


def test_rerun_after_interruption_writes_all_tables(
    spark, input_folder, tmp_path, monkeypatch
):
    original_write = ResultStore.write

    def fail_on_funnel_write(store, name, df):
        if name == "funnel":
            raise InterruptedError
        original_write(store, name, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ResultStore, "write", fail_on_funnel_write)
        run_batch(spark, input_folder, tmp_path, "nightly", RUN_TIME)
    assert (tmp_path / "nightly_kpi_snapshot").exists() and not (
        tmp_path / "nightly_funnel"
    ).exists()

    reports = []
    store = run_batch(
        spark, input_folder, tmp_path, "nightly", RUN_TIME, report=reports.append
    )
    assert {path.name for path in tmp_path.iterdir()} == {
        f"nightly_{name}" for name in CONTROL_COLUMNS
    }
    expected = compute_results(
        SHOP.events(spark), SHOP.orders(spark), SHOP.catalog(spark), RUN_TIME
    )
    for name, expected_df in expected.items():
        assert_rows_equal(store.read(spark, name), expected_df)
    assert [text.split(":")[0] for text in reports] == list(CONTROL_COLUMNS)
    assert (
        "2024-07-01T12:00:00Z" in reports[0]
        and max(len(text.splitlines()) for text in reports) == 22
    )


def test_failed_computation_writes_no_tables(
    spark, input_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        batch,
        "last_touch",
        lambda events, orders: orders.selectExpr("order_id / 0 AS broken"),
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        run_batch(spark, input_folder, tmp_path)
    assert not list(tmp_path.iterdir())


def test_batch_command_forwards_format_and_options(
    spark, input_folder, tmp_path, capsys
):
    main(
        [
            "batch",
            input_folder,
            str(tmp_path),
            "--format=csv",
            "--option=header=true",
            "--run-time=2024-07-01T12:00",
        ]
    )
    assert "conversion_rate" in capsys.readouterr().out
    [snapshot_path] = (tmp_path / "shop_kpi_snapshot").glob("*.csv")
    assert (
        snapshot_path.read_text().startswith("run_id,")
        and ",6000,900," in snapshot_path.read_text()
    )


def test_query_and_list_commands(spark, awkward, awkward_dir, tmp_path, capsys):
    main(["query", "total_orders", awkward_dir, "--output", str(tmp_path)])
    assert_rows_equal(
        ResultStore(tmp_path).read(spark, "total_orders"), [(len(awkward.shop_orders),)]
    )
    main(["query", "total_events", awkward_dir])
    main(["list"])
    output = capsys.readouterr().out
    assert str(len(awkward.shop_events)) in output and "daily_funnel: " in output


def test_save_modes(spark, tmp_path):
    for mode in ("overwrite", "overwrite", "append", "ignore"):
        ResultStore(tmp_path, format="orc", mode=mode).write("numbers", spark.range(3))
    assert ResultStore(tmp_path, format="orc").read(spark, "numbers").count() == 6
    with pytest.raises(AnalysisException):
        ResultStore(tmp_path, format="orc", mode="error").write(
            "numbers", spark.range(3)
        )


def test_warehouse_table_name_is_passed_as_option():
    store = ResultStore(
        "analytics", "daily", options={"user": "loader"}, table_option="dbtable"
    )
    assert store.options_for("funnel") == {
        "user": "loader",
        "dbtable": "analytics.daily_funnel",
    }


def test_report_is_printed_to_stderr_by_default(spark, awkward_dir, capsys):
    analytics_batch_run(spark, awkward_dir)
    stderr = capsys.readouterr().err
    assert all(f"{name}:" in stderr for name in CONTROL_COLUMNS)


def test_publish_named_tables_overwrites_only_target_tables(spark, tmp_path):
    CatalogStore("analysts").create_database(spark)
    for name in ("daily_funnel", "budget"):
        spark.range(5).write.saveAsTable(f"analysts.{name}")
    shop = ShopDataset(
        [Event(), Event(event_type=None)],
        [Order(), Order(2, total_amount=None)],
        [CatalogEntry()],
    )
    report = publish_named_tables(spark, shop.write(tmp_path), "analysts", "daily")

    table_names = {table.name for table in spark.catalog.listTables("analysts")}
    assert table_names == {"budget", *[f"daily_{name}" for name in CONTROL_COLUMNS]}
    assert spark.table("analysts.budget").count() == 5
    assert_rows_equal(
        spark.sql("SELECT category, views FROM analysts.daily_funnel"), [("books", 1)]
    )
    expected = [
        (1, "order_id", "bigint", 2, 0, None),
        (2, "user_id", "bigint", 2, 0, None),
        (3, "referrer", "string", 2, 0, None),
        (4, "total_amount", "double", 2, 1, 10.0),
    ]
    assert_rows_equal(
        report.filter("result_name = 'attribution'").drop("result_name"), expected
    )
    sold_count_stats = report.filter("column_name = 'sold_count'").select(
        "row_count", "null_count", "control_total"
    )
    assert_rows_equal(sold_count_stats, [(0, 0, 0.0)])


def test_batch_command_writes_catalog_tables(spark, input_folder):
    main(["batch", input_folder, "nightly", "--catalog"])
    assert spark.table("nightly.shop_kpi_snapshot").first().total_events == 6000


def test_compare_rows_uses_null_safe_keys_and_float_tolerance(spark):
    old = [
        (None, 1.0),
        ("noise", 1.0),
        ("gone", 2.0),
        ("filled", None),
        ("blank", None),
        ("moved", 3.0),
    ]
    new = [
        (None, 1.0),
        (None, 1.0),
        ("noise", 1 + 1e-12),
        ("filled", 0.0),
        ("blank", None),
        ("moved", 4.0),
    ]
    old, new = (
        spark.createDataFrame(rows, "name string, amount double") for rows in (old, new)
    )
    expected = [
        ("added", 0, 0.0, 0.0),
        ("removed", 1, 2.0, 0.0),
        ("changed", 2, 3.0, 4.0),
        ("unchanged", 3, 2.0, 2.0),
    ]
    assert_rows_equal(
        summarize_changes(compare_rows(old, new, ["name"]), "amount"), expected
    )


def test_changed_rows_are_written_with_old_and_new_values(spark, tmp_path):
    shop = ShopDataset(
        [Event()], [Order(), Order(2), Order(2, total_amount=12.0, load_date=day(80))]
    )
    store = ResultStore(tmp_path / "changes")
    store.write("attribution_changes", spark.range(3))
    result_changes(spark, shop.write(tmp_path), store.location)
    changes = store.read(spark, "attribution_changes")
    assert_rows_equal(
        changes.select("order_id", "old.total_amount", "new.total_amount"),
        [(2, 10.0, 12.0)],
    )
