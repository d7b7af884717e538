"""Tests for reading and writing TSV files on disk. The malformed lines are synthetic."""

import gzip
from datetime import datetime

import pytest

from clickloom.sinks.tsv import write_inputs
from clickloom.sources import inference, tsv
from clickloom.sources.layouts import CATALOG, EVENTS
from clickloom.sources.line_archive import archived_files, restore_files
from clickloom.sources.synthetic import SyntheticShop
from tests.compare import assert_rows_equal
from tests.shops import Event, CatalogEntry, Order, at, make_file_lines, make_dataframe

ORDER_HEADER = "order_id\tuser_id\ttimestamp\ttotal_amount"


def write_lines(path, *lines, ending="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode())
    return path


def test_drops_malformed_lines_regardless_of_column_pruning(spark, tmp_path):
    valid_lines = ["1\t7\t2024-01-01T00:00:00\t9.5", "2\t\tyesterday\t", "\t\t\t"]
    malformed_lines = [
        "3\t7\t2024-01-01T00:00:00",
        "4\t7\t\t1\t",
        "5\t7\t\tfree",
        "6\tseven\t\t1",
        "",
        ORDER_HEADER,
    ]
    orders_df = tsv.load_orders(
        spark,
        write_lines(
            tmp_path / "orders.csv", ORDER_HEADER, *valid_lines, *malformed_lines
        ),
    )
    assert_rows_equal(
        orders_df, [(1, 7, at(), 9.5), (2, None, None, None), (None, None, None, None)]
    )
    assert_rows_equal(orders_df.select("order_id"), [(1,), (2,), (None,)])
    assert orders_df.count() == 3


def test_maps_columns_using_per_file_headers(spark, tmp_path):
    write_lines(
        tmp_path / "a.csv",
        "﻿product_id\tcategory\tbrand\tprice",
        "1\tbooks\tacme\t2",
        ending="\r\n",
    )
    write_lines(tmp_path / "nested" / "b.csv", "price\tcolour\tproduct_id", "3\tred\t2")
    write_lines(tmp_path / "header_only.csv", "brand")
    write_lines(tmp_path / "empty.csv")
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b'brand\tproduct_id\n"zeta\t3'))
    expected = [
        (1, "books", "acme", 2.0),
        (2, None, None, 3.0),
        (3, None, '"zeta', None),
    ]
    assert_rows_equal(tsv.load_catalog(spark, tmp_path), expected)


def test_reads_single_file_into_multiple_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    path = write_lines(
        tmp_path / "catalog.csv",
        "price\tproduct_id",
        *[f"1.5\t{n}" for n in range(1000)],
    )
    catalog_df = tsv.load_catalog(session, path)
    assert catalog_df.rdd.getNumPartitions() > 10
    assert_rows_equal(catalog_df, [(n, None, None, 1.5) for n in range(1000)])


def test_timestamp_parsing(spark, tmp_path):
    expected_timestamps = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-01-05T09:41:07.1234569": datetime(2024, 1, 5, 9, 41, 7, 123456),
        "2024-01-05T09:41:07.5Z": datetime(2024, 1, 5, 9, 41, 7, 500000),
        "2024-01-05T00:41:07+02:00": datetime(2024, 1, 4, 22, 41, 7),
        "2023-02-29T00:00:00": None,
        "2024-01-05T24:00:00": None,
        "2024-01-05T09:41:60": None,
        "2024-01-05T09:4": None,
        "2024": None,
    }
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    path = write_lines(
        tmp_path / "events.csv",
        "timestamp\treferrer",
        *[f"{text}\t{text}" for text in expected_timestamps],
    )
    assert_rows_equal(
        tsv.load_events(session, path).select("referrer", "event_ts"),
        expected_timestamps.items(),
    )


def test_raw_files_support_validation_and_schema_inference(spark, tmp_path):
    path = write_lines(
        tmp_path / "catalog.csv", "product_id\tprice", "1\t2.5", "x\t3", "4"
    )
    raw_files = tsv.read_raw_files(spark, path)
    rejected_df = tsv.rejected_lines(raw_files, CATALOG).select("reason", "line_text")
    assert_rows_equal(rejected_df, [("bad_number", "x\t3"), ("field_count", "4")])
    assert_rows_equal(
        inference.infer_types(raw_files).drop("file_name"),
        [(1, "product_id", "string"), (2, "price", "double")],
    )
    assert inference.load_inferred(spark, path).dtypes == [
        ("product_id", "string"),
        ("price", "double"),
    ]


def test_treats_only_first_line_as_header(spark, tmp_path):
    lines = ["device\treferrer", "mobile\tads", "device\treferrer", "device\treferrer"]
    archived_df = tsv.parse_valid_rows(
        archived_files(make_dataframe(spark, make_file_lines("events.csv", *lines))),
        EVENTS,
    )
    assert archived_df.count() == 3
    for path in (write_lines(tmp_path / "events.csv", *lines), tmp_path):
        assert_rows_equal(tsv.load_events(spark, path), archived_df)


def test_schema_inference_keeps_unknown_columns_and_widens_types(spark, tmp_path):
    write_lines(
        tmp_path / "a.csv",
        "id\tsize.cm\tseen\tblank",
        "1\t2\t2024-01-01 00:00:00\t",
        "cut",
    )
    write_lines(tmp_path / "b.csv", "id\tsize.cm", "3000000000\t2.5")
    inferred_df = inference.load_inferred(spark, tmp_path)
    assert inferred_df.dtypes == [
        ("id", "bigint"),
        ("size.cm", "double"),
        ("seen", "timestamp_ntz"),
        ("blank", "string"),
    ]
    assert_rows_equal(
        inferred_df, [(1, 2.0, at(), None), (3_000_000_000, 2.5, None, None)]
    )
    assert inferred_df.select("blank").count() == 2

    size_cells_df = inference.parse_inferred_rows(
        tsv.read_raw_files(spark, tmp_path)
    ).selectExpr("inline(slice(cells, 2, 1))")
    assert_rows_equal(
        size_cells_df,
        [
            (2, "size.cm", "int", 2, None, None, None),
            (2, "size.cm", "double", None, 2.5, None, None),
        ],
    )


def test_write_inputs_round_trips_and_overwrites_existing_files(
    spark, tmp_path, awkward
):
    def write_tables(events, orders, catalog):
        write_inputs(
            make_dataframe(spark, events).repartition(3),
            make_dataframe(spark, orders),
            make_dataframe(spark, catalog),
            tmp_path,
        )

    write_tables(awkward.shop_events, [Order()], [CatalogEntry()])
    write_tables(
        [Event(referrer=' "a"\tb ', device="")],
        awkward.shop_orders,
        awkward.shop_catalog,
    )

    assert_rows_equal(
        tsv.load_events(spark, tmp_path / "events.csv"),
        [(1, at(), "view", 1, None, None, ' "a" b ')],
    )
    assert_rows_equal(
        tsv.load_orders(spark, tmp_path / "orders.csv"),
        [order[:-1] for order in awkward.shop_orders],
    )
    expected_catalog = [
        [None if value == "" else value for value in entry]
        for entry in awkward.shop_catalog
    ]
    assert_rows_equal(
        tsv.load_catalog(spark, tmp_path / "catalog.csv"), expected_catalog
    )
    assert {
        path.read_text().split("\n")[0]
        for path in (tmp_path / "orders.csv").glob("part-*")
    } == {ORDER_HEADER}


def test_restores_large_archived_files_as_multiple_part_files(spark, tmp_path, awkward):
    lines_df = make_dataframe(spark, awkward.event_file_lines)
    restore_files(archived_files(lines_df), str(tmp_path), lines_per_piece=50)
    assert len(list(tmp_path.rglob("part-*"))) == 12
    assert_rows_equal(
        tsv.load_events(spark, tmp_path),
        tsv.parse_valid_rows(archived_files(lines_df), EVENTS),
    )


@pytest.mark.parametrize(
    ("table", "first_rows"),
    [
        (
            SyntheticShop.events,
            [
                (
                    100017,
                    at(minutes=13),
                    "share",
                    30,
                    "00000000-0000-0000-0000-000000000001",
                    "tablet",
                    "bing",
                ),
                (
                    100034,
                    at(minutes=26),
                    "search",
                    59,
                    "00000000-0000-0000-0000-000000000002",
                    "mobile",
                    "tiktok",
                ),
            ],
        ),
        (
            SyntheticShop.orders,
            [(1, 100031, at(minutes=14), 34.83), (2, 100062, at(minutes=28), 44.66)],
        ),
        (
            SyntheticShop.catalog,
            [(1, "grocery", "brandL", 9.0), (2, "music", "brandW", 10.0)],
        ),
    ],
)
def test_synthetic_tables(spark, table, first_rows):
    assert table(SyntheticShop(), spark).take(2) == first_rows
