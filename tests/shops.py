"""Small shop datasets for tests. All rows, including the malformed file lines, are synthetic."""

import random
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import NamedTuple, get_args

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

START = datetime(2024, 1, 1)

_PYTHON_TO_ARROW_TYPES = {
    int: pa.int64(),
    float: pa.float64(),
    str: pa.string(),
    datetime: pa.timestamp("us"),
    date: pa.date32(),
}


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from midnight on Monday, 1 January 2024."""
    return START + timedelta(**offset)


def day(offset_days: int) -> date:
    return at(days=offset_days).date()


class Event(NamedTuple):
    user_id: int | None = 1
    event_ts: datetime | None = START
    event_type: str | None = "view"
    product_id: int | None = 1
    session_id: str | None = None
    device: str | None = "mobile"
    referrer: str | None = "search"
    load_date: date | None = START.date()


class Order(NamedTuple):
    order_id: int | None = 1
    user_id: int | None = 1
    order_ts: datetime | None = START
    total_amount: float | None = 10.0
    load_date: date | None = START.date()


class CatalogEntry(NamedTuple):
    product_id: int | None = 1
    category: str | None = "books"
    brand: str | None = "acme"
    price: float | None = 5.0


class FileLine(NamedTuple):
    file_name: str | None
    line_no: int | None
    line_text: str | None


def _to_arrow_table(row_type: type, rows: Iterable) -> pa.Table:
    schema = pa.schema(
        [
            (name, _PYTHON_TO_ARROW_TYPES[get_args(annotation)[0]])
            for name, annotation in row_type.__annotations__.items()
        ]
    )
    return pa.Table.from_pylist([row._asdict() for row in rows], schema)


def make_dataframe(
    spark: SparkSession, rows: list, row_type: type | None = None
) -> DataFrame:
    """Build a DataFrame of events, orders, catalog entries or file lines. Only empty input needs ``row_type``."""
    return spark.createDataFrame(_to_arrow_table(row_type or type(rows[0]), rows))


def make_file_lines(
    file_name: str, *texts: str, first_line_no: int = 1
) -> list[FileLine]:
    return [
        FileLine(file_name, line_no, text)
        for line_no, text in enumerate(texts, first_line_no)
    ]


@dataclass
class ShopDataset:
    shop_events: list[Event] = field(default_factory=list)
    shop_orders: list[Order] = field(default_factory=list)
    shop_catalog: list[CatalogEntry] = field(default_factory=list)
    event_file_lines: list[FileLine] = field(default_factory=list)
    order_file_lines: list[FileLine] = field(default_factory=list)
    catalog_file_lines: list[FileLine] = field(default_factory=list)

    def write(self, output_dir: Path) -> str:
        """Write each table as a Parquet file in ``output_dir`` and return the directory path."""
        for name, annotation in type(self).__annotations__.items():
            pq.write_table(
                _to_arrow_table(get_args(annotation)[0], getattr(self, name)),
                output_dir / f"{name}.parquet",
            )
        return str(output_dir)


# The last two values sort differently by code point than by UTF-16 code unit.
_REFERRERS = [
    *["direct", "mail", "search"] * 4,
    "ads",
    "Direct",
    "mail ",
    "",
    "null",
    None,
    "a>b",
    "ｓａｌｅ",
    "🎁",
]
_DEVICES = [*["mobile"] * 6, "desktop", "desktop", "", None]
_EVENT_TYPES = [
    *["view", "add_to_cart", "purchase"] * 6,
    "search",
    "direct",
    "View",
    "",
    None,
    "view>search",
]
_USER_IDS = [*[2**40] * 12, *range(-2, 20), None]
_PRODUCT_IDS = [1, 1, 1, 2, 2, 3, 4, 5, 10, 0, -7, 99, None]
_AMOUNTS = [
    10.0,
    19.99,
    0.1,
    0.2,
    2.675,
    1.005,
    -0.125,
    -19.99,
    0.0,
    1e-7,
    123456789.12,
    None,
]

# Gaps in seconds at, just below and just above the thresholds that the jobs use.
_EVENT_GAPS_SECONDS = [
    0,
    0,
    0,
    1e-6,
    0.5,
    1,
    1,
    2,
    5,
    59.999999,
    60,
    300,
    300.000001,
    301,
    900,
    1800,
    1800.9,
    1801,
    3600,
    3601,
]
_ORDER_DELAYS_SECONDS = [
    0,
    1,
    -1e-6,
    300,
    -300,
    300.000001,
    3600,
    21600,
    86400,
    86400.000001,
    604800,
    604801,
]


def _make_edge_case_activity(rng: random.Random) -> tuple[list[Event], list[Order]]:
    def sample_load_date(ts: datetime) -> date:
        return ts.date() + timedelta(days=rng.choice([0, 0, 0, 0, 0, 1, 30, 70, -40]))

    def maybe_null(ts: datetime) -> datetime | None:
        return ts if rng.random() > 0.03 else None

    events, orders = [], []
    for _ in range(220):
        user_id = rng.choice(_USER_IDS)
        session_id = rng.choice([f"t{rng.randrange(2500)}"] * 8 + ["", None])
        referrer = rng.choice(_REFERRERS)
        device = rng.choice(_DEVICES)
        # Day 69 is 10 March, when DST starts in New York and clocks skip from 02:00 to 03:00.
        event_ts = at(
            days=rng.choice([0, 1, 30, 31, *range(58, 80), 69]),
            hours=rng.choice([0, 1.5, 2, 12, 23.5, 23.99]),
        )
        for _ in range(rng.choice([1, 1, 2, 4, 8, 16, 24])):
            if rng.random() < 0.25:
                referrer = rng.choice(_REFERRERS)
                device = rng.choice(_DEVICES)
            event_type = rng.choice(_EVENT_TYPES)
            product_id = rng.choice(_PRODUCT_IDS)
            event = Event(
                user_id,
                maybe_null(event_ts),
                event_type,
                product_id,
                session_id,
                device,
                referrer,
            )
            events += [
                event._replace(load_date=sample_load_date(event_ts))
                for _ in range(rng.choice([1] * 9 + [3]))
            ]
            if rng.random() < 0.15:
                order_ts = event_ts + timedelta(
                    seconds=rng.choice(_ORDER_DELAYS_SECONDS)
                )
                order_id = rng.choice(
                    [rng.randrange(-5, 300), rng.randrange(300) * 10**15, 7, None]
                )
                order = Order(
                    order_id,
                    user_id,
                    maybe_null(order_ts),
                    rng.choice(_AMOUNTS),
                    sample_load_date(order_ts),
                )
                orders += [order] * rng.choice([1, 1, 1, 2])
            event_ts += timedelta(seconds=rng.choice(_EVENT_GAPS_SECONDS))

    events += [Event(30, at(days=60, seconds=2 * step - 29)) for step in range(30)]
    events += [Event(31, at(days=60, seconds=60 * step / 29)) for step in range(30)]
    events += [
        Event(32, at(days=70, minutes=4 * step), "search") for step in range(300)
    ]
    events += [
        Event(None, None, None, None, None, None, None),
        Event(33, session_id='"a\tb\r\n', referrer="\0#\\ "),
    ]
    rng.shuffle(events)
    return events, orders


def _make_edge_case_file_lines(
    rng: random.Random, name: str, values_by_column: dict[str, list[str]]
) -> list[FileLine]:
    columns = list(values_by_column)
    headers = {
        f"{name}/usual.csv": columns,
        f"{name}/reordered +1 %41=é.csv": columns[::-1],
        f"../{name}:partial*.csv": [*columns[:-1], "comment"],
        f"_{name}_one_field.csv": columns[:1],
    }
    lines = make_file_lines(f"{name}/only_header.csv", "\t".join(columns))
    lines += make_file_lines(f"{name}/no_header.csv", "1\t2", "", first_line_no=2)
    for file_name, header in headers.items():
        rows = [
            "\t".join(
                rng.choice(values_by_column.get(column, ["x"])) for column in header
            )
            for _ in range(120)
        ]
        malformed_rows = [
            "",
            "\t" * (len(header) - 1),
            "\t".join(header),
            rows[0] + "\t",
            rows[1].rpartition("\t")[0],
        ]
        lines += make_file_lines(
            file_name, "\t".join(header), *rows, *malformed_rows, *rows[:5]
        )
    return lines


def make_edge_case_dataset(seed: int) -> ShopDataset:
    """Build a dataset with frequent ties, nulls, duplicates, late rows and boundary cases, skewed toward one user."""
    rng = random.Random(seed)
    events, orders = _make_edge_case_activity(rng)
    categories = ["books", "books", "toys", "Toys", "", None]
    prices = [0.0, -1.5, 5.0, 5.0, 5.001, 80.0, 1e300, None]
    product_ids = [1, 1, 2, 3, 3, 4, 5, 10, 0, -7, None, None, *range(100, 120)]
    catalog = [
        CatalogEntry(
            n,
            rng.choice(categories),
            rng.choice(["acme", "", None]),
            rng.choice(prices),
        )
        for n in product_ids
    ]

    integers = [
        *["1", "2", "3"] * 9,
        "",
        " 2 ",
        "+1",
        "-0",
        "007",
        str(2**63 - 1),
        str(2**63),
        "1.0",
        " ",
        "٣",
        "1 ",
    ]
    floats = [
        *["9.5", "12"] * 6,
        "",
        " -.5e1 ",
        "5.",
        "1e999",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "1,5",
        ".",
    ]
    timestamps = [
        f"2024-03-{day_of_month:02}T0{hour}:30:00"
        for day_of_month in (8, 9, 10)
        for hour in (1, 2, 3)
    ]
    timestamps += [
        "2024-03-10 02:30:00.1234567891",
        "",
        "2024-02-30T00:00:00",
        "2024-03-10T25:00:00",
        "2024",
        "10/03/2024",
    ]
    strings = [*["a"] * 8, "", " b ", "null", '"q', "é", "#c"]
    event_fields = {
        "user_id": integers,
        "timestamp": timestamps,
        "event_type": ["view", "add_to_cart", "purchase", "direct", ""],
        "product_id": integers,
        "session_id": strings,
        "device": strings,
        "referrer": strings,
    }
    order_fields = {
        "order_id": integers,
        "user_id": integers,
        "timestamp": timestamps,
        "total_amount": floats,
    }
    catalog_fields = {
        "product_id": integers,
        "category": strings,
        "brand": strings,
        "price": floats,
    }
    type_inference_lines = make_file_lines(
        "typed.csv",
        "product_id\twide\tprice\ttime\tblank\t",
        "2147483647\t2147483648\t1\t2024-01-01 00:00:00.5\t\t1",
        " -2147483648\t1\t9223372036854775808\t2024-02-29T23:59:59\t\t2024-01-01T00:00:00",
    )
    return ShopDataset(
        events,
        orders,
        catalog + catalog[:1],
        _make_edge_case_file_lines(rng, "events", event_fields),
        _make_edge_case_file_lines(rng, "orders", order_fields),
        _make_edge_case_file_lines(rng, "catalog", catalog_fields)
        + type_inference_lines,
    )


def make_sentinel_timestamp_dataset() -> ShopDataset:
    """Build a dataset with the sentinel timestamps that source systems use: min, max and around the Unix epoch."""
    dataset = ShopDataset(shop_catalog=[CatalogEntry()])
    for ts in (
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 500000),
        datetime(1970, 1, 1),
        START,
        datetime.max,
    ):
        actions = [(1, "view"), (1, "purchase"), (2, "add_to_cart")]
        dataset.shop_events += [
            Event(user_id, ts, event_type, load_date=ts.date())
            for user_id, event_type in actions
        ]
        dataset.shop_orders += [
            Order(ts.year, 1, ts, amount, ts.date()) for amount in (1.0, 2.0)
        ]
    return dataset
