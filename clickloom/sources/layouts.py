"""Schemas of the three inputs and the mapping from their columns to TSV header names."""

from dataclasses import dataclass

INTEGER = "bigint"
NUMBER = "double"
TIMESTAMP = "timestamp_ntz"
TEXT = "string"


@dataclass(frozen=True)
class Layout:
    """An input's name and schema, given as an ordered mapping of column names to types."""

    name: str
    columns: dict[str, str]

    @property
    def file_name(self) -> str:
        """The file or directory name within the input directory. The data is tab-separated despite the extension."""
        return f"{self.name}.csv"

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def numeric(self) -> list[str]:
        """The numeric column names. A non-numeric value in any of them makes the line malformed."""
        return [
            name for name, dtype in self.columns.items() if dtype in (INTEGER, NUMBER)
        ]

    def field_name(self, column: str) -> str:
        """Return the name used for ``column`` in file headers."""
        return "timestamp" if self.columns[column] == TIMESTAMP else column


EVENTS = Layout(
    "events",
    {
        "user_id": INTEGER,
        "event_ts": TIMESTAMP,
        "event_type": TEXT,
        "product_id": INTEGER,
        "session_id": TEXT,
        "device": TEXT,
        "referrer": TEXT,
    },
)
ORDERS = Layout(
    "orders",
    {
        "order_id": INTEGER,
        "user_id": INTEGER,
        "order_ts": TIMESTAMP,
        "total_amount": NUMBER,
    },
)
CATALOG = Layout(
    "catalog", {"product_id": INTEGER, "category": TEXT, "brand": TEXT, "price": NUMBER}
)

LAYOUTS = (EVENTS, ORDERS, CATALOG)
