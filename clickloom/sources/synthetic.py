"""Deterministic synthetic inputs of any size for load tests.

Every value is derived from the row number by cycling through the column's domain with a fixed stride. The tables can
therefore be generated at any parallelism, and a retried task produces exactly the same rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.clock import MINUTE, timestamp_literal

# The values that the string columns cycle through.
EVENT_TYPES = [
    "view",
    "add_to_cart",
    "purchase",
    "search",
    "wishlist",
    "share",
    "direct",
]
DEVICES = ["desktop", "mobile", "tablet"]
REFERRERS = [
    "direct",
    "google",
    "facebook",
    "instagram",
    "email",
    "affiliate",
    "newsletter",
    "tiktok",
    "youtube",
    "partner",
    "bing",
    "x",
    "reddit",
]
CATEGORIES = [
    "electronics",
    "fashion",
    "beauty",
    "home",
    "sports",
    "toys",
    "books",
    "grocery",
    "automotive",
    "garden",
    "health",
    "pets",
    "office",
    "gaming",
    "music",
    "travel",
    "baby",
    "luxury",
    "outdoor",
    "fitness",
]
BRANDS = [f"brand{letter}" for letter in ascii_uppercase]

FIRST_DAY = date(2024, 1, 1)
FIRST_USER_ID = 100_000


def _cyclic_index(stride: int, modulus: int) -> Column:
    return F.col("id") * stride % modulus


def _cycle_values(stride: int, values: Sequence[str]) -> Column:
    return F.get(F.lit(list(values)), _cyclic_index(stride, len(values)).cast("int"))


def _timestamp_at_offset(minutes: Column) -> Column:
    return timestamp_literal(FIRST_DAY) + F.lit(MINUTE) * minutes


@dataclass(frozen=True)
class SyntheticShop:
    """Generates synthetic shop data with configurable table sizes.

    If the user count is a multiple of 20,000, as it is by default, all of a user's events fall in the same
    minute. Use a different count to get multiple sessions per user.
    """

    event_rows: int = 10_000_000
    order_rows: int = 2_500_000
    products: int = 250_000
    users: int = 1_500_000

    def events(self, spark: SparkSession) -> DataFrame:
        hex_id = F.lpad(F.lower(F.hex("id")), 32, "0")
        return spark.range(1, self.event_rows + 1).select(
            (FIRST_USER_ID + _cyclic_index(17, self.users)).alias("user_id"),
            _timestamp_at_offset(_cyclic_index(13, 260_000)).alias("event_ts"),
            _cycle_values(19, EVENT_TYPES).alias("event_type"),
            (1 + _cyclic_index(29, self.products)).alias("product_id"),
            F.regexp_replace(hex_id, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-").alias(
                "session_id"
            ),
            _cycle_values(5, DEVICES).alias("device"),
            _cycle_values(23, REFERRERS).alias("referrer"),
        )

    def orders(self, spark: SparkSession) -> DataFrame:
        amount_cents = (
            2_500 + 10 * _cyclic_index(97, 250_000) + 13 * _cyclic_index(1, 17)
        )
        return spark.range(1, self.order_rows + 1).select(
            F.col("id").alias("order_id"),
            (FIRST_USER_ID + _cyclic_index(31, self.users)).alias("user_id"),
            _timestamp_at_offset(2 * _cyclic_index(7, 140_000)).alias("order_ts"),
            (amount_cents / 100).alias("total_amount"),
        )

    def catalog(self, spark: SparkSession) -> DataFrame:
        return spark.range(1, self.products + 1).select(
            F.col("id").alias("product_id"),
            _cycle_values(7, CATEGORIES).alias("category"),
            _cycle_values(11, BRANDS).alias("brand"),
            F.round(8 + _cyclic_index(37, 300_000) / 37, 2).alias("price"),
        )
