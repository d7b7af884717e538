"""Product sales rankings. Orders have no product ID, so sales come from purchase events, one row per unit sold."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.clock import week_start
from clickloom.functions.frames import join_null_safe
from clickloom.functions.measures import total
from clickloom.functions.money import money_sum_or_zero
from clickloom.functions.stages import PURCHASE, is_event_type
from clickloom.operators.attribution import checkouts
from clickloom.operators.customers import current_orders
from clickloom.operators.funnel import product_categories
from clickloom.operators.ranges import aggregate_within_tolerance
from clickloom.scratch import materialize

# Maximum difference between the tracker's and the order system's timestamps for the same checkout.
CHECKOUT_LAG = timedelta(minutes=5)


def filter_product_purchases(events: DataFrame) -> DataFrame:
    """Return purchase events with a non-null ``product_id``."""
    return events.filter(is_event_type(PURCHASE) & F.col("product_id").isNotNull())


def orders_as_sales(orders: DataFrame, product_id: int) -> DataFrame:
    """Treat each order as one sale of ``product_id``, for feeds without purchase events."""
    return orders.select(F.lit(product_id).cast("long").alias("product_id"))


def sales_rank(*partition_cols: str) -> Column:
    """Rank products by descending ``sold_count`` within each window partition.

    Filter on the rank immediately so that Spark keeps only each task's top rows before the shuffle.
    """
    return F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(F.desc("sold_count"), "product_id")
    )


def ranking_order() -> list[Column | str]:
    """Return the sort keys for the product ranking, with deterministic tie-breaking."""
    return [F.desc("sold_count"), "product_id", "product_name", "category", "price"]


def count_product_sales(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count ``sales`` rows per product, returning one row for each matching catalog listing.

    ``product_name`` is the brand. Products missing from the catalog are kept with null attributes.
    """
    listings = catalog.select(
        "product_id", F.col("brand").alias("product_name"), "category", "price"
    )
    counts = sales.groupBy("product_id").agg(F.count("*").alias("sold_count"))
    return listings.join(counts, "product_id", "right")


def top_products(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``count_product_sales`` sorted with the best sellers first."""
    return count_product_sales(sales, catalog).orderBy(*ranking_order())


def preview_ranking(ranking: DataFrame, num_rows: int = 20) -> DataFrame:
    """Return the first ``num_rows`` rows of ``top_products``, numbered from 1."""
    top_rows = ranking.orderBy(*ranking_order()).limit(num_rows)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*ranking_order())).alias("row_no"), "*"
    )


def rank_weekly_category_leaders(
    events: DataFrame, catalog: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top products per week and category, with their category share and previous week's sales."""
    previous_week_window = (
        Window.partitionBy("product_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    weekly_sales = (
        filter_product_purchases(events)
        .filter(F.col("event_ts").isNotNull())
        .groupBy("product_id", week_start("event_ts").alias("week_start"))
        .agg(F.count("*").alias("sold_count"))
        .withColumn(
            "previous_count",
            F.coalesce(F.sum("sold_count").over(previous_week_window), F.lit(0)),
        )
        .join(product_categories(catalog), "product_id")
    )
    group_cols = ["week_start", "category"]
    top_sellers = weekly_sales.withColumn("sales_rank", sales_rank(*group_cols)).filter(
        F.col("sales_rank") <= top_n
    )
    totals = weekly_sales.groupBy(*group_cols).agg(
        F.sum("sold_count").alias("category_count")
    )
    share = (F.col("sold_count") / F.col("category_count")).alias("category_share")
    return join_null_safe(top_sellers, totals, group_cols).select(
        *group_cols, "sales_rank", "product_id", "sold_count", share, "previous_count"
    )


def product_revenue(
    events: DataFrame,
    orders: DataFrame,
    catalog: DataFrame,
    tolerance: timedelta = CHECKOUT_LAG,
) -> DataFrame:
    """Compute units sold, units matched to an order (``booked_count``) and allocated revenue per product.

    Each order's current amount is allocated across the same user's sales within ``tolerance`` of it, so product
    revenue reflects discounts and refunds. Sales are weighted by the product's highest list price, or by 1 if it
    has no positive price. Each row with a null ``order_id`` is treated as a separate order. Orders with no
    matching sale are summed into one row with a null ``product_id``.
    """
    prices = (
        catalog.filter(F.col("price") > 0)
        .groupBy("product_id")
        .agg(F.max("price").alias("price"))
    )
    sales = (
        filter_product_purchases(events)
        .groupBy("user_id", F.col("event_ts").alias("time"), "product_id")
        .count()
    )
    weight = F.col("count") * F.coalesce("price", F.lit(1.0))
    sales = materialize(
        join_null_safe(sales, prices, ["product_id"], "left").withColumn(
            "weight", weight
        ),
        "pieces",
    )

    orders = current_orders(orders).unionByName(
        orders.filter(F.col("order_id").isNull()), allowMissingColumns=True
    )
    order_totals = checkouts(orders).withColumnRenamed("order_ts", "time")
    order_totals = aggregate_within_tolerance(
        order_totals, sales, tolerance, {"basket_weight": total(F.col("weight"))}
    )
    order_totals = materialize(order_totals, "booked")
    unmatched = order_totals.filter(F.col("basket_weight").isNull()).groupBy(
        F.lit(None).cast("long").alias("product_id")
    )
    rate_measures = {
        "revenue_per_weight": total(F.col("revenue") / F.col("basket_weight"))
    }
    return (
        aggregate_within_tolerance(sales, order_totals, tolerance, rate_measures)
        .groupBy("product_id")
        .agg(
            F.sum("count").alias("sold_count"),
            F.sum(
                F.when(F.col("revenue_per_weight").isNotNull(), F.col("count"))
            ).alias("booked_count"),
            F.sum(F.col("weight") * F.col("revenue_per_weight")).alias("revenue"),
        )
        .unionByName(
            unmatched.agg(money_sum_or_zero("revenue").alias("revenue")),
            allowMissingColumns=True,
        )
        .fillna(0, ["sold_count", "booked_count", "revenue"])
    )
